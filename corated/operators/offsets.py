"""A baseline predictor for the factor model: the global mean plus user and item offsets (biases)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.numeric import round_to
from corated.operators.alternation import alternating_joins
from corated.operators.matrix import RatingMatrix, TrainingData
from corated.operators.ratings import KEY_COLUMNS, SIDES, Side, get_distinct_keys
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize


def predict_from_offsets(
    train: TrainingData,
    queries: DataFrame,
    iterations: int = 10,
    reg_param: float = 0.25,
) -> DataFrame:
    """Predict a rating for each distinct query, along with its ``user_offset`` and ``item_offset`` (0 if unseen).

    Offsets start at 0. Each iteration sets the item offsets to their mean residual, regularized by ``reg_param``,
    and then does the same for the user offsets.
    """
    matrix = RatingMatrix.of(train)
    global_mean = matrix.by_item.rows.selectExpr("sum(total) / sum(n)").first()[0]
    mean_expr = "double(null)" if global_mean is None else f"{global_mean}d"
    offsets = {
        side: matrix.by(side).rows.selectExpr(
            f"id AS {side}_id", f"0d AS {side}_offset"
        )
        for side in SIDES
    }

    with alternating_joins(matrix) as join:

        def fit_offsets(side: Side, fixed_side: Side) -> DataFrame:
            offset_expr = f"sum(rating - {mean_expr} - {fixed_side}_offset) / ({1 + reg_param}d * count(*))"
            return aggregate(
                join(offsets[fixed_side], fixed_side),
                [f"{side}_id"],
                **{f"{side}_offset": offset_expr},
            )

        for remaining in reversed(range(iterations)):
            offsets["item"] = (
                fit_offsets("item", "user")
                if remaining
                else materialize(fit_offsets("item", "user"), "offsets")
            )
            offsets["user"] = materialize(fit_offsets("user", "item"), "offsets")

    query_offsets = get_distinct_keys(queries)
    for side in SIDES:
        query_offsets = lookup_join(query_offsets, offsets[side], f"{side}_id", "left")
    rounded = with_sql_columns(
        query_offsets,
        **{f"{side}_offset": round_to(f"zeroifnull({side}_offset)") for side in SIDES},
    )
    prediction_expr = f"{mean_expr} + user_offset + item_offset AS prediction"
    return rounded.selectExpr(
        *KEY_COLUMNS, prediction_expr, "user_offset", "item_offset"
    )
