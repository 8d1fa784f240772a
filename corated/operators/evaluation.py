"""Evaluate rating predictions against a holdout set, and predicted pairs against the ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.errors import (
    ERROR_RANGES,
    error_summary,
    range_counts,
    root_mean_square,
)
from corated.functions.numeric import is_finite
from corated.operators.copies import Links
from corated.operators.holdout import RATING_ROW_COLUMNS
from corated.operators.pairs import PAIR_COLUMNS, canonical_pairs, pair_set
from corated.operators.ratings import KEY_COLUMNS, filter_valid_ratings
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize

ERROR_EXPR = "rating - prediction"


def prediction_errors(
    predictions: DataFrame, holdout: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join valid holdout rows, including duplicates, to the finite predictions for their key and add ``abs_error``.

    Rows without a prediction are dropped, or kept with nulls when ``how="left"``.
    """
    matched = lookup_join(
        filter_valid_ratings(holdout).selectExpr(*RATING_ROW_COLUMNS),
        predictions.filter(is_finite("prediction")),
        KEY_COLUMNS,
        how,
    )
    extra_columns = (
        column
        for column in predictions.columns
        if column not in (*RATING_ROW_COLUMNS, "prediction")
    )
    return matched.selectExpr(
        *extra_columns,
        *RATING_ROW_COLUMNS,
        "prediction",
        f"abs({ERROR_EXPR}) AS abs_error",
    )


def error_histogram(errors: DataFrame) -> DataFrame:
    """Return the count ``n`` of absolute errors per one-star-wide ``bucket``, with 0 for empty buckets."""
    buckets = (
        f"'{ERROR_RANGES[name]}', {count_expr}"
        for name, count_expr in range_counts("abs_error").items()
    )
    return errors.selectExpr(
        f"stack({len(ERROR_RANGES)}, {', '.join(buckets)}) AS (bucket, n)"
    )


def rmse(errors: DataFrame) -> DataFrame:
    """Compute the root mean squared error and its sample size ``n``."""
    return aggregate(errors, n="count(abs_error)", rmse=root_mean_square("abs_error"))


def error_report(predictions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row with the histogram, RMSE and ``n_unscored``, the count of valid holdout rows without a prediction."""
    errors = prediction_errors(predictions, holdout, "left")
    return aggregate(
        errors, **error_summary("abs_error"), n_unscored="count_if(prediction IS NULL)"
    )


def pair_precision_recall(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute precision and recall, treating both inputs as sets of unordered item pairs."""
    predicted, ground_truth = (
        pair_set(pairs).selectExpr(*PAIR_COLUMNS, "1L AS n_pairs")
        for pairs in (predicted, ground_truth)
    )
    return precision_recall(predicted, ground_truth, PAIR_COLUMNS)


def precision_recall(
    predicted: DataFrame, ground_truth: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute precision and recall, weighting each row by ``n_pairs``. Both inputs must be unique on ``keys``."""
    predicted = predicted.selectExpr(*keys, "n_pairs AS found")
    ground_truth = ground_truth.selectExpr(*keys, "n_pairs AS truth")
    joined = predicted.join(ground_truth, list(keys), "full")
    return _with_precision_recall(
        aggregate(
            joined,
            tp="sum(if(truth > 0, found, 0))",
            n_found="sum(found)",
            n_truth="sum(truth)",
        )
    )


def link_precision_recall(predicted: Links, ground_truth: DataFrame) -> DataFrame:
    """Compute ``pair_precision_recall`` for links, without expanding duplicate groups into pairs."""
    predicted = predicted.stored()
    ground_truth = pair_set(ground_truth)
    leader_pairs = ground_truth.filter("item_a != item_b")
    for endpoint in "ab":
        leader_pairs = lookup_join(
            leader_pairs,
            predicted.groups.rows.selectExpr(
                f"id AS item_{endpoint}", f"leader AS {endpoint}"
            ),
            f"item_{endpoint}",
        )
    true_positives = lookup_join(
        canonical_pairs(leader_pairs, "a", "b"),
        predicted.table,
        ["a", "b"],
        "left_semi",
    )
    counts = (
        true_positives.selectExpr("1L AS tp", "0L AS n_found", "0L AS n_truth")
        .union(predicted.counted().selectExpr("0", "n_pairs", "0"))
        .union(ground_truth.selectExpr("0", "0", "1"))
    )
    return _with_precision_recall(
        aggregate(counts, **{name: f"sum({name})" for name in counts.columns})
    )


def mark_best_trial(trials: DataFrame, costs: Sequence[str]) -> DataFrame:
    """Set ``is_best`` on the trial with the lowest ``costs``, which are compared lexicographically and must break all ties."""
    ranked = with_sql_columns(
        materialize(trials, "trials"), cost=f"struct({', '.join(costs)})"
    )
    ranked = ranked.withColumn("least_cost", ranked.selectExpr("min(cost)").scalar())
    return ranked.selectExpr(*trials.columns, "cost = least_cost AS is_best")


def _with_precision_recall(counts: DataFrame) -> DataFrame:
    return with_sql_columns(
        counts.fillna(0),
        pair_precision="try_divide(tp, n_found)",
        pair_recall="try_divide(tp, n_truth)",
    )
