"""Dense and sparse vector representations.

Dense vectors are rows (``id``, ``features``) whose arrays all have the same length. Sparse vectors are rows
(``id``, ``dim``, ``value``), one for each non-zero entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corated.operators.ratings import get_distinct_keys
from corated.plans.storage import materialize


def dense_vectors(
    df: DataFrame, dimensions: int, id_column: str = "item_id"
) -> DataFrame:
    """Select non-zero ``features`` vectors of the expected length with no null, NaN or infinite entries."""
    max_abs_expr = "greatest(array_max(features), -array_min(features))"
    return df.filter(
        f"""size(features) = {dimensions} AND array_contains(features, float('NaN')) IS FALSE
            AND {max_abs_expr} > 0 AND {max_abs_expr} < float('inf')"""
    ).selectExpr(f"bigint({id_column}) AS id", "features")


def incidence_vectors(interactions: DataFrame) -> DataFrame:
    """Represent each item as a sparse vector with a 1 for every user who rated it."""
    return get_distinct_keys(interactions).selectExpr(
        "item_id AS id", "user_id AS dim", "1d AS value"
    )


def rating_vectors(ratings: DataFrame) -> DataFrame:
    """Represent each item as a sparse vector of its users' ratings. Keys must be unique."""
    return ratings.selectExpr("item_id AS id", "user_id AS dim", "rating AS value")


def is_dense(vectors: DataFrame) -> bool:
    return "features" in vectors.columns


def to_sparse_cells(vectors: DataFrame) -> DataFrame:
    """Materialize dense or sparse vectors as ``SparseMatrix`` cells. All-zero vectors produce no cells."""
    if is_dense(vectors):
        vectors = vectors.select("id", F.posexplode("features").alias("dim", "value"))
    cells = vectors.selectExpr(
        "bigint(id) AS id", "bigint(dim) AS member", "double(value) AS value"
    )
    return materialize(cells.filter("value != 0"), "vectors")
