"""Approximate cosine similarity search over dense vectors, with recall that does not degrade as the input grows.

Locality-sensitive hashing (LSH) assigns vectors to buckets of about one tile, using enough hash tables to reach the
target recall for the input size. Only a compact sketch of each vector is shuffled to its tiles, and each tile is
scored with one matrix product. Full vectors are joined back once, for the distinct candidate pairs. Identical
vectors are deduplicated before the search.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.linalg import array_dot
from corated.functions.measures import DEFAULT_THRESHOLD, cosine
from corated.functions.numeric import round_to
from corated.kernels.dense import CrossPolytopeHash, VectorQuantizer
from corated.operators.copies import DuplicateGroups, Links, content_hashes
from corated.operators.matrix import SparseMatrix
from corated.operators.pairs import canonical_pairs, filter_similar, rename_pair_columns
from corated.operators.ratings import HAS_IDS
from corated.plans import limits
from corated.plans.skew import (
    lookup_join,
    repartition_for_parallelism,
    tile_sides,
    tile_within,
)
from corated.plans.storage import materialize, materialize_with_metrics

DEFAULT_RECALL = 0.9
BUCKET_COLUMNS = ("hash_table", "bucket")

# Bucket sizes vary; at this average fill factor, most buckets still fit in a single tile.
TILE_FILL_FACTOR = 0.7


def vector_cosine_join(
    vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    recall: float = DEFAULT_RECALL,
    seed: int = 1,
) -> DataFrame:
    """Find vector pairs at or above the threshold, with their exact cosine ``similarity``.

    A pair at the threshold is found with probability ``recall``, and more similar pairs with higher probability.
    Identical vectors are always found.
    """
    groups, matches = _search(vectors.select("id", "features"), threshold, recall, seed)
    return rename_pair_columns(
        Links.between(groups, with_sql_columns(matches, n_shared="0")).pairs()
    ).drop("n_shared")


def find_best_matches(
    vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    recall: float = DEFAULT_RECALL,
    seed: int = 1,
) -> DataFrame:
    """Match each ``is_left`` vector ``a`` to the closest right-side vector ``b`` found at or above the threshold."""
    groups, matches = _search(
        vectors.select("id", "features", "is_left"), threshold, recall, seed
    )
    best_matches = aggregate(
        matches, ["a"], best="min(struct(-similarity AS negated, b))"
    )
    return groups.expand(
        best_matches.selectExpr("a", "best.b", "-best.negated AS similarity"), "a"
    )


def cold_item_lookalikes(
    vectors: DataFrame,
    interactions: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Match each unrated (cold-start) item to its most similar rated item, whose predictions can be reused."""
    rated_items = (
        interactions.filter(HAS_IDS)
        .selectExpr("item_id AS id", "true AS rated")
        .distinct()
    )
    flagged_vectors = lookup_join(vectors, rated_items, "id", "left").selectExpr(
        "id", "features", "rated IS NULL AS is_left"
    )
    return find_best_matches(flagged_vectors, threshold, recall).toDF(
        "item_id", "lookalike_id", "similarity"
    )


def _search(
    vectors: DataFrame, threshold: float, recall: float, seed: int
) -> tuple[DuplicateGroups, DataFrame]:
    """Return the duplicate groups and the similar pairs among their representatives.

    If the input has an ``is_left`` column, only left-to-right pairs are considered.
    """
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie between 0 and 1, not at {recall}")
    has_sides = "is_left" in vectors.columns
    groups, representatives = _deduplicate_vectors(vectors)
    count_expr = (
        "least(count_if(is_left), count_if(NOT is_left))" if has_sides else "count(*)"
    )
    representatives, metrics = materialize_with_metrics(
        repartition_for_parallelism(representatives, "id"), "vectors", n=count_expr
    )
    dimensions = groups.matrix.longest
    lsh = CrossPolytopeHash.plan(
        metrics["n"] / (TILE_FILL_FACTOR * limits.TILE_ROWS),
        dimensions,
        threshold,
        recall,
        seed,
    )
    quantizer = VectorQuantizer(dimensions, seed)

    @F.arrow_udf("struct<sketch: binary, buckets: array<long>>")
    def hash_vectors(features: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [quantizer.encode(features), lsh.buckets(features)], ["sketch", "buckets"]
        )

    def find_candidates(tile: pa.Table) -> pa.Table:
        return quantizer.candidates(tile, threshold, best_only=has_sides)

    hashed = materialize(
        representatives.withColumn("hashes", hash_vectors("features")).drop(
            "features", "mass"
        ),
        "hashes",
    )
    buckets = hashed.select(
        "*", F.posexplode("hashes.buckets").alias(*BUCKET_COLUMNS)
    ).drop("hashes")
    tile_keys = [*BUCKET_COLUMNS, "tile"]
    tiles = (tile_sides if has_sides else tile_within)(buckets, BUCKET_COLUMNS).select(
        *tile_keys, "id", "is_left"
    )
    tiled_sketches = repartition_for_parallelism(
        lookup_join(tiles, hashed.select("id", "hashes.sketch"), "id"), *tile_keys
    )
    pairs = tiled_sketches.groupBy(*tile_keys).applyInArrow(
        find_candidates, "a long, b long"
    )
    pairs = (pairs if has_sides else canonical_pairs(pairs, "a", "b")).distinct()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            representatives.selectExpr(
                f"id AS {side}", f"features AS x_{side}", f"mass AS mass_{side}"
            ),
            side,
        )
    similarity = round_to(cosine(array_dot("x_a", "x_b"), "mass_a", "mass_b"))
    scored_pairs = materialize(
        pairs.selectExpr("a", "b", f"{similarity} AS similarity"), "candidates"
    )
    return groups, filter_similar(scored_pairs, threshold)


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DuplicateGroups, DataFrame]:
    """Group rows that differ only by id; return the groups and their representatives with ``mass`` (squared norm)."""
    vectors = with_sql_columns(vectors, id="bigint(id)")
    hash_exprs = content_hashes(", ".join(vectors.columns[1:]))
    row_stats = with_sql_columns(
        vectors,
        n="size(features)",
        mass=array_dot("features", "features"),
        **hash_exprs,
    ).drop("features")
    row_stats, metrics = materialize_with_metrics(
        row_stats, "rows", n_cells="sum(n)", n_rows="count(*)", longest="max(n)"
    )
    cells = vectors.selectExpr("id", "posexplode(features) AS (member, value)")
    groups = DuplicateGroups.among(SparseMatrix(cells, row_stats, **metrics))
    return groups, lookup_join(
        vectors, groups.leaders.select("id", "mass"), "id", at_most=groups.n_groups
    )
