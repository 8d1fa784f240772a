"""Pre-partitioned ratings for iterative training that alternates between user and item joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame

from corated.operators.matrix import RatingMatrix
from corated.operators.ratings import OTHER_SIDE, Side
from corated.plans import limits
from corated.plans.skew import lookup_join, repartition_for_parallelism


@contextmanager
def alternating_joins(
    matrix: RatingMatrix,
) -> Iterator[Callable[[DataFrame, Side], DataFrame]]:
    """Yield ``join(table, side)``, which adds the columns of a user or item table to every rating.

    The ratings are shuffled once per side, with long rows split into slices, and cached until the context exits. Lost
    partitions are recomputed from the stored matrix. After that, only the joined tables are shuffled or broadcast. A
    small table is broadcast to the ratings partitioned by the other side, so the subsequent aggregation is local. A
    large table is sort-merge joined to the ratings partitioned by its own side.
    """
    join_keys = {
        side: (
            [f"{side}_id", "slice"] if matrix.by(side).has_long_rows else [f"{side}_id"]
        )
        for side in OTHER_SIDE
    }
    ratings_by_side = {}
    for side, other_side in OTHER_SIDE.items():
        cells = matrix.by(side).with_slices(matrix.by(side).cells)
        cells = cells.selectExpr(
            f"id AS {side}_id", f"member AS {other_side}_id", "value AS rating", "slice"
        )
        ratings_by_side[side] = repartition_for_parallelism(
            cells, *join_keys[side]
        ).sortWithinPartitions(*join_keys[side])

    @cache
    def get_cached_ratings(side: Side) -> DataFrame:
        """Populate the cache and return the ratings. Spark only knows a cached table's partitioning once populated."""
        ratings_by_side[side].count()
        return ratings_by_side[side]

    def join(table: DataFrame, side: Side) -> DataFrame:
        side_matrix = matrix.by(side)
        if side_matrix.n_rows <= limits.BROADCAST_ROWS:
            return lookup_join(
                get_cached_ratings(OTHER_SIDE[side]).drop("slice"),
                table,
                f"{side}_id",
                at_most=side_matrix.n_rows,
            )
        return (
            get_cached_ratings(side)
            .join(
                side_matrix.for_each_slice(table, f"{side}_id").hint("merge"),
                join_keys[side],
            )
            .drop("slice")
        )

    with ExitStack() as stack:
        for ratings in ratings_by_side.values():
            stack.callback(ratings.persist().unpersist)
        yield join
