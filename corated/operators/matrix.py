"""A sparse matrix backed by two materialized tables: one record per cell, and one summary per matrix row."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from corated.functions.columns import aggregate, with_sql_columns
from corated.operators.ratings import KEY_COLUMNS, OTHER_SIDE, Side, get_distinct_keys
from corated.plans import limits
from corated.plans.concurrency import run_concurrently
from corated.plans.skew import (
    hash_bucket_expr,
    explode_buckets_expr,
    fan_out_join,
    lookup_join,
    apply_bloom_filter,
)
from corated.plans.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def materialize_set_cells(interactions: DataFrame, side: Side = "item") -> DataFrame:
    """Materialize each item's users (or each user's items) as distinct (``id``, ``member``) cells."""
    cells = get_distinct_keys(interactions).selectExpr(
        f"bigint({side}_id) AS id", f"bigint({OTHER_SIDE[side]}_id) AS member"
    )
    return materialize(cells, "sets")


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with per-row statistics.

    ``cells`` has ``id``, ``member`` and, unless the rows are plain sets, ``value``.

    ``rows`` has each id's cell count ``n``, sum ``total`` and sum of squares ``mass``. A row with more than
    ``limits.ARRAY_CELLS`` cells is *long*, and is never collected into a single array. ``columns`` holds the
    ``rows`` of the transposed matrix, if available.
    """

    cells: DataFrame
    rows: DataFrame
    n_cells: int
    n_rows: int
    longest: int
    stored_arrays: DataFrame | None = None
    columns: DataFrame | None = None

    @classmethod
    def of(cls, cells: DataFrame, **aggregates: str) -> SparseMatrix:
        """Build a matrix from unique cells that are cheap to rescan. ``aggregates`` become columns of ``rows``.

        With extra aggregates, the per-task partial results would be larger than the cells themselves, so the cells
        are rebalanced by id first.
        """
        partitioned = cells.hint("rebalance", "id") if aggregates else cells
        value = "value" if "value" in cells.columns else "1"
        agg_exprs = {
            "n": "count(*)",
            "total": f"sum({value})",
            "mass": f"sum({value} * {value})",
        } | aggregates
        rows, metrics = materialize_with_metrics(
            aggregate(partitioned, ["id"], **agg_exprs),
            "rows",
            n_cells="sum(n)",
            n_rows="count(*)",
            longest="max(n)",
        )
        return cls(cells, rows, **metrics)

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    @property
    def has_values(self) -> bool:
        return "value" in self.cells.columns

    @property
    def has_long_rows(self) -> bool:
        return self.longest > limits.ARRAY_CELLS

    def frequencies(self) -> DataFrame:
        """Return each ``member`` with its ``frequency``, the number of rows that contain it."""
        if self.columns is None:
            return aggregate(self.cells, ["member"], frequency="count(*)")
        return self.columns.selectExpr("id AS member", "n AS frequency")

    def describe(self, pairs: DataFrame, *stats: str, how: str = "inner") -> DataFrame:
        """Join row statistics for the ids in ``a`` and ``b``, as ``<stat>_a`` and ``<stat>_b``."""
        for id_column in "ab":
            rows = self.rows.selectExpr(
                f"id AS {id_column}",
                *(f"{name} AS {name}_{id_column}" for name in stats),
            )
            pairs = lookup_join(pairs, rows, id_column, how)
        return pairs

    def cells_of(
        self, requests: DataFrame, on: str, at_most: float = math.inf
    ) -> DataFrame:
        """Join each request to every cell of the row it references. A long row is split across many tasks.

        ``at_most`` is an upper bound on the request count. If it is small, requests are broadcast to avoid a shuffle.
        """
        cells = self.cells.withColumnRenamed("id", on)
        if at_most <= limits.BROADCAST_ROWS or self.longest <= limits.TASK_COPIES:
            return lookup_join(cells, requests, on, at_most=at_most)
        return fan_out_join(
            requests,
            cells,
            on,
            "member",
            self.rows.selectExpr(f"id AS {on}", "n"),
            self.n_cells,
        )

    def sieved(
        self, requests: DataFrame, id_expr: str, at_most: float = math.inf
    ) -> SparseMatrix:
        """Return a copy with its cells Bloom-filtered to the ids that ``id_expr`` selects from ``requests``.

        ``at_most`` is an upper bound on the request count. Some false positives may remain.
        """
        cells = apply_bloom_filter(
            self.cells,
            requests.selectExpr(f"{id_expr} AS id"),
            "id",
            min(at_most, self.n_cells),
        )
        return replace(self, cells=cells)

    def as_sets(self) -> SparseMatrix:
        """Return a binarized copy, with every value treated as 1."""
        rows = with_sql_columns(self.rows, total="n", mass="n")
        return replace(
            self, cells=self.cells.select("id", "member"), rows=rows, stored_arrays=None
        )

    def for_each_slice(self, requests: DataFrame, on: str) -> DataFrame:
        """Replicate each request once per ``slice`` of the row it references."""
        if not self.has_long_rows:
            return with_sql_columns(requests, slice="0L")
        sliced = with_sql_columns(
            self.join_long_rows(requests, on, "left"),
            slice=explode_buckets_expr("coalesce(slices, 1)"),
        )
        return sliced.drop("slices")

    def with_slices(self, cells: DataFrame) -> DataFrame:
        """Add ``slice`` to cells of this matrix, splitting each long row into hash buckets that fit in an array."""
        if not self.has_long_rows:
            return with_sql_columns(cells, slice="0L")
        sliced = with_sql_columns(
            self.join_long_rows(cells, "id", "left"),
            slice=hash_bucket_expr(["member"], "coalesce(slices, 1)"),
        )
        return sliced.drop("slices")

    def join_long_rows(self, df: DataFrame, on: str, how: str) -> DataFrame:
        """Join the ids in column ``on`` to the long rows and their number of ``slices``."""
        slices = self.rows.filter(f"n > {limits.ARRAY_CELLS}").selectExpr(
            "id", f"ceil(n / {limits.ARRAY_CELLS})"
        )
        return lookup_join(
            df,
            slices.toDF(on, "slices"),
            on,
            how,
            at_most=self.n_cells / limits.ARRAY_CELLS,
        )

    def short_cells(self) -> DataFrame:
        """Return all cells except those of long rows."""
        return (
            self.join_long_rows(self.cells, "id", "left_anti")
            if self.has_long_rows
            else self.cells
        )

    def arrays(self) -> DataFrame:
        """Return each row as parallel ``members`` and ``values`` arrays, excluding long rows."""
        if self.stored_arrays is not None:
            return self.stored_arrays
        cells = self.short_cells()
        fields = [column for column in cells.columns if column != "id"]
        grouped = aggregate(
            cells.repartition("id"),
            ["id"],
            cells=f"array_agg(struct({', '.join(fields)}))",
        )
        return grouped.selectExpr(
            "id", *(f"cells.{field} AS `{field}s`" for field in fields)
        )

    def with_stored_arrays(self) -> SparseMatrix:
        """Materialize the arrays for reuse across many batches of pairs."""
        return replace(self, stored_arrays=materialize(self.arrays(), "arrays"))


@dataclass(frozen=True)
class RatingMatrix:
    """Materialized training ratings with per-user and per-item statistics, reusable across predictors."""

    ratings: DataFrame
    by_user: SparseMatrix
    by_item: SparseMatrix

    @classmethod
    def of(cls, train: TrainingData, **item_aggregates: str) -> RatingMatrix:
        """Build a rating matrix from ``train``, or return ``train`` if it already is one.

        The ratings must be valid and, for the neighbourhood methods, unique per key. ``item_aggregates`` are
        computed only for a new matrix, in the same pass as the item totals.
        """
        if isinstance(train, cls):
            return train
        ratings = (
            train.ratings
            if isinstance(train, StoredRatings)
            else materialize(_cast_rating_columns(train), "train")
        )
        item_cells = ratings.selectExpr(
            "item_id AS id", "user_id AS member", "rating AS value"
        )
        by_user, by_item = run_concurrently(
            ratings.sparkSession,
            lambda: SparseMatrix.of(
                ratings.selectExpr(
                    "user_id AS id", "item_id AS member", "rating AS value"
                )
            ),
            lambda: SparseMatrix.of(item_cells, **item_aggregates),
        )
        return cls(
            ratings,
            replace(by_user, columns=by_item.rows),
            replace(by_item, columns=by_user.rows),
        )

    def by(self, side: Side) -> SparseMatrix:
        return self.by_user if side == "user" else self.by_item

    def sieved(
        self, requests: DataFrame, on: str | Sequence[str], at_most: float = math.inf
    ) -> DataFrame:
        """Bloom-filter the ratings ahead of a join with up to ``at_most`` requests. Some false positives may remain."""
        return apply_bloom_filter(
            self.ratings, requests, on, min(at_most, self.by_user.n_cells)
        )

    def with_means(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add ``user_mean``, ``item_mean`` and ``overall_mean``; ``how="inner"`` drops cold-start users and items."""
        for side in OTHER_SIDE:
            df = lookup_join(df, self.means(side), f"{side}_id", how)
        return df.withColumn(
            "overall_mean", self.by_item.rows.selectExpr("sum(total) / sum(n)").scalar()
        )

    def means(self, side: Side) -> DataFrame:
        return self.by(side).rows.selectExpr(
            f"id AS {side}_id", f"total / n AS {side}_mean"
        )


class StoredRatings(NamedTuple):
    """Materialized training ratings and their count, without per-user or per-item statistics."""

    ratings: DataFrame
    n_cells: int


TrainingData = DataFrame | StoredRatings | RatingMatrix


def ensure_stored_ratings(train: TrainingData) -> StoredRatings:
    """Return the materialized training ratings and their count, for methods that need no row statistics."""
    if isinstance(train, StoredRatings):
        return train
    if isinstance(train, RatingMatrix):
        return StoredRatings(train.ratings, train.by_user.n_cells)
    return StoredRatings(*materialize_with_count(_cast_rating_columns(train), "train"))


def _cast_rating_columns(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr(
        *(f"bigint({key}) AS {key}" for key in KEY_COLUMNS), "double(rating) AS rating"
    )
