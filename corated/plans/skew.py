"""Join and grouping helpers for skewed keys.

Joins with few matches per row (``lookup_join``) rely on adaptive query execution (AQE) to split oversized shuffle
partitions. AQE detects skew from input bytes, so it misses keys whose *output* is huge, and it cannot split a group
passed to a Python UDF. The other helpers partition those cases explicitly. All splits use a deterministic hash of
the data, so a retried task sends its rows to the same partitions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corated.functions.columns import aggregate, with_sql_columns
from corated.plans import limits

log = logging.getLogger(__name__)

SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

_UNLIMITED_PARTITIONS = 2**31 - 1
_MIN_BLOOM_FILTER_WORDS = 64


def enable_skew_joins(spark: SparkSession) -> None:
    """Apply ``SKEW_JOIN_SETTINGS`` without overriding values already set on the session."""
    for setting, value in SKEW_JOIN_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            log.info(
                "Setting %s to %s, so that Spark splits the hot keys of joins",
                setting,
                value,
            )
            spark.conf.set(setting, value)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a wide stage: one per core, or the configured shuffle partition count if higher."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before an expensive stage. AQE would otherwise coalesce the small partitions."""
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def hash_bucket_expr(columns: Sequence[str], n_buckets: str | int) -> str:
    """Build a SQL expression that deterministically hashes ``columns`` to a bucket id below ``n_buckets``."""
    return f"pmod(xxhash64({', '.join(columns)}), {n_buckets})"


def explode_buckets_expr(n_buckets: str | int) -> str:
    """Build a SQL expression that generates one row per bucket id below ``n_buckets``."""
    return f"explode(sequence(0L, {n_buckets} - 1))"


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    at_most: float = math.inf,
) -> DataFrame:
    """Join ``rows`` to a smaller ``lookup_table``, tolerating skewed join keys in ``rows``.

    The lookup table is broadcast if ``at_most``, a guaranteed upper bound on its row count, is small, or if Spark's
    size statistics allow it. Otherwise AQE splits hot keys across tasks, but only if both sides come directly from a
    shuffle, which is not the case for a table just grouped by the join key. The ``coalesce`` merges no partitions;
    it only hides the existing partitioning from the planner.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if at_most <= limits.BROADCAST_ROWS:
        return rows.join(lookup_table.hint("broadcast"), keys, how)
    enable_skew_joins(rows.sparkSession)
    return rows.join(lookup_table.coalesce(_UNLIMITED_PARTITIONS), keys, how)


def apply_bloom_filter(
    rows: DataFrame,
    filter_keys: DataFrame,
    on: str | Sequence[str],
    at_most: float = math.inf,
) -> DataFrame:
    """Prefilter ``rows`` for a join without shuffling them, keeping all ids in ``filter_keys`` and dropping most others.

    The ids are added to a broadcast Bloom filter of at most ``limits.BROADCAST_ROWS`` words. The false positive rate
    grows with the number of ids. Filtering is skipped if ``at_most``, an upper bound on the row count of either
    table, is small enough to broadcast.
    """
    if at_most <= limits.BROADCAST_ROWS:
        return rows
    return rows.join(
        *_build_bloom_filter(filter_keys, [on] if isinstance(on, str) else on),
        "left_semi",
    )


def prefilter_by_keys(
    rows: DataFrame,
    filter_keys: DataFrame,
    on: str | Sequence[str],
    at_most: float = math.inf,
) -> DataFrame:
    """Filter with an exact semi join if ``filter_keys`` is small, else a Bloom filter that allows false positives."""
    if at_most <= limits.BROADCAST_ROWS:
        return lookup_join(rows, filter_keys, on, "left_semi", at_most)
    return apply_bloom_filter(rows, filter_keys, on)


def bloom_lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    how: Literal["left_semi", "left_anti"],
) -> DataFrame:
    """Run an exact ``lookup_join`` for mostly unmatched ``rows``, shuffling only those that pass a Bloom filter.

    The filter uses only the integer join keys. Both tables should be cheap to read twice.
    """
    integer_keys = [
        key
        for key in on
        if all(
            dict(df.dtypes).get(key) in ("int", "bigint") for df in (rows, lookup_table)
        )
    ]
    if not integer_keys:
        return lookup_join(rows, lookup_table, on, how)
    bloom_filter = _build_bloom_filter(lookup_table, integer_keys)
    joined = lookup_join(rows.join(*bloom_filter, "left_semi"), lookup_table, on, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(rows.join(*bloom_filter, "left_anti"))
    )


def _build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's 64-bit words and the join condition that tests membership."""
    hash_expr = f"xxhash64({', '.join(f'try_cast({key} AS bigint)' for key in keys)})"
    word_index = f"pmod({hash_expr} >> 18, {max(limits.BROADCAST_ROWS, _MIN_BLOOM_FILTER_WORDS)})"
    bit_mask = " | ".join(
        f"(1L << int(({hash_expr} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    words = aggregate(
        with_sql_columns(df, sieve_word=word_index),
        ["sieve_word"],
        sieve_bits=f"bit_or({bit_mask})",
    )
    might_contain = F.expr(
        f"{word_index} = sieve_word AND ({bit_mask}) & ~sieve_bits = 0"
    )
    return words.hint("broadcast"), might_contain


def fan_out_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str,
    by: str,
    key_counts: DataFrame | None = None,
    n_lookup_rows: float = math.inf,
) -> DataFrame:
    """Inner join ``rows`` to a materialized ``lookup_table`` that may have very many matches per key.

    Each key's matches are split by a hash of ``by`` into slices of about ``limits.TASK_COPIES`` rows, and ``rows`` are
    replicated to every slice. A task's output is then a bounded multiple of its input, as ``lookup_join`` requires.
    If known, pass the lookup table's row count ``n`` per key as ``key_counts`` and the total as ``n_lookup_rows``.
    """
    key_counts = (
        aggregate(lookup_table, [on], n="count(*)")
        if key_counts is None
        else key_counts
    )
    hot_keys = key_counts.filter(f"n > {limits.TASK_COPIES}").selectExpr(
        on, f"ceil(n / {limits.TASK_COPIES}) AS slices"
    )

    def add_slice_column(df: DataFrame, slice_expr: str) -> DataFrame:
        with_slice_counts = lookup_join(
            df, hot_keys, on, "left", at_most=n_lookup_rows / limits.TASK_COPIES
        )
        return with_slice_counts.selectExpr(*df.columns, f"{slice_expr} AS slice")

    n_slices = "coalesce(slices, 1)"
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows and could trigger a broadcast.
    replicated = add_slice_column(rows, explode_buckets_expr(n_slices)).hint("merge")
    return lookup_join(
        replicated,
        add_slice_column(lookup_table, hash_bucket_expr([by], n_slices)),
        [on, "slice"],
    ).drop("slice")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    n_salts: str,
    by: Sequence[str],
) -> DataFrame:
    """Run a many-to-many inner join, salting each key across ``n_salts`` tasks.

    The ``n_salts`` expression must evaluate to the same value for a key on both sides. Rows of ``left`` are salted by
    a hash of ``by``, and rows of ``right`` are replicated for every salt value.
    """
    n_salts = f"least({n_salts}, {get_task_count(left.sparkSession)})"
    keys = [*on, "salt"]
    left = repartition_for_parallelism(
        left.selectExpr("*", f"{hash_bucket_expr(by, n_salts)} AS salt"), *keys
    )
    right = repartition_for_parallelism(
        right.selectExpr("*", f"{explode_buckets_expr(n_salts)} AS salt"), *keys
    )
    return left.join(right.hint("merge"), keys).drop("salt")


def salt_large_groups(
    rows: DataFrame,
    key: str,
    by: str,
    size: int,
    weight: str = "1",
    total_weight: float = math.inf,
) -> DataFrame:
    """Add a salt column ``part``, hashed from ``by``, to cap the weight of each (key, part) at roughly ``size``."""
    salt_counts = aggregate(rows, [key], parts=f"ceil(sum({weight}) / {size})").filter(
        "parts > 1"
    )
    with_salt_counts = lookup_join(
        rows, salt_counts, key, "left", at_most=total_weight / size
    )
    return with_sql_columns(
        with_salt_counts, part=hash_bucket_expr([by], "coalesce(parts, 1)")
    ).drop("parts")


def tile_sides(
    rows: DataFrame, keys: Sequence[str], max_groups: float = math.inf
) -> DataFrame:
    """Assign a ``tile`` to rows with ``id`` and ``is_left``, replicating the rows of large groups.

    Every left-right pair in a group appears in exactly one tile of bounded size. ``partners`` estimates the number
    of rows on the opposite side of the tile. Groups missing either side are dropped.
    """
    group_sizes = aggregate(
        rows, keys, lefts="count_if(is_left)", rights="count_if(NOT is_left)"
    )
    left_splits, right_splits = (
        f"ceil({side} / {limits.TILE_ROWS})" for side in ("lefts", "rights")
    )
    replicated = lookup_join(
        rows, group_sizes.filter("lefts > 0 AND rights > 0"), keys, at_most=max_groups
    ).selectExpr(
        "*",
        f"{hash_bucket_expr(['id'], f'if(is_left, {left_splits}, {right_splits})')} AS own",
        f"{explode_buckets_expr(f'if(is_left, {right_splits}, {left_splits})')} AS other",
    )
    return replicated.selectExpr(
        *rows.columns,
        f"if(is_left, own * {right_splits} + other, other * {right_splits} + own) AS tile",
        f"if(is_left, rights / {right_splits}, lefts / {left_splits}) AS partners",
    )


def tile_within(
    rows: DataFrame, keys: Sequence[str], max_groups: float = math.inf
) -> DataFrame:
    """Assign tiles as in ``tile_sides``, but for a self-join within each group, and add ``is_left``.

    ``is_left`` is null in diagonal tiles, where every row is paired with every other. Single-row groups are
    dropped.
    """
    group_sizes = aggregate(
        rows, keys, size="count(*)", cuts=f"ceil(count(*) / {limits.TILE_ROWS})"
    ).filter("size > 1")
    replicated = lookup_join(rows, group_sizes, keys, at_most=max_groups).selectExpr(
        "*",
        f"{hash_bucket_expr(['id'], 'cuts')} AS own",
        f"{explode_buckets_expr('cuts')} AS other",
    )
    return replicated.selectExpr(
        *rows.columns,
        "least(own, other) * cuts + greatest(own, other) AS tile",
        "if(own = other, null, own < other) AS is_left",
    )
