"""Top-k selection and row numbering without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.plans.skew import hash_bucket_expr, lookup_join, get_task_count
from corated.plans.storage import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def build_window_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build an ``OVER`` clause whose frame spans the partition's first row to the current row."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group, adding their 1-based rank as ``place``.

    Spark plans this as a window group limit that also runs before the shuffle, so a hot key shuffles only ``k`` rows
    per input partition. If ``k`` is too large for that optimization, a salted first pass has the same effect.
    """

    def limit_per_group(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return with_sql_columns(
            candidates,
            place=f"row_number() {build_window_clause(group_keys, order_by)}",
        ).filter(f"place <= {k}")

    spark = df.sparkSession
    if k >= int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, [*partition_by, hash_bucket_expr(df.columns, get_task_count(spark))]
        )
    return limit_per_group(df, partition_by)


def add_row_numbers(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add 0-based row numbers per group, sorted by ``order_by``. Range partitioning spreads groups across tasks."""
    sorted_df = df.repartitionByRange(*partition_by, *order_by).sortWithinPartitions(
        *partition_by, *order_by
    )
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS run", "monotonically_increasing_id() AS serial"
    )
    return add_row_numbers_from_runs(
        materialize(indexed_df, "sorted"), partition_by, ["run"], output_column
    ).drop("run")


def add_row_numbers_from_runs(
    df: DataFrame,
    partition_by: Sequence[str],
    run_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Convert ``serial``, which is consecutive within each sorted run, to a 0-based row number across a group's runs.

    The window processes only one row per run. ``df`` must be materialized so both scans see the same ``serial`` values.
    """
    keys = [*partition_by, *run_columns]
    run_stats = aggregate(df, keys, length="count(*)", start="min(serial)")
    offsets = run_stats.selectExpr(
        *keys,
        f"sum(length) {build_window_clause(partition_by, run_columns)} - length - start AS shift",
    )
    return with_sql_columns(
        lookup_join(df, materialize(offsets, "runs"), keys),
        **{output_column: "serial + shift"},
    ).drop("serial", "shift")
