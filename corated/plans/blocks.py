"""Cogroup two tables by block id and apply a NumPy kernel, one block per task."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corated.plans import limits


def get_block_count(spark: SparkSession, n_cells: float) -> int:
    """Return the number of blocks for ``n_cells``, rounded up to a multiple of the core count to avoid idle cores."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_cells / limits.BLOCK_CELLS / n_cores))


def apply_to_blocks(
    left: DataFrame,
    right: DataFrame,
    n_blocks: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by ``block``, an id below ``n_blocks``, and run ``kernel`` on each group.

    The block id is used directly as the partition id; hashing it would give some tasks several blocks and others none.
    """
    left, right = (
        df.toDF(*df.columns).repartitionById(n_blocks, "block").groupBy("block")
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(kernel, schema)
