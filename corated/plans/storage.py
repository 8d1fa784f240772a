"""Materialize intermediate tables in the cluster's shared folder.

Results that are reused or feed the next iteration of a loop are written as Parquet under
``spark.checkpoint.dir``. This truncates their lineage in a way that survives executor loss, and it
gives the planner accurate size statistics, so Spark only broadcasts tables that are actually small.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from corated.functions.columns import to_aliased_columns
from corated.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if spark_context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="corated-")
        file_system, hadoop_path = folders.resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(folder)
    return folder


@cache
def _create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create an application-specific folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/corated-{uuid4().hex}"
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    parent = _scope_folder.get() or _create_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{parent}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable]:
    """Delete the scratch tables created inside the ``with`` block on exit.

    Yields a function that runs a callable in the parent scope: a table written with
    ``run_in_parent(materialize, rows, name)`` outlives the block.
    """
    folder = new_scratch_path(spark, "scope")
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    parent_context = copy_context()
    token = _scope_folder.set(folder)
    try:
        yield parent_context.run
    finally:
        _scope_folder.reset(token)
        file_system.delete(hadoop_path, True)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, unless the user has configured it explicitly.

    Otherwise shuffle files accumulate until JVM garbage collection runs. Blocks may overlap across threads.
    """
    with _cleanup_lock:
        manages_setting = (
            spark in _cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            if manages_setting:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(
    rows: DataFrame, name: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch path as Parquet and read them back, using the ``spark`` session if provided."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, name)
    with freeing_shuffles(rows.sparkSession):
        rows.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, name: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute numeric aggregates in the same pass. Metrics are 0 for an empty table."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *to_aliased_columns(**metrics)), name
    )
    values = observation.get
    return materialized, {
        metric_name: values.get(metric_name) or 0 for metric_name in metrics
    }


def materialize_with_count(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, name, n="count(*)")
    return materialized, metrics["n"]
