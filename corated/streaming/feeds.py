"""Streaming sources and the ``foreachBatch`` runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from corated.plans.storage import materialize, scratch_scope
from corated.sources import folders
from corated.sources.readers import located_lines
from corated.sources.tables import SCHEMAS

# Approximate micro-batch size when processing a backlog. Files are never split across batches.
BATCH_BYTES = 8 * 2**30


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_change_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rating changes from Parquet files as they arrive in a directory."""
    return _read_parquet_stream(
        spark,
        _create_rate_limited_reader(spark, files_per_batch),
        path,
        "rating_changes",
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files in a directory. Files must be added atomically, e.g. by a rename."""
    return located_lines(
        _create_rate_limited_reader(spark, files_per_batch).text(folder), folder
    )


def read_line_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a table of numbered lines without a rate limit, so no rating file is split across micro-batches."""
    return _read_parquet_stream(spark, spark.readStream, path, "rating_lines")


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
    store: Callable[[DataFrame, SparkSession], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, version)`` every ``interval`` or, if unset, until available data is processed.

    Each batch is materialized first, so it is computed once and uses adaptive execution in the caller's session.
    """
    spark = stream_df.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(
                (
                    store(batch_df, spark)
                    if store
                    else materialize(batch_df, "batch", spark)
                ),
                batch_id + 1,
            )

    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.foreachBatch(handle_batch).trigger(**trigger).start()


def _create_rate_limited_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.options(**options)


def _read_parquet_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, table_name: str
) -> DataFrame:
    """Stream a Parquet table. File sources need a directory or glob, so a single file becomes an exact-match glob."""
    if folders.is_file(spark, path):
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.schema(SCHEMAS[table_name]).parquet(path)
