"""Ingest rating files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corated.operators.rating_lines import (
    get_invalid_lines,
    classify_lines,
    get_valid_lines,
)
from corated.plans.concurrency import run_concurrently
from corated.sources.keyed_table import KeyedTable
from corated.sources.readers import number_lines
from corated.streaming.feeds import RunningJob, start_foreach_batch

LINE_SCHEMA = "file_name string, line_no long"


def open_loaded_ratings(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/ratings",
        f"{LINE_SCHEMA}, user_id long, item_id long, rating double",
    )


def quarantine(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/quarantine", f"{LINE_SCHEMA}, line_text string, reason string"
    )


def load_arriving_files(
    lines: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Append each file's valid lines to the ratings table and invalid lines to the quarantine table, exactly once.

    ``lines`` comes from ``read_text_stream`` or ``read_line_table_stream``.
    """
    spark = lines.sparkSession
    ratings_table = open_loaded_ratings(spark, folder)
    quarantine_table = quarantine(spark, folder)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        classified_lines = classify_lines(batch_df)
        run_concurrently(
            spark,
            lambda: ratings_table.apply(get_valid_lines(classified_lines), version),
            lambda: quarantine_table.apply(
                get_invalid_lines(classified_lines), version
            ),
        )

    materialize_batch = None if "line_no" in lines.columns else number_lines
    return RunningJob(
        start_foreach_batch(
            lines, folder, process_batch, interval, store=materialize_batch
        ),
        ratings_table.read,
    )
