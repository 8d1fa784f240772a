"""Run each streaming job over all available input and return the table it maintains.

Rerunning a query with the same ``output`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corated.queries.inputs import destination, read_history
from corated.sources.tables import table_path
from corated.streaming.factors import maintain_factor_model
from corated.streaming.feeds import read_change_stream, read_line_table_stream
from corated.streaming.monitoring import predict_arrivals, track_daily_error
from corated.streaming.rating_files import load_arriving_files
from corated.streaming.ratings import maintain_item_means, maintain_ratings
from corated.streaming.similarity import maintain_signatures, maintain_similar_items


def stream_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming rating file exactly once."""
    lines = read_line_table_stream(spark, table_path(data_dir, "rating_lines"))
    return load_arriving_files(lines, destination(spark, output)).result()


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply streaming inserts, updates and deletes to the ratings table."""
    return maintain_ratings(
        *_read_history_and_feed(spark, data_dir), destination(spark, output)
    ).result()


def stream_item_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each item's rating count and mean."""
    return maintain_item_means(
        *_read_history_and_feed(spark, data_dir), destination(spark, output)
    ).result()


def stream_minhash_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each item's MinHash signature without rescanning the history."""
    return maintain_signatures(
        *_read_history_and_feed(spark, data_dir), destination(spark, output)
    ).result()


def stream_similar_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the similar items table, inserting and deleting pairs."""
    return maintain_similar_items(
        *_read_history_and_feed(spark, data_dir), destination(spark, output)
    ).result()


def stream_factor_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the factor model by refitting the users and items affected by each micro-batch."""
    return maintain_factor_model(
        *_read_history_and_feed(spark, data_dir), destination(spark, output)
    ).result()


def stream_rating_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each incoming rating with a static item-based model."""
    return predict_arrivals(
        *_read_history_and_feed(spark, data_dir), destination(spark, output)
    ).result()


def stream_daily_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor drift by reporting the daily error of static item means against incoming ratings."""
    return track_daily_error(
        *_read_history_and_feed(spark, data_dir), destination(spark, output)
    ).result()


def _read_history_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir), read_change_stream(
        spark, table_path(data_dir, "rating_changes")
    )
