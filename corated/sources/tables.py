"""Schemas and I/O for the shop's Parquet tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corated.sources import folders

RATINGS_SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "rating_changes": (
        "change_id long, user_id long, item_id long, rating double, is_removal boolean, "
        "changed_at timestamp, received_at timestamp"
    ),
    "rating_lines": "file_name string, line_no long, line_text string",
    "listed_pairs": "item_a long, item_b long",
    "item_vectors": "item_id long, features array<float>",
    "logged_scores": "scorer string, user_id long, item_id long, score double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet, overwriting any previous table, and return a scan of the result."""
    folders.require_safe_overwrite(rows.sparkSession, path, "parquet")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
