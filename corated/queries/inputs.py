"""Shared input readers and output helpers for the queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corated.jobs.predictions import prediction_job
from corated.operators.holdout import training_ratings
from corated.plans.storage import new_scratch_path
from corated.sources.tables import read_table, table_path, write_table


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_history_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir), read_table(spark, data_dir, "test_ratings")


def read_train_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ratings, holdout = read_history_and_holdout(spark, data_dir)
    return training_ratings(ratings, holdout), holdout


def destination(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def write_output(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, destination(df.sparkSession, output))


def run_prediction_job(
    spark: SparkSession, predict_fn: Callable, data_dir: str, output: str | None
) -> DataFrame:
    input_paths = table_path(data_dir, "ratings"), table_path(data_dir, "test_ratings")
    return prediction_job(
        spark, predict_fn, *input_paths, destination(spark, output)
    ).predictions
