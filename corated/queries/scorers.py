"""Export, rescale and evaluate scores logged by external recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corated.operators import scores
from corated.queries.inputs import destination, read_history_and_holdout
from corated.sources.tables import read_table
from corated.sources.writers import export_scores, read_exported_scores


def export_prediction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each scorer's scores as sorted, headerless files, then read the lines back."""
    output_dir = destination(spark, output)
    export_scores(
        scores.finite_scores(read_table(spark, data_dir, "logged_scores")), output_dir
    )
    return read_exported_scores(spark, output_dir)


def rescale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each scorer's scores to the 0-5 rating range."""
    logged_scores = scores.finite_scores(read_table(spark, data_dir, "logged_scores"))
    return scores.rescale_minmax(logged_scores, "score", by=["scorer"])


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the logged scores to the holdout ratings and compute each prediction's error."""
    return scores.scorer_errors(*_read_scores_and_holdout(spark, data_dir))


def scorer_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram and RMSE for each scorer."""
    return scores.scorer_error_report(*_read_scores_and_holdout(spark, data_dir))


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of each scorer's absolute error."""
    return scores.error_quantiles(prediction_errors(spark, data_dir))


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each scorer's error by user and item activity tier, based on training rating counts."""
    return scores.error_by_activity(
        prediction_errors(spark, data_dir), *read_history_and_holdout(spark, data_dir)
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scorer's ranking of a user's holdout items with NDCG, which is independent of score scale."""
    return scores.ranking_quality(*_read_scores_and_holdout(spark, data_dir))


def _read_scores_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "logged_scores"), read_table(
        spark, data_dir, "test_ratings"
    )
