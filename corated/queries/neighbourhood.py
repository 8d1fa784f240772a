"""User-based and item-based collaborative filtering predictions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corated.jobs import predictions as jobs
from corated.operators import ensemble, item_based, recommend, user_based
from corated.operators.evaluation import error_report
from corated.operators.holdout import exclude_holdout_keys
from corated.operators.matrix import RatingMatrix
from corated.queries.inputs import (
    destination,
    read_history_and_holdout,
    run_prediction_job,
    read_train_and_holdout,
)
from corated.sources.writers import read_prediction_lines, write_ratings


def user_based_prediction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict holdout ratings from all other raters using scaled weights, and write the predictions and errors."""
    return run_prediction_job(spark, jobs.user_based, data_dir, output)


def csv_prediction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ratings, holdout ratings and user-based predictions as CSV, then read the predictions back.

    Predictions are computed only from the two exported directories, so downstream consumers can reproduce them.
    """
    output_dir = destination(spark, output)
    export_paths = f"{output_dir}/ratings", f"{output_dir}/test_ratings"
    for ratings, path in zip(read_history_and_holdout(spark, data_dir), export_paths):
        write_ratings(ratings, path)
    jobs.prediction_job(
        spark,
        jobs.user_based,
        *export_paths,
        f"{output_dir}/predictions",
        swap_ids=True,
    )
    return read_prediction_lines(spark, f"{output_dir}/predictions")


def user_based_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram and RMSE of the user-based job."""
    ratings, holdout = read_history_and_holdout(spark, data_dir)
    return error_report(jobs.user_based(ratings, holdout), holdout)


def user_neighbour_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the neighbours available to user-based prediction for each holdout key."""
    return user_based.neighbour_support(*read_train_and_holdout(spark, data_dir))


def user_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and scaled weights for the user pairs needed to score the holdout keys."""
    return user_based.needed_user_weights(*read_train_and_holdout(spark, data_dir))


def predict_user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based predictions with Pearson weights over all neighbours."""
    return user_based.predict_user_based(*read_train_and_holdout(spark, data_dir))


def predict_user_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based predictions from the top 20 neighbours by weight."""
    return user_based.predict_user_based(*read_train_and_holdout(spark, data_dir), k=20)


def item_based_prediction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict holdout ratings from the top three item neighbours, and write the predictions and errors.

    Uses scaled weights and only the forward edges of the item similarity graph.
    """
    return run_prediction_job(spark, jobs.item_based, data_dir, output)


def item_based_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram and RMSE of the item-based job."""
    ratings, holdout = read_history_and_holdout(spark, data_dir)
    return error_report(jobs.item_based(ratings, holdout), holdout)


def similar_item_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bidirectional similarity graph that restricts item neighbours, using the training ratings."""
    return item_based.similar_item_graph(
        exclude_holdout_keys(*read_history_and_holdout(spark, data_dir))
    )


def item_neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's rated items for each holdout key, filtered by the item similarity graph."""
    train, holdout = read_train_and_holdout(spark, data_dir)
    graph = item_based.ItemGraph.of(train)
    return item_based.item_neighbours(graph.matrix, holdout, graph)


def item_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and scaled weights for the item pairs needed to score the holdout keys."""
    train, holdout = read_train_and_holdout(spark, data_dir)
    matrix = RatingMatrix.of(train)
    return item_based.item_weights(matrix, item_based.item_neighbours(matrix, holdout))


def predict_item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based predictions with Pearson weights and bidirectional similarity edges."""
    return item_based.predict_item_based(*read_train_and_holdout(spark, data_dir))


def predict_item_unrestricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based predictions with every item the user rated as a candidate neighbour."""
    return item_based.predict_item_based(
        *read_train_and_holdout(spark, data_dir), use_lsh=False
    )


def explain_item_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rated items by weight for each unrestricted item-based prediction."""
    return item_based.explain_item_based(*read_train_and_holdout(spark, data_dir))


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the neighbourhood predictors with mean baselines on the same holdout rows."""
    return ensemble.compare_predictors(*read_train_and_holdout(spark, data_dir))


def recommend_from_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unrated items per user, based on similarity to the items they rated."""
    train, _ = read_train_and_holdout(spark, data_dir)
    return recommend.recommend_from_similar_items(train)


def recommend_from_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unrated items from the users with the most similar histories."""
    train, _ = read_train_and_holdout(spark, data_dir)
    return recommend.recommend_from_similar_users(train)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of similar-item recommendations against the holdout set."""
    train, holdout = read_train_and_holdout(spark, data_dir)
    return recommend.compute_hit_rate(
        recommend.recommend_from_similar_items(train), holdout
    )
