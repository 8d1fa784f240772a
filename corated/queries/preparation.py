"""Load, clean, split and encode ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corated.jobs.rating_files import load_accepted_files, load_files
from corated.operators import (
    dense_core,
    encoding,
    holdout,
    pairs,
    rating_lines,
    ratings,
)
from corated.plans.storage import materialize
from corated.queries.inputs import (
    destination,
    read_history,
    read_history_and_holdout,
    write_output,
)
from corated.sources.rating_store import RatingStore
from corated.sources.readers import read_pairs
from corated.sources.tables import read_table, table_path, write_table


def load_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exported rating files into a typed table and quarantine invalid lines."""
    return load_files(
        spark, table_path(data_dir, "rating_lines"), destination(spark, output)
    ).ratings


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each invalid rating line with its rejection reason so it can be fixed upstream."""
    lines = rating_lines.classify_lines(read_table(spark, data_dir, "rating_lines"))
    return write_output(rating_lines.get_invalid_lines(lines), output)


def validate_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or reject each rating file as a whole, and load only the accepted files."""
    return load_accepted_files(
        spark, table_path(data_dir, "rating_lines"), destination(spark, output)
    ).verdicts


def load_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the editor-curated related items as deduplicated, unordered pairs."""
    return pairs.pair_set(read_pairs(spark, table_path(data_dir, "listed_pairs")))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids, invalid ratings, duplicate keys and ids outside the int32 range in the rating history."""
    return ratings.build_quality_report(read_history(spark, data_dir))


def current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest valid rating for each user-item pair."""
    return write_output(ratings.current_ratings(read_history(spark, data_dir)), output)


def merge_rating_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current ratings, merge in the inserts, updates and deletes, and return the resulting table."""
    store = RatingStore(spark, destination(spark, output))
    store.initialize(read_history(spark, data_dir))
    store.merge(read_table(spark, data_dir, "rating_changes"))
    return store.ratings()


def exclude_test_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the neighbourhood training set: ratings whose user-item key is not in the holdout set."""
    return write_output(
        holdout.exclude_holdout_keys(*read_history_and_holdout(spark, data_dir)), output
    )


def exclude_test_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the factor model's training set: ratings that match no holdout row on user, item and rating."""
    return write_output(
        holdout.exclude_holdout_rows(*read_history_and_holdout(spark, data_dir)), output
    )


def audit_test_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cold-start holdout keys and keys that leak into training when only exact matches are removed."""
    return holdout.audit_holdout(*read_history_and_holdout(spark, data_dir))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's current ratings into one row for downstream lookups."""
    return ratings.rating_profiles(
        ratings.current_ratings(read_history(spark, data_dir)), "user", chunk_size=None
    )


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users who rated each item, in chunks of 1,000, for downstream lookups."""
    return ratings.item_user_sets(read_history(spark, data_dir))


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of the current ratings per user and per item."""
    return ratings.mean_ratings(ratings.current_ratings(read_history(spark, data_dir)))


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current rating, compute the user's mean over all other items."""
    return ratings.leave_one_out_means(
        ratings.current_ratings(read_history(spark, data_dir))
    )


def id_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a mapping from user and item ids to contiguous zero-based indices."""
    return write_output(
        encoding.build_id_dictionary(read_history(spark, data_dir)), output
    )


def incidence_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the index-encoded user-item incidence matrix and id dictionary, and return the decoded entries."""
    output_dir = destination(spark, output)
    dictionary = id_dictionary(spark, data_dir, f"{output_dir}/dictionary")
    matrix = write_table(
        encoding.encode_cells(read_history(spark, data_dir), dictionary),
        f"{output_dir}/matrix",
    )
    return encoding.decode_cells(matrix, dictionary)


def dense_rating_core(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 5-core, in which every user and item has at least five interactions, and summarise it by item."""
    interactions = materialize(
        ratings.get_distinct_keys(read_history(spark, data_dir)), "cells"
    )
    return dense_core.summarize_core_items(
        write_output(dense_core.dense_core(interactions), output), interactions
    )
