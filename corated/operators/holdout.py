"""Exclude holdout ratings from the training data to prevent leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate
from corated.operators.ratings import (
    HAS_IDS,
    KEY_COLUMNS,
    SIDES,
    current_ratings,
    get_distinct_keys,
    filter_valid_ratings,
)
from corated.plans.skew import lookup_join, bloom_lookup_join
from corated.plans.storage import materialize

RATING_ROW_COLUMNS = (*KEY_COLUMNS, "rating")


def exclude_holdout_keys(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return valid ratings whose (user, item) key is not in the holdout set, regardless of its rating. Duplicates are kept."""
    return lookup_join(
        filter_valid_ratings(ratings),
        get_distinct_keys(holdout),
        KEY_COLUMNS,
        "left_anti",
    )


def exclude_holdout_rows(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return valid ratings that match no holdout row on user, item and rating. Duplicates are kept.

    A holdout key that also appears with a different rating leaks into training; ``audit_holdout`` reports these keys.
    """
    return bloom_lookup_join(
        filter_valid_ratings(ratings),
        _distinct_valid_ratings(holdout),
        RATING_ROW_COLUMNS,
        "left_anti",
    )


def training_ratings(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the training set: the current rating of every key that is not in the holdout set."""
    return current_ratings(exclude_holdout_keys(ratings, holdout)).select(
        *RATING_ROW_COLUMNS
    )


def with_training_counts(
    df: DataFrame, ratings: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Add ``n_user_train`` and ``n_item_train``, the training key counts of each row's user and item; 0 means cold start."""
    training_keys = materialize(
        get_distinct_keys(exclude_holdout_keys(ratings, holdout)), "training-keys"
    )
    for side in SIDES:
        counts = aggregate(
            training_keys, [f"{side}_id"], **{f"n_{side}_train": "count(*)"}
        )
        df = lookup_join(df, counts, f"{side}_id", "left").fillna(0, f"n_{side}_train")
    return df


def audit_holdout(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Report whether each holdout key has a valid rating, leaks through ``exclude_holdout_rows`` or is a cold start."""
    holdout_keys = aggregate(
        holdout.filter(HAS_IDS), KEY_COLUMNS, n_test_rows="count(*)"
    )
    matching_ratings = _distinct_valid_ratings(
        lookup_join(ratings, get_distinct_keys(holdout), KEY_COLUMNS, "left_semi")
    )
    flagged_ratings = lookup_join(
        matching_ratings,
        _distinct_valid_ratings(holdout).selectExpr("*", "true AS removed"),
        RATING_ROW_COLUMNS,
        "left",
    )
    audited = lookup_join(
        holdout_keys,
        aggregate(flagged_ratings, KEY_COLUMNS, survives="any(removed IS NULL)"),
        KEY_COLUMNS,
        "left",
    )
    return with_training_counts(audited, ratings, holdout).selectExpr(
        *KEY_COLUMNS,
        "n_test_rows",
        "survives IS NOT NULL AS in_ratings",
        "survives IS TRUE AS leaks",
        "n_user_train",
        "n_item_train",
    )


def _distinct_valid_ratings(ratings: DataFrame) -> DataFrame:
    return filter_valid_ratings(ratings).selectExpr(*RATING_ROW_COLUMNS).distinct()
