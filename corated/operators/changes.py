"""Resolve each key's rating inserts, updates and deletes to its latest version.

Each record is a *version* (``user_id``, ``item_id``, ``rating``, ``rated_at``, ``change_id``); a delete is a
tombstone with a null rating. Conflicts are resolved by last-write-wins. Taking the maximum is order-independent
and idempotent, so the result is the same however the changes are batched, delayed or redelivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate
from corated.operators.ratings import (
    HAS_IDS,
    KEY_COLUMNS,
    RATING_IN_RANGE,
    current_ratings,
)
from corated.plans.skew import lookup_join

VERSION_COLUMNS = ("rating", "rated_at", "change_id")

# Order versions by timestamp, then by change id. Historical rows have a null change id, so they lose ties to any change.
PRECEDENCE = "struct(rated_at, change_id, rating)"


def history_versions(ratings: DataFrame, *within: str) -> DataFrame:
    """Return the latest version of each key in a rating history. See ``current_ratings`` for ``within``."""
    current = current_ratings(ratings, *within)
    return current.selectExpr(
        *KEY_COLUMNS, "rating", "rated_at", "bigint(null) AS change_id", *within
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each key. Deletes are exempt from the rating range check."""
    valid_changes = changes.filter(f"{HAS_IDS} AND (is_removal OR {RATING_IN_RANGE})")
    versions = valid_changes.selectExpr(
        *KEY_COLUMNS,
        "if(is_removal, null, rating) AS rating",
        "changed_at AS rated_at",
        "change_id",
    )
    latest = aggregate(versions, KEY_COLUMNS, latest=f"max({PRECEDENCE})")
    return latest.selectExpr(
        *KEY_COLUMNS, *(f"latest.{name}" for name in VERSION_COLUMNS)
    )


def get_effective_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` versions that add a key or supersede its stored version, with the ``previous_rating``."""
    previous_versions = lookup_join(
        stored, incoming, KEY_COLUMNS, "left_semi"
    ).selectExpr(*KEY_COLUMNS, f"{PRECEDENCE} AS previous")
    newer_versions = lookup_join(
        incoming, previous_versions, KEY_COLUMNS, "left"
    ).filter(f"previous IS NULL OR {PRECEDENCE} > previous")
    return newer_versions.selectExpr(
        *KEY_COLUMNS, *VERSION_COLUMNS, "previous.rating AS previous_rating"
    )


def get_active_ratings(versions: DataFrame) -> DataFrame:
    """Filter out tombstones (versions with a null rating)."""
    return versions.filter("rating IS NOT NULL").selectExpr(
        *KEY_COLUMNS, *VERSION_COLUMNS
    )


def get_new_interactions(changes: DataFrame) -> DataFrame:
    """Return the non-delete changes that have user and item ids, regardless of the rating value."""
    return changes.filter(f"{HAS_IDS} AND NOT is_removal")
