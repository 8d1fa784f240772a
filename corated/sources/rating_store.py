"""Persistent table of current ratings, with support for inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corated.operators.changes import (
    get_effective_changes,
    history_versions,
    get_latest_changes,
    get_active_ratings,
)
from corated.operators.ratings import KEY_COLUMNS
from corated.plans.storage import materialize
from corated.sources.keyed_table import KeyedTable
from corated.sources.tables import RATINGS_SCHEMA


class RatingStore:
    """Ratings table that keeps deletes as tombstones (null ratings), so a late older rating cannot undo them."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            f"{RATINGS_SCHEMA}, change_id long, previous_rating double",
            KEY_COLUMNS,
        )

    def initialize(self, history: DataFrame) -> None:
        """Load the rating history as version 0. Does nothing if the store already exists."""
        if self.table.version() < 0:
            self.table.replace(history.drop("part"), per_key=history_versions)

    def merge(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Commit a batch of changes as ``version`` (default: the next version), unless it already exists.

        Returns that version's effective changes, each with the ``previous_rating`` it replaced.
        """
        latest_version = self.table.version()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            latest_changes = materialize(get_latest_changes(changes), "changes")
            self.table.apply(
                get_effective_changes(
                    self.table.rows_for(latest_changes), latest_changes
                ),
                version,
            )
        return self.table.changes(version)

    def ratings(self, version: int | None = None) -> DataFrame:
        """Return the active rating for each key, with the ``change_id`` that set it (null for history rows)."""
        return get_active_ratings(self.table.read(version))
