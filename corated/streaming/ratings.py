"""Incrementally update the ratings table and item means from a stream of rating changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.operators.ratings import mean_ratings
from corated.sources.keyed_table import KeyedTable
from corated.sources.rating_store import RatingStore
from corated.streaming.feeds import RunningJob, start_foreach_batch

MEANS_SCHEMA = "item_id long, n long, total double, mean double"


def open_rating_store(history: DataFrame, folder: str) -> RatingStore:
    """Open a job's rating store, initializing it from the history on the first run."""
    store = RatingStore(history.sparkSession, f"{folder}/ratings")
    store.initialize(history)
    return store


def maintain_ratings(
    history: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Upsert and delete stored ratings as changes arrive."""
    store = open_rating_store(history, folder)
    return RunningJob(
        start_foreach_batch(changes, folder, store.merge, interval), store.ratings
    )


def maintain_item_means(
    history: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Incrementally update each item's ``n``, ``total`` and ``mean``.

    Each change adds its rating and subtracts the previous one, which avoids re-aggregating the item's ratings.
    """
    store = open_rating_store(history, folder)
    means_table = KeyedTable(
        history.sparkSession, f"{folder}/means", MEANS_SCHEMA, ["item_id"]
    )
    if means_table.version() < 0:
        means_table.replace(mean_ratings(store.ratings(0), "item"))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        effective_changes = store.merge(batch_df, version)
        deltas = effective_changes.selectExpr(
            "item_id",
            "bigint(rating IS NOT NULL) - bigint(previous_rating IS NOT NULL) AS n",
            "zeroifnull(rating) - zeroifnull(previous_rating) AS total",
        )
        previous_stats = means_table.rows_for(effective_changes, version - 1)
        updated_stats = aggregate(
            deltas.union(previous_stats.drop("mean")),
            ["item_id"],
            n="sum(n)",
            total="sum(total)",
        )
        means_table.apply(
            with_sql_columns(
                updated_stats, mean="try_divide(total, n)", is_deleted="n = 0"
            ),
            version,
        )

    return RunningJob(
        start_foreach_batch(changes, folder, process_batch, interval), means_table.read
    )
