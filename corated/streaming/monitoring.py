"""Evaluate static models against incoming ratings.

Each job snapshots its model on the first run, so restarting with a longer history has no effect. A change may be
redelivered arbitrarily late, so processed IDs are looked up in a persistent table rather than in streaming state.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.errors import ERROR_RANGES, error_summary
from corated.operators.changes import get_new_interactions
from corated.operators.item_based import predict_item_based
from corated.operators.matrix import RatingMatrix
from corated.operators.ratings import (
    KEY_COLUMNS,
    RATING_IN_RANGE,
    current_ratings,
    mean_ratings,
)
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize
from corated.sources.keyed_table import KeyedTable
from corated.streaming.feeds import RunningJob, start_foreach_batch

MICROSECONDS_PER_DAY = 86_400 * 10**6

# Derive the date from epoch time so it does not depend on the session time zone.
UTC_DAY_EXPR = f"date_from_unix_date(int(floor(cast(unix_micros(changed_at) AS decimal(19)) / {MICROSECONDS_PER_DAY})))"


def predict_arrivals(
    history: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Append an item-based prediction for each incoming rating, once per ``change_id``."""
    matrix = RatingMatrix.of(
        _get_or_create_model_snapshot(
            current_ratings(history).select(*KEY_COLUMNS, "rating"), folder
        )
    )
    matrix = replace(matrix, by_item=matrix.by_item.with_stored_arrays())
    schema = "change_id long, user_id long, item_id long, prediction double"
    table = KeyedTable(
        changes.sparkSession, f"{folder}/predictions", schema, ["change_id"]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_changes = _deduplicate_changes(batch_df, table, version)
        table.apply(
            lookup_join(
                new_changes,
                predict_item_based(matrix, new_changes, use_lsh=False),
                KEY_COLUMNS,
            ),
            version,
        )

    interactions = get_new_interactions(changes).select("change_id", *KEY_COLUMNS)
    return RunningJob(
        start_foreach_batch(interactions, folder, process_batch, interval), table.read
    )


def track_daily_error(
    history: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Track the error histogram and RMSE of historical item means against incoming ratings, per UTC day.

    Days are based on event time (``changed_at``), so a late change updates the existing row for its day.
    """
    item_means = _get_or_create_model_snapshot(
        mean_ratings(current_ratings(history), "item").select("item_id", "mean"), folder
    )
    count_columns = ["n", *ERROR_RANGES]
    schema = ", ".join(
        ["rating_day date", *(f"{name} long" for name in count_columns), "rmse double"]
    )
    metrics_table = KeyedTable(
        changes.sparkSession, f"{folder}/days", schema, ["rating_day"]
    )
    processed_ids_table = KeyedTable(
        changes.sparkSession, f"{folder}/counted", "change_id long", ["change_id"]
    )
    merge_exprs = {name: f"sum({name})" for name in count_columns} | {
        "rmse": "sqrt(sum(n * rmse * rmse) / sum(n))"
    }

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_changes = _deduplicate_changes(batch_df, processed_ids_table, version)
        scored_df = with_sql_columns(
            lookup_join(new_changes, item_means, "item_id"), rating_day=UTC_DAY_EXPR
        )
        batch_metrics = materialize(
            aggregate(scored_df, ["rating_day"], **error_summary("rating - mean")),
            "days",
        )
        metrics_table.apply(
            aggregate(
                batch_metrics.unionByName(
                    metrics_table.rows_for(batch_metrics, version - 1)
                ),
                ["rating_day"],
                **merge_exprs,
            ),
            version,
        )
        processed_ids_table.apply(new_changes.select("change_id"), version)

    return RunningJob(
        start_foreach_batch(
            get_new_interactions(changes).filter(RATING_IN_RANGE),
            folder,
            process_batch,
            interval,
        ),
        metrics_table.read,
    )


def _get_or_create_model_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Return the snapshot of ``df`` saved on the job's first run, creating it if needed."""
    table = KeyedTable(df.sparkSession, f"{folder}/model", df.schema.toDDL())
    if table.version() < 0:
        table.replace(df)
    return table.read()


def _deduplicate_changes(
    batch_df: DataFrame, table: KeyedTable, version: int
) -> DataFrame:
    """Deduplicate the batch by ``change_id`` and drop IDs already present in the previous table version."""
    processed_df = table.rows_for(batch_df, version - 1)
    return materialize(
        lookup_join(
            batch_df.dropDuplicates(["change_id"]),
            processed_df,
            "change_id",
            "left_anti",
        ),
        "unseen",
    )
