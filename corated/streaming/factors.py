"""Incrementally update a factor model between full training runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from corated.functions.columns import with_sql_columns
from corated.operators.factors import FactorModel, FactorSettings, train_als
from corated.operators.matrix import StoredRatings
from corated.operators.ratings import KEY_COLUMNS, SIDES, explode_by_side
from corated.plans.skew import lookup_join, apply_bloom_filter, bloom_lookup_join
from corated.plans.storage import materialize
from corated.sources.model_store import ModelStore
from corated.streaming.feeds import RunningJob, start_foreach_batch
from corated.streaming.ratings import open_rating_store


def maintain_factor_model(
    history: DataFrame,
    changes: DataFrame,
    folder: str,
    settings: FactorSettings = FactorSettings(),
    interval: str | None = None,
) -> RunningJob:
    """Train on the history once, then refit the users and items whose ratings change in each micro-batch.

    The model, saved under ``<folder>/model``, always covers exactly the users and items that have ratings.
    """
    rating_store = open_rating_store(history, folder)
    model_store = ModelStore(history.sparkSession, f"{folder}/model")
    if model_store.table.version() < 0:
        train_df = rating_store.ratings(0).select(*KEY_COLUMNS, "rating")
        train_als(StoredRatings(train_df, train_df.count()), settings, model_store.save)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        effective_changes = rating_store.merge(batch_df, version).filter(
            "rating IS DISTINCT FROM previous_rating"
        )
        affected_ids = materialize(
            explode_by_side(effective_changes).distinct(), "touched"
        )
        refitted = refit_affected_factors(
            model_store.load(version - 1), rating_store.ratings(version), affected_ids
        )
        factor_updates = lookup_join(
            affected_ids, refitted.factors, ["side", "id"], "left"
        )
        model_store.table.apply(
            with_sql_columns(factor_updates, is_deleted="factors IS NULL"), version
        )

    return RunningJob(
        start_foreach_batch(changes, folder, process_batch, interval),
        model_store.table.read,
    )


def refit_affected_factors(
    model: FactorModel, ratings: DataFrame, affected_ids: DataFrame
) -> FactorModel:
    """Refit the factors of each (side, id) in ``affected_ids`` that has ratings: users first, then items.

    When fitting users, cold-start items use the mean item vector as a fallback.
    """
    users, items = (
        affected_ids.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id")
        for side in SIDES
    )
    mean_exprs = ", ".join(
        f"coalesce(avg(item_factors[{i}]), 1d)" for i in range(model.settings.rank)
    )
    mean_vector = model.of("item").selectExpr(f"array({mean_exprs})").scalar()
    cold_start_items = lookup_join(items, model.of("item"), "item_id", "left_anti")
    fallback_factors = cold_start_items.selectExpr(
        "'item' AS side", "item_id AS id", "0L AS n"
    ).withColumn("factors", mean_vector)
    initial_model = model.union(replace(model, factors=fallback_factors))
    refitted_users = initial_model.refit(
        "user", bloom_lookup_join(ratings, users, ["user_id"], "left_semi")
    ).stored()
    unaffected_model = replace(
        model,
        factors=lookup_join(model.factors, affected_ids, ["side", "id"], "left_anti"),
    )
    refitted_items = unaffected_model.union(refitted_users).refit(
        "item", apply_bloom_filter(ratings, items, "item_id")
    )
    return refitted_users.union(
        replace(
            model,
            factors=lookup_join(
                refitted_items.factors, affected_ids, ["side", "id"], "left_semi"
            ),
        )
    )
