"""Incrementally update signatures and similar pairs. Interactions are append-only: deletes are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.measures import DEFAULT_THRESHOLD
from corated.functions.minhash import MinHash, merge_signatures
from corated.jobs.similar_items import pair_table
from corated.operators.changes import get_new_interactions
from corated.operators.jaccard import find_banded_links, minhash_signatures
from corated.operators.pair_refresh import to_pair_changes, compute_pair_diff
from corated.operators.pairs import rename_pair_columns
from corated.operators.ratings import KEY_COLUMNS, get_distinct_keys
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize
from corated.sources.keyed_table import KeyedTable
from corated.streaming.feeds import RunningJob, start_foreach_batch


def maintain_signatures(
    history: DataFrame,
    changes: DataFrame,
    folder: str,
    minhash: MinHash = MinHash(),
    interval: str | None = None,
) -> RunningJob:
    """Compute item MinHash signatures for each micro-batch and merge them into the stored signatures."""
    table = KeyedTable(
        history.sparkSession,
        f"{folder}/signatures",
        "item_id long, signature array<long>",
        ["item_id"],
    )
    if table.version() < 0:
        table.replace(minhash_signatures(history, minhash))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_signatures = materialize(
            minhash_signatures(batch_df, minhash), "signatures"
        )
        previous_signatures = table.rows_for(batch_signatures, version - 1).toDF(
            "item_id", "previous"
        )
        merged_signatures = lookup_join(
            batch_signatures, previous_signatures, "item_id", "left"
        ).selectExpr(
            "item_id",
            f"coalesce({merge_signatures('previous', 'signature')}, signature) AS signature",
            "previous",
        )
        table.apply(
            merged_signatures.filter("signature IS DISTINCT FROM previous").drop(
                "previous"
            ),
            version,
        )

    return RunningJob(
        start_foreach_batch(
            get_new_interactions(changes).select(*KEY_COLUMNS),
            folder,
            process_batch,
            interval,
        ),
        table.read,
    )


def maintain_similar_items(
    history: DataFrame,
    changes: DataFrame,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: MinHash = MinHash(),
    interval: str | None = None,
) -> RunningJob:
    """Upsert and delete the similar item pairs found by MinHash banding as interactions arrive."""
    spark = history.sparkSession
    interactions_table = KeyedTable(
        spark, f"{folder}/interactions", "user_id long, item_id long"
    )
    similarity_table = pair_table(spark, f"{folder}/pairs")
    if interactions_table.version() < 0:
        interactions_table.replace(get_distinct_keys(history))
    if similarity_table.version() < 0:
        links = find_banded_links(
            interactions_table.read(0).selectExpr("item_id AS id", "user_id AS member"),
            threshold,
            minhash,
        )
        similarity_table.replace(rename_pair_columns(links.pairs()).drop("n_shared"))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        existing_interactions = lookup_join(
            interactions_table.read(version - 1), batch_df, KEY_COLUMNS, "left_semi"
        )
        interactions_table.apply(
            lookup_join(
                batch_df, existing_interactions, KEY_COLUMNS, "left_anti"
            ).distinct(),
            version,
        )
        previous_pairs = similarity_table.read(version - 1)
        new_interactions = interactions_table.changes(version)
        similarity_table.apply(
            to_pair_changes(
                compute_pair_diff(
                    previous_pairs,
                    interactions_table.read(version),
                    new_interactions,
                    threshold,
                    minhash,
                )
            ),
            version,
        )

    return RunningJob(
        start_foreach_batch(
            get_new_interactions(changes).select(*KEY_COLUMNS),
            folder,
            process_batch,
            interval,
        ),
        similarity_table.read,
    )
