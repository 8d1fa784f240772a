"""Tests for incremental table updates: replayed batches, interrupted runs, and parity with a full rebuild."""

import pytest

from corated.jobs.similar_items import SimilarPairStore
from corated.queries import preparation_sql
from corated.queries.common_sql import MERGED, co_rated
from corated.sources.rating_store import RatingStore
from corated.sources.tables import read_table
from tests.support import assert_same_table, run_sql


def stop(*args):
    raise InterruptedError


def test_rating_merge_is_idempotent_and_independent_of_batching(
    spark, odd_dir, tmp_path
):
    store = RatingStore(spark, str(tmp_path))
    changes_df = read_table(spark, odd_dir, "rating_changes")
    store.initialize(read_table(spark, odd_dir, "ratings"))
    for batch_filter in ("is_removal", "change_id >= 100", "change_id < 150"):
        store.merge(changes_df.filter(batch_filter))
    assert store.merge(changes_df).isEmpty()
    assert_same_table(
        store.ratings(), run_sql(odd_dir, preparation_sql.MERGE_RATING_CHANGES)
    )


def test_pair_refresh_matches_full_rebuild_after_interrupted_run(
    spark, odd_dir, tmp_path
):
    store = SimilarPairStore(spark, str(tmp_path))
    changes_df = read_table(spark, odd_dir, "rating_changes")
    store.initialize(read_table(spark, odd_dir, "ratings"))
    store.ratings.merge(changes_df.filter("change_id < 250"))
    assert not store.refresh(changes_df.filter("change_id >= 250")).isEmpty()
    assert store.refresh(changes_df).isEmpty()
    rebuild_sql = "SELECT a AS item_a, b AS item_b, jaccard AS similarity FROM co_rated WHERE jaccard >= 0.5"
    assert_same_table(
        store.pairs.read(),
        run_sql(odd_dir, f"WITH {MERGED}, {co_rated('merged')} {rebuild_sql}"),
    )
