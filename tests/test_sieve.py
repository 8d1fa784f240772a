"""Test that unneeded ratings are filtered out before shuffling, even with too many queries to broadcast."""

import pytest

import corated
from corated.operators.overlap import compute_pair_overlaps
from corated.plans import limits
from corated.plans.skew import apply_bloom_filter
from tests.support import (
    collect_by_key,
    collect_sorted_rows,
    session_settings,
    count_shuffled_rows,
)

USERS, LENGTH, ASKED = 2_000, 20, 100


@pytest.fixture
def matrix(spark, monkeypatch):
    """Yield a rating matrix where user i rates LENGTH consecutive items starting at i."""
    monkeypatch.setattr(limits, "BROADCAST_ROWS", ASKED - 1)
    columns = (
        "id AS user_id",
        f"explode(sequence(id, id + {LENGTH - 1})) AS item_id",
        "3d AS rating",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield corated.RatingMatrix.of(spark.range(USERS).selectExpr(*columns))


@pytest.mark.parametrize(("step", "most_kept"), [(100, 300), (2, 20_000)])
def test_bloom_filter_keeps_each_matching_row_once_even_when_saturated(
    spark, monkeypatch, step, most_kept
):
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 100)
    keys_df = spark.range(-10_000, 10_000, step).selectExpr(
        "explode(array(int(id), int(id), null)) AS id"
    )
    retained_keys = [
        key
        for (key,) in collect_sorted_rows(
            apply_bloom_filter(spark.range(-10_000, 10_000), keys_df, "id")
        )
    ]
    assert (
        set(range(-10_000, 10_000, step)) <= set(retained_keys)
        and len(set(retained_keys)) == len(retained_keys) <= most_kept
    )


def test_pair_overlaps_shuffle_only_rows_for_requested_pairs(spark, matrix):
    pairs_df = spark.range(ASKED).selectExpr("id AS a", "id + 1 AS b")
    overlaps_df = compute_pair_overlaps(matrix.by_user, pairs_df).select(
        "a", "b", "n_shared"
    )
    assert collect_by_key(overlaps_df) == {(a, a + 1): LENGTH - 1 for a in range(ASKED)}
    assert count_shuffled_rows(overlaps_df) < USERS * LENGTH / 4
