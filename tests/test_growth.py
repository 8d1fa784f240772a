"""Test that materialized row counts scale linearly with input size, even where a naive plan would be quadratic."""

import numpy as np
import pyarrow as pa
import pytest

import corated
from corated.operators import nearest_items
from corated.operators.pair_refresh import compute_pair_diff
from corated.plans import limits
from corated.plans.skew import fan_out_join
from tests.support import (
    KEYS_SCHEMA,
    PAIRS_SCHEMA,
    collect_by_key,
    collect_sorted_rows,
    stored_rows,
)


def test_hot_item_update_pairs_it_only_with_similar_sized_items(spark):
    hot_item_rows = [
        (user, item) for item in (-1, -2, -3) for user in range(-item, 400)
    ]
    small_item_rows = [
        (user, item) for item in range(200) for user in range(item, item + 4)
    ]
    interactions = spark.createDataFrame(
        [*hot_item_rows, *small_item_rows, (1_000, -1)], KEYS_SCHEMA
    )
    empty_pairs = spark.createDataFrame([], f"{PAIRS_SCHEMA}, similarity double")
    with stored_rows(spark) as row_counts:
        pair_diff = compute_pair_diff(
            empty_pairs, interactions, interactions.filter("user_id = 1000")
        )
        assert set(collect_by_key(pair_diff)) == {(-3, -1), (-2, -1)}
    assert (row_counts["partners"], row_counts["pairs"]) == (3, 2)


def test_nearest_items_are_exact_and_prune_pairs_with_many_heavy_users(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    communities = np.kron(np.eye(100), np.ones((20, 12))) * (
        rng.random((2_000, 1_200)) < 0.4
    )
    item_user_matrix = np.hstack([communities, rng.random((2_000, 100)) < 0.05])
    items, users = np.nonzero(item_user_matrix)
    monkeypatch.setattr(nearest_items, "HEAVY_USER_ITEMS", 40)
    interactions = spark.createDataFrame(pa.table({"user_id": users, "item_id": items}))
    with stored_rows(spark) as row_counts:
        nearest = collect_by_key(nearest_items.top_similar_items(interactions, k=2))
    sizes = item_user_matrix.sum(axis=1)
    cosines = (
        item_user_matrix @ item_user_matrix.T / np.sqrt(np.outer(sizes, sizes))
    ).round(9) - np.eye(len(sizes))
    ranked = np.argsort(-cosines, axis=1, kind="stable")
    assert nearest == {
        (item, rank + 1): ranked[item, rank]
        for item in range(len(sizes))
        for rank in range(2)
    }
    n_heavy_user_pairs = (item_user_matrix[:, -100:].sum(axis=0) ** 2).sum()
    assert row_counts["pairs"] < n_heavy_user_pairs / 4


def test_identical_vectors_are_deduplicated_before_search(spark):
    base, noise = np.random.default_rng(4).standard_normal((2, 33))
    vectors = spark.createDataFrame(
        pa.table({"id": range(101), "features": [*[base] * 100, base + noise / 10]})
    )
    with stored_rows(spark) as row_counts:
        assert (
            len(collect_by_key(corated.vector_cosine_join(vectors))) == 101 * 100 // 2
        )
    assert (row_counts["hashes"], row_counts["candidates"]) == (2, 1)


@pytest.mark.parametrize("slice_rows", [3, 1_000])
def test_fan_out_join_matches_inner_join(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(limits, "TASK_COPIES", slice_rows)
    left = spark.range(20).selectExpr("id % 5 AS key", "id AS asker")
    right = spark.range(40).selectExpr("least(id, 3) AS key", "id AS partner")
    assert collect_sorted_rows(
        fan_out_join(left, right, "key", "partner")
    ) == collect_sorted_rows(left.join(right, "key"))


def test_user_sets_and_profiles_respect_chunk_size(spark):
    ratings = spark.range(5).selectExpr(
        "-id AS user_id", "7L AS item_id", "double(id) AS rating"
    )
    chunks = [[-4, -3], [-2, -1], [0]]
    assert collect_sorted_rows(corated.item_user_sets(ratings, 2)) == [
        (7, n + 1, 5, chunk) for n, chunk in enumerate(chunks)
    ]
    assert [
        row[3]
        for row in collect_sorted_rows(corated.rating_profiles(ratings, "item", 2))
    ] == chunks


def test_skips_candidate_item_lookup_when_most_ratings_belong_to_changed_items(spark):
    interactions = spark.createDataFrame(
        [(user, item) for item in range(10) for user in range(item, item + 4)],
        KEYS_SCHEMA,
    )
    empty_pairs = spark.createDataFrame([], f"{PAIRS_SCHEMA}, similarity double")
    with stored_rows(spark) as row_counts:
        pair_diff = compute_pair_diff(
            empty_pairs, interactions, interactions.filter("item_id < 7")
        )
        assert collect_by_key(pair_diff) == {
            (item, item + 1): "added" for item in range(7)
        }
    assert "partners" not in row_counts
