"""Tests on a 26-rating matrix with independently computed signatures, weights and predictions."""

import pytest

import corated
from tests.support import (
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    collect_by_key,
    collect_sorted_rows,
)

RATINGS_BY_USER = {
    1: {2: 5, 9: 3, 10: 4, 30: 4, 40: 1},
    2: {2: 3, 9: 1, 10: 2, 30: 3},
    3: {2: 4, 9: 3, 10: 4, 30: 3, 50: 5},
    4: {2: 3, 9: 3, 10: 1, 40: 5},
    5: {2: 1, 9: 5, 10: 5, 50: 2},
    60: {9: 2, 30: 5, 40: 2, 50: 4},
}
HOLDOUT_KEYS = [(1, 30), (5, 9), (60, 40)]
EXPECTED_PAIRS = {
    (2, 9): 5 / 6,
    (2, 10): 1,
    (2, 30): 1 / 2,
    (9, 10): 5 / 6,
    (9, 30): 2 / 3,
    (9, 40): 1 / 2,
    (10, 30): 1 / 2,
}


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (user, item, float(rating))
        for user, items in RATINGS_BY_USER.items()
        for item, rating in items.items()
    ]
    return spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).cache()


@pytest.fixture(scope="module")
def holdout(spark):
    rows = [
        (user, item, float(RATINGS_BY_USER[user][item])) for user, item in HOLDOUT_KEYS
    ]
    return spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).cache()


@pytest.fixture(scope="module")
def train(ratings, holdout):
    return corated.RatingMatrix.of(corated.training_ratings(ratings, holdout))


def test_chained_lsh_steps_produce_expected_pairs(ratings):
    signatures_df = corated.minhash_signatures(ratings)
    expected = dict.fromkeys([2, 9, 10, 30, 40], list(range(42, 2, -2))) | {
        50: list(range(86, 6, -4))
    }
    assert collect_by_key(signatures_df, 1) == expected
    candidates_df = corated.lsh_candidates(corated.lsh_bands(signatures_df))
    assert candidates_df.count() == 10
    assert (
        collect_by_key(
            corated.filter_similar(corated.jaccard_scores(candidates_df, ratings))
        )
        == EXPECTED_PAIRS
    )


def test_lsh_misses_only_pair_without_shared_bucket(ratings):
    lsh_pairs_df = corated.similar_items_jaccard(ratings)
    exact_pairs_df = corated.exact_jaccard_pairs(ratings)
    assert collect_by_key(lsh_pairs_df) == EXPECTED_PAIRS
    assert collect_sorted_rows(
        corated.pair_precision_recall(lsh_pairs_df, exact_pairs_df)
    ) == [(7, 7, 8, 1.0, 7 / 8)]


def test_item_user_sets_profiles_means_and_incidence_vectors(ratings):
    assert (50, 1, 3, [3, 5, 60]) in collect_sorted_rows(
        corated.item_user_sets(ratings.union(ratings))
    )
    assert (40, 1, 3, [1, 4, 60], [1.0, 5.0, 2.0]) in collect_sorted_rows(
        corated.rating_profiles(ratings, by="item")
    )
    assert (40, 3, 8.0, 8 / 3) in collect_sorted_rows(
        corated.mean_ratings(ratings, by="item")
    )
    expected_entries = sorted(
        (item, user, 1.0) for user, items in RATINGS_BY_USER.items() for item in items
    )
    assert (
        collect_sorted_rows(corated.incidence_vectors(ratings.union(ratings)))
        == expected_entries
    )


def test_indices_decode_to_original_ids(spark, ratings):
    index_df = corated.index_ids(ratings, "item_id")
    assert collect_sorted_rows(index_df) == list(enumerate([2, 9, 10, 30, 40, 50]))
    pairs_df = spark.createDataFrame(
        [(0, 5, 0.5), (1, 2, 1.0)], f"{PAIRS_SCHEMA}, similarity double"
    )
    assert collect_sorted_rows(corated.decode_pair_ids(pairs_df, index_df)) == [
        (2, 50, 0.5),
        (9, 10, 1.0),
    ]
