"""Test individual operator edge cases on minimal inputs."""

import math
import random

import pytest
from pyspark.errors import PySparkException

import corated
from corated import MinHash
from corated.functions.numeric import round_to
from corated.operators import copies, jaccard
from corated.operators.components import connected_components
from corated.operators.dense_core import dense_core
from tests.made_tables import LONG_MAX, LONG_MIN
from tests.support import (
    KEYS_SCHEMA,
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    collect_by_key,
    cluster_routes,
    collect_sorted_rows,
)

PREDICTIONS_SCHEMA = f"{KEYS_SCHEMA}, prediction double"


def test_classic_signatures_are_exact_for_any_id(spark):
    users_by_item = {
        1: [200, 900, 1500],
        2: [5],
        3: [2782],
        4: [2776],
        5: [97_612_893],
        6: [LONG_MIN, LONG_MAX, -1],
    }
    interactions = spark.createDataFrame(
        [(user, item) for item, users in users_by_item.items() for user in users],
        KEYS_SCHEMA,
    )
    signatures = collect_by_key(corated.minhash_signatures(interactions), 1)
    for item, users in users_by_item.items():
        assert signatures[item] == [
            min(((22 - p) * user + 20 - p) % 2777 for user in users) for p in range(20)
        ]
    assert signatures[1][:6] == [381, 972, 1241, 455, 839, 522]
    assert signatures[2] == signatures[3]
    assert signatures[4] == [2775] * 20


def test_first_match_counts_repeated_band_once(spark):
    rows = [(1, [7, 7, 7]), (2, [8, 7, 7]), (3, [9, 7, 6])]
    signatures = spark.createDataFrame(rows, "item_id long, signature array<long>")
    by_position = MinHash(3, 3)
    first_match = MinHash(3, 3, band_index="first_match")
    assert collect_sorted_rows(
        corated.lsh_candidates(corated.lsh_bands(signatures, by_position))
    ) == [(1, 2), (1, 3), (2, 3)]
    assert collect_sorted_rows(
        corated.lsh_candidates(corated.lsh_bands(signatures, first_match))
    ) == [(2, 3)]
    predicates = [
        first_match.share_a_bucket(f"array{tuple(rows[1][1])}", f"array{tuple(row[1])}")
        for row in rows
    ]
    assert list(spark.range(1).selectExpr(*predicates).first()) == [False, True, True]


def test_fingerprint_collision_does_not_group_different_user_sets(spark, monkeypatch):
    original_of = copies.DuplicateGroups.of

    def collide_on_first_seed(cells, seed):
        return original_of(
            cells.selectExpr("id", "0L AS member") if seed == 0 else cells, seed=seed
        )

    monkeypatch.setattr(copies.DuplicateGroups, "of", collide_on_first_seed)
    interactions = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], KEYS_SCHEMA)
    assert collect_sorted_rows(jaccard.find_identical_audiences(interactions)) == [
        (10, 10, 2, 1),
        (11, 10, 2, 1),
    ]


def test_holdout_key_with_different_rating_leaks_only_when_excluding_by_row(spark):
    ratings = spark.createDataFrame(
        [(1, 2, 4.0), (1, 2, 4.0), (1, 3, 3.0), (1, 3, 3.0)], RATINGS_SCHEMA
    )
    holdout = spark.createDataFrame([(1, 2, 3.0), (1, 3, 3.0)], RATINGS_SCHEMA)
    assert collect_sorted_rows(corated.exclude_holdout_keys(ratings, holdout)) == []
    assert collect_sorted_rows(corated.exclude_holdout_rows(ratings, holdout)) == [
        (1, 2, 4.0),
        (1, 2, 4.0),
    ]


def test_error_histogram_and_rmse_exclude_missing_predictions(spark):
    holdout = spark.createDataFrame(
        [(user, 1, 0.0) for user in range(9)], RATINGS_SCHEMA
    )
    scores = [0.0, 1 - 1e-12, -2.0, 3.0, 4.0, 7.0, None, math.nan]
    predictions = spark.createDataFrame(
        [(user, 1, score) for user, score in enumerate(scores)], PREDICTIONS_SCHEMA
    )
    errors = corated.prediction_errors(predictions, holdout)
    buckets = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]
    assert collect_by_key(corated.error_histogram(errors), 1) == dict(
        zip(buckets, [1, 1, 1, 1, 2])
    )
    assert collect_sorted_rows(corated.rmse(errors)) == [
        (6, pytest.approx(math.sqrt(79 / 6)))
    ]
    assert corated.error_report(predictions, holdout).first().n_unscored == 3
    assert collect_by_key(corated.error_histogram(errors.limit(0)), 1) == dict.fromkeys(
        buckets, 0
    )
    assert collect_sorted_rows(corated.rmse(errors.limit(0))) == [(0, None)]


def test_pairs_are_sorted_numerically(spark):
    pairs = spark.createDataFrame([(11, 10), (12, 9), (None, 1)], PAIRS_SCHEMA)
    assert list(
        map(tuple, corated.sort_pairs(corated.canonical_pairs(pairs)).collect())
    ) == [(9, 12), (10, 11)]


def test_raw_columns_are_cast_strictly(spark):
    def cast(*row):
        return collect_sorted_rows(
            corated.as_ratings(
                spark.createDataFrame([row], "u string, i string, r string"),
                "u",
                "i",
                "r",
            )
        )

    assert cast("007", "8", "4") == [(7, 8, 4.0)]
    for row in [
        ("7", "8", "abc"),
        ("7", "8", None),
        ("7", "8", "NaN"),
        ("7.5", "8", "4"),
    ]:
        with pytest.raises(PySparkException, match="Missing or non-numeric"):
            cast(*row)


def test_rounds_half_away_from_zero(spark):
    values = [1 / 1024, -1 / 1024, 0.9999999996, -1e-12, 123456.1234567891]
    rounded = (
        spark.range(1).selectExpr(*(round_to(f"{value}d") for value in values)).first()
    )
    assert list(map(repr, rounded)) == [
        "0.000976563",
        "-0.000976563",
        "1.0",
        "0.0",
        "123456.123456789",
    ]


def test_dense_core_handles_long_removal_cascade(spark):
    core = [(user, item) for user in (-1, 0) for item in (-1, 0)]
    chain = [(link + 1, link + offset) for link in range(300) for offset in (0, 1)]
    interactions = spark.createDataFrame(core + chain, KEYS_SCHEMA).coalesce(1).cache()
    assert collect_sorted_rows(dense_core(interactions, min_cells=2)) == core


def test_contraction_labels_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, 1001 + leaf) for leaf in range(150)]
    with cluster_routes(spark):
        labels = collect_by_key(
            connected_components(spark.createDataFrame(chain + star, "a long, b long")),
            1,
        )
    assert len(labels) == 302
    assert (
        len({(node < 1000, label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 2
    )
