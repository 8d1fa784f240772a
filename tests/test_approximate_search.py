"""Compare approximate searches with brute force, requiring no false positives and a minimum recall."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corated
from corated import BeamSearch, Hyperplanes, MinHash
from corated.operators import jaccard
from corated.operators.cosine import evaluate_cosine_search, tune_cosine_search
from corated.plans import limits
from corated.queries import scorers_sql, similarity_sql
from corated.queries.catalogue import get_all_queries
from corated.sources.tables import read_table
from tests.support import (
    PAIRS_SCHEMA,
    collect_by_key,
    cluster_routes,
    collect_sorted_rows,
    run_in_parallel,
    run_sql,
)

QUERIES = [
    "jaccard_seeded_pairs",
    "cosine_similar_items_job",
    "cosine_precision_recall",
    "estimate_listed_pairs",
    "vector_cosine_join",
    "cold_item_lookalikes",
    "error_quantiles",
]


def get_expected_vector_pairs(data_dir):
    """Return all pairs of valid vectors with a cosine similarity of at least 0.5."""
    valid_vectors = run_sql(
        data_dir, f"WITH {similarity_sql.VALID_VECTORS} FROM usable ORDER BY item_id"
    )
    ids = valid_vectors["item_id"].to_pylist()
    unit_vectors = np.array(valid_vectors["features"].to_pylist())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    pairs = {}
    for start in range(0, len(ids), 1000):
        cosines = (unit_vectors[start : start + 1000] @ unit_vectors.T).round(9)
        pairs |= {
            (ids[start + a], ids[b]): cosines[a, b]
            for a, b in np.argwhere(cosines >= 0.5)
            if start + a < b
        }
    return pairs


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_in_parallel(
        QUERIES, lambda name: get_all_queries()[name](spark, data_dir).toArrow()
    )


def assert_min_recall(actual, expected, min_recall):
    assert actual == pytest.approx(
        {pair: expected.get(pair) for pair in actual}, abs=2e-9
    )
    assert len(actual) >= min_recall * len(expected) > 0
    assert {pair for pair, similarity in expected.items() if similarity == 1} <= set(
        actual
    )


def assert_lookalike_quality(lookalikes, data_dir):
    rated_items = {
        item
        for (item,) in collect_sorted_rows(
            run_sql(data_dir, "SELECT item_id FROM ratings WHERE user_id IS NOT NULL")
        )
    }
    matches = defaultdict(dict)
    for (a, b), similarity in get_expected_vector_pairs(data_dir).items():
        if (a in rated_items) != (b in rated_items):
            matches[b if a in rated_items else a][
                a if a in rated_items else b
            ] = similarity
    actual = collect_sorted_rows(lookalikes)
    assert len(collect_by_key(lookalikes, 1)) == len(actual)
    assert all(
        similarity == pytest.approx(matches[item][other], abs=2e-9)
        for item, other, similarity in actual
    )
    assert sum(
        similarity >= max(matches[item].values()) - 2e-9
        for item, _, similarity in actual
    ) >= 0.8 * len(matches)


@pytest.mark.parametrize(
    ("name", "truth", "recall"),
    [
        ("jaccard_seeded_pairs", similarity_sql.JACCARD_EXACT_PAIRS, 0.9),
        ("cosine_similar_items_job", similarity_sql.COSINE_EXACT_PAIRS, 0.7),
    ],
    ids=["seeded", "audiences"],
)
def test_item_pairs_meet_precision_and_recall_targets(
    name, truth, recall, results, data_dir
):
    assert_min_recall(
        collect_by_key(results[name].result()),
        collect_by_key(run_sql(data_dir, truth)),
        recall,
    )


def test_vector_pairs_meet_precision_and_recall_targets(results, data_dir):
    assert_min_recall(
        collect_by_key(results["vector_cosine_join"].result()),
        get_expected_vector_pairs(data_dir),
        0.8,
    )


def test_cosine_report_matches_job_pair_counts(results, data_dir):
    n_found = len(results["cosine_similar_items_job"].result())
    n_expected = len(run_sql(data_dir, similarity_sql.COSINE_EXACT_PAIRS))
    assert collect_sorted_rows(results["cosine_precision_recall"].result()) == [
        (n_found, n_found, n_expected, 1.0, n_found / n_expected)
    ]


def test_estimates_are_close_to_exact_similarity(results, data_dir):
    scored = run_sql(
        data_dir,
        f"FROM ({similarity_sql.SCORE_LISTED_PAIRS}) WHERE n_a > 0 AND n_b > 0",
    )
    expected = collect_by_key(scored.select(["item_a", "item_b", "jaccard"]))
    estimates = collect_by_key(results["estimate_listed_pairs"].result())
    assert estimates.keys() == expected.keys()
    errors = np.array([abs(estimates[pair] - expected[pair]) for pair in expected])
    assert errors.mean() <= 0.1 and np.mean(errors <= 0.25) >= 0.9
    assert all(estimates[pair] == 1 for pair in expected if expected[pair] == 1)


def test_cold_start_items_match_most_similar_rated_item(results, data_dir):
    assert_lookalike_quality(results["cold_item_lookalikes"].result(), data_dir)


def test_error_quantiles_are_within_half_a_percent_of_rank(results, data_dir):
    errors = (
        run_sql(data_dir, scorers_sql.PREDICTION_ERRORS)
        .to_pandas()
        .groupby("scorer")["abs_error"]
        .apply(sorted)
    )
    quantiles = collect_sorted_rows(results["error_quantiles"].result())
    assert [row[:3] for row in quantiles] == [
        (s, pct, len(errors[s])) for s in errors.index for pct in (50, 90, 99)
    ]
    for scorer, pct, n, value in quantiles:
        min_rank = max(1, math.floor(n * (pct - 0.5) / 100))
        max_rank = min(n, math.ceil(n * (pct + 0.5) / 100))
        assert errors[scorer][min_rank - 1] <= value <= errors[scorer][max_rank - 1]


def test_vector_searches_maintain_recall_with_tiled_buckets(spark, odd_dir):
    with cluster_routes(spark):
        futures = run_in_parallel(
            QUERIES[4:6], lambda name: get_all_queries()[name](spark, odd_dir).toArrow()
        )
    assert_min_recall(
        collect_by_key(futures["vector_cosine_join"].result()),
        get_expected_vector_pairs(odd_dir),
        0.8,
    )
    assert_lookalike_quality(futures["cold_item_lookalikes"].result(), odd_dir)


def test_vector_join_maintains_recall_near_threshold_with_many_buckets(
    spark, monkeypatch
):
    first, orthogonal = np.random.default_rng(0).standard_normal((2, 1000, 128))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    orthogonal -= first * np.sum(first * orthogonal, axis=1, keepdims=True)
    second = 0.501 * first + math.sqrt(1 - 0.501**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    vectors = spark.createDataFrame(
        pa.table({"id": range(2000), "features": [*first, *second]})
    )
    monkeypatch.setattr(limits, "TILE_ROWS", 100)
    assert (
        sum(
            b - a == 1000
            for a, b in collect_by_key(corated.vector_cosine_join(vectors))
        )
        >= 850
    )


def test_skewed_bucket_fallback_returns_same_pairs(spark, odd_dir, monkeypatch):
    ratings = read_table(spark, odd_dir, "ratings")
    strategy_results = []
    for budget in (math.inf, 0):
        monkeypatch.setattr(jaccard, "BUCKET_LOOKUPS_PER_CELL", budget)
        strategy_results.append(
            collect_by_key(
                corated.similar_items_jaccard(ratings, minhash=MinHash(8, 4, "seeded"))
            )
        )
    assert strategy_results[0] == strategy_results[1]
    assert (
        0
        < len(strategy_results[0])
        < len(run_sql(odd_dir, similarity_sql.JACCARD_EXACT_PAIRS))
    )


def test_search_window_widens_to_meet_min_recall(spark, medium_dir):
    ratings = read_table(spark, medium_dir, "ratings")
    narrow_search = BeamSearch(neighbours=2)
    reports = run_in_parallel(
        [0, 0.7],
        lambda recall: evaluate_cosine_search(
            ratings, 0.5, narrow_search, recall
        ).first(),
    )
    assert (
        reports[0].result().pair_recall < 0.7 <= reports[0.7].result().pair_recall < 1
    )


def test_searches_maintain_recall_on_largest_sample(spark, large_dir):
    names = ["cosine_precision_recall", "vector_cosine_join", "cold_item_lookalikes"]
    futures = run_in_parallel(
        names, lambda name: get_all_queries()[name](spark, large_dir).toArrow()
    )
    (report,) = futures["cosine_precision_recall"].result().to_pylist()
    assert report["pair_precision"] == 1 and 0.7 <= report["pair_recall"] < 1
    assert_min_recall(
        collect_by_key(futures["vector_cosine_join"].result()),
        get_expected_vector_pairs(large_dir),
        0.8,
    )
    assert_lookalike_quality(futures["cold_item_lookalikes"].result(), large_dir)


def test_tuning_predicts_search_results(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    grid = tune_cosine_search(
        ratings, 0.8, bits=[16, 50], orderings=[1, 4], neighbours=[2, 10, 300]
    ).toPandas()
    (best,) = grid[grid.is_best].itertuples()
    assert len(grid) == 12 and (grid[grid.n_neighbours == 300].pair_recall == 1).all()
    assert (
        best.pair_recall >= 0.8
        and not grid[grid.comparisons < best.comparisons].reaches_target.any()
    )
    search = BeamSearch(best.n_bits, best.n_orderings, best.n_neighbours)
    measured = evaluate_cosine_search(ratings, search=search, min_recall=0).first()
    assert (measured.n_found, measured.n_truth) == (best.n_found, best.n_true)


def test_dense_and_sparse_joins_match_composed_steps(spark):
    rng = np.random.default_rng(1)
    search = BeamSearch(bits=20, orderings=3, neighbours=4)
    matrix = rng.standard_normal((40, 6)) * (rng.random((40, 6)) < 0.8)
    dense = spark.createDataFrame(pa.table({"id": range(40), "features": list(matrix)}))
    sparse = dense.selectExpr("id", "posexplode(features) AS (dim, value)").where(
        "value != 0"
    )
    signatures = corated.hyperplane_signatures(dense, search.planes)
    assert collect_sorted_rows(
        corated.hyperplane_signatures(sparse, search.planes)
    ) == collect_sorted_rows(signatures)

    candidates = collect_by_key(corated.beam_candidates(signatures, search))
    assert sum(candidates.values()) == 3 * (39 + 38 + 37)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = {(a, b): unit_vectors[a] @ unit_vectors[b] for a, b in candidates}
    similar_pairs = {pair: cosine for pair, cosine in cosines.items() if cosine >= 0.5}
    pairs = spark.createDataFrame([*candidates, (0, 99)], PAIRS_SCHEMA)
    for vectors in (dense, sparse):
        assert collect_by_key(corated.cosine_scores(pairs, vectors)) == pytest.approx(
            cosines | {(0, 99): None}, abs=1e-9
        )
        assert collect_by_key(
            corated.cosine_similarity_join(vectors, search=search)
        ) == pytest.approx(similar_pairs, abs=1e-9)


def test_hyperplanes_are_reproducible(spark):
    assert (
        spark.range(1).selectExpr(Hyperplanes().sign_bits("7")).first()[0]
        == 763456559232083109
    )
