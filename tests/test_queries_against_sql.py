"""Validate every exact query against its brute-force reference SQL."""

import pytest

from corated.queries.catalogue import get_all_queries, get_reference_sql
from tests.support import assert_same_table, cluster_routes, run_in_parallel, run_sql

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name in QUERIES if get_reference_sql(name)]

# Together, these queries cover every code path that depends on a size threshold.
SIZE_DEPENDENT_QUERIES = [
    "beam_cosine_pairs",
    "cosine_exact_pairs",
    "dense_rating_core",
    "explain_item_predictions",
    "item_audiences",
    "item_based_prediction_job",
    "item_pair_weights",
    "jaccard_similar_items_job",
    "predict_user_top20",
    "rating_weighted_cosine_pairs",
    "recommend_from_similar_items",
    "recommend_from_similar_users",
    "refresh_similar_pairs",
    "score_listed_pairs",
    "similar_item_groups",
    "stream_rating_predictions",
    "top_similar_items",
    "user_neighbour_support",
    "user_pair_weights",
]

# Report columns that are dimensions rather than metrics.
REPORT_LABELS = {
    *("variant", "fold", "round_no", "n_factors", "penalty", "is_best"),
    *("n_bits", "n_orderings", "n_neighbours", "comparisons", "reaches_target"),
}


def run_selected_queries(data_dir, spark, request, test_func):
    """Run the queries for the parametrized cases of ``test_func`` selected in this pytest session."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    return run_in_parallel(names, lambda name: QUERIES[name](spark, data_dir).toArrow())


@pytest.fixture(scope="module")
def sample_results(spark, small_dir, request):
    return run_selected_queries(small_dir, spark, request, test_on_the_sample_tables)


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir, request):
    return run_selected_queries(odd_dir, spark, request, test_on_odd_rows)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir, request):
    return run_selected_queries(empty_dir, spark, request, test_on_empty_tables)


@pytest.fixture(scope="module")
def cluster_results(spark, odd_dir, request):
    with cluster_routes(spark):
        return run_selected_queries(
            odd_dir, spark, request, test_on_the_routes_for_huge_inputs
        )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_on_the_sample_tables(name, sample_results, small_dir):
    expected = run_sql(small_dir, get_reference_sql(name))
    assert len(expected) > 0
    assert_same_table(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_on_odd_rows(name, odd_results, odd_dir):
    expected = run_sql(odd_dir, get_reference_sql(name))
    assert len(expected) > 0
    assert_same_table(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_on_the_routes_for_huge_inputs(name, cluster_results, odd_dir):
    assert_same_table(
        cluster_results[name].result(), run_sql(odd_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(name, empty_results, empty_dir):
    result = empty_results[name].result()
    if name in EXACT_QUERIES:
        assert_same_table(result, run_sql(empty_dir, get_reference_sql(name)))
    elif {"id", "user_id", "item_id", "item_a"} & set(result.column_names):
        assert len(result) == 0
    else:
        metric_cols = set(result.column_names) - REPORT_LABELS
        assert metric_cols and all(
            value in (0, None)
            for column in metric_cols
            for value in result[column].to_pylist()
        )
