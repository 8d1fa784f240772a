"""Test that the exact similarity join prunes candidates without dropping matching pairs."""

import numpy as np
import pyarrow as pa
import pytest

from corated.functions.measures import COSINE, JACCARD
from corated.operators.copies import DuplicateGroups
from corated.operators.exact_join import find_exact_links, find_prefix_candidates
from corated.plans import limits
from tests.support import collect_by_key


def make_duplicate_groups(spark, matrix, has_values=True):
    ids, members = np.nonzero(matrix)
    values = {"value": matrix[ids, members]} if has_values else {}
    return DuplicateGroups.of(
        spark.createDataFrame(pa.table({"id": ids, "member": members} | values))
    )


def test_prefix_filter_prunes_incidental_overlaps(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(2, 6, (300, 1_500)) * (rng.random((300, 1_500)) < 0.02) / 1
    matrix[1] = matrix[0] / 2
    candidates = {
        tuple(pair)
        for pair in find_prefix_candidates(
            make_duplicate_groups(spark, matrix), COSINE, 0.5
        ).collect()
    }
    assert (0, 1) in candidates and len(candidates) < np.count_nonzero(
        np.triu(matrix @ matrix.T, 1)
    ) / 50


@pytest.mark.parametrize(
    ("measure", "has_values"), [(COSINE, True), (COSINE, False), (JACCARD, False)]
)
def test_finds_all_pairs_across_regular_and_skewed_keys(
    spark, monkeypatch, measure, has_values
):
    monkeypatch.setattr(limits, "TASK_COPIES", 40)
    rng = np.random.default_rng(2)
    matrix = (
        np.eye(60)[rng.integers(60, size=300)]
        + (rng.random((300, 60)) < 1.5 / np.arange(2, 62))
        > 0
    )
    matrix = matrix * (rng.normal(1, 1, matrix.shape) if has_values else 1.0)
    dot_products = matrix @ matrix.T
    sq_norms = dot_products.diagonal()
    scores = dot_products / (
        np.sqrt(np.outer(sq_norms, sq_norms))
        if measure is COSINE
        else np.add.outer(sq_norms, sq_norms) - dot_products
    )
    expected = {
        (a, b): scores[a, b] for a, b in np.argwhere(np.triu(scores, 1) >= 0.5).tolist()
    }
    actual = collect_by_key(
        find_exact_links(
            make_duplicate_groups(spark, matrix, has_values), measure, 0.5
        ).pairs()
    )
    assert len(expected) > 100 and actual == pytest.approx(expected)
