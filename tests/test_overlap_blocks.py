"""Test that a row is shuffled to a block only once, regardless of how many pairs in that block use it."""

from itertools import combinations

import pytest

from corated.operators import overlap
from corated.operators.matrix import SparseMatrix
from corated.plans import limits
from tests.support import collect_by_key, count_shuffled_rows

ROWS, LENGTH = 200, 100


@pytest.fixture
def windows(spark, monkeypatch):
    """Return a sparse matrix in which row i contains ``LENGTH`` consecutive members starting at i."""
    monkeypatch.setattr(limits, "BLOCK_CELLS", ROWS * LENGTH)
    monkeypatch.setattr(overlap, "JOINED_LOOKUPS", 0)
    return SparseMatrix.of(
        spark.range(ROWS).selectExpr(
            "id", f"explode(sequence(id, id + {LENGTH - 1})) AS member"
        )
    )


def test_block_count_does_not_grow_with_pair_count(spark, windows):
    pairs = list(combinations(range(ROWS), 2))
    overlaps = overlap.compute_pair_overlaps(
        windows, spark.createDataFrame(pairs, "a long, b long")
    )
    actual = overlaps.selectExpr(
        "a", "b", "n_shared", "spark_partition_id() AS block"
    ).toArrow()
    assert collect_by_key(actual) == {(a, b): max(0, LENGTH + a - b) for a, b in pairs}
    assert len(actual["block"].unique()) <= spark.sparkContext.defaultParallelism


def test_right_rows_in_multiple_groups_are_not_replicated_across_blocks(spark, windows):
    n_groups = 100
    memberships = spark.range(n_groups * ROWS).selectExpr(
        f"id div {ROWS} AS key", f"id % {ROWS} AS id"
    )
    overlaps = overlap.compute_group_overlaps(
        windows, memberships.selectExpr("*", "id = key AS is_left"), ["key"], LENGTH - 1
    )
    actual = overlaps.select("a", "b", "n_shared")
    assert collect_by_key(actual) == {
        (a, b): LENGTH - 1 for a in range(n_groups) for b in (a - 1, a + 1) if b >= 0
    }
    assert count_shuffled_rows(actual) < 1.1 * (windows.n_cells + n_groups * ROWS)
