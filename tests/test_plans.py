"""Tests for query plans that prevent a hot key from being processed by a single task."""

from collections import Counter
from itertools import combinations
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

import corated
from corated.functions.columns import aggregate
from corated.functions.measures import JACCARD
from corated.operators.alternation import alternating_joins
from corated.operators.copies import DuplicateGroups
from corated.operators.exact_join import find_prefix_candidates
from corated.operators.matrix import SparseMatrix
from corated.plans import limits, storage
from corated.plans.ranking import add_row_numbers, top_k
from corated.plans.skew import lookup_join, salted_join, tile_sides, tile_within
from corated.sources.tables import read_table
from tests.support import collect_sorted_rows, session_settings

SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third of which have key 0."""
    df = spark.range(60_000, numPartitions=16)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "id", "xxhash64(id) AS load")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_join_splits_hot_key_unlike_plain_join(spark, skewed):
    counts_df = aggregate(skewed, ["key"], n="count(*)")
    with session_settings(spark, SMALL_CLUSTER_SETTINGS):
        assert get_max_partition_fraction(lookup_join(skewed, counts_df, "key")) < 0.15
        assert get_max_partition_fraction(skewed.join(counts_df, "key")) > 1 / 3


def test_lookup_join_broadcasts_only_within_row_limit(spark, skewed):
    counts_df = aggregate(skewed, ["key"], n="count(*)")
    with session_settings(spark, SMALL_CLUSTER_SETTINGS):
        assert "Broadcast" in get_executed_plan(
            lookup_join(skewed, counts_df, "key", at_most=limits.BROADCAST_ROWS)
        )
        assert "Broadcast" not in get_executed_plan(
            lookup_join(skewed, counts_df, "key", at_most=limits.BROADCAST_ROWS + 1)
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("id div 1000 AS key", f"id AS {alias}")
        for alias in "ab"
    )
    joined_df = salted_join(left_df, right_df, ["key"], "8", by=["a"])
    assert joined_df.distinct().count() == joined_df.count() == 300 * 300
    assert get_max_partition_fraction(joined_df) < 0.5


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_k(skewed, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_top_k_supports_k_above_group_limit_threshold(skewed):
    top_df = top_k(skewed.where("key = 0"), ["key"], ["id"], 1500)
    assert collect_sorted_rows(top_df.select("place", "id")) == [
        (i + 1, 3 * i) for i in range(1500)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with session_settings(spark, SMALL_CLUSTER_SETTINGS):
        numbered_df = add_row_numbers(
            skewed.selectExpr("id % 2 AS parity", "id"), ["parity"], ["id"], "position"
        )
        assert len(numbered_df.inputFiles()) > 8
        assert numbered_df.where("position = id div 2").count() == 60_000


def test_tiles_are_bounded_and_cover_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(limits, "TILE_ROWS", 10)
    df = spark.range(70).selectExpr("id div 69 AS key", "id")
    cross_join_counts = Counter()
    self_join_counts = Counter()
    two_sided_df = tile_sides(df.selectExpr("*", "id < 30 AS is_left"), ["key"])
    for tiles_df, pair_counts in (
        (two_sided_df, cross_join_counts),
        (tile_within(df, ["key"]), self_join_counts),
    ):
        for _, tile in tiles_df.toPandas().sort_values("id").groupby(["key", "tile"]):
            assert len(tile) <= 4 * limits.TILE_ROWS
            sides = zip(tile.id, tile.is_left)
            pair_counts.update(
                (a, b)
                for (a, x), (b, y) in combinations(sides, 2)
                if x is None or x != y
            )
    assert cross_join_counts == Counter(
        (a, b) for a in range(30) for b in range(30, 69)
    )
    assert self_join_counts == Counter(combinations(range(69), 2))


def test_oversized_matrix_row_is_not_collected_into_array(skewed):
    matrix = SparseMatrix.of(skewed.selectExpr("key AS id", "load AS member"))
    assert matrix.longest == 20_000
    assert tuple(
        matrix.arrays().selectExpr("count(*)", "max(size(members))").first()
    ) == (40_000, 1)


def test_alternating_joins_avoid_reshuffling_ratings_and_unpersist_on_exit(
    spark, skewed, monkeypatch
):
    matrix = corated.RatingMatrix.of(
        skewed.selectExpr("id AS user_id", "key AS item_id", "1d AS rating")
    )
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 100)
    with alternating_joins(matrix) as join:
        for side in ("user", "item"):
            joined_df = join(matrix.means(side), side)
            plan_above_scan, scan, _ = get_executed_plan(joined_df).partition(
                "InMemoryTableScan"
            )
            assert (
                scan
                and "Exchange" not in plan_above_scan
                and "Sort " not in plan_above_scan
            )
            assert joined_df.count() == 60_000
    assert "InMemoryTableScan" not in get_executed_plan(
        join(matrix.means("user"), "user")
    )


def test_hot_user_and_duplicate_items_produce_no_prefix_candidates(spark):
    items_df = spark.range(5_000)
    with_hot_user_df = items_df.selectExpr(
        "id", "explode(array(-1L, 2 * id, 2 * id + 1)) AS member"
    )
    duplicates_df = items_df.selectExpr("-1 - id", "explode(array(-2L, -3L))")
    groups = DuplicateGroups.of(with_hot_user_df.union(duplicates_df))
    assert (groups.n_groups, groups.most_copies) == (5_001, 5_000)
    assert find_prefix_candidates(groups, JACCARD, 0.5).isEmpty()


def test_minhash_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_executed_plan(
        corated.minhash_signatures(read_table(spark, odd_dir, "ratings"))
    )
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Python" not in plan
    )


def test_scratch_tables_use_shared_folder_and_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            urlparse(storage.materialize(spark.range(1), "probe").inputFiles()[0]).path
        )

    unscoped_path = write_scratch_file()
    with storage.scratch_scope(spark):
        scoped_path = write_scratch_file()
        assert scoped_path.exists()
    assert unscoped_path.is_relative_to(urlparse(storage.get_shared_folder(spark)).path)
    assert unscoped_path.exists() and not scoped_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert storage.get_shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
