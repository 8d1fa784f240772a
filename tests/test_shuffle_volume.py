"""Test that each step shuffles and writes only the rows it needs when inputs are too large to broadcast."""

from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

import corated
from corated.kernels import arrays, sparse
from corated.kernels.parcels import build_payload_table, serialize_table
from corated.operators import overlap
from corated.plans import limits
from tests.support import (
    RATINGS_SCHEMA,
    collect_sorted_rows,
    session_settings,
    count_shuffled_rows,
)

USERS, LENGTH, ASKED = 2_000, 20, 100
NUM_CELLS = USERS * LENGTH


@pytest.fixture
def ratings(spark, monkeypatch):
    """Yield ratings where user i rates LENGTH consecutive items starting at i, with rating item_id % 5."""
    monkeypatch.setattr(limits, "BROADCAST_ROWS", ASKED - 1)
    keys_df = spark.range(USERS).selectExpr(
        "id AS user_id", f"explode(sequence(id, id + {LENGTH - 1})) AS item_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield keys_df.selectExpr("*", "double(item_id % 5) AS rating")


@pytest.fixture
def written(monkeypatch):
    """Record the shuffled row count of Parquet writes, keyed by table name."""
    shuffle_counts = Counter()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        writer._df.toArrow()
        shuffle_counts[Path(path).name.split("-")[0]] += count_shuffled_rows(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffle_counts


def test_exclude_holdout_rows_shuffles_only_candidate_matches(spark, ratings):
    holdout_rows = [(user, user, 0.0) for user in range(ASKED)] + [
        (0, 0, 0.0),
        (None, 1, 1.0),
        (1, 1, None),
    ]
    train_df = corated.exclude_holdout_rows(
        ratings.union(ratings), spark.createDataFrame(holdout_rows, RATINGS_SCHEMA)
    )
    assert collect_sorted_rows(train_df) == sorted(
        2 * list(set(collect_sorted_rows(ratings)) - set(holdout_rows))
    )
    assert count_shuffled_rows(train_df) < NUM_CELLS / 10


def test_row_serialization_reduces_size_and_round_trips():
    members = np.sort(
        np.random.default_rng(1).integers(0, 4_000_000, (300, 200))
    ).tolist()
    rows = pa.table(
        {"id": range(302), "members": [*members, [-(2**63), 2**63 - 1], [5, -5, 0]]}
    )
    requests = pa.table(
        {
            "id": rows["id"],
            "destination": [0] * len(rows),
            "is_visit": [True] * len(rows),
        }
    )
    (payload,) = sparse.row_parcels(
        *(build_payload_table([(0, 0, "rows", table)]) for table in (requests, rows))
    )["rows"]
    assert len(payload.as_py()) < 0.95 * len(serialize_table(rows))
    assert sparse.deserialize_rows(payload).to_pydict() == rows.to_pydict()


def test_probe_groups_emits_each_pair_once_across_chunks(monkeypatch):
    monkeypatch.setattr(arrays, "STEP", 7)
    rows = pa.table({"id": range(5), "members": [[1, 2]] * 5})
    request_rows = product(range(5), range(4), (True, False))
    requests = pa.Table.from_pylist(
        [
            {"id": i, "key": key, "is_visit": v, "destination": 0}
            for i, key, v in request_rows
        ]
    )
    payloads = sparse.row_parcels(
        *(build_payload_table([(0, 0, "rows", table)]) for table in (requests, rows))
    )
    pairs = pa.Table.from_batches(
        sparse.probe_groups(payloads.to_batches(), ["key"], 2, once=True)
    )
    assert collect_sorted_rows(pairs.select(["a", "id"])) == list(
        product(range(5), repeat=2)
    )


def test_items_paired_with_unrated_item_are_not_shuffled(spark, ratings):
    pairs_df = spark.range(USERS).selectExpr("if(id = 0, 1L, -1L) AS a", "id AS b")
    overlaps_df = overlap.compute_pair_overlaps(
        corated.RatingMatrix.of(ratings).by_item, pairs_df
    ).select("b", "n_shared")
    assert collect_sorted_rows(overlaps_df) == [
        (item, int(item == 0)) for item in range(USERS)
    ]
    assert count_shuffled_rows(overlaps_df) < NUM_CELLS / 4


def test_rating_matrix_reuses_per_user_item_counts(ratings):
    frequencies_df = corated.RatingMatrix.of(ratings).by_item.as_sets().frequencies()
    assert collect_sorted_rows(frequencies_df) == [
        (user, LENGTH) for user in range(USERS)
    ]
    assert count_shuffled_rows(frequencies_df) == 0
