"""Shared test helpers."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corated.operators import nearest_items, overlap
from corated.plans import limits
from corated.plans.storage import new_scratch_path, scratch_scope
from corated.sources.tables import SCHEMAS, table_path

RATINGS_SCHEMA = "user_id long, item_id long, rating double"
KEYS_SCHEMA = "user_id long, item_id long"
PAIRS_SCHEMA = "item_a long, item_b long"


def run_sql(data_dir, sql):
    """Run DuckDB SQL over a directory of tables and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as tuples, sorted by the non-floating-point columns first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_order])


def collect_by_key(result, key_length=2):
    """Return a dict mapping the first ``key_length`` columns to the next column. Keys must be unique."""
    rows = collect_sorted_rows(result)
    mapping = {
        row[:key_length] if key_length > 1 else row[0]: row[key_length] for row in rows
    }
    assert len(mapping) == len(rows), "a key occurs twice"
    return mapping


def assert_same_table(actual, expected):
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-12, abs=1e-8) if isinstance(x, float) else x
                for x in expected_row
            )


def get_factor_vectors(model):
    """Return the user and item vectors of a pandas factor table as two dicts keyed by ID."""
    sides = (model[model.side == side] for side in ("user", "item"))
    return tuple(dict(zip(side.id, map(np.array, side.factors))) for side in sides)


def assert_optimal(fitted_factors, fixed_factors, ratings, key_col, reg_param=0.25):
    """Assert that each fitted vector solves the ridge regression of its ratings on the other side's fixed vectors."""
    other_col = "item_id" if key_col == "user_id" else "user_id"
    assert len(ratings) > 0
    for entity_id, rows in ratings.groupby(key_col):
        x = np.array([fixed_factors[other_id] for other_id in rows[other_col]])
        expected = np.linalg.solve(
            x.T @ x + reg_param * len(x) * np.eye(x.shape[1]),
            x.T @ rows.rating.to_numpy(),
        )
        assert list(fitted_factors[entity_id]) == pytest.approx(
            list(expected), abs=1e-4
        )


def read_output_lines(output_dir):
    """Read the lines of all part files in an output directory, in file name order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def cluster_routes(spark):
    """Lower all size thresholds and disable broadcast joins, so small inputs exercise the large-scale code paths."""
    thresholds = {
        "BROADCAST_ROWS": -1,
        "ARRAY_CELLS": 20,
        "BLOCK_CELLS": 900,
        "SCATTERED_CELLS": 0,
        "SORTED_ROWS": 12,
        "TILE_ROWS": 16,
        "TASK_COPIES": 4,
        "REMAINING_EDGES": 3,
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        for name, value in thresholds.items():
            patch.setattr(limits, name, value)
        patch.setattr(overlap, "JOINED_LOOKUPS", 0)
        patch.setattr(overlap, "JOINED_LOOKUPS_PER_CELL", 0)
        patch.setattr(nearest_items, "HEAVY_USER_ITEMS", 10)
        yield


@contextmanager
def stored_rows(spark):
    """Yield a counter that is populated on exit with the number of rows materialized per scratch table name."""
    counts = Counter()
    with scratch_scope(spark):
        yield counts
        for file in Path(
            new_scratch_path(spark, "any").removeprefix("file:")
        ).parent.rglob("*.parquet"):
            counts[file.parent.name.rpartition("-")[0]] += pq.read_metadata(
                file
            ).num_rows


def run_in_parallel(names, func):
    """Call ``func(name)`` concurrently, since small Spark jobs mostly wait. Return the completed futures by name."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def count_shuffled_rows(df):
    """Return the total shuffle records written for a DataFrame, which must already have been collected."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
