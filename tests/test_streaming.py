"""Tests for streaming jobs that process several micro-batches, are interrupted mid-batch, and resume.

Ratings added to the history before the restart must not affect the results.
"""

from pathlib import Path

import numpy as np
import pytest
from corated.queries import streams_sql
from corated.sources.tables import read_table
from corated.streaming.feeds import read_change_stream
from corated.streaming.rating_files import quarantine
from corated.streaming.ratings import maintain_item_means
from tests.made_tables import generate_edge_case_tables, write_rows
from tests.support import assert_same_table, run_sql

EXPECTED_SQL = {
    "pairs": streams_sql.STREAM_SIMILAR_ITEMS,
    "predictions": streams_sql.STREAM_RATING_PREDICTIONS,
    "means": streams_sql.STREAM_ITEM_MEANS,
    "days": streams_sql.STREAM_DAILY_ERROR,
    "ratings": streams_sql.STREAM_CURRENT_RATINGS,
    "signatures": streams_sql.STREAM_MINHASH_SIGNATURES,
    "files": streams_sql.STREAM_RATING_FILES,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


def test_running_job_processes_file_added_after_start(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    history_df = read_table(spark, odd_dir, "ratings")
    job = maintain_item_means(
        history_df,
        read_change_stream(spark, str(landing_dir)),
        str(tmp_path / "job"),
        "100 milliseconds",
    )
    try:
        write_rows(
            tmp_path / "changes.parquet",
            "rating_changes",
            generate_edge_case_tables()["rating_changes"],
        )
        (tmp_path / "changes.parquet").rename(landing_dir / "changes.parquet")
        # Wait twice: the first call may return after a trigger that listed the directory just before the file arrived.
        job.query.processAllAvailable()
        job.query.processAllAvailable()
        assert_same_table(job.read(), run_sql(odd_dir, EXPECTED_SQL["means"]))
    finally:
        job.query.stop()
