"""Test file I/O and end-to-end jobs. The malformed lines used here are synthetic."""

import gzip

import pytest

import corated
from corated import cli
from corated.jobs.rating_files import load_accepted_files, load_files
from corated.queries import preparation_sql, similarity_sql
from corated.sources.rating_store import RatingStore
from tests.made_tables import generate_edge_case_tables, write_line_files
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_in_parallel,
    run_sql,
    read_output_lines,
)
from tests.test_worked_example import EXPECTED_PAIRS, HOLDOUT_KEYS, RATINGS_BY_USER

HEADER = "userId,productId,stars,time"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@pytest.fixture(scope="module")
def line_folder(tmp_path_factory):
    return write_line_files(
        tmp_path_factory.mktemp("line files"),
        generate_edge_case_tables()["rating_lines"],
    )


def test_load_files_is_idempotent(spark, line_folder, odd_dir, tmp_path):
    load_files(spark, line_folder, str(tmp_path))
    result = load_files(spark, line_folder, str(tmp_path))
    assert_same_table(
        result.ratings, run_sql(odd_dir, preparation_sql.LOAD_RATING_FILES)
    )
    assert_same_table(
        result.quarantine, run_sql(odd_dir, preparation_sql.QUARANTINE_RATING_LINES)
    )


def test_strict_load_accepts_only_valid_files(spark, line_folder, odd_dir, tmp_path):
    valid_file_filter = "file_name IN ('clean.csv', 'blank_first.csv')"
    expected = run_sql(
        odd_dir, f"FROM ({preparation_sql.LOAD_RATING_FILES}) WHERE {valid_file_filter}"
    )
    assert_same_table(
        load_accepted_files(spark, line_folder, str(tmp_path)).ratings, expected
    )


@pytest.fixture(scope="module")
def command_outputs(spark, line_folder, odd_dir, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("commands")
    lines = {
        (user, item): f"{user},{item},{rating},0"
        for user, items in RATINGS_BY_USER.items()
        for item, rating in items.items()
    }
    ratings_path = write_lines(work_dir / "ratings.csv", [HEADER, *lines.values()])
    holdout_path = write_lines(
        work_dir / "test.csv", [HEADER, *(lines[key] for key in HOLDOUT_KEYS)]
    )
    commands = {
        "item-based": [ratings_path, holdout_path],
        "user-based": ["--swap-ids", ratings_path, holdout_path],
        "factor-model": [ratings_path, holdout_path],
        "jaccard": [ratings_path],
        "cosine": ["--threshold", "0.9", ratings_path],
        "jaccard-from-files": [line_folder],
        "follow-files": [line_folder],
        "follow-changes": [
            f"{odd_dir}/ratings.parquet",
            f"{odd_dir}/rating_changes.parquet",
        ],
        "query": ["mean_ratings", odd_dir, "--output"],
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "job_session", lambda name: spark)
        futures = run_in_parallel(
            commands,
            lambda name: cli.main([name, *commands[name], str(work_dir / name)]),
        )
    return lambda name: futures[name].result() or work_dir / name


def read_numeric_rows(output_dir):
    return [
        tuple(map(float, line.split(","))) for line in read_output_lines(output_dir)
    ]


def test_similarity_commands(command_outputs, odd_dir):
    assert read_numeric_rows(command_outputs("jaccard")) == [
        (*pair, similarity) for pair, similarity in EXPECTED_PAIRS.items()
    ]
    assert read_numeric_rows(command_outputs("cosine")) == [
        (2, 9, 5 / 30**0.5),
        (2, 10, 1),
        (9, 10, 5 / 30**0.5),
    ]
    expected = collect_sorted_rows(
        run_sql(odd_dir, similarity_sql.SIMILAR_ITEMS_FROM_FILES)
    )
    assert read_numeric_rows(command_outputs("jaccard-from-files")) == expected


def test_prediction_commands(command_outputs):
    expected_user_based = [(1, 30, 3.321797), (5, 9, 3.363679), (40, 60, 3.666667)]
    expected_item_based = [(1, 30, 4), (5, 9, 2.372747), (60, 40, 3.666667)]
    assert read_numeric_rows(command_outputs("user-based")) == [
        pytest.approx(row, abs=1e-6) for row in expected_user_based
    ]
    assert read_numeric_rows(command_outputs("item-based")) == [
        pytest.approx(row, abs=1e-6) for row in expected_item_based
    ]
    assert sorted(row[2] for row in read_numeric_rows(command_outputs("factor-model")))[
        ::2
    ] == [0, 5]
    report = (command_outputs("user-based") / "_report.txt").read_text().splitlines()
    assert report[:5] == [
        ">=0 and <1 1",
        ">=1 and <2 2",
        ">=2 and <3 0",
        ">=3 and <4 0",
        ">=4 0",
    ]
    assert report[5].startswith("RMSE 1.40419")


def test_table_commands(spark, command_outputs, odd_dir):
    assert_same_table(
        spark.read.parquet(str(command_outputs("query"))),
        run_sql(odd_dir, preparation_sql.MEAN_RATINGS),
    )
    store = RatingStore(spark, str(command_outputs("follow-changes") / "ratings"))
    assert_same_table(
        store.ratings(), run_sql(odd_dir, preparation_sql.MERGE_RATING_CHANGES)
    )
    loaded = spark.read.parquet(str(command_outputs("follow-files") / "ratings" / "*"))
    assert_same_table(loaded, run_sql(odd_dir, preparation_sql.LOAD_RATING_FILES))
