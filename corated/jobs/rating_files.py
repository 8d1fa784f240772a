"""Jobs that load exported rating files from a directory of text files or a table of raw lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from corated.operators.rating_lines import (
    get_invalid_lines,
    classify_lines,
    validate_files,
    get_valid_lines,
)
from corated.plans.concurrency import run_concurrently
from corated.plans.skew import lookup_join
from corated.sources.readers import read_lines
from corated.sources.tables import write_table


class LoadResult(NamedTuple):
    ratings: DataFrame
    quarantine: DataFrame


class StrictLoadResult(NamedTuple):
    ratings: DataFrame
    verdicts: DataFrame


def load_files(spark: SparkSession, lines_path: str, output_path: str) -> LoadResult:
    """Write valid lines to ``ratings`` and invalid lines to ``quarantine``. A rerun overwrites both tables."""
    lines = classify_lines(read_lines(spark, lines_path))
    tables = run_concurrently(
        spark,
        lambda: write_table(get_valid_lines(lines), f"{output_path}/ratings"),
        lambda: write_table(get_invalid_lines(lines), f"{output_path}/quarantine"),
    )
    return LoadResult(*tables)


def load_accepted_files(
    spark: SparkSession, lines_path: str, output_path: str
) -> StrictLoadResult:
    """Write per-file validation results to ``verdicts`` and load only the files that pass into ``ratings``."""
    lines = classify_lines(read_lines(spark, lines_path))
    validation_results = write_table(validate_files(lines), f"{output_path}/verdicts")
    accepted_lines = lookup_join(
        get_valid_lines(lines),
        validation_results.filter("accepted"),
        "file_name",
        "left_semi",
    )
    return StrictLoadResult(
        write_table(accepted_lines, f"{output_path}/ratings"), validation_results
    )
