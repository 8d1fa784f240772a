"""Build a training mix from raw documents, removing toxicity, repeated lines, near-duplicates and benchmark leakage.

Each stage is materialized as Parquet, so losing an executor requires recomputing at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/checkpoints corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from corated.llm.decontamination import drop_contaminated
from corated.llm.line_dedup import drop_repeated_lines
from corated.llm.queries import build_production_mix, fit_production_toxicity_model
from corated.llm.simhash import drop_near_duplicates
from corated.llm.tables import TABLE_COLUMNS, read_table
from corated.llm.toxicity import drop_toxic
from corated.plans.storage import materialize, scratch_scope
from corated.session import job_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours. Null and empty texts are kept."""
    return drop_toxic(
        _select_document_columns(docs),
        fit_production_toxicity_model(_select_document_columns(docs), sf_dir),
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words as a result."""
    return drop_repeated_lines(_select_document_columns(docs), length_column="n_chars")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the earliest document in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=2
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training text chunks, whose order is given by ``slot`` and ``slot_offset``. Skips texts with no words."""
    return build_production_mix(_select_document_columns(docs)).texts(
        _select_document_columns(docs)
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark) as run_in_outer_scope:
            docs = run_in_outer_scope(materialize, stage(spark, docs, sf_dir), name)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select the ``documents`` schema columns. Every stage ignores and drops any extra columns."""
    return docs.select(*TABLE_COLUMNS["documents"])


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, deduplicate and mix a corpus.")
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(job_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
