"""Shared helpers for identifying documents and attaching operator results.

A corpus is a DataFrame with ``doc_id`` and ``text``. Documents are ordered by id, nulls last, and then by a hash of
their text. Rows with the same id and text are duplicates of one document.

An operator returns its input rows with result columns added. Other columns pass through, except that a result
replaces any input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corated.functions.columns import aggregate
from corated.llm.kernels.text import iter_text_chunks
from corated.plans.ranking import top_k
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize, materialize_with_metrics, scratch_scope

DOC_KEY = ["doc_no", "text_hash"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_doc_key(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``DOC_KEY``, the non-null key that identifies and orders documents, and the given expressions."""
    return documents.selectExpr(
        f"coalesce(doc_id, {_MAX_ID}) AS doc_no",
        "xxhash64(text) AS text_hash",
        *columns,
    )


def pack_rows(documents: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return select_with_doc_key(documents, "struct(*) AS row")


def unpack_rows(rows: DataFrame, /, **results: Column | str) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``results``."""
    names = rows.schema["row"].dataType.names
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in names if name.lower() not in results
    ]
    result_cols = [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in results.items()
    ]
    return rows.select(*passthrough_cols, *result_cols)


def with_result_columns(rows: DataFrame, /, **results: str) -> DataFrame:
    """Add SQL expressions as columns, replacing existing columns of the same name."""
    return rows.withColumns({name: F.expr(sql) for name, sql in results.items()})


def filter_by_result(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Return the unchanged input rows whose results from ``operator`` satisfy ``condition``."""
    return (
        operator(documents.selectExpr("doc_id", "text", "struct(*) AS given"))
        .where(condition)
        .select("given.*")
    )


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str] = DOC_KEY, order: str = "doc_no"
) -> DataFrame:
    """Keep one row per ``key``. Duplicates are dropped both before and after the shuffle."""
    return top_k(rows, key, [order], 1).drop("place")


def map_texts(
    documents: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    result_schema: pa.Schema,
) -> DataFrame:
    """Run ``kernel`` on a few megabytes of text at a time, adding one ``result_schema`` column per output sequence."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(kernel(chunk)), schema=result_schema)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    results = F.arrow_udf(apply_kernel, from_arrow_schema(result_schema))(
        F.col("text").cast("string")
    )
    # The generator blocks predicate pushdown on the results, which would run the kernel a second time.
    rows = documents.select(F.struct("*").alias("row"), F.inline(F.array(results)))
    return unpack_rows(rows, **{name: name for name in result_schema.names})


@dataclass(frozen=True)
class DocumentResults:
    """A materialized table with at most one row per document, and its measured size in narrow-row equivalents."""

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, rows: DataFrame, weight: str = "1") -> DocumentResults:
        materialized, metrics = materialize_with_metrics(
            rows, "findings", size=f"sum({weight})"
        )
        return cls(materialized, metrics["size"])

    def onto(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join to ``rows`` on ``DOC_KEY``. The texts are shuffled only if the results are too large to broadcast."""
        return lookup_join(rows, self.rows, DOC_KEY, how, at_most=self.size)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable]:
    """Open a ``scratch_scope`` that also cleans up each step's shuffle files once its table is materialized."""
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), scratch_scope(
        spark
    ) as outer_scope:
        yield outer_scope


def sample_by_hash(rows: DataFrame, hash_column: str, n: int) -> DataFrame:
    """Return up to ``n`` rows with the lowest 64-bit ``hash_column``, prefiltering to about ``2 * n`` map-side."""
    max_hash = min((2 * n + 100) * 2**64 // max(rows.count(), 1), 2**64 - 1) - 2**63
    return rows.where(f"{hash_column} <= {max_hash}L").orderBy(hash_column).limit(n)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts by hash, returning ``doc_id``, ``text`` and a 0/1 ``label``.

    Null ids, null texts and labels other than 0 and 1 are ignored. Texts with conflicting labels are excluded.
    """
    valid_labels = labels.selectExpr("doc_id", f"int(`{label_column}`) AS label").where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    doc_keys = select_with_doc_key(documents.where("text IS NOT NULL"), "doc_id")
    labelled = lookup_join(doc_keys, valid_labels.distinct(), "doc_id")
    mean_labels = aggregate(
        labelled, ["text_hash"], doc_no="min(doc_no)", label="avg(label)"
    )
    consistent_labels = materialize(mean_labels.where("label IN (0, 1)"), "labelled")
    sampled = materialize(
        sample_by_hash(consistent_labels, "text_hash", max_examples), "sample"
    )
    examples = lookup_join(
        select_with_doc_key(documents, "text"), sampled, DOC_KEY, at_most=max_examples
    )
    return deduplicate_by_key(examples).selectExpr(
        "doc_no AS doc_id", "text", "int(label) AS label"
    )
