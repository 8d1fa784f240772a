"""Tests for each pipeline stage's output, on a synthetic corpus with edge cases and on an empty corpus."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from corated.llm.tables import read_table
from corated.plans.storage import materialize
from corated.sources.tables import table_path
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_document_table,
    generate_text,
    with_conflicting_columns,
)


def write_tables(data_dir, rows, toxic_ids, benchmark_items):
    doc_ids = pa.array([row[0] for row in rows], pa.int64())
    toxic_labels = pa.array([int(row[0] in toxic_ids) for row in rows], pa.int32())
    tables = {
        "documents": make_document_table(rows),
        "labels": pa.table(
            {"doc_id": doc_ids, "quality": toxic_labels, "toxic": toxic_labels}
        ),
        "benchmark": pa.table(
            {
                "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
                "text": pa.array(benchmark_items, "string"),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(data_dir, name))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    question = generate_text(rng, 15)
    texts = {
        index: f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}"
        for index in range(120)
    }
    texts |= {index: f"{texts[index]} grobnik" for index in range(100, 120)}
    texts |= {
        200: texts[0],
        201: f"{texts[1]}\nstill new",
        202: texts[2].upper(),
        203: f"{generate_text(rng, 60)} {question}",
    }
    texts |= {300: None, 301: "", 302: generate_text(rng, 30_000), None: "no id"}
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]))
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(tmp_path, [*rows, rows[3]], range(100, 120), [question])
    removed_ids_by_stage = [range(100, 120), [200], [3, 202, 301], [203]]

    docs_df = read_table(spark, data_dir, "documents")
    expected_ids = [*texts, 3]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), data_dir), name
        )
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        result = docs_df.toArrow()
        assert result.schema == DOCUMENTS_SCHEMA and sorted(
            result["doc_id"].to_pylist(), key=repr
        ) == sorted(expected_ids, key=repr)
    assert tuple(docs_df.filter("doc_id = 201").select("text", "n_chars").first()) == (
        "still new",
        9,
    )

    chunks = corpus_pipeline.mixing(
        spark, with_conflicting_columns(docs_df), data_dir
    ).collect()
    n_words = sum(len((text or "").split()) for text in result["text"].to_pylist())
    assert {chunk.doc_id for chunk in chunks} <= set(expected_ids)
    assert 0 <= 1.5 * n_words - sum(len(chunk.text.split()) for chunk in chunks) < 3


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).count() == 0
