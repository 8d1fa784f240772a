"""Tests that decontamination finds benchmark passages at any position, with no false positives. Items are synthetic."""

import random

import pyarrow as pa
import pytest

from corated.llm import queries, queries_sql
from corated.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    generate_text,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_table

QUESTION = "a b c d e f g h i j k l"
BENCHMARK_ITEMS = [
    (9, QUESTION, "Über Nacht"),
    (10, "C D E F G H I J K L", None),
    (10, "?!", ""),
    (None, "no id", None),
]


@pytest.mark.parametrize("automaton_bytes", [500_000, 20])
def test_maps_hits_to_words_and_original_character_offsets(spark, automaton_bytes):
    cases = {
        "😀 x: B, c-d\ne_f g h i J k! y": (13, ["B, c-d\ne_f g h i J k"], ["9"]),
        f"{QUESTION} {QUESTION}": (24, [f"{QUESTION} {QUESTION}"], ["10", "9"]),
        "a b c d e f g h i": (9, [], []),
        "xa b c d e f g h i jx": (10, [], []),
        "über nacht, (Über NACHT) no id": (6, ["Über NACHT) no id"], ["9"]),
        f"{generate_text(random.Random(5), 50_000)} no-id": (50_002, ["no-id"], []),
    }
    rows = [
        *enumerate([*cases, *EDGE_CASE_TEXTS]),
        (0, next(iter(cases))),
        (None, None),
    ]
    benchmark_df = table(
        spark,
        BENCHMARK_ITEMS * 2,
        item_id=pa.int64(),
        question=pa.string(),
        answer=pa.string(),
    )
    corpus_df = with_conflicting_columns(documents(spark, rows))
    result = find_contamination(
        corpus_df, benchmark_df, ["question", "answer"], 10, automaton_bytes
    ).toArrow()
    assert len(result) == len(rows)
    assert_passes_columns_through(result, "n_words")
    for row in result.to_pylist():
        n_words, passages, item_ids = cases.get(row["text"], (row["n_words"], [], []))
        hit_positions = {
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        }
        hit_chars = "".join(
            row["text"][pos]
            for pos in sorted(hit_positions)
            if row["text"][pos].isalnum()
        )
        assert hit_chars == "".join(filter(str.isalnum, "".join(passages)))
        assert (row["n_words"], row["item_ids"], row["contaminated"]) == (
            n_words,
            item_ids,
            bool(passages),
        )
    assert sorted(result["n_hit"].to_pylist())[-6:] == [0, 2, 4, 10, 10, 24]


def test_empty_tables(spark):
    benchmark_df = table(spark, [], item_id=pa.int64(), text=pa.string())
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), benchmark_df
    ).sort("doc_id")
    assert [(row.n_words, row.n_hit) for row in result_df.collect()] == [(2, 0), (0, 0)]
    assert find_contamination(documents(spark, []), benchmark_df).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, queries_sql.BENCHMARK_DECONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_decontamination(spark, medium_dir), expected)
