"""Tests for quality metrics against a plain Python reference, and for line classification on held-out documents."""

import random
import re
from collections import Counter

from corated.llm import queries
from corated.llm.quality import fit_line_model, evaluate_quality, build_weak_line_labels
from corated.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    generate_text,
    read,
    table,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    ]


def test_counts_on_edge_cases_with_empty_training_set(spark):
    unique_words = [f"w{index}" for index in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x #\n \nx #\n \nx # \n<é>",
        generate_text(random.Random(9), 40_000),
    ]
    texts += [
        " ".join(unique_words[:n_unique] + unique_words[:n_repeated])
        for n_unique, n_repeated in [(49, 0), (50, 0), (45, 15), (44, 15)]
    ]
    rows = [(None, text) for text in texts] * 2
    empty_labels_df = table(spark, [], doc_id="int64", quality="int32")
    corpus_df = with_conflicting_columns(documents(spark, rows))
    model = fit_line_model(build_weak_line_labels(corpus_df, empty_labels_df))
    result = evaluate_quality(corpus_df, model).toArrow()
    assert (
        len(result) == len(rows)
        and evaluate_quality(documents(spark, []), model).count() == 0
    )
    for row in result.to_pylist():
        assert [row[name] for name in COUNT_COLUMNS] == compute_expected_counts(
            row["text"]
        ) and row["kept"] != row["base_failed"]
    assert_passes_columns_through(result, "kept", "n_words")


def test_ambiguous_line_gets_label_of_surrounding_block(spark):
    rng = random.Random(10)

    def make_page(n_content_lines):
        menu = [" | ".join(generate_text(rng, 4).upper().split()) for _ in range(4)]
        body = [generate_text(rng, 40) + "." for _ in range(n_content_lines)]
        return "\n".join(
            [*menu[:2], "read more", *menu[2:], *body[:1], "read on", *body[1:]]
        )

    train_df = spark.createDataFrame(
        [(make_page(4), list(range(5))) for _ in range(40)],
        ["text", "boilerplate_lines"],
    )
    result = evaluate_quality(
        documents(spark, [(1, make_page(2))]), fit_line_model(train_df)
    ).first()
    assert (
        result.boilerplate_lines == list(range(5))
        and result.kept
        and 0.5 < result.content_share < 0.9
    )


def test_held_out_predictions_match_quality_labels(spark, medium_dir):
    corpus_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(
        build_weak_line_labels(corpus_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = (
        evaluate_quality(corpus_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    confusion = Counter(
        (row.quality, row.kept)
        for row in held_out_df.select("quality", "kept").collect()
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )


def test_query_on_sample_data(spark, small_dir):
    actual = {
        row.doc_id: [row[name] for name in COUNT_COLUMNS]
        for row in queries.quality_rules(spark, small_dir).collect()
    }
    assert actual == {
        row["doc_id"]: compute_expected_counts(row["text"])
        for row in read(small_dir, "documents")
    }
