"""Tests for language identification on held-out documents and edge cases."""

import random
import zlib

import pytest

from corated.llm import queries
from corated.llm.language_id import (
    fit_language_model,
    identify_languages,
    read_vocabulary,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    generate_text,
    read,
    with_conflicting_columns,
)

# Synthetic languages: two share an alphabet, so only longer subwords distinguish them; the third uses Cyrillic.
SYLLABLES = {"ab": "ta re no li", "ba": "at er on il", "cy": "да не ту"}


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_classifies_unseen_texts_and_edge_cases(spark, vocabulary):
    rng = random.Random(8)
    train_rows = [
        (None, generate_text(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    train_rows += [
        (1, text, lang) for text in EDGE_CASE_TEXTS[:4] for lang in ("ab", None)
    ]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, train_rows)), vocabulary
    )
    rows = [
        (1, generate_text(rng, 12, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    rows += [(None, text, "und") for text in (None, "", " \n", "12 34 !!", "😀 ½")]
    rows += [
        (
            2,
            f"{generate_text(rng, 500, SYLLABLES['ab'])} {generate_text(rng, 30_000, SYLLABLES['ba'])}",
            "ba",
        )
    ]
    rows += [(3, "дату" * 20_000, "cy")]
    result = identify_languages(
        with_conflicting_columns(documents(spark, rows * 2)), model
    ).toArrow()
    assert len(result) == 2 * len(rows) and result["lang_pred"] == result["lang"]
    assert all(
        row["score"] == 0 if row["lang"] == "und" else 0.5 < row["score"] <= 1
        for row in result.to_pylist()
    )
    assert_passes_columns_through(result, "score")


def test_breaks_ties_alphabetically_by_language(spark, vocabulary):
    same_text_df = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    prediction = identify_languages(
        same_text_df, fit_language_model(same_text_df, vocabulary, iterations=1)
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_empty_tables(spark, vocabulary):
    model = fit_language_model(documents(spark, []), vocabulary, iterations=1)
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read(medium_dir, "documents")}
    predictions = queries.language_id(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
