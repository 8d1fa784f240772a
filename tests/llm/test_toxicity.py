"""Tests for k-NN toxicity classification on held-out documents and edge cases. The toxic words are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from corated.llm import queries
from corated.llm.toxicity import (
    HEAVY_USE_FREQUENCY,
    HEAVY_USE_ROTATION,
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    apply_random_edits,
    generate_text,
    read,
    table,
    with_conflicting_columns,
)

TOXIC_WORDS = ["grobnik", "grobnak", "grobnuk", "zeft"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [
        f"{generate_text(rng, 60)} {' '.join(rng.choices(TOXIC_WORDS, k=rng.randint(1, 3)))}"
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, texts[0], rng.randint(0, 1)) for _ in range(40)]
    return list(
        enumerate(
            [*texts, *(generate_text(rng, 60) for _ in range(300)), *EDGE_CASE_TEXTS]
        )
    )


@pytest.fixture(scope="module")
def labels(spark, rows):
    label_rows = [(doc_id, int(doc_id < 100)) for doc_id, _ in rows]
    return table(
        spark,
        [*label_rows, *label_rows[:9], (1, 0), (2, None), (None, 1), (-5, 1)],
        doc_id="int64",
        toxic="int32",
    )


@pytest.fixture(scope="module")
def model(spark, rows, labels):
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(labels),
    )


def test_classifies_unseen_texts_and_edge_cases(spark, model, rows):
    long_text = generate_text(random.Random(12), 40_000)
    toxic_texts = ["ZEFT!", "such a «grobnette»", f"{long_text} grobnak"]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        " ".join(word for word in rows[0][1].split() if word not in TOXIC_WORDS),
    ]
    input_rows = [(None, text) for text in toxic_texts + clean_texts] * 2
    result = score_toxicity(
        with_conflicting_columns(documents(spark, input_rows)), model
    ).toArrow()
    assert len(result) == len(input_rows)
    for row in result.to_pylist():
        assert (
            row["predicted"] == (row["text"] in toxic_texts) == (row["score"] >= 0.5)
            and 0 < row["score"] < 1
        )
    assert_passes_columns_through(result, "score")


def test_evidence_lists_nearest_neighbors_by_tf_idf_cosine_similarity(
    spark, model, rows
):
    def count_term(text, term):
        return sum(
            word == term or term[-1] == "*" and word.startswith(term[:-1])
            for word in (text or "").split()
        )

    counts = np.array(
        [
            [count_term(text, term) for term in model.terms.to_pylist()]
            for _, text in rows
        ]
    )
    idf = 1 + np.log((len(rows) + 1) / ((counts > 0).sum(axis=0) + 1))
    vectors = (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    angles = HEAVY_USE_ROTATION * np.arctan2(
        counts, [[HEAVY_USE_FREQUENCY * len((text or "").split())] for _, text in rows]
    )
    vectors = np.hstack([vectors * np.cos(angles), vectors * np.sin(angles)])
    assert 1 not in model.doc_ids
    for row in score_toxicity(documents(spark, rows[:20]), model).collect():
        cosines = vectors @ vectors[row.doc_id]
        similarities = [neighbor.similarity for neighbor in row.evidence]
        assert similarities == pytest.approx(
            sorted(cosines[model.doc_ids], reverse=True)[:15]
        )
        assert similarities == pytest.approx(
            [cosines[neighbor.doc_id] for neighbor in row.evidence]
        )


def test_training_sample_respects_max_examples(spark, rows, labels):
    assert (
        0
        < len(
            fit_toxicity_model(
                documents(spark, rows), labels, ToxicitySettings(max_examples=50)
            ).doc_ids
        )
        <= 50
    )


def test_empty_tables(spark, labels):
    empty_model = fit_toxicity_model(documents(spark, []), labels)
    assert (
        score_toxicity(documents(spark, [(1, "zeft"), (2, None)]), empty_model)
        .filter("predicted = 0")
        .count()
        == 2
    )
    assert score_toxicity(documents(spark, []), empty_model).count() == 0


def test_held_out_accuracy_and_calibration_on_sample_data(spark, large_dir):
    """Low-quality documents are excluded because they may be labelled toxic without containing any toxic words."""
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read(large_dir, "labels")
        if row["quality"]
    }
    predictions = queries.toxicity(spark, large_dir).drop("evidence").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert max(confusion[0, 1], confusion[1, 0]) <= 0.05 * confusion[1, 1]
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.01
    )
