"""Identify languages using one unigram model per language over a fixed tokenizer vocabulary.

Each model assigns a probability to every subword piece, and the likelihood of a text is the sum over all its
segmentations, as in Kudo (2018). Pieces never cross word boundaries, so the likelihood factorizes over words and the
forward algorithm runs once per distinct word in a batch.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corated.functions.columns import aggregate
from corated.llm.corpus import map_texts, workspace
from corated.llm.kernels.lattice import Lattice, Vocabulary
from corated.llm.kernels.text import chunk_slices, rebatch_by_bytes, tokenize_lowercase
from corated.plans.skew import repartition_for_parallelism
from corated.plans.storage import materialize

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Bounds the size of the model, which is sent to every task and holds one value per language and piece.
MAX_LANGUAGES = 500

_LATTICE_BYTES = 100_000
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``log_probabilities[language, piece]``, with log priors from each language's share of training documents."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text's words under each language, indexed by ``[language, text]``."""
        words = tokenize_lowercase(texts, digits=False)
        word_scores = np.zeros((len(self.languages), len(words.distinct)), np.float32)
        for chunk in chunk_slices(words.distinct, _LATTICE_BYTES):
            lattice = Lattice(self.vocabulary, words.distinct[chunk])
            word_scores[:, chunk] = [
                lattice.log_likelihoods(log_probs[lattice.piece])
                for log_probs in self.log_probabilities
            ]
        return np.array(
            [
                np.bincount(words.rows, scores[words.codes], len(texts))
                for scores in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        log_joint = self.log_likelihoods(texts) + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), posterior * has_letter


def read_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Read a ``.tiktoken`` vocabulary file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return Vocabulary.of(base64.b64decode(line.split()[0]) for line in lines if line)


def fit_language_model(
    examples: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities to ``text`` labeled with ``lang`` using expectation maximization (EM).

    The corpus is read once, to count words. Rows with a null text or language are ignored, and duplicate rows are
    each counted. Without training examples, the model has no languages.
    """
    examples = examples.filter("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", "text"
    )
    doc_counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    log_probabilities = np.full(
        (len(doc_counts), vocabulary.size), -np.log(vocabulary.size), np.float32
    )
    with workspace(examples.sparkSession):
        word_counts = materialize(_count_words(examples, list(doc_counts)), "words")
        for _ in range(iterations):
            counts = (
                _compute_expected_counts(word_counts, vocabulary, log_probabilities)
                + _PSEUDO_COUNT
            )
            log_probabilities = np.log(
                counts / counts.sum(axis=1, keepdims=True)
            ).astype(np.float32)
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        vocabulary, list(doc_counts), np.log(priors / priors.sum()), log_probabilities
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its posterior probability as ``score``.

    Predictions use only the lowercased runs of letters in the text. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. Ties go to the language that sorts first. Rows are
    scored independently, so ids, duplicates and empty input need no special handling.
    """
    return map_texts(
        documents,
        model.predict,
        pa.schema({"lang_pred": pa.string(), "score": pa.float64()}),
    )


def _count_words(examples: DataFrame, languages: list[str]) -> DataFrame:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = tokenize_lowercase(batch["text"], digits=False)
            language_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            packed_keys, n = np.unique(
                language_ids[words.rows] << 32 | words.codes, return_counts=True
            )
            word = words.distinct.take(packed_keys & 2**32 - 1).cast(pa.string())
            yield pa.record_batch({"language": packed_keys >> 32, "word": word, "n": n})

    partial_counts = examples.mapInArrow(
        count_partition_words, "language long, word string, n long"
    )
    return repartition_for_parallelism(
        aggregate(partial_counts, ["language", "word"], n="sum(n)"), "word"
    )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute each language's expected piece counts over all segmentations of its words (the E-step)."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probabilities.size)
        for batch in rebatch_by_bytes(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(vocabulary, batch["word"])
            flat_idx = (
                batch["language"].to_numpy()[lattice.word] * vocabulary.size
                + lattice.piece
            )
            edge_counts = (
                lattice.posteriors(log_probabilities.ravel()[flat_idx])
                * batch["n"].to_numpy()[lattice.word]
            )
            np.add.at(counts, flat_idx, edge_counts)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    totals = aggregate(
        word_counts.mapInArrow(compute_partial_counts, "cell long, n double"),
        ["cell"],
        n="sum(n)",
    ).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), log_probabilities.size
    )
    return counts.reshape(log_probabilities.shape)
