"""Score toxicity with a k-nearest-neighbours classifier using TF-IDF cosine similarity.

A few words can make a long document toxic, whereas cosine similarity over all words mostly reflects topic. The
vocabulary is therefore limited to terms that predict the label. Terms are words and their stems, which generalize to
unseen inflections. Cosine similarity ignores length, so each term has two dimensions, for occasional and heavy use,
and its weight is split between them by its relative frequency in the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.llm.corpus import (
    with_result_columns,
    deduplicate_by_key,
    filter_by_result,
    sample_labelled_texts,
    map_texts,
    workspace,
)
from corated.llm.kernels.block_max import BlockMaxIndex, SparseRows
from corated.llm.kernels.text import (
    rebatch_by_bytes,
    tokenize_lowercase,
    mark_run_starts,
)
from corated.plans.storage import materialize_with_metrics

STEM_LENGTHS = (4, 5)

# A term's 2D vector rotates by this fraction of a right angle from the lowest to the highest frequency, so the
# extremes retain some similarity. The rotation is halfway at HEAVY_USE_FREQUENCY occurrences per word.
HEAVY_USE_ROTATION = 0.75
HEAVY_USE_FREQUENCY = 1 / 125

# Minimum number of examples a term must appear in to be tested for significance.
_MIN_EXAMPLES = 3

# Weight of the non-toxic prior in every vote, equivalent to one identical non-toxic example.
_PRIOR_VOTE = 1.0

_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.int32()}
)
_SCORES_SCHEMA = pa.schema(
    {
        "score": pa.float64(),
        "evidence": pa.list_(_NEIGHBOUR_TYPE),
        "terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_examples`` labelled texts are used, or fewer if they exceed ``max_postings``.

    Up to ``max_terms`` terms are selected. Each must raise the odds of toxicity significantly, and by a factor of at
    least ``min_odds_ratio``.
    """

    neighbours: int = 15
    max_examples: int = 30_000
    max_postings: int = 2_000_000
    max_terms: int = 20_000
    min_odds_ratio: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and the logistic calibration (``slope``, ``bias``) that maps votes to probabilities."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    bias: float = 0.0

    def vote(self, nearest: np.ndarray, similarities: np.ndarray) -> float:
        """Return the toxic fraction of the neighbours' votes, weighted by squared cosine similarity."""
        weights = similarities**2
        return weights @ self.labels[nearest] / (weights.sum() + _PRIOR_VOTE)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        votes, evidence, matched_terms = [], [], []
        for indices, values in _tf_idf(
            *count_terms(texts, self.terms), self.idf
        ).each():
            nearest, similarities = self.index.nearest(indices, values, self.neighbours)
            votes.append(self.vote(nearest, similarities))
            evidence.append(
                list(
                    zip(
                        self.doc_ids[nearest],
                        similarities,
                        self.labels[nearest],
                        strict=True,
                    )
                )
            )
            matched_terms.append(
                [self.terms[term_id].as_py() for term_id in indices[::2] // 2]
            )
        return (
            _logistic(self.slope * np.array(votes) + self.bias),
            evidence,
            matched_terms,
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a sample of the documents with a ``toxic`` label of 0 or 1, computing IDF over all documents.

    Duplicates and most near-duplicates count as one example. Other labels, null texts and null ids are ignored. Scores
    are calibrated on leave-one-out votes. With no examples, every score is below 0.5.
    """
    with workspace(documents.sparkSession):
        sample = _deduplicate_sample(
            sample_labelled_texts(documents, labels, "toxic", settings.max_examples)
        )
        sample, metrics = materialize_with_metrics(
            sample, "examples", n="count(*)", toxic="sum(label)"
        )
        terms = _select_significant_terms(
            sample, (metrics["toxic"] + 1) / (metrics["n"] + 2), settings
        )
        examples, counts = _collect_examples(sample, terms, settings.max_postings)
    idf = _compute_idf(documents, terms)
    vectors = _tf_idf(counts, examples["n_words"].to_numpy(), idf)
    doc_ids = examples["doc_id"].to_numpy()
    is_toxic = examples["label"].to_numpy()
    model = ToxicityModel(
        terms,
        idf,
        BlockMaxIndex(vectors, 2 * len(terms)),
        doc_ids,
        is_toxic,
        settings.neighbours,
    )

    def vote_leave_one_out(
        example_idx: int, vector: tuple[np.ndarray, np.ndarray]
    ) -> float:
        nearest, similarities = model.index.nearest(*vector, settings.neighbours + 1)
        others = np.flatnonzero(nearest != example_idx)[: settings.neighbours]
        return model.vote(nearest[others], similarities[others])

    slope, bias = _calibrate(
        [vote_leave_one_out(i, vector) for i, vector in enumerate(vectors.each())],
        is_toxic,
    )
    return replace(model, slope=slope, bias=bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 1 if ``score >= threshold``.

    ``evidence`` lists the voting neighbours, nearest first. ``terms`` lists the model terms found in the text, with
    stems suffixed by ``*``. The score depends only on the text. Null or empty text, like any text without model terms,
    has no evidence and gets the score for a zero vote. Ties between neighbours are broken by the index's fixed order.
    Rows are scored independently, so ids, duplicates and empty input need no special handling.
    """
    return with_result_columns(
        map_texts(documents, model.score, _SCORES_SCHEMA),
        predicted=f"int(score >= {threshold})",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return filter_by_result(
        documents, lambda df: score_toxicity(df, model, threshold), "predicted = 0"
    )


def count_terms(texts: pa.Array, terms: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return the document-term count matrix for ``terms`` and the word count of each text."""
    words = tokenize_lowercase(texts, digits=True)
    counts = _build_count_matrix(
        words.rows,
        words.codes,
        pc.index_in(_expand_with_stems(words.distinct), terms),
        len(texts),
    )
    return counts, np.bincount(words.rows, minlength=len(texts))


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, with null where a word is too short."""
    words = words.cast(pa.string())
    stems = (
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
            None,
        )
        for length in STEM_LENGTHS
    )
    return pa.concat_arrays([words, *stems])


def _build_count_matrix(
    rows: np.ndarray, codes: np.ndarray, term_ids_by_form: pa.Array, n_rows: int
) -> SparseRows:
    term_ids = (
        term_ids_by_form.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)[:, codes]
    )
    cell_keys, counts = np.unique(
        (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return SparseRows(cell_keys >> 32, cell_keys & 2**32 - 1, counts, n_rows)


def _tf_idf(counts: SparseRows, n_words: np.ndarray, idf: np.ndarray) -> SparseRows:
    """Build unit TF-IDF vectors. Term ``t`` has dimension ``2t`` for occasional use and ``2t + 1`` for heavy use."""
    weights = (1 + np.log(counts.values)) * idf[counts.terms]
    weights /= np.sqrt(np.bincount(counts.rows, weights**2))[counts.rows]
    angle = HEAVY_USE_ROTATION * np.arctan2(
        counts.values, HEAVY_USE_FREQUENCY * n_words[counts.rows]
    )
    values = weights[:, None] * np.column_stack([np.cos(angle), np.sin(angle)])
    indices = 2 * counts.terms[:, None] + [0, 1]
    return SparseRows(
        counts.rows.repeat(2), indices.ravel(), values.ravel(), counts.n_rows
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate texts by min or max shingle hash, so that repetition does not make all their words significant."""
    tokenized = with_sql_columns(sample, words=r"explode(array(split(text, '\\s+')))")
    hashes_expr = "transform(sequence(1, greatest(size(words) - 4, 1)), first -> xxhash64(slice(words, first, 5)))"
    hashed = with_sql_columns(tokenized, hashes=hashes_expr).selectExpr(
        *sample.columns, "array_min(hashes) AS lowest", "array_max(hashes) AS highest"
    )
    for hash_column in ("lowest", "highest"):
        hashed = deduplicate_by_key(hashed, [hash_column, "label"], "xxhash64(text)")
    return hashed.select(*sample.columns)


def _select_significant_terms(
    sample: DataFrame, base_rate: float, settings: ToxicitySettings
) -> pa.Array:
    """Select terms significantly associated with toxicity, allowing about one false positive among all terms tested.

    An example contributes more to a stem if it has several distinct words with that stem. Repeated words count once.
    """

    def count_labelled_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = tokenize_lowercase(batch["text"], digits=True)
            forms = _expand_with_stems(words.distinct).dictionary_encode()
            doc_word_keys = np.sort(words.rows << 32 | words.codes)
            doc_word_keys = doc_word_keys[mark_run_starts(doc_word_keys)]
            count_matrix = _build_count_matrix(
                doc_word_keys >> 32,
                doc_word_keys & 2**32 - 1,
                forms.indices,
                len(batch),
            )
            weights = 1 + np.log(count_matrix.values)
            toxic_counts = np.bincount(
                count_matrix.terms,
                weights * batch["label"].to_numpy()[count_matrix.rows],
            )
            if len(total_counts := np.bincount(count_matrix.terms, weights)):
                yield pa.record_batch(
                    {"term": forms.dictionary, "n": total_counts, "toxic": toxic_counts}
                )

    counts = sample.mapInArrow(
        count_labelled_terms, "term string, n double, toxic double"
    )
    term_stats = aggregate(
        counts, ["term"], n="sum(n)", rate="sum(toxic) / sum(n)"
    ).filter(f"n >= {_MIN_EXAMPLES}")
    term_stats, metrics = materialize_with_metrics(term_stats, "terms", n="count(*)")
    min_odds = settings.min_odds_ratio * base_rate / (1 - base_rate)
    kl_divergence = f"rate * ln(rate / {base_rate}) + coalesce((1 - rate) * ln((1 - rate) / {1 - base_rate}), 0)"
    candidate_terms = with_sql_columns(
        term_stats.filter(f"rate >= {min_odds / (1 + min_odds)}"),
        surprise=f"n * ({kl_divergence})",
    )
    significant_terms = candidate_terms.filter(
        f"surprise >= {math.log(metrics['n'] + 1)}"
    )
    top_terms = significant_terms.orderBy(
        ["surprise", "term"], ascending=[False, True]
    ).limit(settings.max_terms)
    return pa.array(
        [row.term for row in top_terms.select("term").collect()], pa.string()
    )


def _collect_examples(
    sample: DataFrame, terms: pa.Array, max_postings: int
) -> tuple[pa.Table, SparseRows]:
    """Collect the examples and their term counts, sorted by terms so that similar examples share index blocks."""

    def extract_features(texts: pa.Array) -> list:
        counts, n_words = count_terms(texts, terms)
        return [*zip(*counts.each(), strict=True), n_words]

    schema = pa.schema(
        {
            "terms": pa.list_(pa.int64()),
            "counts": pa.list_(pa.int64()),
            "n_words": pa.int64(),
        }
    )
    features = map_texts(
        with_sql_columns(sample, luck="pmod(xxhash64(text), 1e9) / 1e9"),
        extract_features,
        schema,
    ).drop("text")
    features, metrics = materialize_with_metrics(
        features, "vectors", postings="sum(size(terms))"
    )
    downsampled = features.filter(f"luck * {metrics['postings']} <= {max_postings}")
    examples = downsampled.orderBy("terms", "counts", "luck", "doc_id").toArrow()
    term_ids, counts = (examples[name].combine_chunks() for name in ("terms", "counts"))
    coo_arrays = (term_ids.value_parent_indices(), term_ids.flatten(), counts.flatten())
    return examples, SparseRows(
        *(column.to_numpy() for column in coo_arrays), len(examples)
    )


def _compute_idf(documents: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents. An extra term present in every document tracks the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            counts, _ = count_terms(batch["text"], terms)
            totals += np.append(
                np.bincount(counts.terms, minlength=len(terms)), len(batch)
            )
        yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    doc_frequencies = aggregate(
        documents.select("text").mapInArrow(count_doc_frequencies, "term long, n long"),
        ["term"],
        n="sum(n)",
    ).toArrow()
    totals = np.bincount(
        doc_frequencies["term"].to_numpy(),
        doc_frequencies["n"].to_numpy(),
        len(terms) + 1,
    )
    return 1 + np.log((totals[-1] + 1) / (totals[:-1] + 1))


def _calibrate(votes: list[float], labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with Newton's method. Pseudo-examples at votes 0 and 1 keep the fit well defined."""
    design_matrix = np.column_stack([[*votes, 0, 1], np.ones(len(votes) + 2)])
    is_toxic = np.append(labels, [0, 1]) == 1
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _logistic(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probabilities))
        coefficients += step / max(1, np.abs(step).max() / 4)
    return coefficients


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
