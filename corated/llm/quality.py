"""Evaluate document quality using count-based heuristics and the share of text classified as content.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate. Boilerplate tends to occur
in blocks, so a line's label depends on its neighbours as well as its own features.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corated.functions.columns import aggregate
from corated.llm.corpus import (
    with_result_columns,
    sample_by_hash,
    select_with_doc_key,
    sample_labelled_texts,
    map_texts,
    workspace,
)
from corated.llm.kernels.crf import ChainModel
from corated.llm.kernels.text import rebatch_by_bytes
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize

FEATURES = (
    "bias",
    "length",
    "capitals",
    "digits",
    "symbols",
    "repeated_words",
    "ends_sentence",
    "seen_before",
    "at_edge",
    "has_cue",
)

# Training texts are split into chains of at most this many lines.
CHAIN_LINES = 16

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Phrases typical of web page boilerplate. Only matched in lines of at most _CUE_LINE_BYTES bytes.
_BOILERPLATE_CUE_PATTERN = re.compile(
    rb"cookie|copyright|\xc2\xa9|rights reserved|licen[cs]e|privacy|subscribe|sign in|log in|https?://"
)
_CUE_LINE_BYTES = 200
_SENTENCE_ENDS = tuple(end.encode() for end in '.?!"。')
_CAPITALS, _DIGITS, _MARKS = (
    string.ascii_uppercase,
    string.digits,
    "!#$%&*+/<=>@[\\]^_{|}~",
)
_CHAR_CLASS_TABLE = bytes.maketrans(
    (_CAPITALS + _DIGITS + _MARKS).encode(),
    b"A" * len(_CAPITALS) + b"0" * len(_DIGITS) + b"#" * len(_MARKS),
)
# Whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

_COUNT_FIELDS = dict.fromkeys(
    ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], pa.int64()
)
_METRICS_SCHEMA = pa.schema(
    _COUNT_FIELDS
    | {"boilerplate_lines": pa.list_(pa.int32()), "content_share": pa.float64()}
)


def evaluate_quality(
    documents: DataFrame,
    model: ChainModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics over each full text and flag whether to keep it. Words are split on ASCII whitespace.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (occurrences of ``SYMBOLS``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words covered by trigrams
    that occur more than once); ``boilerplate_lines`` (zero-based line numbers); and ``content_share`` (content bytes
    as a fraction of all bytes in non-blank lines). ``base_failed`` flags texts that are too short or too repetitive,
    and ``kept`` flags the remaining texts that meet ``min_content_share``.

    Null or empty texts score 0 on every metric and fail. Lines with tied scores are labelled as content. Rows are
    evaluated independently, so IDs, duplicate rows and empty input need no special handling.
    """

    def compute_metrics(texts: pa.Array) -> Iterator[tuple]:
        return zip(
            *(
                _compute_text_metrics(text, model)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ),
            strict=True,
        )

    failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return with_result_columns(
        map_texts(documents, compute_metrics, _METRICS_SCHEMA),
        base_failed=failed_expr,
        kept=f"NOT ({failed_expr}) AND content_share >= {min_content_share}",
    )


def fit_line_model(examples: DataFrame, max_chains: int = 4_000) -> ChainModel:
    """Fit the CRF on texts labelled with ``boilerplate_lines``, using at most ``max_chains`` chains sampled by hash.

    With no examples, the model labels every line as content.
    """

    def split_into_chains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            chains = []
            for text, boilerplate in zip(*batch.to_pydict().values(), strict=True):
                line_numbers, features, _ = _extract_line_features(
                    text.encode().split(b"\n")
                )
                rows = np.column_stack(
                    [
                        features,
                        ~np.isin(line_numbers, boilerplate),
                        np.ones(len(line_numbers)),
                    ]
                )
                chains += [
                    rows[start : start + CHAIN_LINES].ravel()
                    for start in range(0, len(rows), CHAIN_LINES)
                ]
            yield pa.record_batch({"chain": pa.array(chains, pa.list_(pa.float64()))})

    chains = (
        examples.select("text", "boilerplate_lines")
        .dropna()
        .mapInArrow(split_into_chains, "chain array<double>")
    )
    with workspace(examples.sparkSession):
        chains = materialize(
            chains.selectExpr("xxhash64(chain) AS luck", "chain"), "chains"
        )
        sample = sample_by_hash(chains, "luck", max_chains).toArrow()
    padded = np.zeros((CHAIN_LINES, len(sample), len(FEATURES) + 2))
    for chain_index, chain in enumerate(sample["chain"]):
        rows = chain.values.to_numpy().reshape(-1, len(FEATURES) + 2)
        padded[: len(rows), chain_index] = rows
    return ChainModel.fit(
        padded[..., :-2].copy(),
        padded[..., -2].astype(int),
        padded[..., -1].astype(bool),
    )


def build_weak_line_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    min_doc_freq: int = 5,
) -> DataFrame:
    """Build examples for ``fit_line_model`` from at most ``max_examples`` documents with ``quality`` labelled 0 or 1.

    A line is labelled as boilerplate if its document is labelled 0 or it occurs in at least ``min_doc_freq`` examples.
    """
    with workspace(documents.sparkSession) as in_outer_scope:
        sample = sample_labelled_texts(documents, labels, "quality", max_examples)
        sample = materialize(select_with_doc_key(sample, "text", "label"), "texts")
        lines = sample.selectExpr(
            "text_hash", "label", r"posexplode(split(text, '\n')) AS (line_no, line)"
        )
        frequent_lines = aggregate(
            lines, ["line"], n="count(DISTINCT text_hash)"
        ).filter(f"n >= {min_doc_freq}")
        boilerplate_expr = "collect_list(line_no) FILTER (WHERE label = 0 OR n > 0)"
        line_labels = aggregate(
            lookup_join(lines, frequent_lines, "line", "left"),
            ["text_hash"],
            boilerplate_lines=boilerplate_expr,
        )
        return in_outer_scope(
            materialize,
            sample.join(line_labels, "text_hash").select("text", "boilerplate_lines"),
            "examples",
        )


def _compute_text_metrics(text: bytes, model: ChainModel) -> tuple:
    lines = text.split(b"\n")
    line_numbers, features, words = _extract_line_features(lines)
    boilerplate = [
        line_no
        for line_no, is_content in zip(
            line_numbers, model.decode(features), strict=True
        )
        if not is_content
    ]
    total_bytes = sum(len(lines[line_no]) for line_no in line_numbers)
    return (
        len(words),
        len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(line_numbers) - len({lines[line_no] for line_no in line_numbers}),
        _count_repeat_words(words),
        boilerplate,
        (
            1 - sum(len(lines[line_no]) for line_no in boilerplate) / total_bytes
            if total_bytes
            else 0.0
        ),
    )


def _extract_line_features(
    lines: list[bytes],
) -> tuple[list[int], np.ndarray, list[bytes]]:
    """Return the line numbers, ``FEATURES`` matrix and flattened word list of the non-blank lines."""
    line_numbers = []
    features = []
    all_words = []
    seen = set()
    for line_no, line in enumerate(lines):
        if not (words := line.split()):
            continue
        char_classes = line.translate(_CHAR_CLASS_TABLE)
        features.append(
            (
                1,
                math.log(len(words)) - 3,
                *(
                    math.sqrt(char_classes.count(char_class) / len(line))
                    for char_class in b"A0#"
                ),
                1 - len(set(words)) / len(words),
                words[-1].endswith(_SENTENCE_ENDS),
                line in seen,
                line_no in (0, len(lines) - 1),
                len(line) <= _CUE_LINE_BYTES
                and bool(_BOILERPLATE_CUE_PATTERN.search(line.lower())),
            )
        )
        line_numbers.append(line_no)
        all_words += words
        seen.add(line)
    return line_numbers, np.array(features, float).reshape(-1, len(FEATURES)), all_words


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(REPEAT_WINDOW)), strict=False)
    )
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.__getitem__, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))
