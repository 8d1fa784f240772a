"""Find passages of test questions and answers in a corpus with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corated.functions.columns import aggregate
from corated.llm.corpus import (
    DOC_KEY,
    DocumentResults,
    with_result_columns,
    filter_by_result,
    select_with_doc_key,
    map_texts,
    pack_rows,
    unpack_rows,
)
from corated.llm.kernels.text import merge_spans
from corated.plans.skew import hash_bucket_expr
from corated.plans.storage import materialize, materialize_with_metrics

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int32())
)
_HITS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 500_000,
) -> DataFrame:
    """Flag the words in each document covered by an n-gram of ``window_words`` words from a benchmark item.

    ``benchmark`` has ``item_id`` and the ``text_columns``, such as a question and an answer. Items shorter than the
    window must match in full. Matching lowercases A-Z and treats ASCII punctuation and whitespace as separators.

    Adds ``n_words``; ``hit_spans``, the half-open word and character ranges of the matches in the original text;
    ``item_ids``, the matched ids as sorted strings; ``n_hit``; and ``contaminated``. A null or empty text has no
    words, an item without words matches nothing, and an item with a null id is matched but not listed. Rows are
    evaluated independently, so ids, duplicates and an empty corpus or benchmark need no special handling.

    The corpus is scanned once and never shuffled. In each task, the automaton uses about 500 bytes per byte of
    benchmark text; a benchmark larger than ``automaton_bytes`` is split into shards, with one scan per shard.
    """
    columns_sql = ", ".join(f"`{column}`" for column in text_columns)
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"explode(array({columns_sql})) AS text"
    )
    items, metrics = materialize_with_metrics(
        items.filter("text != ''").distinct(), "items", size="sum(octet_length(text))"
    )
    n_shards = max(1, math.ceil(metrics["size"] / automaton_bytes))

    def scan(rows: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            f"{hash_bucket_expr(['item_id', 'text'], n_shards)} = {shard}"
        ).collect()
        return map_texts(
            rows,
            _ContaminationScanner(map(tuple, shard_items), window_words),
            _HITS_SCHEMA,
        )

    scanned = scan(documents, 0)
    if n_shards > 1:
        shard_hits = (
            scan(select_with_doc_key(documents, "text"), shard).filter(
                "size(hit_spans) > 0"
            )
            for shard in range(1, n_shards)
        )
        scanned = _merge_hits(
            scanned, [materialize(hits.drop("text"), "hits") for hits in shard_hits]
        )
    hit_words_sql = "array_distinct(flatten(transform(hit_spans, span -> sequence(span.first_word, span.end_word - 1))))"
    return with_result_columns(
        scanned,
        n_hit=f"bigint(size({hit_words_sql}))",
        contaminated="size(hit_spans) > 0",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    return filter_by_result(
        documents,
        lambda rows: find_contamination(rows, benchmark, **options),
        "NOT contaminated",
    )


def _merge_hits(scanned: DataFrame, shard_hits: list[DataFrame]) -> DataFrame:
    hits = aggregate(
        reduce(DataFrame.unionByName, shard_hits),
        DOC_KEY,
        spans="flatten(collect_set(hit_spans))",
        items="flatten(collect_set(item_ids))",
    )
    return unpack_rows(
        DocumentResults.store(hits, "size(spans) + size(items)").onto(
            pack_rows(scanned)
        ),
        hit_spans="sort_array(array_union(row.hit_spans, coalesce(spans, array())))",
        item_ids="sort_array(array_union(row.item_ids, coalesce(items, array())))",
    )


class _ContaminationScanner:
    """Searches texts for n-grams from benchmark items. The automaton is built lazily in each task."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window_words: int):
        self.items = list(items)
        self.window_words = window_words
        self.automaton = None

    def __call__(self, texts: pa.Array) -> Iterable[Sequence]:
        if self.automaton is None:
            self.automaton = self._build()
        return zip(
            *map(self._search, texts.cast(pa.large_binary()).to_pylist()), strict=True
        )

    def _build(self) -> ahocorasick.Automaton:
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in self.items:
            words = _split_normalized_words(text.encode())
            length = min(self.window_words, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                item_ids_by_ngram[
                    _join_with_padding(words[start : start + length])
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in item_ids_by_ngram.items():
            automaton.add_word(ngram, (ngram.count(" ") - 1, tuple(item_ids - {None})))
        automaton.make_automaton()
        return automaton

    def _search(self, text: bytes) -> tuple[int, list[tuple], list[str]]:
        words = _split_normalized_words(text)
        normalized = _join_with_padding(words)
        matches = list(self.automaton.iter(normalized)) if len(self.automaton) else []
        if not matches:
            return len(words), [], []
        # A match ends on the space after its last word, whose index among the spaces is the exclusive end word index.
        spaces = np.flatnonzero(
            np.frombuffer(normalized.encode("latin-1"), np.uint8) == ord(" ")
        )
        ends = np.searchsorted(spaces, [end for end, _ in matches])
        starts, ends = merge_spans(ends - [length for _, (length, _) in matches], ends)
        word_spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        spans = [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in zip(starts, ends, strict=True)
        ]
        return (
            len(words),
            spans,
            sorted(set().union(*(item_ids for _, (_, item_ids) in matches))),
        )


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with a space on both sides so that only whole words match, decoding one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "
