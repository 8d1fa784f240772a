"""Remove repeated substrings with suffix arrays (after Lee et al. 2022, "Deduplicating Training Data").

Comparing all pairs of shards would be quadratic in the corpus size, so text is partitioned by content. Each substring
has an anchor that depends only on its bytes, and is partitioned by that anchor's ``home``, the first document in
which the anchor occurs. Equal substrings therefore share a home, a duplicated passage is shuffled as one piece, and a
substring with a unique anchor, which cannot be a duplicate, is not shuffled at all.

Duplicates within a shard are found from its suffix array and LCP array. A home too large for one shard, such as that
of a large duplicate group, is split across several shards, whose sorted suffixes are merged by binary search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from corated.functions.columns import aggregate, with_sql_columns
from corated.kernels.arrays import ranges
from corated.llm.corpus import (
    DOC_KEY,
    deduplicate_by_key,
    select_with_doc_key,
    pack_rows,
    unpack_rows,
    workspace,
)
from corated.llm.kernels.suffixes import (
    SortedRun,
    find_anchor_spans,
    build_lcp_array,
    hash_substrings,
    build_suffix_array,
)
from corated.llm.kernels.text import (
    rebatch_by_bytes,
    merge_spans,
    get_bytes_and_offsets,
    mark_run_starts,
)
from corated.plans.skew import (
    hash_bucket_expr,
    lookup_join,
    repartition_for_parallelism,
)
from corated.plans.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Limit each piece of text to 1/N of a shard, so that even a single huge document is distributed evenly.
_PIECES_PER_SHARD = 32

# Merge partitions per shard. A merge stores each substring in full, whereas a shard stores one byte per substring.
_MERGES_PER_SHARD = 4

_POSITION_COLUMNS = [*DOC_KEY, "start"]
_SPANS_SCHEMA = pa.schema(dict.fromkeys([*_POSITION_COLUMNS, "end"], pa.int64()))
_SHARD_RESULT_SCHEMA = pa.schema(
    [
        *_SPANS_SCHEMA,
        ("home", pa.int64()),
        ("part", pa.int64()),
        ("string", pa.binary()),
    ]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 500_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in an earlier document, or at a lower offset in the same one, even if the occurrences overlap.
    Substrings never cross documents and are always matched against the original input. Adds ``n_bytes``,
    ``removed_spans`` (maximal half-open byte ranges) and ``kept`` (the remaining bytes). ``kept`` is binary because a
    span boundary may fall inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Null ids sort last. Rows with the
    same id and text count as one document and get the same result. Empty input returns no rows. ``shard_bytes`` sets
    the input size per task and does not affect the result; a task needs about 100 times that much memory.
    """
    with workspace(documents.sparkSession) as run_in_outer_scope:
        pieces = _find_candidate_pieces(
            documents, min_bytes, max(shard_bytes // _PIECES_PER_SHARD, min_bytes)
        )
        scanned = materialize(_scan_shards(pieces, min_bytes, shard_bytes), "scanned")
        intra_shard_spans = scanned.where("string IS NULL").select(*_SPANS_SCHEMA.names)
        spans = intra_shard_spans.union(
            _merge_shards(scanned.where("string IS NOT NULL"), min_bytes)
        )
        doc_spans = run_in_outer_scope(
            materialize,
            aggregate(spans, DOC_KEY, spans="collect_list(struct(start, end))"),
            "repeats",
        )
    rows = with_sql_columns(
        lookup_join(pack_rows(documents), doc_spans, DOC_KEY, "left"),
        bytes="binary(coalesce(row.text, ''))",
    )
    removal_result = F.arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        F.expr("if(spans IS NULL, null, bytes)"), "spans"
    )
    return unpack_rows(
        rows.withColumn("cut", removal_result),
        n_bytes="bigint(length(bytes))",
        removed_spans="coalesce(cut.spans, array())",
        kept="coalesce(cut.kept, bytes)",
    )


def _find_candidate_pieces(
    documents: DataFrame, length: int, substrings_per_piece: int
) -> DataFrame:
    """Return text pieces (``start``, ``home``, ``bytes``) that cover each substring with a repeated anchor once."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            if parts := [
                pa.record_batch(part)
                for part in find_anchor_spans(
                    *get_bytes_and_offsets(batch["text"]), length
                )
            ]:
                yield _with_doc_keys(batch, pa.concat_batches(parts))

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _with_doc_keys(
                batch, _split_into_pieces(batch, length, substrings_per_piece)
            )
            for batch in rebatch_by_bytes(batches)
        )

    texts = select_with_doc_key(documents, "text")
    key_schema = "doc_no long, text_hash long"
    anchors = texts.mapInArrow(
        find_anchors, f"{key_schema}, anchor long, first int, beyond int, n int"
    )
    anchors = materialize(anchors, "anchors")
    homes = (
        aggregate(anchors, ["anchor"], home="min(doc_no)", n="sum(n)")
        .where("n > 1")
        .drop("n")
    )
    repeated_anchors = lookup_join(
        anchors, materialize(homes, "homes").hint("shuffle_hash"), "anchor"
    )
    candidate_spans = aggregate(
        repeated_anchors, DOC_KEY, stretches="collect_set(struct(first, beyond, home))"
    )
    candidate_docs = deduplicate_by_key(
        lookup_join(texts, materialize(candidate_spans, "stretches"), DOC_KEY)
    )
    return candidate_docs.mapInArrow(
        extract_pieces, f"{key_schema}, start long, home long, bytes binary"
    )


def _scan_shards(pieces: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return each shard's duplicate spans and, for homes split across shards, its sorted distinct substrings."""
    pieces, metrics = materialize_with_metrics(
        pieces, "pieces", size="sum(length(bytes))"
    )
    large_homes = aggregate(
        pieces, ["home"], shards=f"ceil(sum(length(bytes)) / {shard_bytes})"
    ).where("shards > 1")
    large_homes, n_large_homes = materialize_with_count(large_homes, "large")
    default_shard_expr = hash_bucket_expr(
        ["home"], max(1, math.ceil(2 * metrics["size"] / shard_bytes))
    )
    sharded = with_sql_columns(
        lookup_join(pieces, large_homes, "home", "left", at_most=n_large_homes),
        shard=f"coalesce({hash_bucket_expr(_POSITION_COLUMNS, 'shards')}, {default_shard_expr})",
        home="if(shards IS NULL, null, home)",
    )

    def scan(shard: pa.Table) -> pa.Table:
        return _scan_shard(
            shard.sort_by([(column, "ascending") for column in _POSITION_COLUMNS]),
            length,
        )

    shards = repartition_for_parallelism(sharded, "home", "shard").groupBy(
        "home", "shard"
    )
    return shards.applyInArrow(scan, from_arrow_schema(_SHARD_RESULT_SCHEMA))


def _scan_shard(shard: pa.Table, length: int) -> pa.Table:
    data, offsets = get_bytes_and_offsets(shard["bytes"].combine_chunks())
    suffix_array = build_suffix_array(data, length)
    substring_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    fits_in_piece = (
        np.arange(length, len(data) + length)
        <= np.repeat(offsets[1:], np.diff(offsets))
    )[suffix_array]
    suffix_array = suffix_array[fits_in_piece]
    is_first = mark_run_starts(substring_ids[fits_in_piece])

    def to_doc_spans(
        positions: np.ndarray, lengths: np.ndarray | int
    ) -> dict[str, np.ndarray]:
        piece_idx = np.searchsorted(offsets, positions, "right") - 1
        start = shard["start"].to_numpy()[piece_idx] + positions - offsets[piece_idx]
        return {name: shard[name].to_numpy()[piece_idx] for name in DOC_KEY} | {
            "start": start,
            "end": start + lengths,
        }

    duplicates = np.sort(suffix_array[~is_first])
    run_starts = np.flatnonzero(
        mark_run_starts(
            duplicates - np.arange(len(duplicates)),
            np.searchsorted(offsets, duplicates, "right"),
        )
    )
    results = [
        pa.table(
            to_doc_spans(
                duplicates[run_starts],
                np.diff(run_starts, append=len(duplicates)) + length - 1,
            )
        )
    ]
    if n_shards := shard["shards"][0].as_py():
        first_positions = suffix_array[is_first]
        substrings = pa.py_buffer(sliding_window_view(data, length)[first_positions])
        hashes = (hash_substrings(data, length)[first_positions] >> np.uint64(8)).view(
            np.int64
        )
        sorted_run = {
            "home": np.full(len(first_positions), shard["home"][0].as_py()),
            "part": hashes % (n_shards * _MERGES_PER_SHARD),
            "string": pa.Array.from_buffers(
                pa.binary(length), len(first_positions), [None, substrings]
            ).cast(pa.binary()),
        }
        results.append(pa.table(to_doc_spans(first_positions, length) | sorted_run))
    return pa.concat_tables(
        [_SHARD_RESULT_SCHEMA.empty_table(), *results], promote_options="default"
    )


def _merge_shards(substrings: DataFrame, length: int) -> DataFrame:
    """Return the spans of substrings that occur earlier in another shard. Tasks hold only distinct substrings."""

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[SortedRun] = []

        def merge_top_runs() -> pa.RecordBatch:
            merged, duplicates = stack.pop(-2).merge(stack.pop())
            stack.append(merged)
            return pa.record_batch(
                [*duplicates.T, duplicates[:, -1] + length], schema=_SPANS_SCHEMA
            )

        for run in _split_sorted_runs(batches, length):
            stack.append(run)
            while len(stack) > 1 and len(stack[-2].strings) <= 2 * len(
                stack[-1].strings
            ):
                yield merge_top_runs()
        while len(stack) > 1:
            yield merge_top_runs()

    return (
        substrings.drop("end")
        .groupBy("home", "part")
        .applyInArrow(merge_runs, from_arrow_schema(_SPANS_SCHEMA))
    )


def _split_sorted_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[SortedRun]:
    """Split rows into ascending runs. A break in the sort order marks the start of another shard's output."""
    for batch in batches:
        substrings = get_bytes_and_offsets(batch["string"])[0].view(f"S{length}")
        positions = np.column_stack(
            [batch[column].to_numpy() for column in _POSITION_COLUMNS]
        )
        boundaries = np.flatnonzero(substrings[1:] <= substrings[:-1]) + 1
        yield from map(
            SortedRun, np.split(substrings, boundaries), np.split(positions, boundaries)
        )


def _with_doc_keys(
    documents: pa.RecordBatch, results: pa.RecordBatch
) -> pa.RecordBatch:
    """Replace the ``row`` index in ``results`` with the ``DOC_KEY`` columns of that row in ``documents``."""
    keys = documents.select(DOC_KEY).take(results["row"])
    values = results.drop_columns("row")
    return pa.record_batch(
        [*keys.columns, *values.columns], names=[*DOC_KEY, *values.schema.names]
    )


def _split_into_pieces(
    documents: pa.RecordBatch, length: int, substrings_per_piece: int
) -> pa.RecordBatch:
    """Merge adjacent spans with the same home, then split into pieces of at most ``substrings_per_piece`` substrings."""
    row = documents["stretches"].value_parent_indices().to_numpy()
    span_start, span_end, home = (
        field.to_numpy().astype(np.int64)
        for field in documents["stretches"].flatten().flatten()
    )
    order = np.lexsort((span_start, row))
    row = row[order]
    span_start = span_start[order]
    span_end = span_end[order]
    home = home[order]
    is_run_start = mark_run_starts(row, home) | (span_start != np.roll(span_end, 1))
    row = row[is_run_start]
    span_start = span_start[is_run_start]
    span_end = span_end[np.roll(is_run_start, -1)]
    home = home[is_run_start]
    span_idx, piece_idx = ranges(
        np.zeros_like(span_start),
        (span_end - span_start - 1) // substrings_per_piece + 1,
    )
    start = span_start[span_idx] + piece_idx * substrings_per_piece
    end = np.minimum(start + substrings_per_piece, span_end[span_idx]) + length - 1
    data, offsets = get_bytes_and_offsets(documents["text"])
    doc_offset = offsets[row[span_idx]]
    piece_bytes = pa.array(
        [
            data[part].tobytes()
            for part in map(slice, doc_offset + start, doc_offset + end)
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "row": row[span_idx],
            "start": start,
            "home": home[span_idx],
            "bytes": piece_bytes,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, doc_spans: pa.StructArray) -> dict:
        starts, ends = (
            offsets.tolist()
            for offsets in merge_spans(
                *(field.to_numpy() for field in doc_spans.flatten())
            )
        )
        remaining = b"".join(
            text[gap] for gap in map(slice, [0, *ends], [*starts, len(text)])
        )
        return {"spans": list(zip(starts, ends, strict=True)), "kept": remaining}

    pairs = zip(texts, spans, strict=True)
    return pa.array(
        [
            (
                remove_from_text(text.as_py(), doc_spans.values)
                if doc_spans.is_valid
                else None
            )
            for text, doc_spans in pairs
        ],
        _REMOVAL_RESULT_TYPE,
    )
