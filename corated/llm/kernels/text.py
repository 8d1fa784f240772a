"""Chunk and tokenize Arrow text columns without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of text bytes per kernel call. A single longer text is never split.
CHUNK_BYTES = 4_000_000

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: word ``i`` is ``distinct[codes[i]]`` and belongs to the text at index ``rows[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and ``len(values) + 1`` offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Split a string or binary array into consecutive slices of about ``size`` bytes.

    Releases unused Arrow memory after the last slice, since an idle Python worker would otherwise retain it.
    """
    _, offsets = get_bytes_and_offsets(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(values)])
    pa.default_memory_pool().release_unused()


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in chunks of about ``CHUNK_BYTES``, replacing nulls with empty strings."""
    return (texts[chunk].fill_null("") for chunk in chunk_slices(texts, CHUNK_BYTES))


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes in ``column``."""
    return (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch[column], size)
    )


def tokenize_lowercase(texts: pa.Array, digits: bool) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters and marks. 0-9 are word characters if ``digits``, otherwise separators."""
    is_word_byte = np.array(
        [
            byte > 127 or chr(byte).isalpha() or digits and chr(byte).isdigit()
            for byte in range(256)
        ]
    )
    byte_map = np.where(is_word_byte, np.arange(256), ord(" ")).astype(np.uint8)
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(byte_map[data])
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor in any of ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]
