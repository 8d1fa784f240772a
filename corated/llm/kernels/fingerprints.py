"""SimHash fingerprints (Charikar 2002) and near-duplicate edges within a large group of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from corated.kernels.arrays import STEP, ranges, slice_by_cost
from corated.kernels.graph import label_components
from corated.llm.kernels.text import mark_run_starts

BITS = 64

# Buckets of up to this many fingerprints are compared pairwise; larger ones are split recursively.
_COMPARED = 128


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the SimHash of ``text``: the bitwise majority of its shingle hashes, as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), STEP):
        bits = np.unpackbits(
            hashes[start : start + STEP].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_spanning_links(fingerprints: np.ndarray, distance: int) -> pa.Table:
    """Return a forest with the same connected components as the graph of all pairs within Hamming ``distance``.

    The result has at most one edge (``a``, ``b``) per distinct fingerprint.
    """
    forest = pa.table({"a": fingerprints[:0], "b": fingerprints[:0]})
    pending, n_pending = [], 0
    for a, b in _find_close_pairs(fingerprints.view(np.uint64), distance):
        pending.append(pa.table({"a": a.view(np.int64), "b": b.view(np.int64)}))
        n_pending += len(a)
        if n_pending > max(len(fingerprints), STEP):
            forest = _build_spanning_forest([forest, *pending])
            pending = []
            n_pending = 0
    return _build_spanning_forest([forest, *pending])


def _build_spanning_forest(edge_tables: list[pa.Table]) -> pa.Table:
    return label_components(pa.concat_tables(edge_tables)).rename_columns(["a", "b"])


def _find_close_pairs(
    values: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within Hamming ``distance`` by recursively applying the pigeonhole principle to the varying bits."""
    varying_mask = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << bit for bit in range(BITS) if varying_mask >> bit & 1]
    if len(bits) <= distance:
        yield values[:-1], values[1:]
        return
    for block in range(distance + 1):
        mask = np.uint64(sum(bits[block :: distance + 1]))
        values = values[np.argsort(values & mask)]
        starts = np.flatnonzero(mark_run_starts(values & mask))
        sizes = np.diff(starts, append=len(values))
        for start, size in zip(
            starts[sizes > _COMPARED], sizes[sizes > _COMPARED], strict=True
        ):
            yield from _find_close_pairs(values[start : start + size], distance)
        next_idx = np.arange(1, len(values) + 1)
        n_candidates = np.where(
            np.repeat(sizes, sizes) > _COMPARED,
            0,
            np.repeat(starts + sizes, sizes) - next_idx,
        )
        for chunk in slice_by_cost(n_candidates):
            left_idx, right_idx = ranges(next_idx[chunk], n_candidates[chunk])
            a, b = values[chunk][left_idx], values[right_idx]
            within_distance = np.bitwise_count(a ^ b) <= distance
            yield a[within_distance], b[within_distance]
