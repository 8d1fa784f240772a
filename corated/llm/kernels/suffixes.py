"""Suffix arrays, longest common prefix (LCP) arrays, sorted-run merging, and anchor hashes for sharding text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from corated.llm.kernels.text import mark_run_starts

# Kasai's algorithm scans the text sequentially. To vectorize it, blocks of this length are scanned in lockstep.
_LANE = 32

# Anchors are computed for this many positions at a time so that the arrays fit in the CPU cache.
_SLICE = 32_768

_MIXER = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(2**32 - 1)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data`` sorted by their first ``depth`` bytes, breaking ties by position.

    Uses prefix doubling as refined by Larsson and Sadakane (2007): a group of equal suffixes is ranked by its
    index in the array, and singleton groups are skipped in later rounds.
    """
    bits = len(data).bit_length()
    prefix_length = min(depth, (63 - bits) // 8)
    prefixes = (
        _read_64bit_windows(data, ">u8") >> np.uint64(64 - 8 * prefix_length)
    ).view(np.int64)
    slots = np.arange(len(data))
    keys, suffixes = _sort_pairs(prefixes, slots, bits)
    order = suffixes.copy()
    ranks = np.zeros(len(data) + depth, np.int32)
    for step in _doubling_steps(prefix_length, depth):
        is_start = mark_run_starts(keys)
        groups = np.maximum.accumulate(slots * is_start)
        ranks[suffixes] = groups + 1
        unsorted = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys, suffixes = _sort_pairs(
            groups[unsorted] << bits | ranks[step:][suffixes], suffixes, bits
        )
        order[slots] = suffixes
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``depth`` (Kasai et al. 2001).

    The LCP drops by at most one from one text position to the next, so each comparison resumes from that bound.
    The text is treated as zero-padded.
    """
    size = len(data)
    windows = _read_64bit_windows(np.pad(data, (0, depth)), "<u8")
    ranks = np.full(size + 1, size)
    ranks[order] = np.arange(size)
    predecessors = order[ranks[:size] - 1]
    # Suffixes tied at ``depth`` may swap order once their first byte is dropped; the LCP cannot be reused then.
    can_reuse = ranks[predecessors + 1] < ranks[1:]
    lcp = np.zeros(size, np.int32)
    block_lcp = np.zeros(size // _LANE + 1, np.int64)
    for step in range(min(_LANE, size)):
        positions = np.arange(step, size, _LANE)
        prev_positions = predecessors[step::_LANE].copy()
        block_lcp = block_lcp[: len(positions)]
        active_idx = np.arange(len(positions))
        while len(active_idx):
            length = block_lcp[active_idx]
            diff_bits = (
                windows[positions[active_idx] + length]
                ^ windows[prev_positions[active_idx] + length]
            )
            length += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            block_lcp[active_idx] = np.minimum(length, depth)
            active_idx = active_idx[(diff_bits == 0) & (length < depth)]
        lcp[step::_LANE] = block_lcp
        block_lcp = np.maximum(block_lcp - 1, 0) * can_reuse[step::_LANE]
    lcp[order[:1]] = 0
    return lcp[order]


class SortedRun(NamedTuple):
    """Distinct, equal-length ``strings`` in ascending order, each with its location as a row of ``places``."""

    strings: np.ndarray
    places: np.ndarray

    def merge(self, other: SortedRun) -> tuple[SortedRun, np.ndarray]:
        """Merge two runs by binary search. Duplicates keep their earlier location; the later ones are also returned."""
        insert_idx = np.searchsorted(self.strings, other.strings)
        in_both = (
            self.strings[np.minimum(insert_idx, len(self.strings) - 1)] == other.strings
        )
        left_locations = self.places[insert_idx[in_both]]
        right_locations = other.places[in_both]
        first_diff = (left_locations != right_locations).argmax(axis=1, keepdims=True)
        left_is_earlier = np.take_along_axis(
            left_locations < right_locations, first_diff, axis=1
        )
        locations = self.places.copy()
        locations[insert_idx[in_both]] = np.where(
            left_is_earlier, left_locations, right_locations
        )
        merged = SortedRun(
            np.insert(self.strings, insert_idx[~in_both], other.strings[~in_both]),
            np.insert(locations, insert_idx[~in_both], other.places[~in_both], axis=0),
        )
        return merged, np.where(left_is_earlier, right_locations, left_locations)


def find_anchor_spans(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[dict[str, np.ndarray]]:
    """Assign each ``length``-byte window an anchor: the minimum hash of its substrings of about a third that length.

    Equal windows have equal anchors, as do most adjacent ones (winnowing; Schleimer, Wilkerson and Aiken 2003).
    Yields batches of spans: in the text at index ``row``, the windows starting in [``first``, ``beyond``) share
    ``anchor``, which occurs there ``n`` times.
    """
    anchor_bytes = max(1, length // 3 - 1)
    for offset in range(0, len(data) - length + 1, _SLICE):
        hashes = hash_substrings(
            data[offset : offset + _SLICE + length - 1], anchor_bytes
        )
        minimizers = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, length - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        is_start = mark_run_starts(minimizers)
        is_start[
            bounds[slice(*np.searchsorted(bounds, [offset, offset + len(minimizers)]))]
            - offset
        ] = True
        starts = np.flatnonzero(is_start) + offset
        rows = np.searchsorted(bounds, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], offset + len(minimizers)),
            bounds[rows + 1] - length + 1,
        )
        anchors = hashes[minimizers[is_start] & _LOW_HALF].view(np.int64)
        rows, anchors, starts, ends = (
            column[starts < ends] for column in (rows, anchors, starts, ends)
        )
        is_start = mark_run_starts(rows, anchors)
        yield {
            "row": rows[is_start],
            "anchor": anchors[is_start],
            "first": (starts - bounds[rows])[is_start].astype(np.int32),
            "beyond": (ends - bounds[rows])[np.roll(is_start, -1)].astype(np.int32),
            "n": np.diff(np.flatnonzero(is_start), append=len(is_start)).astype(
                np.int32
            ),
        }


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring of ``data``."""
    prefix_length = min(8, length)
    hashes = _read_64bit_windows(data, "<u8")[
        : len(data) - prefix_length + 1
    ] << np.uint64(64 - 8 * prefix_length)
    for step in _doubling_steps(prefix_length, length):
        hashes = _mix_bits(hashes[:-step]) + hashes[step:]
    return _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(29)) * _MIXER


def _doubling_steps(current_length: int, target_length: int) -> Iterator[int]:
    """Yield increments that repeatedly double ``current_length``, capping the last to end at ``target_length``."""
    while current_length < target_length:
        yield min(current_length, target_length - current_length)
        current_length *= 2


def _read_64bit_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read the eight bytes at each position as one integer, zero-padding past the end."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(8, np.uint8)), strides=1
    ).astype(np.uint64)


def _sort_pairs(
    keys: np.ndarray, positions: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then position. Packs both into one integer when they fit, which is several times faster."""
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.lexsort((positions, keys))
        return keys[order], positions[order]
    packed = keys << bits | positions
    packed.sort()
    return packed >> bits, packed & (1 << bits) - 1
