"""Segmentation lattices over a subword vocabulary, with forward-backward inference."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from corated.llm.kernels.text import get_bytes_and_offsets, mark_run_starts

# Longer words are split into consecutive segments of this many bytes to bound the number of steps per pass.
SEGMENT_BYTES = 512


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of subword pieces. ``branches[i]`` encodes the edge into node ``i + 1`` as ``parent * 256 + byte``."""

    branches: np.ndarray
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> Vocabulary:
        """Build a vocabulary with ids in byte order, adding all single bytes so that any text can be tokenized."""
        all_pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(all_pieces)}
        prefixes = sorted(
            sorted(
                {piece[:end] for piece in all_pieces for end in range(len(piece) + 1)}
            ),
            key=len,
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        branches = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            branches,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes], np.int32),
            len(all_pieces),
        )

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, length and id of every piece in ``data``, limited to ``max_lengths`` at each position."""
        positions = np.arange(len(data))
        node = data.astype(np.int64) + 1
        matches = []
        while len(positions):
            length = len(matches) + 1
            piece_ids = self.piece_at[node]
            terminal_idx = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    positions[terminal_idx],
                    np.full(len(terminal_idx), length),
                    piece_ids[terminal_idx],
                )
            )
            active_idx = np.flatnonzero(max_lengths[positions] > length)
            positions = positions[active_idx]
            # Sorting the lookup keys makes the binary search several times faster.
            packed = np.sort(
                (node[active_idx] * 256 + data[positions + length]) << 32 | positions
            )
            positions = packed & 2**32 - 1
            branch = packed >> 32
            node = np.searchsorted(self.branches, branch, "right")
            matched_idx = np.flatnonzero(self.branches[node - 1] == branch)
            positions = positions[matched_idx]
            node = node[matched_idx]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """The segmentation lattice of a batch of space-prefixed words. Each edge is one ``piece`` in one ``word``."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, bounds = get_bytes_and_offsets(words)
        data = np.insert(data, bounds[:-1], ord(" "))
        bounds = bounds + np.arange(len(bounds))
        word_idx = np.repeat(np.arange(len(words)), np.diff(bounds))
        offset = (np.arange(len(data)) - bounds[word_idx]) % SEGMENT_BYTES
        segment_bounds = np.append(np.flatnonzero(offset == 0), len(data))
        segment_idx = np.cumsum(offset == 0) - 1
        positions, lengths, piece_ids = vocabulary.occurrences(
            data, segment_bounds[segment_idx + 1] - np.arange(len(data))
        )
        order = np.argsort(offset.astype(np.uint16)[positions], kind="stable")
        positions = positions[order]
        lengths = lengths[order]
        self.piece = piece_ids[order]
        # A segment of n bytes has n + 1 states. No two edges in a step share a start state or an end state.
        self._stretch = segment_idx[positions]
        self._stretch_word = word_idx[segment_bounds[:-1]]
        self._start = positions + self._stretch
        self._end = self._start + lengths
        self._first, self._last = (
            bound + np.arange(len(bound))
            for bound in (segment_bounds[:-1], segment_bounds[1:])
        )
        step_starts = np.flatnonzero(
            mark_run_starts(offset[positions], lengths)
        ).tolist()
        self._steps = list(map(slice, step_starts, [*step_starts[1:], len(positions)]))

    @property
    def word(self) -> np.ndarray:
        return self._stretch_word[self._stretch]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over its segmentations, given per-edge log probabilities."""
        forward = _forward_log_probabilities(
            log_probabilities, self._first, self._start, self._end, self._steps
        )
        return np.bincount(self._stretch_word, forward[self._last])

    def posteriors(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = _forward_log_probabilities(
            log_probabilities, self._first, self._start, self._end, self._steps
        )
        backward = _forward_log_probabilities(
            log_probabilities, self._last, self._end, self._start, self._steps[::-1]
        )
        log_joint = forward[self._start] + log_probabilities + backward[self._end]
        return np.exp(log_joint - forward[self._last][self._stretch])


def _forward_log_probabilities(
    scores: np.ndarray,
    initial_states: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    steps: list[slice],
) -> np.ndarray:
    """Run the forward algorithm, returning for each state the log total probability of all paths from an initial state."""
    log_alpha = np.full(max(sources.max(), targets.max()) + 1, -np.inf)
    log_alpha[initial_states] = 0
    for step in steps:
        current = log_alpha[targets[step]]
        incoming = log_alpha[sources[step]] + scores[step]
        log_alpha[targets[step]] = np.maximum(current, incoming) + np.log1p(
            np.exp(-np.minimum(np.abs(current - incoming), 40))
        )
    return log_alpha
