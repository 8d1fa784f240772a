"""Exact top-k dot products over sparse vectors with a block-max inverted index (Ding and Suel 2011)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from corated.kernels.arrays import ranges
from corated.llm.kernels.text import mark_run_starts

BLOCK_ROWS = 32

# Round scores so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 9


class SparseRows(NamedTuple):
    """The non-zero entries of ``n_rows`` vectors in COO format, sorted by row and then by term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_rows: int

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1)).tolist()
        return (
            (self.terms[row_slice], self.values[row_slice])
            for row_slice in map(slice, offsets[:-1], offsets[1:])
        )


class BlockMaxIndex:
    """An inverted index that splits posting lists into segments by row block and stores each segment's maximum."""

    def __init__(self, vectors: SparseRows, n_terms: int):
        order = np.argsort(vectors.terms, kind="stable")
        self._rows = vectors.rows[order]
        terms = vectors.terms[order]
        self._values = vectors.values[order]
        self._starts = np.flatnonzero(mark_run_starts(terms, self._rows // BLOCK_ROWS))
        self._lengths = np.diff(self._starts, append=len(order))
        self._blocks = self._rows[self._starts] // BLOCK_ROWS
        self._largest = np.maximum.reduceat(self._values, self._starts)
        self._cuts_of = np.searchsorted(terms[self._starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, values: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, and their scores. Ties go to the lower row index.

        Blocks are scored in descending order of upper bound until no remaining bound reaches the k-th score.
        """
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        if not len(terms):
            return top_rows, scores
        term_idx, segments = ranges(
            self._cuts_of[terms], self._cuts_of[terms + 1] - self._cuts_of[terms]
        )
        query_weights = values[term_idx]
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._largest[segments])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 4
        while len(pending):
            in_batch = np.isin(blocks, pending[:batch_size], kind="table")
            segment_idx, postings = ranges(
                self._starts[segments[in_batch]], self._lengths[segments[in_batch]]
            )
            rows, row_idx = np.unique(self._rows[postings], return_inverse=True)
            products = np.bincount(
                row_idx, query_weights[in_batch][segment_idx] * self._values[postings]
            ).round(_DECIMALS)
            top_rows = np.append(top_rows, rows)
            scores = np.append(scores, products)
            top_idx = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[top_idx]
            scores = scores[top_idx]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            if len(top_rows) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return top_rows, scores
