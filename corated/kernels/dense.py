"""Matrix operations on a single block of dense vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corated.kernels.arrays import UNITS, to_fixed_point

SIMILAR_PAIRS_SCHEMA = "a long, b long, similarity double"

# Single-precision products are only used to select candidate pairs; this margin far exceeds their rounding error.
MARGIN = 1e-3

# Banded or triangular products are computed in tiles of this many rows, skipping most of the unneeded entries.
TILE_ROWS = 200


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix with one row per array."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def compute_sign_signatures(vectors: pa.Array, normals: np.ndarray) -> pa.Array:
    """Compute each vector's signature. Bit d is set if its projection onto normal d is positive."""
    is_positive = as_matrix(vectors) @ normals > 0
    return pa.array(is_positive @ (1 << np.arange(normals.shape[1], dtype=np.int64)))


def solve_ridge(gram_matrices: pa.Array, penalties: np.ndarray, rank: int) -> pa.Array:
    """Return ridge regression ``weights`` and penalised loss ``minimum`` for each flattened Gram matrix of (x, y)."""
    systems = as_matrix(gram_matrices).reshape(-1, rank + 1, rank + 1)
    targets = systems[:, :rank, rank:]
    weights = np.linalg.solve(
        systems[:, :rank, :rank] + penalties[:, None, None] * np.eye(rank), targets
    )
    min_loss = systems[:, rank, rank] - np.sum(weights * targets, axis=(1, 2))
    return pa.StructArray.from_arrays(
        [as_arrays(weights), pa.array(min_loss)], ["weights", "minimum"]
    )


class UnitVectors:
    """The ``id`` and L2-normalised ``features`` columns of a block."""

    def __init__(self, block: pa.Table):
        self.ids = np.asarray(block["id"], np.int64)
        self.exact = _normalize_rows(as_matrix(block["features"]))
        self.rough = self.exact.astype(np.float32)

    def shortlist(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_idx = np.flatnonzero(
            self.rough[left] @ self.rough[right].T >= threshold - MARGIN
        )
        left_idx, right_idx = np.divmod(candidate_idx, max(len(right), 1))
        return left[left_idx], right[right_idx]

    def cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        chunks = np.array_split(np.arange(len(a)), len(a) // 2_000 + 1)
        dots = [
            np.einsum("ij,ij->i", self.exact[a[chunk]], self.exact[b[chunk]])
            for chunk in chunks
        ]
        return to_fixed_point(np.concatenate(dots)) / UNITS

    def verified_pairs(
        self, a: np.ndarray, b: np.ndarray, threshold: float
    ) -> pa.Table:
        similarity = self.cosines(a, b)
        is_similar = similarity >= threshold
        pair_ids = self.ids[a[is_similar]], self.ids[b[is_similar]]
        return pa.table(
            {
                "a": np.minimum(*pair_ids),
                "b": np.maximum(*pair_ids),
                "similarity": similarity[is_similar],
            }
        )

    def following_pairs(self, n_rows: int, window: int, threshold: float) -> pa.Table:
        """Find similar pairs between each of the first ``n_rows`` rows and the next ``window - 1``, tile by tile."""
        rows = np.arange(len(self.ids))
        candidates = [(rows[:0], rows[:0])]
        for start in range(0, n_rows, TILE_ROWS):
            end = min(start + TILE_ROWS, n_rows)
            a, b = self.shortlist(
                rows[start:end], rows[start : end + window], threshold
            )
            in_window = (a < b) & (b < a + window)
            candidates.append((a[in_window], b[in_window]))
        return self.verified_pairs(*map(np.concatenate, zip(*candidates)), threshold)


def find_window_pairs(block: pa.Table, window: int, threshold: float) -> pa.Table:
    """Find similar pairs between each ``is_own`` row and the next ``window - 1`` rows in ``rank`` order."""
    block = block.sort_by("rank")
    return UnitVectors(block).following_pairs(
        pc.sum(block["is_own"]).as_py(), window, threshold
    )


@dataclass(frozen=True)
class VectorQuantizer:
    """Scalar quantiser for unit vectors, using four bits per coordinate (an eighth of the float32 size).

    A random rotation is applied first, which makes the coordinates Gaussian and their errors independent.
    """

    dimensions: int
    seed: int

    # Optimal step size of a 16-level uniform quantiser for a standard Gaussian, and its mean squared error (Max 1960).
    STEP = 0.3352
    SQUARED_ERROR = 0.0115

    @property
    def margin(self) -> float:
        """Four standard deviations of the error in a cosine similarity estimated from sketches."""
        return 4 * math.sqrt(2 * self.SQUARED_ERROR / self.dimensions)

    def encode(self, vectors: pa.Array) -> pa.Array:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((self.dimensions,) * 2)
        )
        scaled = (
            _normalize_rows(as_matrix(vectors))
            @ rotation
            * math.sqrt(self.dimensions)
            / self.STEP
        )
        levels = np.pad(
            np.clip(np.floor(scaled) + 8, 0, 15).astype(np.uint8),
            ((0, 0), (0, self.dimensions % 2)),
        )
        return pa.array(map(bytes, levels[:, ::2] << 4 | levels[:, 1::2]), pa.binary())

    def decode(self, sketches: pa.ChunkedArray) -> np.ndarray:
        packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8)
        levels = np.column_stack([packed >> 4, packed & 15]).reshape(len(sketches), -1)[
            :, : self.dimensions
        ]
        return _normalize_rows(levels - np.float32(7.5))

    def candidates(self, tile: pa.Table, threshold: float, best_only: bool) -> pa.Table:
        """Return candidate pairs between a tile's left and right rows, or among all rows if ``is_left`` is null.

        With ``best_only``, keep only the ``b`` rows within the error margin of the best match for each left row ``a``.
        """
        ids = tile["id"].to_numpy()
        vectors = self.decode(tile["sketch"])
        left, right = (
            np.flatnonzero(tile["is_left"].fill_null(side).to_numpy() == side)
            for side in (True, False)
        )
        cosines = vectors[left] @ vectors[right].T
        cutoff = (
            cosines.max(axis=1, initial=threshold, keepdims=True)
            if best_only
            else threshold
        )
        left_idx, right_idx = np.divmod(
            np.flatnonzero(cosines >= cutoff - self.margin), max(len(right), 1)
        )
        pairs = pa.table({"a": ids[left[left_idx]], "b": ids[right[right_idx]]})
        return (
            pairs.filter(pc.less(pairs["a"], pairs["b"]))
            if tile["is_left"].null_count
            else pairs
        )


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH, which buckets vectors by their nearest random directions (Andoni et al. 2015).

    In each of ``tables`` hash tables, the bucket id concatenates ``levels`` hashes. Each hash encodes the nearest
    of ``directions`` random axes and the sign of the projection onto it.
    """

    dimensions: int
    directions: int
    levels: int
    tables: int
    seed: int

    MAX_DIRECTIONS = 512
    TRIALS = 20_000

    @classmethod
    def plan(
        cls,
        n_buckets: float,
        dimensions: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> CrossPolytopeHash:
        """Choose enough hash tables for a pair exactly at the threshold to collide with probability ``recall``."""
        if n_buckets <= 1:
            return cls(dimensions, directions=1, levels=0, tables=1, seed=seed)
        levels = math.ceil(math.log(n_buckets, 2 * cls.MAX_DIRECTIONS))
        directions = math.ceil(n_buckets ** (1 / levels) / 2)
        proj_a, noise = np.random.default_rng(seed).standard_normal(
            (2, cls.TRIALS, directions), np.float32
        )
        proj_b = threshold * proj_a + math.sqrt(1 - threshold**2) * noise
        collision_prob = min(
            np.mean(_nearest_signed_axis(proj_a) == _nearest_signed_axis(proj_b))
            ** levels,
            recall,
        )
        return cls(
            dimensions,
            directions,
            levels,
            math.ceil(math.log(1 - recall, 1 - collision_prob)),
            seed,
        )

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket id in every hash table."""
        matrix = as_matrix(vectors)
        buckets = np.zeros((len(matrix), self.tables), np.int64)
        for table, level in np.ndindex(self.tables, self.levels):
            axes = np.random.default_rng([self.seed, table, level]).standard_normal(
                (self.dimensions, self.directions)
            )
            buckets[:, table] = buckets[
                :, table
            ] * 2 * self.directions + _nearest_signed_axis(matrix @ axes)
        return as_arrays(buckets)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_signed_axis(projections: np.ndarray) -> np.ndarray:
    axis_idx = np.argmax(np.abs(projections), axis=1)
    return 2 * axis_idx + (projections[np.arange(len(axis_idx)), axis_idx] > 0)
