"""Array indexing and fixed-point helpers shared by the kernels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from corated.functions.numeric import SCORE_DECIMALS, ROUNDING_EPSILON

UNITS = 10**SCORE_DECIMALS

# Elements per vectorised batch: large enough to amortise call overhead, small enough to fit in the CPU cache.
STEP = 200_000


def slice_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Split a sequence into consecutive slices with a total cost of about ``STEP`` each."""
    starts = np.flatnonzero(np.diff(np.cumsum(costs) // STEP, prepend=-1))
    return map(slice, starts, [*starts[1:], len(costs)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate index ranges. Return each element's range id and the concatenated indices."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Convert scores to integers in units of 1 / ``UNITS``, with the same rounding as the SQL helper ``round_to``."""
    return np.rint(values * UNITS + np.sign(values) * ROUNDING_EPSILON).astype(np.int64)
