"""Similarity measures for sparse vectors, with the bounds used to prune candidate pairs in a join.

A vector's *mass* is its squared L2 norm, which for a set is its size. Likewise, the dot product of two sets is the
size of their intersection.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

DEFAULT_THRESHOLD = 0.5


def jaccard(shared: str, size_a: str, size_b: str) -> str:
    """Compute intersection size divided by union size, or null if both sets are empty."""
    return f"try_divide({shared}, {size_a} + {size_b} - {shared})"


def cosine(dot: str, mass_a: str, mass_b: str) -> str:
    """Compute the dot product divided by the product of the norms, or null if either norm is 0."""
    return f"try_divide({dot}, sqrt(double({mass_a}) * {mass_b}))"


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity function with lower bounds on the overlap that two vectors need to reach a threshold.

    The overlap must cover at least the fraction ``share_of_both`` of each vector's squared norm, and ``share_of_one``
    for at least one of the two. ``least_dot`` is the minimum dot product, given the two squared norms.
    """

    score: Callable[[str, str, str], str]
    share_of_both: Callable[[float], float]
    share_of_one: Callable[[float], float]
    least_dot: Callable[[float, str, str], str]


JACCARD = SimilarityMeasure(
    jaccard,
    share_of_both=lambda t: t,
    share_of_one=lambda t: 2 * t / (1 + t),
    least_dot=lambda t, size_a, size_b: f"{t / (1 + t)}d * ({size_a} + {size_b})",
)
COSINE = SimilarityMeasure(
    cosine,
    share_of_both=lambda t: t * t,
    share_of_one=lambda t: t,
    least_dot=lambda t, mass_a, mass_b: f"{t}d * sqrt(double({mass_a}) * {mass_b})",
)
