"""Neighbour weights computed from sums over the co-rated entries of two rating vectors.

The inputs are the columns ``n_shared``, ``sum_a``, ``sum_b``, ``sum_aa``, ``sum_bb`` and ``sum_ab``, where ``a``
is the prediction target and ``b`` its neighbour. These sums are exact for whole- and half-star ratings, so zero
variance is detected regardless of summation order.
"""

from __future__ import annotations

from typing import Literal

from corated.functions.numeric import round_to

Weight = Literal["pearson", "scaled"]

WEIGHT_FORMULAS = {
    "pearson": "try_divide(centred_ab, sqrt(centred_aa) * sqrt(centred_bb))",
    "scaled": "try_divide(centred_ab, sqrt(centred_bb)) * sqrt(centred_aa)",
}

# Relative differences this small are floating-point error from ratings such as 3.3.
CANCELLATION_TOLERANCE = 1e-13

_PRODUCTS = ("aa", "bb", "ab")


def centred_sums_on_shared_means() -> dict[str, str]:
    """Return sums of products with each vector centred on its mean over co-rated entries (Resnick et al. 1994)."""
    return {f"centred_{x}{y}": _centred_sum_expr(x, y) for x, y in _PRODUCTS}


def centred_sums_on_means(mean_a: str, mean_b: str) -> dict[str, str]:
    """Return sums of products centred on the given means, e.g. each vector's overall mean (Sarwar et al. 2001)."""
    shift = {
        x: difference_with_tolerance(f"try_divide(sum_{x}, n_shared)", mean)
        for x, mean in zip("ab", (mean_a, mean_b))
    }
    return {
        f"centred_{x}{y}": f"{_centred_sum_expr(x, y)} + n_shared * {shift[x]} * {shift[y]}"
        for x, y in _PRODUCTS
    }


def weight_expr(kind: Weight) -> str:
    """Compute the weight from centred sums, or 0 if the vectors do not overlap or either has zero variance.

    ``"pearson"`` is the Pearson correlation. ``"scaled"`` multiplies by the norm of ``a`` instead of dividing by it,
    which favours neighbours that overlap where ``a`` varies most; it is unbounded and asymmetric.
    """
    if kind not in WEIGHT_FORMULAS:
        raise ValueError(f"unknown weight {kind!r}")
    return round_to(f"zeroifnull({WEIGHT_FORMULAS[kind]})")


def difference_with_tolerance(left: str, right: str) -> str:
    """Compute ``left - right``, or exactly 0 if the relative difference is within ``CANCELLATION_TOLERANCE``."""
    return f"if(abs({left} - {right}) > abs({left}) * {CANCELLATION_TOLERANCE}d, {left} - {right}, 0d)"


def _centred_sum_expr(x: str, y: str) -> str:
    numerator = difference_with_tolerance(
        f"n_shared * sum_{x}{y}", f"sum_{x} * sum_{y}"
    )
    return (
        f"try_divide({f'greatest({numerator}, 0d)' if x == y else numerator}, n_shared)"
    )
