"""SQL expressions for double-precision arithmetic."""

from __future__ import annotations

# Weights and scores are compared at this precision so that summation order does not affect tie-breaking.
SCORE_DECIMALS = 9

# Fraction of the last decimal place added to round ties away from zero, even with floating-point error.
ROUNDING_EPSILON = 1e-4


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def round_to(value: str, decimals: int = SCORE_DECIMALS) -> str:
    """Round half away from zero, without the decimal conversion that makes Spark's ``round`` slow.

    Adding 0 normalises -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return f"(rint(({value}) * {scale}d + sign({value}) * {ROUNDING_EPSILON}d) / {scale}d + 0d)"


def stretch(value: str, min_value: str, max_value: str, low: float, high: float) -> str:
    """Min-max scale a value from [min_value, max_value] to [low, high]; null if the input range has zero width.

    The operands are halved so that the width of the range cannot overflow.
    """
    return f"try_divide({value} / 2 - {min_value} / 2, {max_value} / 2 - {min_value} / 2) * {high - low}d + {low}d"
