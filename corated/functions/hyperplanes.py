"""Sign signatures from random hyperplanes, and bit orders to sort them by (Charikar 2002).

Everything random is derived from MD5 digests of the seed, so signatures can be compared across runs, clusters
and engines.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np

# Bit d of the first 15 hex digits of md5("<seed>:<dimension>") is the sign of hyperplane d in a dimension.
HEX_DIGITS = 15
MAX_BITS = 4 * HEX_DIGITS


@dataclass(frozen=True)
class Hyperplanes:
    """``bits`` hyperplanes whose normals have entries of +1 and -1."""

    bits: int = 50
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.bits <= MAX_BITS:
            raise ValueError(f"a signature has 1 to {MAX_BITS} bits, not {self.bits}")

    def sign_bits(self, dimension: str) -> str:
        """The signs of all hyperplanes in one dimension, as the bits of a number."""
        return f"bigint(conv(left(md5(concat('{self.seed}:', {dimension})), {HEX_DIGITS}), 16, 10))"

    def signature(self, sign_bits: str, value: str) -> str:
        """Aggregate a sparse vector's entries to its signature: bit d says that it lies above hyperplane d."""
        projections = (
            f"sum(if({sign_bits} & {1 << bit}L = 0, -{value}, {value}))"
            for bit in range(self.bits)
        )
        return _balanced_bitwise_or(
            [
                f"if({total} > 0, {1 << bit}L, 0L)"
                for bit, total in enumerate(projections)
            ]
        )

    def normals(self, dimensions: int) -> np.ndarray:
        """The same signs as a dimensions x bits matrix, for dense vectors."""
        signs = np.array(
            [
                int(_md5(self.seed, dimension)[:HEX_DIGITS], 16)
                for dimension in range(dimensions)
            ]
        )
        return 2.0 * (signs[:, None] >> np.arange(self.bits) & 1) - 1

    def bit_orders(self, orderings: int) -> str:
        """An array with one permutation for each ordering: what each value of each hex digit becomes under it."""

        def table(ordering: int) -> str:
            highest_first = sorted(
                range(self.bits), key=partial(_md5, self.seed, ordering)
            )
            moved = {
                bit: 1 << place for place, bit in enumerate(reversed(highest_first))
            }
            digits = (
                value << shift
                for shift in range(0, self.bits, 4)
                for value in range(16)
            )
            return _array(
                f"{sum(new for bit, new in moved.items() if digit >> bit & 1)}L"
                for digit in digits
            )

        return _array(map(table, range(orderings)))

    def permuted(self, signature: str, bit_order: str) -> str:
        """The number that a signature's bits spell when read in one of the ``bit_orders``."""
        entries = (
            f"{4 * shift} + int(shiftright({signature}, {shift}) & 15)"
            for shift in range(0, self.bits, 4)
        )
        return _balanced_bitwise_or([f"{bit_order}[{entry}]" for entry in entries])


def _md5(*parts: int) -> str:
    return hashlib.md5(
        ":".join(map(str, parts)).encode(), usedforsecurity=False
    ).hexdigest()


def _array(elements) -> str:
    return f"array({', '.join(map(str, elements))})"


def _balanced_bitwise_or(terms: list[str]) -> str:
    """A balanced tree, which the analyser resolves much faster than a chain."""
    half = len(terms) // 2
    return (
        f"({_balanced_bitwise_or(terms[:half])} | {_balanced_bitwise_or(terms[half:])})"
        if half
        else terms[0]
    )
