"""MinHash signatures and LSH banding (Broder 1997; Leskovec, Rajaraman and Ullman, chapter 3)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

# The classic family hashes x to (a * x + b) mod 2777. The last hash of a signature has a = 3 and b = 1,
# and both increase by one for each earlier position.
CLASSIC_MODULUS = 2777
CLASSIC_LAST_MULTIPLIER = 3
CLASSIC_LAST_INCREMENT = 1


@dataclass(frozen=True)
class MinHash:
    """Settings and SQL expression builders for MinHash signatures and LSH bands.

    ``family``: ``"classic"`` is the small linear family above, under which ids that differ by 2777 always
    collide. ``"seeded"`` derives independent 64-bit hashes from ``seed`` and suits any id space.

    ``band_index``: ``"position"`` indexes bands in order. ``"first_match"`` gives a band the index of the
    signature's first band with the same values, so duplicate bands count once.
    """

    num_hashes: int = 20
    bands: int = 10
    family: Literal["classic", "seeded"] = "classic"
    band_index: Literal["position", "first_match"] = "position"
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.bands <= self.num_hashes or self.num_hashes % self.bands:
            raise ValueError(
                f"{self.num_hashes} hashes cannot be cut into {self.bands} equal bands"
            )
        if self.family not in ("classic", "seeded"):
            raise ValueError(f"unknown hash family {self.family!r}")
        if self.band_index not in ("position", "first_match"):
            raise ValueError(f"unknown band index {self.band_index!r}")

    def signature(self, member: str) -> str:
        """Aggregate a group's members into a signature. Only the partial minima are shuffled."""
        return f"array({', '.join(self._minima(member))})"

    def buckets(self, signature: str) -> str:
        """Split a signature into an array of bands, each holding its hash values."""
        return self._per_band(
            "array", [f"{signature}[{position}]" for position in range(self.num_hashes)]
        )

    def hashed_buckets(self, member: str) -> str:
        """Aggregate a group's members directly into buckets, hashing each band to a compact numeric join key."""
        return self._per_band("xxhash64", self._minima(member))

    def share_a_bucket(self, buckets_a: str, buckets_b: str) -> str:
        """Check whether two bucket arrays have a band with the same index and values."""
        if self.band_index == "position":
            return f"({' OR '.join(f'{buckets_a}[{band}] = {buckets_b}[{band}]' for band in range(self.bands))})"
        return f"exists({buckets_a}, x -> array_position({buckets_a}, x) = array_position({buckets_b}, x))"

    def _per_band(self, sql_function: str, values: list[str]) -> str:
        band_size = self.num_hashes // self.bands
        bands = (
            ", ".join(values[start : start + band_size])
            for start in range(0, self.num_hashes, band_size)
        )
        return f"array({', '.join(f'{sql_function}({band})' for band in bands)})"

    def _minima(self, member: str) -> list[str]:
        return [
            f"min({self._hash(member, position)})"
            for position in range(self.num_hashes)
        ]

    def _hash(self, member: str, position: int) -> str:
        if self.family == "seeded":
            return f"xxhash64(xxhash64({self.seed}L, {position}), bigint({member}))"
        steps = self.num_hashes - 1 - position
        reduced = f"pmod(bigint({member}), {CLASSIC_MODULUS})"
        return f"({CLASSIC_LAST_MULTIPLIER + steps} * {reduced} + {CLASSIC_LAST_INCREMENT + steps}) % {CLASSIC_MODULUS}"


def merge_signatures(signature_a: str, signature_b: str) -> str:
    """Merge the signatures of two sets into the signature of their union."""
    return f"zip_with({signature_a}, {signature_b}, (x, y) -> least(x, y))"


def signature_agreement(signature_a: str, signature_b: str) -> str:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    return f"size(array_remove(zip_with({signature_a}, {signature_b}, (x, y) -> x = y), false)) / size({signature_a})"
