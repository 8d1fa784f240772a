"""Utilities for unordered pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.measures import DEFAULT_THRESHOLD

PAIR_COLUMNS = ("item_a", "item_b")


def canonical_pairs(
    pairs: DataFrame, a: str = "item_a", b: str = "item_b"
) -> DataFrame:
    """Put the numerically smaller id first in each pair, dropping rows with a null id."""
    valid_pairs = pairs.filter(f"{a} IS NOT NULL AND {b} IS NOT NULL")
    return with_sql_columns(
        valid_pairs, **{a: f"least({a}, {b})", b: f"greatest({a}, {b})"}
    )


def pair_set(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered item pairs, counting the occurrences of each in ``n_listed``."""
    return aggregate(canonical_pairs(pairs), PAIR_COLUMNS, n_listed="count(*)")


def normalize_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct unordered item pairs, excluding self-pairs."""
    return pair_set(pairs.filter("item_a != item_b")).select(*PAIR_COLUMNS)


def to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand each (``a``, ``b``) pair into two directed edges, or one for a self-loop."""
    directed = pairs.selectExpr(
        "*", "explode(if(a = b, array(false), array(false, true))) AS reversed"
    )
    return with_sql_columns(
        directed, a="if(reversed, b, a)", b="if(reversed, a, b)"
    ).drop("reversed")


def rename_pair_columns(pairs: DataFrame, prefix: str = "item") -> DataFrame:
    """Rename ``a`` and ``b`` to ``<prefix>_a`` and ``<prefix>_b``, and move them to the front."""
    other_columns = (column for column in pairs.columns if column not in ("a", "b"))
    return pairs.selectExpr(f"a AS {prefix}_a", f"b AS {prefix}_b", *other_columns)


def filter_similar(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Keep the pairs whose similarity is at or above the threshold."""
    return pairs.filter(f"similarity >= {threshold}d")


def sort_pairs(
    pairs: DataFrame, a: str = "item_a", b: str = "item_b", *tiebreakers: str
) -> DataFrame:
    """Sort globally by both ids in numeric order, then by the ``tiebreakers`` columns."""
    return pairs.orderBy(a, b, *tiebreakers)
