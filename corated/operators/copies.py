"""Deduplicate identical matrix rows, so that each duplicate group is searched once instead of pair by pair."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.operators.matrix import SparseMatrix
from corated.operators.pairs import to_directed_edges, canonical_pairs
from corated.plans import limits
from corated.plans.ranking import top_k
from corated.plans.skew import lookup_join, salted_join
from corated.plans.storage import materialize, materialize_with_metrics

FINGERPRINT_COLUMNS = ("n", "hash_0", "hash_1")

# Each member flips one bit of a 128-bit sketch. The Hamming distance between two sketches is a lower bound on
# the size of the rows' symmetric difference.
SKETCH_AGGREGATES = {
    f"sketch_{word}": f"bit_xor(if(getbit(hash(member), 6) = {word}, 1L << hash(member), 0))"
    for word in (0, 1)
}


def content_hashes(columns_sql: str, seed: int = 0) -> dict[str, str]:
    """Return SQL expressions for the two 64-bit halves of a 128-bit hash of the given columns."""
    return {
        f"hash_{half}": f"xxhash64({2 * seed + half}, {columns_sql})" for half in (0, 1)
    }


def dedup_aggregates(columns_sql: str = "member", seed: int = 0) -> dict[str, str]:
    """Return the per-row hash and sketch aggregates required by ``DuplicateGroups.among`` and the similarity joins."""
    return {
        name: f"bit_xor({hash_expr})"
        for name, hash_expr in content_hashes(columns_sql, seed).items()
    } | SKETCH_AGGREGATES


@dataclass(frozen=True)
class DuplicateGroups:
    """Groups of identical rows in a matrix.

    ``rows`` holds each row's ``id``, ``n``, ``mass`` and sketch, plus its group's ``leader`` (the smallest id) and
    size (``copies``). Rows are fingerprinted by their size and a 128-bit hash. The hash is an XOR of the cell
    hashes, so it supports map-side aggregation and works for rows of any length.
    """

    matrix: SparseMatrix
    rows: DataFrame
    n_groups: int
    most_copies: int

    @classmethod
    def of(
        cls, cells: DataFrame, min_size: int = 1, seed: int = 0, **aggregates: str
    ) -> DuplicateGroups:
        """Group identical rows with at least ``min_size`` cells, passing ``cells`` and ``aggregates`` to ``SparseMatrix.of``."""
        columns_sql = ", ".join(column for column in cells.columns if column != "id")
        return cls.among(
            SparseMatrix.of(cells, **dedup_aggregates(columns_sql, seed), **aggregates),
            min_size,
        )

    @classmethod
    def among(cls, matrix: SparseMatrix, min_size: int = 1) -> DuplicateGroups:
        """Group the duplicates in a matrix whose ``rows`` already include ``FINGERPRINT_COLUMNS``."""
        stat_columns = [
            column
            for column in ("n", "mass", *SKETCH_AGGREGATES)
            if column in matrix.rows.columns
        ]
        eligible = matrix.rows.filter(f"n >= {min_size}")
        groups = aggregate(
            eligible, FINGERPRINT_COLUMNS, leader="min(id)", copies="count(*)"
        )
        grouped = lookup_join(
            eligible, groups, FINGERPRINT_COLUMNS, at_most=matrix.n_rows
        )
        rows, metrics = materialize_with_metrics(
            grouped.selectExpr("id", *stat_columns, "leader", "copies"),
            "groups",
            n_groups="count_if(id = leader)",
            most_copies="max(copies)",
        )
        return cls(matrix, rows, **metrics)

    @property
    def leaders(self) -> DataFrame:
        return self.rows.filter("id = leader")

    def first_copies(self, k: int) -> DataFrame:
        """Return ``rows`` limited to the ``k`` smallest ids per group, since ties are broken by smallest id."""
        return (
            self.rows
            if self.most_copies <= k
            else top_k(self.rows, ["leader"], ["id"], k)
        )

    def with_copies(self, links: DataFrame, endpoint: str) -> DataFrame:
        """Add ``copies_<endpoint>``, the group size of each leader in the ``endpoint`` column."""
        return lookup_join(
            links,
            self.rows.selectExpr(f"id AS {endpoint}", f"copies AS copies_{endpoint}"),
            endpoint,
        )

    def expand(
        self, links: DataFrame, endpoint: str, rows: DataFrame | None = None
    ) -> DataFrame:
        """Expand each leader in the ``endpoint`` column to the ids in its group, optionally restricted to ``rows``."""
        rows = self.rows if rows is None else rows
        duplicates = rows.selectExpr(
            f"leader AS {endpoint}", "id AS copy_id", f"copies AS copies_{endpoint}"
        )
        if self.most_copies <= limits.TASK_COPIES:
            expanded = lookup_join(links, duplicates, endpoint)
        else:
            n_salts = f"ceil(copies_{endpoint} / {limits.TASK_COPIES})"
            expanded = salted_join(
                duplicates,
                self.with_copies(links, endpoint),
                [endpoint],
                n_salts,
                by=["copy_id"],
            )
        return expanded.selectExpr(
            *(
                f"copy_id AS {endpoint}" if name == endpoint else name
                for name in links.columns
            )
        )

    def inner_links(self) -> DataFrame:
        """Return a self-link for each group with more than one row."""
        return self.leaders.filter("copies > 1").selectExpr(
            "id AS a", "id AS b", "1d AS similarity", "n AS n_shared"
        )

    def nearest(self, edges: DataFrame, k: int) -> DataFrame:
        """Return each row's ``k`` nearest neighbours from directed edges between leaders, breaking ties by smallest id.

        The top ``k + 1`` are computed once per group, leaving room to drop each row's match with itself.
        """
        order_by = ["similarity DESC", "b"]
        candidates = self.expand(edges, "b", self.first_copies(k + 1))
        neighbours = self.expand(top_k(candidates, ["a"], order_by, k + 1), "a")
        return top_k(neighbours.filter("a != b"), ["a"], order_by, k)


@dataclass(frozen=True)
class Links:
    """Pairs of similar rows, represented as links between duplicate groups.

    ``table`` holds the leaders ``a`` <= ``b``, ``similarity`` and ``n_shared``. A group with more than one row has a
    self-link. Reports and top-k queries use the links directly; only listing all pairs requires a full expansion.
    """

    groups: DuplicateGroups
    table: DataFrame

    @classmethod
    def between(cls, groups: DuplicateGroups, leader_pairs: DataFrame) -> Links:
        """Combine the similar pairs of distinct leaders with the groups' self-links."""
        self_links = groups.inner_links()
        return cls(
            groups, leader_pairs.selectExpr(*self_links.columns).union(self_links)
        )

    def stored(self) -> Links:
        return replace(self, table=materialize(self.table, "links"))

    def pairs(self) -> DataFrame:
        """Return each pair of similar rows once, with ``a`` < ``b``."""
        expanded = self.groups.expand(
            self.groups.expand(with_sql_columns(self.table, inside="a = b"), "a"), "b"
        )
        return canonical_pairs(expanded.filter("a < b OR NOT inside"), "a", "b").drop(
            "inside"
        )

    def edges(self, sources: DataFrame | None = None) -> DataFrame:
        """Return each similar pair in both directions, optionally only where ``a`` is an ``id`` in ``sources``."""
        source_rows = (
            None
            if sources is None
            else lookup_join(self.groups.rows, sources, "id", "left_semi")
        )
        return self.groups.expand(
            self.groups.expand(to_directed_edges(self.table), "a", source_rows), "b"
        ).filter("a != b")

    def counted(self) -> DataFrame:
        """Return the links with ``n_pairs``, the number of row pairs each link represents."""
        n_pairs = (
            "if(a = b, copies_a * (copies_a - 1) div 2, copies_a * copies_b) AS n_pairs"
        )
        links_with_sizes = self.groups.with_copies(
            self.groups.with_copies(self.table, "a"), "b"
        )
        return links_with_sizes.selectExpr(*self.table.columns, n_pairs)
