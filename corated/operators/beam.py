"""Approximate cosine similarity search using sorted signatures (Charikar 2002; Ravichandran et al. 2005).

Vectors separated by a small angle share most sign bits. Sorting by signature under several bit permutations
therefore places most such pairs close together at least once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.hyperplanes import Hyperplanes
from corated.functions.measures import COSINE
from corated.kernels.dense import (
    SIMILAR_PAIRS_SCHEMA,
    compute_sign_signatures,
    find_window_pairs,
)
from corated.operators.copies import DuplicateGroups, Links
from corated.operators.exact_join import find_prefix_candidates, verify_candidates
from corated.operators.pairs import canonical_pairs
from corated.operators.vectors import is_dense
from corated.plans import limits
from corated.plans.concurrency import run_concurrently
from corated.plans.ranking import add_row_numbers
from corated.plans.skew import lookup_join, repartition_for_parallelism
from corated.plans.storage import materialize


@dataclass(frozen=True)
class BeamSearch:
    """Search settings. A pair is a candidate if its ranks differ by less than ``neighbours`` in any ordering."""

    bits: int = 50
    orderings: int = 9
    neighbours: int = 200
    seed: int = 1

    def __post_init__(self) -> None:
        if self.orderings < 1 or self.neighbours < 1:
            raise ValueError("a search needs at least one ordering and one neighbour")

    @property
    def planes(self) -> Hyperplanes:
        return Hyperplanes(self.bits, self.seed)

    def widened(self, n_vectors: int, threshold: float, recall: float) -> BeamSearch:
        """Return a copy with a window wide enough to find a pair *at* the threshold with probability ``recall``.

        The pair must share a signature prefix long enough to narrow all vectors down to one window.
        """
        recall_per_ordering = 1 - (1 - recall) ** (1 / self.orderings)
        bit_match_prob = 1 - math.acos(threshold) / math.pi
        prefix_bits = (
            self.bits
            if bit_match_prob**self.bits >= recall_per_ordering
            else math.log(recall_per_ordering, bit_match_prob)
        )
        return replace(
            self, neighbours=max(self.neighbours, math.ceil(n_vectors / 2**prefix_bits))
        )


def hyperplane_signatures(
    vectors: DataFrame, planes: Hyperplanes = Hyperplanes()
) -> DataFrame:
    """Return (``id``, ``signature``) for each vector. Dense and sparse representations get the same signature."""
    if not is_dense(vectors):
        with_signs = with_sql_columns(vectors, signs=planes.sign_bits("dim"))
        return aggregate(
            with_signs, ["id"], signature=planes.signature("signs", "value")
        )

    @F.arrow_udf("long")
    def compute_signature(features: pa.Array) -> pa.Array:
        return compute_sign_signatures(features, planes.normals(len(features[0])))

    return vectors.select("id", compute_signature("features").alias("signature"))


def beam_ranks(signatures: DataFrame, search: BeamSearch) -> DataFrame:
    """Return each vector's ``rank`` in each ``ordering``, sorted by permuted signature and then by id."""
    planes = search.planes
    signatures = repartition_for_parallelism(signatures, "id")
    permutations = signatures.selectExpr(
        "*", f"posexplode({planes.bit_orders(search.orderings)}) AS (ordering, bits)"
    )
    keyed = permutations.selectExpr(
        "ordering", f"{planes.permuted('signature', 'bits')} AS key", "id"
    )
    return add_row_numbers(keyed, ["ordering"], ["key", "id"], "rank").drop("key")


def beam_candidates(
    signatures: DataFrame, search: BeamSearch = BeamSearch()
) -> DataFrame:
    """Return every candidate pair ``a`` < ``b`` with ``n_orderings``, the number of orderings that generate it.

    There are up to orderings x neighbours pairs per vector. The joins below never materialize the full set.
    """
    candidates = canonical_pairs(
        _window_join(beam_ranks(signatures, search), search.neighbours), "a", "b"
    )
    return aggregate(candidates, ["a", "b"], n_orderings="int(count(*))")


def dense_beam_pairs(
    vectors: DataFrame, threshold: float, search: BeamSearch = BeamSearch()
) -> DataFrame:
    """Return candidate pairs of dense vectors that meet the threshold, with ``similarity`` and ``n_orderings``.

    Each ordering is partitioned into blocks of consecutive ranks, each overlapping the next by one window. A vector
    is therefore shuffled about once per ordering rather than once per candidate.
    """
    window = search.neighbours
    block_size = max(limits.TILE_ROWS, window)
    ranked = lookup_join(
        beam_ranks(hyperplane_signatures(vectors, search.planes), search), vectors, "id"
    )
    blocks = with_sql_columns(
        with_sql_columns(ranked, block=_window_blocks_expr(window, block_size)),
        is_own=f"block = rank div {block_size}",
    )

    def find_block_pairs(block: pa.Table) -> pa.Table:
        return find_window_pairs(block, window, threshold)

    pairs = (
        repartition_for_parallelism(blocks, "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(find_block_pairs, SIMILAR_PAIRS_SCHEMA)
    )
    return aggregate(
        pairs, ["a", "b"], similarity="max(similarity)", n_orderings="int(count(*))"
    )


def compute_group_signatures(groups: DuplicateGroups, planes: Hyperplanes) -> DataFrame:
    """Compute one signature per group of identical sparse rows.

    Cells are repartitioned by id first, because shuffling their partial sums would move more data.
    """
    value_expr = "value" if groups.matrix.has_values else "1"
    vectors = groups.matrix.cells.hint("rebalance", "id").selectExpr(
        "id", "member AS dim", f"{value_expr} AS value"
    )
    return lookup_join(
        hyperplane_signatures(vectors, planes), groups.leaders, "id", "left_semi"
    )


def sparse_beam_links(
    groups: DuplicateGroups, threshold: float, search: BeamSearch = BeamSearch()
) -> Links:
    """Link the candidate pairs of sparse rows that meet the threshold. Duplicate rows share one rank.

    As in the exact join, prefix filtering joins rows only on their rarest members, which drops no pair that meets the
    threshold. The cost of a window is therefore independent of its width, and only pairs within a window are scored.
    """

    def compute_ranks() -> DataFrame:
        ranked = beam_ranks(compute_group_signatures(groups, search.planes), search)
        rank_exprs = ", ".join(
            f"max(rank) FILTER (WHERE ordering = {i})" for i in range(search.orderings)
        )
        return materialize(
            aggregate(ranked, ["id"], ranks=f"array({rank_exprs})"), "ranks"
        )

    ranks, pairs = run_concurrently(
        groups.matrix.spark,
        compute_ranks,
        lambda: find_prefix_candidates(groups, COSINE, threshold),
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            ranks.toDF(side, f"ranks_{side}"),
            side,
            at_most=groups.n_groups * search.orderings,
        )
    rank_diffs = (f"abs(ranks_a[{i}] - ranks_b[{i}])" for i in range(search.orderings))
    in_window = pairs.filter(
        " OR ".join(f"{diff} < {search.neighbours}" for diff in rank_diffs)
    )
    return verify_candidates(
        groups, in_window.drop("ranks_a", "ranks_b"), COSINE, threshold
    )


def _window_join(ranks: DataFrame, window: int) -> DataFrame:
    """Join each row to those in the next ``window - 1`` ranks, which are in the same block or the next."""

    def select_side(side: str, block_expr: str) -> DataFrame:
        return ranks.selectExpr(
            "ordering",
            f"id AS {side}",
            f"rank AS rank_{side}",
            f"{block_expr} AS block",
        )

    right = select_side("b", _window_blocks_expr(window, window))
    joined = select_side("a", f"rank div {window}").join(
        right.hint("merge"), ["ordering", "block"]
    )
    return joined.filter(f"rank_b - rank_a BETWEEN 1 AND {window - 1}")


def _window_blocks_expr(window: int, size: int) -> str:
    """Build SQL assigning a row to its block of ``size`` ranks, and the previous one if a window there covers it."""
    return f"explode(sequence(greatest(rank - {window - 1}, 0) div {size}, rank div {size}))"
