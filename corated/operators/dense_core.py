"""Extract the k-core of the rating matrix, where every user and item has enough ratings for neighbourhood methods."""

from __future__ import annotations

import math
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.kernels.graph import peel_low_degree_nodes
from corated.operators.components import connected_components
from corated.operators.ratings import KEY_COLUMNS, OTHER_SIDE, Side, explode_by_side
from corated.plans import limits
from corated.plans.skew import lookup_join, salt_large_groups
from corated.plans.storage import materialize, materialize_with_metrics

# Rating data usually converges in a few passes. At this interval, cascading removals are resolved in bulk.
PASSES_PER_SHORTCUT = 7

# Bulk peeling considers only nodes whose degree is below this multiple of ``min_cells``.
LOW_DEGREE_MULTIPLIER = 3


def dense_core(cells: DataFrame, min_cells: int = 5) -> DataFrame:
    """Return the largest subset of ``cells`` in which every user and item has at least ``min_cells`` cells.

    ``cells`` must be materialized and distinct. Nodes below the minimum degree are removed and their neighbours'
    degrees decremented until convergence. The cells are never rewritten: each pass reads the cells of the
    newly removed nodes and updates a degree table.
    """
    degrees = aggregate(explode_by_side(cells), ["side", "id"], n="count(*)")
    for iteration in count(1):
        degrees, metrics = materialize_with_metrics(
            degrees, "counts", weak=f"count_if(n < {min_cells})"
        )
        if not metrics["weak"]:
            return _join_cells_with_counts(
                _join_cells_with_counts(cells, degrees, "user"), degrees, "item"
            ).select(*KEY_COLUMNS)
        if iteration % PASSES_PER_SHORTCUT == 0:
            degrees = _peel_chains(cells, degrees, min_cells)
        removed_nodes = degrees.filter(f"n < {min_cells}")
        degree_updates = degrees.filter(f"n >= {min_cells}")
        for side, other_side in OTHER_SIDE.items():
            removed_cells = _join_cells_with_counts(
                cells, removed_nodes, side, at_most=metrics["weak"]
            )
            degree_updates = degree_updates.union(
                removed_cells.selectExpr(f"'{other_side}'", f"{other_side}_id", "-1L")
            )
        degrees = (
            aggregate(degree_updates, ["side", "id"], n="sum(n)", remains="max(n) > 0")
            .filter("remains")
            .drop("remains")
        )


def summarize_core_items(core: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each core item's user count within the core and overall."""
    core_counts = aggregate(core, ["item_id"], n_core_users="count(*)")
    return core_counts.join(
        aggregate(cells, ["item_id"], n_users="count(*)"), "item_id"
    )


def _peel_chains(cells: DataFrame, degrees: DataFrame, min_cells: int) -> DataFrame:
    """Zero the degree of nodes that are certain to be removed, so that a cascade does not take one pass per edge.

    Each connected component of low-degree users and items is peeled in one task, assuming all other cells remain.
    This is conservative and never removes a core node, so an oversized component can be split arbitrarily.
    """
    low_degree_nodes = degrees.filter(f"n < {LOW_DEGREE_MULTIPLIER * min_cells}")
    edges = _join_cells_with_counts(
        _join_cells_with_counts(cells, low_degree_nodes, "user"),
        low_degree_nodes,
        "item",
    )
    edges = materialize(
        with_sql_columns(
            edges, a="xxhash64('user', user_id)", b="xxhash64('item', item_id)"
        ),
        "fragile",
    )
    labelled_edges = lookup_join(
        edges, connected_components(edges).withColumnRenamed("node", "a"), "a"
    )

    def peel_component(component: pa.Table) -> pa.Table:
        return peel_low_degree_nodes(component, min_cells)

    salted_groups = salt_large_groups(
        materialize(labelled_edges, "pieces"), "label", "a", limits.SORTED_ROWS
    ).groupBy("label", "part")
    peeled_nodes = salted_groups.applyInArrow(
        peel_component, "side string, id long"
    ).selectExpr("*", "0L")
    return materialize(
        aggregate(degrees.union(peeled_nodes), ["side", "id"], n="min(n)"), "counts"
    )


def _join_cells_with_counts(
    cells: DataFrame, counts: DataFrame, side: Side, at_most: float = math.inf
) -> DataFrame:
    """Inner-join ``cells`` to ``counts`` on the given side's id, adding the count as ``n_user`` or ``n_item``."""
    side_counts = counts.filter(f"side = '{side}'").selectExpr(
        f"id AS {side}_id", f"n AS n_{side}"
    )
    return lookup_join(cells, side_counts, f"{side}_id", at_most=at_most)
