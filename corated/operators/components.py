"""Cluster similar items into the connected components of the similarity graph."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.measures import DEFAULT_THRESHOLD
from corated.kernels.graph import label_components
from corated.operators.jaccard import find_exact_jaccard_links
from corated.operators.matrix import materialize_set_cells
from corated.operators.pairs import to_directed_edges, canonical_pairs
from corated.plans import limits
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every ``node`` of the materialized edge list (``a``, ``b``).

    Uses randomised contraction (Bögeholz et al. 2020). Each iteration merges every node into its neighbour with the
    lowest hash, which shrinks any graph by a constant factor, so even a path graph takes a logarithmic number of
    iterations. Once at most ``limits.REMAINING_EDGES`` edges remain, they are labelled in a single task.
    """
    merge_mappings = []
    while True:
        hash_a, hash_b = (
            f"xxhash64({len(merge_mappings)}, {endpoint})" for endpoint in "ab"
        )
        min_hash_node = (
            f"min_by(if({hash_a} < {hash_b}, a, b), least({hash_a}, {hash_b}))"
        )
        merge_mappings.append(
            materialize(
                aggregate(to_directed_edges(edges), ["a"], label=min_hash_node).toDF(
                    "node", "label"
                ),
                "merges",
            )
        )
        contracted = _relabel(
            _relabel(edges.select("a", "b"), "a", merge_mappings[-1]),
            "b",
            merge_mappings[-1],
        ).filter("a != b")
        edges, n_edges = materialize_with_count(
            canonical_pairs(contracted, "a", "b").distinct(), "edges"
        )
        if n_edges <= limits.REMAINING_EDGES:
            break

    def label_remaining_nodes(remaining_edges: pa.Table) -> pa.Table:
        return label_components(remaining_edges)

    labels = edges.groupBy().applyInArrow(
        label_remaining_nodes, "node long, label long"
    )
    for mapping in reversed(merge_mappings):
        labels = materialize(_relabel(mapping, "label", labels), "labels")
    return labels


def similar_item_groups(
    interactions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each linked item with its group id (the smallest item id in the group), group size and degree."""
    links = find_exact_jaccard_links(
        materialize_set_cells(interactions), threshold
    ).stored()
    edges = links.groups.with_copies(to_directed_edges(links.table), "b")
    degrees = aggregate(
        edges,
        ["a"],
        n_links="sum(copies_b - int(a = b))",
        copies="max(if(a = b, copies_b, 1))",
    )
    labelled = _relabel(
        with_sql_columns(degrees, component="a"),
        "component",
        connected_components(links.table),
    )
    labelled = materialize(labelled.withColumnRenamed("a", "leader"), "components")
    components = aggregate(
        labelled, ["component"], group_id="min(leader)", group_size="sum(copies)"
    )
    items = lookup_join(
        links.groups.rows,
        lookup_join(labelled.drop("copies"), components, "component"),
        "leader",
    )
    return items.selectExpr("id AS item_id", "group_id", "group_size", "n_links")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(df, labels.toDF(column, "new_label"), column, "left")
    return with_sql_columns(
        joined, **{column: f"coalesce(new_label, {column})"}
    ).selectExpr(*df.columns)
