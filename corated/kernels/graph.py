"""Graph algorithms on a single block of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from corated.kernels.arrays import ranges


def label_components(edges: pa.Table) -> pa.Table:
    """Return each ``node`` of the edges (``a``, ``b``) with the smallest id in its connected component as ``label``."""
    endpoints = np.concatenate(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], dtype=np.int64
    )
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    a, b = node_idx.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        crosses_components = parent[a] != parent[b]
        a = parent[a[crosses_components]]
        b = parent[b[crosses_components]]
    return pa.table({"node": nodes, "label": nodes[parent]})


def peel_low_degree_nodes(edges: pa.Table, min_degree: int) -> pa.Table:
    """Return the nodes (``side``, ``id``) removed by k-core peeling with k = ``min_degree``.

    Initial degrees come from the ``n_user`` and ``n_item`` columns.
    """
    users, first_user_row, user_idx = np.unique(
        edges["user_id"].to_numpy(), return_index=True, return_inverse=True
    )
    items, first_item_row, item_idx = np.unique(
        edges["item_id"].to_numpy(), return_index=True, return_inverse=True
    )
    degrees = np.append(
        edges["n_user"].to_numpy()[first_user_row],
        edges["n_item"].to_numpy()[first_item_row],
    )
    endpoints = np.append(user_idx, item_idx + len(users))
    neighbours = np.roll(endpoints, len(edges))[np.argsort(endpoints)]
    local_degrees = np.bincount(endpoints)
    offsets = np.cumsum(local_degrees) - local_degrees
    frontier = np.flatnonzero(degrees < min_degree)
    while len(frontier):
        affected, decrements = np.unique(
            neighbours[ranges(offsets[frontier], local_degrees[frontier])[1]],
            return_counts=True,
        )
        frontier = affected[
            (degrees[affected] >= min_degree)
            & (degrees[affected] - decrements < min_degree)
        ]
        degrees[affected] -= decrements
    removed = np.flatnonzero(degrees < min_degree)
    sides = pa.array(np.where(removed < len(users), "user", "item"), pa.string())
    return pa.table(
        {"side": sides, "id": np.concatenate([users, items], dtype=np.int64)[removed]}
    )
