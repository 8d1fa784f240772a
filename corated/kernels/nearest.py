"""Count user co-occurrences between a block of items and all other items, and select each item's top-k neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from corated.kernels.arrays import UNITS, to_fixed_point, ranges, slice_by_cost


def find_nearest_in_block(block: pa.Table, histories: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` co-occurring items by cosine similarity for each ``id`` in ``block``.

    ``histories`` has one or more rows per user ``id``, with parallel arrays of item ids (``member``) and item user
    counts (``n``). Each user whose history is omitted either sets a bit in the item's ``heavy`` bitmask or is counted
    in ``spare``. Omitted users are excluded from ``n_shared``, but any pair that could reach the top ``k`` once they
    are included is also returned.
    """
    histories = histories.sort_by("id")
    ids, *item_stats = (
        pc.list_flatten(histories[name]).to_numpy()
        for name in ("member", "n", "heavy", "spare")
    )
    user_idx = np.repeat(
        pd.factorize(histories["id"].to_numpy())[0],
        pc.list_value_length(histories["member"]),
    )
    lengths = np.bincount(user_idx)
    offsets = np.cumsum(lengths) - lengths
    item_idx, item_ids = pd.factorize(ids, sort=True)
    n_items = len(item_ids)
    n_users, heavy_mask, n_spare = np.zeros(n_items), *np.zeros((2, n_items), np.int64)
    n_users[item_idx], heavy_mask[item_idx], n_spare[item_idx] = item_stats

    block_entries = np.flatnonzero(np.isin(item_ids, block["id"].to_numpy())[item_idx])
    block_entries = block_entries[np.argsort(item_idx[block_entries])]
    block_items, first_entry, n_entries = np.unique(
        item_idx[block_entries], return_index=True, return_counts=True
    )
    results = [(item_idx[:0],) * 3]
    for batch in slice_by_cost(
        np.add.reduceat(lengths[user_idx[block_entries]], first_entry)
    ):
        slot, entries = ranges(first_entry[batch], n_entries[batch])
        users = user_idx[block_entries[entries]]
        source_idx, neighbour_entries = ranges(offsets[users], lengths[users])
        pair_keys, n_shared = np.unique(
            slot[source_idx] * n_items + item_idx[neighbour_entries], return_counts=True
        )
        slot, b = np.divmod(pair_keys, n_items)
        a = block_items[batch][slot]
        norm_product = np.sqrt(n_users[a] * n_users[b])
        distance = np.where(
            a == b, UNITS + 1, UNITS - to_fixed_point(n_shared / norm_product)
        )
        selected, kth_distance = _top_k_per_slot(slot, distance, k)
        max_omitted = np.bitwise_count(
            (heavy_mask[a] & heavy_mask[b]).view(np.uint64)
        ) + np.minimum(n_spare[a], n_spare[b])
        candidates = np.flatnonzero(max_omitted)
        distance_lower_bound = UNITS - to_fixed_point(
            (n_shared + max_omitted)[candidates] / norm_product[candidates]
        )
        selected = np.union1d(
            selected, candidates[distance_lower_bound <= kth_distance[slot[candidates]]]
        )
        selected = selected[a[selected] != b[selected]]
        results.append((a[selected], b[selected], n_shared[selected]))
    a, b, n_shared = map(np.concatenate, zip(*results))
    return pa.table({"a": item_ids[a], "b": item_ids[b], "n_shared": n_shared})


def _top_k_per_slot(
    slot: np.ndarray, distance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``k`` smallest distances per slot, and each slot's largest selected distance.

    Ties are broken by lowest index. ``slot`` must be sorted in ascending order with no gaps.
    """
    counts = np.bincount(slot)
    sort_keys = slot * 2 * UNITS + distance
    cutoff = np.sort(sort_keys)[np.cumsum(counts) - counts + np.minimum(counts, k) - 1]
    idx = np.flatnonzero(sort_keys <= cutoff[slot])
    idx = idx[np.argsort(sort_keys[idx], kind="stable")]
    return idx[
        np.arange(len(idx)) - np.searchsorted(slot[idx], slot[idx]) < k
    ], cutoff % (2 * UNITS)
