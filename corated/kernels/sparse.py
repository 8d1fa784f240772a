"""Intersect the sparse rows of one block."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from corated.kernels.arrays import ranges, slice_by_cost
from corated.kernels.parcels import (
    build_payload_table,
    group_indices_by_block,
    coalesce_batches,
    deserialize_payloads,
    serialize_table,
    deserialize_table,
)

VALUE_SUMS = ("sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
ROW_PAYLOAD_SCHEMA = "block int, is_visit boolean, requests binary, rows binary"


class PackedRows:
    """Sparse rows of ``id``, ``members`` and optional ``values``, stored contiguously and sorted by row and member.

    Each cell's key encodes its row and member. Given a build side (``residents``), only its members are kept.
    """

    def __init__(self, table: pa.Table, residents: PackedRows | None = None):
        self.ids = pd.Index(table["id"].to_numpy())
        self.members = (
            residents.members
            if residents
            else _sorted_unique(pc.list_flatten(table["members"]).to_numpy())
        )
        self.width = len(self.members)
        sizes = pc.list_value_length(table["members"]).to_numpy()
        keys = np.empty(sizes.sum(), np.int64)
        n_filled = 0
        self.values = np.empty(len(keys)) if "values" in table.column_names else None
        for chunk in slice_by_cost(sizes):
            members, member_idx = np.unique(
                pc.list_flatten(table["members"][chunk]).to_numpy(), return_inverse=True
            )
            codes = _find_positions(self.members, members)[member_idx]
            matched = np.flatnonzero(codes >= 0)
            unsorted_keys = (
                np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk]) * self.width
                + codes
            )
            order = matched[np.argsort(unsorted_keys[matched])]
            cells = slice(n_filled, n_filled := n_filled + len(order))
            keys[cells] = unsorted_keys[order]
            if self.values is not None:
                self.values[cells] = pc.list_flatten(table["values"][chunk]).to_numpy()[
                    order
                ]
        self.keys = keys[:n_filled]
        offsets = np.searchsorted(self.keys, np.arange(len(sizes) + 1) * self.width)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)

    def overlaps(
        self, a: np.ndarray, other: PackedRows, b: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Count the members that rows ``a`` share with rows ``b`` of ``other``, and sum their values and products."""
        sums = {"n_shared": np.zeros(len(a), np.int64)}
        if self.values is not None:
            sums |= {name: np.zeros(len(a)) for name in VALUE_SUMS}
        a_is_shorter = self.lengths[a] <= other.lengths[b]
        a_to_b = self._shared_cells(a, other, b, np.flatnonzero(a_is_shorter))
        b_to_a = other._shared_cells(b, self, a, np.flatnonzero(~a_is_shorter))
        for pairs, pair_idx, cells_a, cells_b in chain(
            a_to_b,
            ((*pair_info, cells_a, cells_b) for *pair_info, cells_b, cells_a in b_to_a),
        ):
            sums["n_shared"][pairs] = np.bincount(pair_idx, minlength=len(pairs))
            if self.values is not None:
                x, y = self.values[cells_a], other.values[cells_b]
                for name, terms in zip(VALUE_SUMS, (x, y, x * x, y * y, x * y)):
                    sums[name][pairs] = np.bincount(pair_idx, terms, len(pairs))
        return sums

    def _shared_cells(
        self,
        shorter: np.ndarray,
        other: PackedRows,
        longer: np.ndarray,
        selected: np.ndarray,
    ) -> Iterator:
        """Yield the selected pairs' shared cells in chunks, probing the longer row in ``other`` with the shorter."""
        selected = selected[np.argsort(longer[selected])]
        for chunk in slice_by_cost(self.lengths[shorter[selected]]):
            pairs = selected[chunk]
            pair_idx, probes = ranges(
                self.starts[shorter[pairs]], self.lengths[shorter[pairs]]
            )
            positions = _find_positions(
                other.keys,
                self.keys[probes]
                + ((longer[pairs] - shorter[pairs]) * self.width)[pair_idx],
            )
            hits = np.flatnonzero(positions >= 0)
            yield pairs, pair_idx[hits], probes[hits], positions[hits]


def origin_parcels(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Serialize requests, cells or whole rows into payloads by ``block``, about ``size`` values at a time."""
    for table in coalesce_batches(batches, size):
        rows, partitions = table.drop_columns("block"), group_indices_by_block(
            table["block"].to_numpy()
        )
        yield from build_payload_table(
            (block, block, "rows", rows.take(indices).sort_by("id"))
            for block, indices in partitions
        ).to_batches()


def row_parcels(requests: pa.Table, packed: pa.Table) -> pa.Table:
    """Serialize the requests for each ``destination`` with one copy of every row they reference by ``id``.

    A row may be replicated to many blocks, so its members are delta-encoded for better compression.
    """
    payloads = []
    if len(requests) and len(packed):
        requests, rows = (
            pa.concat_tables(deserialize_payloads(side, "rows"))
            for side in (requests, packed)
        )
        rows = _delta_encode_members(
            rows.combine_chunks()
            if "members" in rows.column_names
            else _group_cells_by_id(rows)
        )
        row_idx = pd.Index(rows["id"].to_numpy()).get_indexer(requests["id"].to_numpy())
        matched = np.flatnonzero(row_idx >= 0)
        matched = matched[np.argsort(row_idx[matched])]
        routing_keys = (
            2 * requests["destination"].to_numpy() + requests["is_visit"].to_numpy()
        )
        requests = requests.drop_columns(["destination", "is_visit"]).combine_chunks()
        for routing_key, indices in group_indices_by_block(routing_keys[matched]):
            tables = {
                "requests": requests.take(matched[indices]),
                "rows": rows.take(_sorted_unique(row_idx[matched[indices]])),
            }
            serialized = {
                name: serialize_table(table) for name, table in tables.items()
            }
            payloads.append(
                {"block": routing_key // 2, "is_visit": bool(routing_key % 2)}
                | serialized
            )
    types = {
        "block": pa.int32(),
        "is_visit": pa.bool_(),
        "requests": pa.binary(),
        "rows": pa.binary(),
    }
    return pa.Table.from_pylist(payloads, pa.schema(types))


def deserialize_rows(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize rows written by ``row_parcels`` and decode their delta-encoded members."""
    rows = deserialize_table(payload)
    deltas, offsets = _flatten_members(rows)
    prefix_sums = np.cumsum(deltas, dtype=deltas.dtype)
    return _with_members(
        rows,
        prefix_sums - np.repeat((prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def listed_overlaps(
    pairs: pa.Table, packed: pa.Table, residents: PackedRows | None = None
) -> pa.Table:
    """Append overlap sums to pairs ``a``, ``b``. If given, ``residents`` must contain one row of each pair."""
    probe_side = PackedRows(packed, residents)
    residents = residents or probe_side
    a, b = (pairs[column].to_numpy() for column in "ab")
    a_is_probe = (probe_side.ids.get_indexer(a) >= 0) & (
        residents.ids.get_indexer(b) >= 0
    )
    probe_ids = np.where(a_is_probe, a, b)
    build_ids = np.where(a_is_probe, b, a)
    sums = probe_side.overlaps(
        probe_side.ids.get_indexer(probe_ids),
        residents,
        residents.ids.get_indexer(build_ids),
    )
    swapped_names = {
        "sum_a": "sum_b",
        "sum_b": "sum_a",
        "sum_aa": "sum_bb",
        "sum_bb": "sum_aa",
    }
    return _with_columns(
        pairs,
        {
            name: np.where(a_is_probe, sums[name], sums[swapped_names.get(name, name)])
            for name in sums
        },
    )


def visit_pairs(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute overlaps for the pairs listed in one block's probe-side requests."""
    _, build_side, probe_batches = _load_build_side(parcels)
    for pairs, packed in probe_batches:
        yield from listed_overlaps(
            pairs.drop_columns("id"), packed, build_side
        ).to_batches()


def probe_groups(
    parcels: Iterator[pa.RecordBatch],
    join_keys: list[str],
    min_shared: int,
    once: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Join one block's probe and build sides on ``join_keys``, keeping pairs with at least ``min_shared`` overlap.

    Yields the build-side rows with their ``n`` and ``total``, the probe-side id ``a``, and the overlap sums.
    With ``once``, pairs are deduplicated across groups; a probe row's requests must be contiguous in one payload.
    """
    right, build_side, probe_batches = _load_build_side(parcels)
    if build_side is None:
        return
    right = right.sort_by(
        [(column, "ascending") for column in join_keys]
    ).combine_chunks()
    key_arrays = [right[column].to_numpy() for column in join_keys]
    starts = np.flatnonzero(
        np.r_[True, np.any([keys[1:] != keys[:-1] for keys in key_arrays], axis=0)]
    )
    sizes = np.diff(starts, append=len(right))
    groups = pd.MultiIndex.from_arrays([keys[starts] for keys in key_arrays])
    right_rows = build_side.ids.get_indexer(right["id"].to_numpy())
    totals = (
        build_side.lengths
        if build_side.values is None
        else np.add.reduceat(build_side.values, build_side.starts)
    )
    for left, packed in probe_batches:
        probe_side = PackedRows(packed, build_side)
        left_rows = probe_side.ids.get_indexer(left["id"].to_numpy())
        group_idx = groups.get_indexer(
            pd.MultiIndex.from_arrays([left[column].to_numpy() for column in join_keys])
        )
        match_counts = np.where(group_idx >= 0, sizes[group_idx], 0)
        last_probe_row = np.full(len(build_side.ids), -1) if once else None
        for chunk in slice_by_cost(match_counts):
            a, b = ranges(starts[group_idx[chunk]], match_counts[chunk])
            if once:
                new_pairs = _find_new_pair_indices(
                    left_rows[chunk][a], right_rows[b], last_probe_row
                )
                a, b = a[new_pairs], b[new_pairs]
            sums = probe_side.overlaps(left_rows[chunk][a], build_side, right_rows[b])
            selected = np.flatnonzero(sums["n_shared"] >= min_shared)
            rows = right_rows[b[selected]]
            results = {
                "n": build_side.lengths[rows],
                "total": totals[rows],
                "a": left["id"][chunk].take(a[selected]),
            }
            results |= {name: values[selected] for name, values in sums.items()}
            yield from _with_columns(right.take(b[selected]), results).to_batches()


def _find_new_pair_indices(
    probe_rows: np.ndarray, residents: np.ndarray, last_probe_row: np.ndarray
) -> np.ndarray:
    """Return the index of the first occurrence of each new pair.

    ``probe_rows`` must ascend across calls. ``last_probe_row`` is updated in place for each row in ``residents``.
    """
    _, first_idx = np.unique(
        probe_rows * len(last_probe_row) + residents, return_index=True
    )
    first_idx = first_idx[last_probe_row[residents[first_idx]] != probe_rows[first_idx]]
    np.maximum.at(last_probe_row, residents[first_idx], probe_rows[first_idx])
    return first_idx


def _load_build_side(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table | None, PackedRows | None, Iterator]:
    """Return the build-side requests and rows, which must arrive first, and a lazy iterator over the probe side."""
    payloads = chain.from_iterable(
        zip(batch["is_visit"], batch["requests"], batch["rows"]) for batch in batches
    )
    build_payloads = []
    for is_probe, *serialized in payloads:
        if not is_probe.as_py():
            build_payloads.append(serialized)
        elif build_payloads:
            build_side = PackedRows(
                pa.concat_tables(deserialize_rows(rows) for _, rows in build_payloads)
            )
            pa.default_memory_pool().release_unused()
            probe_batches = (
                (deserialize_table(probe_requests), deserialize_rows(rows))
                for _, probe_requests, rows in chain(
                    [(is_probe, *serialized)], payloads
                )
            )
            return (
                pa.concat_tables(
                    deserialize_table(requests) for requests, _ in build_payloads
                ),
                build_side,
                probe_batches,
            )
    return None, None, iter(())


def _group_cells_by_id(cells: pa.Table) -> pa.Table:
    """Group cells into one row per ``id``, with ``members`` and optional ``values`` arrays."""
    cells = cells.combine_chunks().sort_by(
        [("id", "ascending"), ("member", "ascending")]
    )
    ids, starts = np.unique(cells["id"].to_numpy(), return_index=True)
    offsets = pa.array(np.r_[starts, len(cells)], pa.int32())
    fields = (name for name in cells.column_names if name != "id")
    arrays = {
        f"{name}s": pa.ListArray.from_arrays(offsets, cells[name].combine_chunks())
        for name in fields
    }
    return pa.table({"id": ids} | arrays)


def _delta_encode_members(rows: pa.Table) -> pa.Table:
    """Delta-encode the members of each row. Overflow is safe because it wraps back during decoding."""
    members, offsets = _flatten_members(rows)
    deltas = np.diff(members, prepend=members[:1])
    deltas[offsets[:-1]] = members[offsets[:-1]]
    return _with_members(rows, deltas, offsets)


def _flatten_members(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.list_value_length(rows["members"]).to_numpy()
    return pc.list_flatten(rows["members"]).to_numpy(), np.r_[0, np.cumsum(sizes)]


def _with_members(rows: pa.Table, members: np.ndarray, offsets: np.ndarray) -> pa.Table:
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(members))
    return rows.set_column(rows.column_names.index("members"), "members", lists)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.r_[True, sorted_values[1:] != sorted_values[:-1]]]


def _find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    positions = np.searchsorted(sorted_values, targets)
    return np.where(
        sorted_values.take(positions, mode="clip") == targets, positions, -1
    )


def _with_columns(table: pa.Table, columns: dict) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
