"""Serialize small tables into binary payloads for shuffling.

Columnar compression makes numeric data much smaller than shuffled rows. The encoding is lossless.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

PAYLOAD_SCHEMA = "block int, origin int, kind string, parcel binary"

# Maximum number of values in one payload.
VALUES_PER_PAYLOAD = 250_000


def serialize_table(table: pa.Table) -> bytes:
    encodings = {}
    for name, column in zip(table.column_names, table.columns):
        is_list = pa.types.is_list(column.type)
        if (
            column.type == pa.int64()
            and pc.all(pc.less_equal(column[:-1], column[1:])).as_py()
        ):
            encodings[name] = "DELTA_BINARY_PACKED"
        elif (column.type.value_type if is_list else column.type) in (
            pa.int64(),
            pa.float64(),
        ):
            encodings[f"{name}.list.element" if is_list else name] = "BYTE_STREAM_SPLIT"
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)


def group_indices_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct block id with its row indices in ascending order."""
    order = np.argsort(blocks, kind="stable")
    block_ids, starts = np.unique(blocks[order], return_index=True)
    return zip(block_ids.tolist(), np.split(order, starts[1:]))


def hash_to_buckets(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return (pd.util.hash_array(ids) % n_buckets).astype(np.int32)


def partition_by_id(
    table: pa.Table, kind: str, origin: int, n_blocks: int
) -> Iterator[tuple]:
    """Hash-partition rows by ``id`` into (block, origin, kind, table) tuples."""
    return (
        (block, origin, kind, table.take(indices))
        for block, indices in group_indices_by_block(
            hash_to_buckets(table["id"].to_numpy(), n_blocks)
        )
    )


def build_payload_table(partitions: Iterable[tuple]) -> pa.Table:
    """Serialize (block, origin, kind, table) tuples into rows matching ``PAYLOAD_SCHEMA``."""
    rows = []
    for block, origin, kind, table in partitions:
        max_rows = max(1, VALUES_PER_PAYLOAD // table.num_columns)
        for start in range(0, len(table), max_rows):
            rows.append(
                {
                    "block": block,
                    "origin": origin,
                    "kind": kind,
                    "parcel": serialize_table(table.slice(start, max_rows)),
                }
            )
    types = {
        "block": pa.int32(),
        "origin": pa.int32(),
        "kind": pa.string(),
        "parcel": pa.binary(),
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def deserialize_payloads(payloads: pa.Table, kind: str) -> Iterator[pa.Table]:
    return (
        deserialize_table(payload)
        for payload, payload_kind in zip(
            payloads["parcel"], payloads["kind"].to_pylist()
        )
        if payload_kind == kind
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Coalesce batches into tables of about ``size`` values, so that each block's payload is worth compressing."""
    buffered, n_values = [], 0
    for batch in batches:
        buffered.append(batch)
        n_values += batch.nbytes / 8
        if n_values >= size:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered, n_values = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
