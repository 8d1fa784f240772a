"""Overlap statistics for pairs of matrix rows, used by every similarity measure and neighbour weight.

The cost of a pair depends on its *shorter* row, whose cells are looked up in the longer one, so a very popular item
is no more expensive to compare than any other. When there are few lookups, or a row is long, a plain join is used.
Otherwise rows are intersected in memory: one row of each pair is held in a block (the *build* side), and the other
is streamed through it (the *probe* side). Probe rows arrive in compressed batches, so the number of blocks depends
only on the matrix size, and a row is sent to a block once, however many of its pairs are there.

An overlap consists of ``n_shared`` and, if the matrix has values, the sums ``sum_a``, ``sum_b``, ``sum_aa``,
``sum_bb`` and ``sum_ab`` over the shared members.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.kernels.parcels import PAYLOAD_SCHEMA
from corated.kernels.sparse import (
    ROW_PAYLOAD_SCHEMA,
    VALUE_SUMS,
    origin_parcels,
    row_parcels,
    probe_groups,
    visit_pairs,
)
from corated.operators.matrix import SparseMatrix
from corated.plans import limits
from corated.plans.blocks import apply_to_blocks, get_block_count
from corated.plans.skew import (
    hash_bucket_expr,
    explode_buckets_expr,
    lookup_join,
    apply_bloom_filter,
    salt_large_groups,
    tile_sides,
)
from corated.plans.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Cost of starting Python workers and of Bloom-filtering each cell, in equivalent join lookups.
JOINED_LOOKUPS = 3_000_000
JOINED_LOOKUPS_PER_CELL = 0.1

# Memory ratios during serialization: the size of a request in cells, and of a cell in packed cells.
CELLS_PER_REQUEST = 8
PACKED_PER_CELL = 4

_BY_LENGTH = {"shorter": "if(n_a <= n_b, a, b)", "longer": "if(n_a <= n_b, b, a)"}
_AS_RIGHT_END = {"id": "b", "n": "n_b", "total": "total_b"}


def compute_pair_overlaps(matrix: SparseMatrix, pairs: DataFrame) -> DataFrame:
    """Add overlap statistics to distinct (``a``, ``b``) pairs. All pairs are kept, even those with an unknown id.

    Unless ``n_a`` and ``n_b`` are already present, ``n``, ``total`` and ``mass`` are also added for both rows.
    """
    if "n_a" not in pairs.columns:
        pairs = matrix.describe(pairs, "n", "total", "mass", how="left").fillna(0)
    is_packable = (
        f"(least(n_a, n_b) > 0 AND greatest(n_a, n_b) <= {limits.ARRAY_CELLS})"
    )
    pairs, metrics = materialize_with_metrics(
        pairs,
        "pairs",
        lookups=f"sum(if({is_packable}, least(n_a, n_b), 0))",
        packable=f"count_if({is_packable})",
        unpackable=f"count_if(NOT {is_packable})",
    )
    if metrics["lookups"] <= JOINED_LOOKUPS + JOINED_LOOKUPS_PER_CELL * matrix.n_cells:
        return _compute_overlaps_by_join(
            matrix, pairs, metrics["packable"] + metrics["unpackable"]
        )

    blocks = get_block_count(matrix.spark, matrix.n_cells)
    probe_requests = _assign_pairs_to_blocks(
        matrix, pairs.filter(is_packable), blocks, metrics["lookups"]
    )
    build_requests = probe_requests.selectExpr(
        f"{_BY_LENGTH['longer']} AS id", "destination"
    ).distinct()
    filtered_matrix = matrix.sieved(pairs.filter(is_packable), "explode(array(a, b))")
    overlaps = _run_block_kernel(
        filtered_matrix,
        build_requests,
        probe_requests,
        metrics["packable"],
        blocks,
        visit_pairs,
        pairs.dtypes,
    )
    if not metrics["unpackable"]:
        return overlaps
    join_overlaps = _compute_overlaps_by_join(
        matrix, pairs.filter(f"NOT {is_packable}"), metrics["unpackable"]
    )
    return overlaps.unionByName(join_overlaps)


def compute_group_overlaps(
    matrix: SparseMatrix,
    sides: DataFrame,
    group_keys: Sequence[str],
    min_shared: int,
    max_groups: float = math.inf,
    once: bool = False,
) -> DataFrame:
    """Compare each group's left (probe) ids with its right (build) ids, without shuffling the pairs.

    ``sides`` has the ``group_keys`` columns, ``id`` and ``is_left``. The result has a row for each pair with at least
    ``min_shared`` (1 or more) shared members: the left id ``a``, the right id ``b``, the right row's other
    columns, ``n_b``, ``total_b`` and the overlap. A pair is returned for each of its groups or, with ``once``,
    for one arbitrary group.
    """
    blocks = get_block_count(matrix.spark, matrix.n_cells)
    block_expr = f"int({hash_bucket_expr(['id'], blocks)})"
    sides = materialize(sides, "sides")
    build_blocks_expr = f"collect_set({block_expr}) FILTER (WHERE NOT is_left)"
    groups, metrics = materialize_with_metrics(
        aggregate(
            sides,
            group_keys,
            homes=build_blocks_expr,
            n="count(*)",
            lefts="count_if(is_left)",
        ),
        "homes",
        requests="sum(n + lefts * size(homes))",
    )
    build_requests = sides.filter("NOT is_left").drop("is_left")
    probe_requests = lookup_join(
        sides.filter("is_left"), groups, group_keys
    ).selectExpr(*group_keys, "id", "explode(homes) AS destination")
    overlaps = _run_block_kernel(
        matrix,
        with_sql_columns(build_requests, destination=block_expr),
        probe_requests,
        metrics["requests"],
        blocks,
        lambda payloads: probe_groups(payloads, list(group_keys), min_shared, once),
        [
            *build_requests.dtypes,
            *matrix.rows.select("n", "total").dtypes,
            ("a", "long"),
        ],
    ).withColumnsRenamed(_AS_RIGHT_END)
    if not matrix.has_long_rows:
        return overlaps

    tile_keys = [*group_keys, "tile"]
    tiled = tile_sides(
        _filter_long_rows_and_counterparts(matrix, sides, group_keys),
        group_keys,
        max_groups,
    )
    tiled = materialize(
        lookup_join(tiled, matrix.rows.selectExpr("id", "n", "total"), "id"), "tiles"
    )
    left = tiled.filter("is_left").selectExpr(*tile_keys, "id AS a", "n AS n_a")
    right = tiled.filter("NOT is_left").withColumnsRenamed(_AS_RIGHT_END)
    long_left = left.filter(f"n_a > {limits.ARRAY_CELLS}").join(right, tile_keys)
    long_right = left.filter(f"n_a <= {limits.ARRAY_CELLS}").join(
        right.filter(f"n_b > {limits.ARRAY_CELLS}"), tile_keys
    )
    candidates = long_left.unionByName(long_right)
    long_pairs, n_pairs = materialize_with_count(
        candidates.dropDuplicates(["a", "b"]) if once else candidates, "long-pairs"
    )
    join_overlaps = _compute_overlaps_by_join(matrix, long_pairs, n_pairs).filter(
        f"n_shared >= {min_shared}"
    )
    return overlaps.unionByName(join_overlaps.selectExpr(*overlaps.columns))


def _filter_long_rows_and_counterparts(
    matrix: SparseMatrix, sides: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Filter ``sides`` to long rows, and rows that have a long row on the opposite side of their group."""
    long_rows, short_rows = (
        matrix.join_long_rows(sides, "id", how) for how in ("left_semi", "left_anti")
    )
    opposite_keys, n_keys = materialize_with_count(
        long_rows.selectExpr(*group_keys, "NOT is_left AS is_left").distinct(), "groups"
    )
    counterparts = lookup_join(
        apply_bloom_filter(short_rows, opposite_keys, opposite_keys.columns, n_keys),
        opposite_keys,
        opposite_keys.columns,
        "left_semi",
        n_keys,
    )
    return materialize(long_rows.unionByName(counterparts), "long-sides")


def _assign_pairs_to_blocks(
    matrix: SparseMatrix, pairs: DataFrame, blocks: int, lookups: int
) -> DataFrame:
    """Route each pair's shorter row (``id``) to the longer row's block, salting hot keys that would overload one."""
    oriented = with_sql_columns(pairs, **_BY_LENGTH)
    partition_keys = ["longer"]
    if matrix.n_cells > limits.BLOCK_CELLS:
        oriented = salt_large_groups(
            oriented,
            "longer",
            "shorter",
            limits.BLOCK_CELLS // 4,
            "least(n_a, n_b)",
            lookups,
        )
        partition_keys = [*partition_keys, "part"]
    return oriented.selectExpr(
        *pairs.columns,
        "shorter AS id",
        f"int({hash_bucket_expr(partition_keys, blocks)}) AS destination",
    )


def _run_block_kernel(
    matrix: SparseMatrix,
    build_requests: DataFrame,
    probe_requests: DataFrame,
    n_requests: int,
    blocks: int,
    kernel: Callable,
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """Shuffle each request and the matrix row for its ``id`` to its ``destination`` block, then run a kernel per block."""
    requests = with_sql_columns(probe_requests, is_visit="true").unionByName(
        with_sql_columns(build_requests, is_visit="false"), True
    )
    n_source_blocks = get_block_count(
        matrix.spark,
        matrix.n_cells * blocks / PACKED_PER_CELL + CELLS_PER_REQUEST * n_requests,
    )
    requests_per_block = limits.BLOCK_CELLS // CELLS_PER_REQUEST
    hot_keys = aggregate(
        probe_requests,
        ["id"],
        parts=f"least(ceil(count(*) / {requests_per_block}), {n_source_blocks})",
    ).filter("parts > 1")

    def assign_source_block(df: DataFrame, salt_expr: str) -> DataFrame:
        """Add the ``block`` that serializes each row. Rows with very many probe requests are salted across several."""
        with_parts = (
            lookup_join(df, hot_keys, "id", "left", n_requests / requests_per_block)
            if n_requests > requests_per_block
            else with_sql_columns(df, parts="1")
        )
        block_expr = f"int(({hash_bucket_expr(['id'], n_source_blocks)} + part) % {n_source_blocks}) AS block"
        return with_sql_columns(with_parts, part=salt_expr).selectExpr(
            *(f"`{name}`" for name in df.columns), block_expr
        )

    assigned_requests = assign_source_block(
        requests, "destination % coalesce(parts, 1)"
    )
    rows = (
        matrix.short_cells() if matrix.stored_arrays is None else matrix.stored_arrays
    )
    rows = assign_source_block(rows, explode_buckets_expr("coalesce(parts, 1)"))
    serialize = partial(origin_parcels, size=limits.BLOCK_CELLS // 2)
    assigned_requests, rows = (
        side.mapInArrow(serialize, PAYLOAD_SCHEMA) for side in (assigned_requests, rows)
    )
    payloads = apply_to_blocks(
        assigned_requests, rows, n_source_blocks, row_parcels, ROW_PAYLOAD_SCHEMA
    )
    overlap_fields = [
        ("n_shared", "long"),
        *((name, "double") for name in VALUE_SUMS if matrix.has_values),
    ]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in [*columns, *overlap_fields]
    )
    return (
        payloads.repartitionById(blocks, "block")
        .sortWithinPartitions("is_visit")
        .mapInArrow(kernel, schema)
    )


def _compute_overlaps_by_join(
    matrix: SparseMatrix, pairs: DataFrame, n_pairs: int
) -> DataFrame:
    """Join the cells of each shorter row to the longer row on (id, member), so no single id becomes a hot key."""
    columns = pairs.columns
    pairs = with_sql_columns(pairs, **_BY_LENGTH)
    known_pairs = pairs.filter("least(n_a, n_b) > 0")
    pair_keys = known_pairs.selectExpr(*_BY_LENGTH).distinct()
    longer_cells = matrix.sieved(
        known_pairs, "longer", n_pairs
    ).cells.withColumnsRenamed({"id": "longer", "value": "other"})
    if n_pairs <= limits.BROADCAST_ROWS:
        longer_cells = lookup_join(
            longer_cells, known_pairs, "longer", "left_semi", at_most=n_pairs
        )
    shorter_cells = matrix.sieved(known_pairs, "shorter", n_pairs).cells_of(
        pair_keys, "shorter", at_most=n_pairs
    )
    shared_cells = lookup_join(shorter_cells, longer_cells, ["longer", "member"])
    agg_exprs = {"n_shared": "count(*)"}
    output_exprs = {"n_shared": "n_shared"}
    if matrix.has_values:
        agg_exprs |= {"x": "sum(value)", "y": "sum(other)", "xy": "sum(value * other)"}
        agg_exprs |= {"xx": "sum(value * value)", "yy": "sum(other * other)"}
        output_exprs |= {
            "sum_a": "if(a = shorter, x, y)",
            "sum_b": "if(a = shorter, y, x)",
        }
        output_exprs |= {
            "sum_aa": "if(a = shorter, xx, yy)",
            "sum_bb": "if(a = shorter, yy, xx)",
            "sum_ab": "xy",
        }
    totals = aggregate(shared_cells, list(_BY_LENGTH), **agg_exprs)
    overlap_columns = (
        f"zeroifnull({sql}) AS {name}" for name, sql in output_exprs.items()
    )
    return lookup_join(pairs, totals, _BY_LENGTH, "left", at_most=n_pairs).selectExpr(
        *columns, *overlap_columns
    )
