"""Exact similarity self-join by prefix filtering (Bayardo et al. 2007; Xiao et al. 2008).

Each row's members are sorted in a global order, least frequent first. Two rows can only meet the threshold if both
have enough remaining mass at their first shared member, so only each row's prefix takes part in the join. Very
frequent members sort last and so generate no candidates on their own. The filter has no false negatives, and every
candidate is then verified against the full rows.

Most rows that share one member by chance have little other overlap. Prefixes are therefore extended, and a pair is
a candidate only if its prefix overlap covers what the suffixes cannot contribute (Wang, Li and Feng 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.measures import SimilarityMeasure
from corated.functions.numeric import round_to
from corated.operators.copies import SKETCH_AGGREGATES, DuplicateGroups, Links
from corated.operators.matrix import SparseMatrix
from corated.operators.overlap import compute_pair_overlaps
from corated.operators.pairs import filter_similar
from corated.plans import limits
from corated.plans.ranking import build_window_clause
from corated.plans.skew import lookup_join, salted_join, repartition_for_parallelism
from corated.plans.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# The filters relax the threshold by this amount, so that rounding cannot drop a pair exactly at the threshold.
THRESHOLD_TOLERANCE = 1e-8

# A member's sort key is its frequency class, followed by this many bits of its hash.
HASH_BITS = 56
FREQUENCY_CLASS_EXPR = "least(floor(3 * log2({})), 127)"
MEMBER_SORT_KEY_EXPR = f"({FREQUENCY_CLASS_EXPR.format('frequency')} << {HASH_BITS}) | (xxhash64(member) >>> {64 - HASH_BITS})"

# Prefixes are extended until the suffixes can contribute less than this fraction of the required dot product.
TAIL_SHARE = 0.75

# The remaining fraction is quantized to this many points, rounding up. Small integers keep the shuffle size down.
POINTS = 32


def find_exact_links(
    groups: DuplicateGroups,
    measure: SimilarityMeasure,
    threshold: float,
    query_ids: DataFrame | None = None,
) -> Links:
    """Link all rows whose similarity is at least ``threshold``.

    If ``query_ids`` is given, two groups are compared only if at least one contains an ``id`` from it.
    """
    return verify_candidates(
        groups,
        find_prefix_candidates(groups, measure, threshold, query_ids),
        measure,
        threshold,
    )


def verify_candidates(
    groups: DuplicateGroups,
    candidates: DataFrame,
    measure: SimilarityMeasure,
    threshold: float,
) -> Links:
    """Compute the exact similarity of distinct candidate leader pairs and keep those that meet the threshold."""
    return Links.between(
        groups,
        score_and_filter_links(
            compute_pair_overlaps(groups.matrix, candidates), measure, threshold
        ),
    )


def score_and_filter_links(
    overlaps: DataFrame, measure: SimilarityMeasure, threshold: float
) -> DataFrame:
    """Add ``similarity`` and apply the threshold. Floating-point sums are order-dependent, so their scores are rounded."""
    if "sum_ab" in overlaps.columns:
        similarity = round_to(measure.score("sum_ab", "mass_a", "mass_b"))
    else:
        similarity = measure.score("n_shared", "mass_a", "mass_b")
    return filter_similar(with_sql_columns(overlaps, similarity=similarity), threshold)


def find_prefix_candidates(
    groups: DuplicateGroups,
    measure: SimilarityMeasure,
    threshold: float,
    query_ids: DataFrame | None = None,
) -> DataFrame:
    """Return distinct candidate leader pairs ``a`` < ``b``, a superset of those that meet the threshold.

    Prefixes are not extended to include *hot* members (``is_crowded``), which occur in very many rows. If hot members
    alone could contribute ``TAIL_SHARE`` of the required dot product, only the bound at the first shared member applies.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    relaxed_threshold = max(threshold - THRESHOLD_TOLERANCE, 0.0)
    has_values = groups.matrix.has_values
    prefixes = _build_prefixes(groups, measure, relaxed_threshold, query_ids)
    prefixes, metrics = materialize_with_metrics(
        prefixes, "prefixes", n_crowded="count_if(is_crowded)"
    )
    matches = _match_regular_members(prefixes.filter("NOT is_crowded"))
    if metrics["n_crowded"]:
        matches = matches.unionByName(
            _match_hot_members(prefixes.filter("is_crowded"), query_ids is not None)
        )

    def max_dot_expr(mass_column: str) -> str:
        return (
            f"sqrt({mass_column}_x * {mass_column}_y)"
            if has_values
            else f"least({mass_column}_x, {mass_column}_y)"
        )

    # Orient each pair so that x has the larger fraction of its mass remaining; x must meet the stricter bound.
    matches = matches.filter(
        "rest_x / mass_x > rest_y / mass_y OR rest_x / mass_x = rest_y / mass_y AND id_x < id_y"
    )
    matches = with_sql_columns(
        matches,
        needed=measure.least_dot(relaxed_threshold, "mass_x", "mass_y"),
        ahead=max_dot_expr("rest"),
    )
    if not has_values:
        hamming_distance = " + ".join(
            f"bit_count({word}_x ^ {word}_y)" for word in SKETCH_AGGREGATES
        )
        matches = matches.filter(
            f"least(mass_x, mass_y, (mass_x + mass_y - ({hamming_distance})) div 2) >= needed"
        )
    contribution = f"try_divide({'abs(value_x * value_y)' if has_values else '1'}, {1 - TAIL_SHARE}d * needed)"
    is_sufficient_match = (
        f"ahead >= needed AND {max_dot_expr('crowded')} >= {TAIL_SHARE}d * needed"
    )
    scored = matches.filter(f"ahead >= {TAIL_SHARE}d * needed").selectExpr(
        "least(id_x, id_y) AS a",
        "greatest(id_x, id_y) AS b",
        f"if({is_sufficient_match}, {POINTS}, ceil({POINTS} * least({contribution}, 1d))) AS points",
        "ahead >= needed AS in_reach",
    )
    pairs = aggregate(
        scored, ["a", "b"], points="sum(points)", in_reach="any(in_reach)"
    )
    return pairs.filter(f"in_reach AND points >= {POINTS}").select("a", "b")


def _build_prefixes(
    groups: DuplicateGroups,
    measure: SimilarityMeasure,
    threshold: float,
    query_ids: DataFrame | None,
) -> DataFrame:
    """Return every ``cell`` in each leader's prefix. ``leads`` flags the cells that also meet the stricter bound."""
    has_values = groups.matrix.has_values
    fields = [
        "id",
        "mass",
        "rest",
        "crowded",
        *(["value"] if has_values else SKETCH_AGGREGATES),
    ]
    leaders = with_sql_columns(groups.leaders, wanted="true")
    if query_ids is not None:
        query_leaders = lookup_join(
            groups.rows, query_ids, "id", "left_semi"
        ).selectExpr("leader AS id", "true AS wanted")
        leaders = lookup_join(
            groups.leaders, query_leaders.distinct(), "id", "left"
        ).fillna(False, "wanted")
    cells = _with_remaining_mass(groups.matrix, leaders, groups.n_groups)
    loose_bound = f"{measure.share_of_both(threshold)}d * if(is_crowded, 1d, {TAIL_SHARE ** (2 if has_values else 1)}d)"
    strict_bound = (
        f"{measure.share_of_one(threshold)}d * if(is_crowded, 1d, {TAIL_SHARE}d)"
    )
    prefixes = with_sql_columns(cells, is_crowded=_is_hot_member_expr()).filter(
        f"frequency > 1 AND rest >= {loose_bound} * mass"
    )
    cell_expr = f"struct({', '.join(fields)}, wanted, rest >= {strict_bound} * mass AS leads) AS cell"
    return prefixes.selectExpr("member", "frequency", "is_crowded", cell_expr)


def _match_regular_members(prefixes: DataFrame) -> DataFrame:
    """Pair the cells of each non-hot member by collecting them into an array, so that they are shuffled only once."""
    members = aggregate(
        repartition_for_parallelism(prefixes, "member"),
        ["member"],
        cells="array_agg(cell)",
    )
    strict_prefix_cells = members.selectExpr("explode(cells) AS x", "cells").filter(
        "x.leads"
    )
    return _flatten_matches(
        strict_prefix_cells.selectExpr("x", "explode(cells) AS y").filter(
            "x.wanted OR y.wanted"
        )
    )


def _match_hot_members(prefixes: DataFrame, has_query_filter: bool) -> DataFrame:
    """Pair the cells of each hot member with a salted join. The join key excludes pairs where neither row is ``wanted``."""
    x = prefixes.filter("cell.leads").selectExpr(
        "member", "frequency", "cell AS x", "cell.wanted AS key"
    )
    key_expr = (
        "explode(if(cell.wanted, array(true, false), array(true)))"
        if has_query_filter
        else "cell.wanted"
    )
    y = prefixes.selectExpr("member", "frequency", "cell AS y", f"{key_expr} AS key")
    return _flatten_matches(
        salted_join(
            y,
            x,
            ["member", "key"],
            f"ceil(frequency / {limits.TILE_ROWS})",
            by=["y.id"],
        )
    )


def _flatten_matches(matches: DataFrame) -> DataFrame:
    fields = matches.schema["x"].dataType.names
    return matches.selectExpr(
        *(f"{side}.{field} AS {field}_{side}" for side in "xy" for field in fields)
    )


def _is_hot_member_expr() -> str:
    """Return the hot-member predicate. It flags whole frequency classes, so that hot members sort last in every row."""
    return f"{FREQUENCY_CLASS_EXPR.format('frequency')} > {FREQUENCY_CLASS_EXPR.format(limits.TASK_COPIES)}"


def _with_remaining_mass(
    matrix: SparseMatrix, rows: DataFrame, n_rows: int
) -> DataFrame:
    """Return the cells of ``rows`` with ``rest``, the inclusive suffix sum of mass, and ``crowded``, its hot-member part.

    A row too long for one task is split into sort key ranges (``stretch``). Each range is summed independently and
    then offset by the total mass of the ranges that follow it.
    """
    cell_mass = "value * value" if matrix.has_values else "1"
    mass_aggregates = {
        "rest": f"sum({cell_mass})",
        "crowded": f"sum(if({_is_hot_member_expr()}, {cell_mass}, 0))",
    }

    def add_suffix_sums(cells: DataFrame, *partition_columns: str) -> DataFrame:
        keyed_cells = with_sql_columns(
            cells.repartition(*partition_columns), place=MEMBER_SORT_KEY_EXPR
        )
        window = build_window_clause(partition_columns, ["place DESC", "member DESC"])
        return with_sql_columns(
            keyed_cells,
            **{
                name: f"{sum_expr} {window}"
                for name, sum_expr in mass_aggregates.items()
            },
        )

    frequencies = matrix.frequencies()
    if matrix.longest <= limits.SORTED_ROWS:
        suffix_sums = add_suffix_sums(
            lookup_join(matrix.cells, frequencies, "member", at_most=matrix.n_cells),
            "id",
        )
        return lookup_join(suffix_sums, rows, "id", at_most=n_rows)

    range_bits = f"{HASH_BITS} - int(ceil(log2(n / {limits.SORTED_ROWS})))"
    oversized_rows = matrix.rows.filter(f"n > {limits.SORTED_ROWS}").selectExpr(
        "id", f"{range_bits} AS bits"
    )
    cells = lookup_join(
        matrix.cells,
        oversized_rows,
        "id",
        "left",
        at_most=matrix.n_cells / limits.SORTED_ROWS,
    )
    cells = lookup_join(cells, materialize(frequencies, "frequencies"), "member")
    cells = with_sql_columns(
        cells, stretch=f"zeroifnull(({MEMBER_SORT_KEY_EXPR}) >> bits)"
    )
    range_totals = aggregate(
        cells.filter("bits IS NOT NULL"), ["id", "stretch"], **mass_aggregates
    )
    offset_exprs = (
        f"sum({name}) {build_window_clause(['id'], ['stretch DESC'])} - {name} AS {name}_behind"
        for name in mass_aggregates
    )
    offsets, n_ranges = materialize_with_count(
        range_totals.selectExpr("id", "stretch", *offset_exprs), "stretches"
    )
    row_offsets = with_sql_columns(
        lookup_join(rows, offsets, "id", "left", at_most=n_ranges),
        stretch="zeroifnull(stretch)",
    )
    cells_with_offsets = lookup_join(
        add_suffix_sums(cells, "id", "stretch"),
        row_offsets,
        ["id", "stretch"],
        at_most=n_rows + n_ranges,
    )
    return with_sql_columns(
        cells_with_offsets,
        **{name: f"{name} + zeroifnull({name}_behind)" for name in mass_aggregates},
    )
