"""Exact k-nearest-neighbour search over items' user sets, with no similarity threshold for pruning.

Counting co-occurrences scans every user's history once per item in it, which is quadratic for a user who rated
much of the catalogue. These heavy users are therefore excluded from the scan, and counted afterwards for the
candidate pairs it produces. Each item's k-th best similarity then bounds the size and heavy user count of any
closer item, so few pairs that share only heavy users need to be evaluated.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.numeric import round_to
from corated.kernels.nearest import find_nearest_in_block
from corated.operators.copies import DuplicateGroups
from corated.operators.exact_join import THRESHOLD_TOLERANCE
from corated.operators.matrix import SparseMatrix, materialize_set_cells
from corated.operators.overlap import compute_pair_overlaps
from corated.plans import limits
from corated.plans.blocks import apply_to_blocks, get_block_count
from corated.plans.ranking import build_window_clause, top_k
from corated.plans.skew import hash_bucket_expr, fan_out_join, lookup_join
from corated.plans.storage import materialize

# Users with more than this many items are treated as heavy users.
HEAVY_USER_ITEMS = 2_000

# Per-item bitmask in which each heavy user sets one bit; ``spare`` counts the hash collisions.
HEAVY_BITS = "bit_or(1L << hash(member))"

SIMILARITY = round_to("n_shared / sqrt(double(n_a) * n_b)")
NEAREST_FIRST = ["similarity DESC", "b"]


def top_similar_items(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's top ``k`` co-rated items by cosine similarity, breaking ties by ascending id."""
    groups = DuplicateGroups.of(materialize_set_cells(interactions))
    if groups.most_copies <= limits.TASK_COPIES:
        nearest = top_k(
            _find_candidate_neighbours(groups.matrix, k), ["a"], NEAREST_FIRST, k
        )
    else:
        representative_cells = materialize(
            lookup_join(groups.matrix.cells, groups.leaders, "id", "left_semi"),
            "leaders",
        )
        edges = _find_candidate_neighbours(SparseMatrix.of(representative_cells), k)
        nearest = groups.nearest(edges.union(groups.inner_links()), k)
    return nearest.selectExpr(
        "a AS item_id", "place", "b AS neighbour_id", "similarity", "n_shared"
    )


def _find_candidate_neighbours(items: SparseMatrix, k: int) -> DataFrame:
    """Return candidate edges (``a``, ``b``, ``similarity``, ``n_shared``) that include each item's exact top ``k``."""
    users = SparseMatrix.of(items.cells.selectExpr("member AS id", "id AS member"))
    is_heavy = f"n > {HEAVY_USER_ITEMS}"
    light, heavy = items, None
    item_stats = with_sql_columns(items.rows, heavy="0L", spare="0L")
    if users.longest > HEAVY_USER_ITEMS:
        heavy_users = users.rows.filter(is_heavy).selectExpr("id AS member")
        heavy_cells, light_cells = (
            lookup_join(
                items.cells,
                heavy_users,
                "member",
                how,
                at_most=items.n_cells / HEAVY_USER_ITEMS,
            )
            for how in ("left_semi", "left_anti")
        )
        light = replace(items, cells=light_cells)
        heavy = SparseMatrix.of(
            materialize(heavy_cells.select("id", "member"), "heavy-users"),
            heavy=HEAVY_BITS,
        )
        bitmasks = heavy.rows.selectExpr("id", "heavy", "n - bit_count(heavy) AS spare")
        item_stats = materialize(
            lookup_join(items.rows, bitmasks, "id", "left").fillna(0), "items"
        )
    member_stats = item_stats.selectExpr("id AS member", "n", "heavy", "spare")
    cells = lookup_join(
        light.cells.selectExpr("member AS id", "id AS member"),
        member_stats,
        "member",
        at_most=items.n_rows,
    )
    (scan_cost,) = (
        users.rows.filter(f"NOT {is_heavy}")
        .selectExpr("zeroifnull(sum(double(n) * n))")
        .first()
    )

    candidates = _find_neighbours_by_block(
        cells, users, items, get_block_count(users.spark, scan_cost), k
    )
    if items.has_long_rows:
        candidates = candidates.unionByName(_count_popular_item_overlaps(light, users))
    if heavy is None:
        return _score_pairs(candidates, items)
    postings = _build_heavy_user_postings(heavy, item_stats)
    candidates = _score_pairs(
        _add_heavy_user_overlap(
            candidates.unionByName(_pair_with_smallest_items(postings, k)), heavy
        ),
        items,
    )
    nearest = materialize(top_k(candidates, ["a"], NEAREST_FIRST, k), "nearest")
    bounds = nearest.filter(f"place = {k}").selectExpr("a", "similarity AS bound")
    extra_candidates = lookup_join(
        _find_pairs_within_bounds(postings, bounds, k), nearest, ["a", "b"], "left_anti"
    )
    return nearest.drop("place").unionByName(
        _score_pairs(_add_heavy_user_overlap(extra_candidates, heavy), items)
    )


def _find_neighbours_by_block(
    cells: DataFrame, users: SparseMatrix, items: SparseMatrix, blocks: int, k: int
) -> DataFrame:
    """Replicate each user's history to its items' blocks, then count co-occurrences and select neighbours per block."""
    is_short = f"n <= {limits.ARRAY_CELLS}"
    sliced = users.with_slices(cells).repartition("id", "slice")
    histories = aggregate(
        sliced, ["id", "slice"], items="array_agg(struct(member, n, heavy, spare))"
    )
    histories = histories.select(
        "id", "items.member", "items.n", "items.heavy", "items.spare"
    )
    user_blocks = (
        cells.filter(is_short)
        .selectExpr("id", f"int({hash_bucket_expr(['member'], blocks)}) AS block")
        .distinct()
    )
    return apply_to_blocks(
        items.rows.filter(is_short).selectExpr(
            "id", f"int({hash_bucket_expr(['id'], blocks)}) AS block"
        ),
        user_blocks.join(histories.hint("merge"), "id"),
        blocks,
        lambda block_items, block_histories: find_nearest_in_block(
            block_items, block_histories, k
        ),
        "a long, b long, n_shared long",
    )


def _count_popular_item_overlaps(items: SparseMatrix, users: SparseMatrix) -> DataFrame:
    """Count co-occurrences by join for very popular items, whose users' histories do not fit in one block."""
    popular_cells = items.join_long_rows(items.cells, "id", "left_semi").selectExpr(
        "id AS a", "member AS user_id"
    )
    cooccurrences = (
        users.cells_of(popular_cells, "user_id")
        .selectExpr("a", "member AS b")
        .filter("a != b")
    )
    return aggregate(cooccurrences, ["a", "b"], n_shared="count(*)")


def _build_heavy_user_postings(heavy: SparseMatrix, item_stats: DataFrame) -> DataFrame:
    """Build one posting per item and heavy user (``member``), with the item's statistics.

    ``rest`` and ``rest_hash`` are the length and hash of the suffix of the item's sorted heavy users that starts
    at that user.
    """
    suffix_window = build_window_clause(["id"], ["member DESC"])
    cells = with_sql_columns(
        heavy.cells,
        rest=f"count(*) {suffix_window}",
        rest_hash=f"bit_xor(xxhash64(member)) {suffix_window}",
    )
    return materialize(
        lookup_join(cells, item_stats.select("id", "n", "heavy", "spare"), "id"),
        "postings",
    )


def _pair_with_smallest_items(postings: DataFrame, k: int) -> DataFrame:
    """Pair each item with the ``k + 1`` smallest items of each of its heavy users.

    Among items that share just one heavy user with it, only these can be in its top ``k``.
    """
    smallest = top_k(postings, ["member"], ["n", "id"], k + 1).selectExpr(
        "member", "id AS b"
    )
    return lookup_join(postings, smallest, "member").selectExpr(
        "id AS a", "b", "0L AS n_shared"
    )


def _find_pairs_within_bounds(
    postings: DataFrame, bounds: DataFrame, k: int
) -> DataFrame:
    """Find the pairs that could reach the similarity ``bound`` of ``a`` by sharing multiple heavy users.

    Pairs are matched on their first shared heavy user. Each user's items are bucketed by size and suffix length,
    and an item is joined only to the buckets that could reach its bound. Among items with the same suffix of heavy
    users, only the ``k + 1`` smallest are needed.
    """
    multi_user_postings = postings.filter("rest > 1")
    candidates = top_k(multi_user_postings, ["member", "rest_hash"], ["n", "id"], k + 1)
    bucket_expr = "xxhash64(member, floor(4 * log2(rest)), floor(4 * log2(n))) AS kind"
    candidate_columns = ["id AS b", "n AS n_b", "heavy AS heavy_b", "spare AS spare_b"]
    candidates = materialize(
        candidates.selectExpr("member", bucket_expr, "rest", *candidate_columns),
        "offered",
    )
    bucket_stats = aggregate(
        candidates, ["member", "kind"], most="max(rest)", smallest="min(n_b)"
    )
    probes = lookup_join(
        multi_user_postings.withColumnRenamed("id", "a"), bounds, "a", "left"
    )
    min_similarity = f"zeroifnull(bound) - {THRESHOLD_TOLERANCE}d"
    eligible_probes = lookup_join(probes, bucket_stats, "member").filter(
        f"least(rest, most) / sqrt(double(n) * smallest) >= {min_similarity}"
    )
    pairs = fan_out_join(
        eligible_probes, candidates.drop("member", "rest"), "kind", "b"
    ).filter(
        f"(bit_count(heavy & heavy_b) + least(spare, spare_b)) / sqrt(double(n) * n_b) >= {min_similarity}"
    )
    return pairs.selectExpr("a", "b", "0L AS n_shared")


def _add_heavy_user_overlap(pairs: DataFrame, heavy: SparseMatrix) -> DataFrame:
    """Add shared heavy users to ``n_shared``. Only pairs pruned by the co-occurrence scan remain undercounted."""
    unique_pairs = aggregate(
        pairs.filter("a != b"), ["a", "b"], ordinary="max(n_shared)"
    )
    return compute_pair_overlaps(heavy, unique_pairs).selectExpr(
        "a", "b", "ordinary + n_shared AS n_shared"
    )


def _score_pairs(pairs: DataFrame, items: SparseMatrix) -> DataFrame:
    return items.describe(pairs, "n").selectExpr(
        "a", "b", f"{SIMILARITY} AS similarity", "n_shared"
    )
