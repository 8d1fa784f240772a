"""Incrementally refresh a table of similar item pairs after some items' user sets change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.measures import DEFAULT_THRESHOLD, JACCARD
from corated.functions.minhash import MinHash
from corated.operators.copies import DuplicateGroups
from corated.operators.exact_join import THRESHOLD_TOLERANCE, find_exact_links
from corated.operators.jaccard import find_banded_links
from corated.operators.pairs import PAIR_COLUMNS, canonical_pairs, rename_pair_columns
from corated.operators.ratings import KEY_COLUMNS
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize, materialize_with_metrics

# Sizes are bucketed by log2, which is below this value for any finite double.
NUM_SIZE_BUCKETS = 1024

CHANGE_TYPE_EXPR = "CASE WHEN old_similarity IS NULL THEN 'added' WHEN new_similarity IS NULL THEN 'dropped' ELSE 'changed' END"


def compute_pair_diff(
    stored_pairs: DataFrame,
    cells: DataFrame,
    changed_items: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: MinHash | None = None,
) -> DataFrame:
    """Return the pairs that are ``added``, ``dropped`` or ``changed``, given the current distinct ``cells``.

    ``stored_pairs`` must come from the exact Jaccard join or, with ``minhash``, from banding. Only pairs with a
    changed item can differ, so changed items are joined to the candidates from ``find_candidate_items``, and
    unchanged candidates are never joined to each other.
    """
    changed_ids = materialize(
        changed_items.select("item_id").distinct(), "changed-items"
    )
    candidate_cells = lookup_join(
        cells,
        find_candidate_items(cells, changed_ids, threshold),
        "item_id",
        "left_semi",
    )
    set_cells = materialize(
        candidate_cells.selectExpr("item_id AS id", "user_id AS member"), "nearby"
    )
    source_ids = changed_ids.toDF("id")
    if minhash:
        links = find_banded_links(set_cells, threshold, minhash, source_ids)
    else:
        links = find_exact_links(
            DuplicateGroups.of(set_cells), JACCARD, threshold, source_ids
        )

    old_pairs = _filter_affected_pairs(stored_pairs, changed_ids).selectExpr(
        *PAIR_COLUMNS, "similarity AS old_similarity"
    )
    new_pairs = (
        canonical_pairs(rename_pair_columns(links.edges(source_ids)))
        .selectExpr(*PAIR_COLUMNS, "similarity AS new_similarity")
        .distinct()
    )
    diff = old_pairs.join(new_pairs, list(PAIR_COLUMNS), "full").filter(
        "old_similarity IS DISTINCT FROM new_similarity"
    )
    return diff.selectExpr(
        *PAIR_COLUMNS,
        f"{CHANGE_TYPE_EXPR} AS outcome",
        "old_similarity",
        "new_similarity",
    )


def find_candidate_items(
    cells: DataFrame, query_items: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each ``item_id`` that could meet the threshold with one of the materialized ``query_items``.

    The result includes the query items. A candidate is between ``threshold`` and ``1 / threshold`` times the query
    item's size, and shares at least a ``threshold`` fraction of its users with it. Users therefore count only towards
    items of a compatible size, so a very popular item selects no small ones. If the query items already account for
    most cells, all items are returned.
    """
    min_similarity = threshold - THRESHOLD_TOLERANCE
    query_flags = query_items.selectExpr("item_id", "true AS is_given").distinct()
    sizes = lookup_join(
        aggregate(cells, ["item_id"], n="count(*)"), query_flags, "item_id", "left"
    )
    sizes, metrics = materialize_with_metrics(
        sizes, "sizes", n_items="count(*)", lead="sum(if(is_given, n, -n))"
    )
    if metrics["lead"] > 0:
        return sizes.select("item_id")
    cells_with_sizes = lookup_join(
        cells.select(*KEY_COLUMNS), sizes, "item_id", at_most=metrics["n_items"]
    )
    size_buckets_expr = f"explode(sequence(floor(log2(ceil(n * {min_similarity}d))), floor(log2(n / {min_similarity}d)))) AS size_class"
    user_buckets = (
        cells_with_sizes.filter("is_given")
        .selectExpr("user_id", size_buckets_expr)
        .distinct()
    )
    size_buckets = user_buckets.select("size_class").distinct()
    eligible_cells = lookup_join(
        with_sql_columns(cells_with_sizes, size_class="floor(log2(n))"),
        size_buckets,
        "size_class",
        at_most=NUM_SIZE_BUCKETS,
    )
    matched_cells = lookup_join(
        eligible_cells, user_buckets, ["user_id", "size_class"], "left_semi"
    )
    overlap_ratios = aggregate(matched_cells, ["item_id"], share="count(*) / max(n)")
    return materialize(
        overlap_ratios.filter(f"share >= {min_similarity}d").select("item_id"),
        "partners",
    )


def to_pair_changes(diff: DataFrame) -> DataFrame:
    """Convert a pair diff to upserts and deletes for a ``KeyedTable``."""
    return diff.selectExpr(
        *PAIR_COLUMNS,
        "new_similarity AS similarity",
        "new_similarity IS NULL AS is_deleted",
    )


def _filter_affected_pairs(pairs: DataFrame, changed_items: DataFrame) -> DataFrame:
    for id_column in PAIR_COLUMNS:
        pairs = lookup_join(
            pairs,
            changed_items.selectExpr(
                f"item_id AS {id_column}", f"true AS {id_column}_changed"
            ),
            id_column,
            "left",
        )
    return pairs.filter("item_a_changed OR item_b_changed")
