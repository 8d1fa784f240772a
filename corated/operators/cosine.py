"""Find similar items by the cosine similarity of their user sets or feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate
from corated.functions.hyperplanes import Hyperplanes
from corated.functions.linalg import array_dot
from corated.functions.measures import COSINE, DEFAULT_THRESHOLD, cosine
from corated.functions.numeric import round_to
from corated.operators.beam import (
    BeamSearch,
    beam_ranks,
    dense_beam_pairs,
    compute_group_signatures,
    sparse_beam_links,
)
from corated.operators.copies import DuplicateGroups, Links
from corated.operators.evaluation import mark_best_trial, precision_recall
from corated.operators.exact_join import find_exact_links
from corated.operators.matrix import SparseMatrix, materialize_set_cells
from corated.operators.overlap import compute_pair_overlaps
from corated.operators.pairs import PAIR_COLUMNS, rename_pair_columns, normalize_pairs
from corated.operators.vectors import is_dense, to_sparse_cells
from corated.plans.concurrency import run_concurrently
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize

DEFAULT_MIN_RECALL = 0.7


def cosine_scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each candidate pair's cosine ``similarity`` to 9 decimals; null if a vector is missing or all zero."""
    scored = normalize_pairs(pairs).toDF("a", "b")
    if is_dense(vectors):
        for endpoint in "ab":
            scored = lookup_join(
                scored,
                vectors.selectExpr(
                    f"id AS {endpoint}", f"features AS vector_{endpoint}"
                ),
                endpoint,
                "left",
            )
        dot_products = (
            array_dot(f"vector_{x}", f"vector_{y}") for x, y in ("ab", "aa", "bb")
        )
    else:
        scored = compute_pair_overlaps(
            SparseMatrix.of(to_sparse_cells(vectors)), scored
        )
        dot_products = ("sum_ab", "mass_a", "mass_b")
    return rename_pair_columns(scored).selectExpr(
        *PAIR_COLUMNS, f"{round_to(cosine(*dot_products))} AS similarity"
    )


def cosine_similarity_join(
    vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    search: BeamSearch = BeamSearch(),
) -> DataFrame:
    """Run an approximate self-join of dense or sparse vectors with fixed search settings. Similarities are exact."""
    if is_dense(vectors):
        pairs = dense_beam_pairs(vectors, threshold, search)
    else:
        pairs = sparse_beam_links(
            DuplicateGroups.of(to_sparse_cells(vectors)), threshold, search
        ).pairs()
    return rename_pair_columns(pairs).select(*PAIR_COLUMNS, "similarity")


def exact_cosine_join(
    vectors: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all pairs of sparse vectors whose cosine similarity, rounded to 9 decimals, meets the threshold."""
    return rename_pair_columns(
        find_exact_links(
            DuplicateGroups.of(to_sparse_cells(vectors)), COSINE, threshold
        ).pairs()
    ).drop("n_shared")


def exact_cosine_pairs(
    interactions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all item pairs whose user sets meet the cosine threshold, with ``similarity`` and ``n_shared``."""
    return rename_pair_columns(
        find_exact_links(
            DuplicateGroups.of(materialize_set_cells(interactions)), COSINE, threshold
        ).pairs()
    )


def similar_items_cosine(
    interactions: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    search: BeamSearch = BeamSearch(),
    min_recall: float = DEFAULT_MIN_RECALL,
) -> DataFrame:
    """Run an approximate search for item pairs whose user sets meet the cosine threshold. ``similarity`` is exact.

    Recall with a fixed window drops as the catalogue grows, so the window is widened to target ``min_recall``.
    Pass ``min_recall=0`` to use the search settings unchanged.
    """
    return rename_pair_columns(
        _search_links(interactions, threshold, search, min_recall).pairs()
    ).drop("n_shared")


def evaluate_cosine_search(
    interactions: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    search: BeamSearch = BeamSearch(),
    min_recall: float = DEFAULT_MIN_RECALL,
) -> DataFrame:
    """Compute the precision and recall of one ``similar_items_cosine`` search against the exact join."""
    predicted, ground_truth = run_concurrently(
        interactions.sparkSession,
        lambda: _materialize_pair_counts(
            _search_links(interactions, threshold, search, min_recall)
        ),
        lambda: _materialize_pair_counts(
            find_exact_links(
                DuplicateGroups.of(materialize_set_cells(interactions)),
                COSINE,
                threshold,
            )
        ),
    )
    return precision_recall(predicted, ground_truth, ["a", "b"])


def tune_cosine_search(
    interactions: DataFrame,
    target_recall: float = 0.8,
    bits: Sequence[int] = (16, 32, 50),
    orderings: Sequence[int] = (3, 6, 9, 18),
    neighbours: Sequence[int] = (25, 50, 100, 200, 400, 800, 1600),
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = 1,
) -> DataFrame:
    """Measure recall on the data over a grid of search settings, without running the searches.

    A setting finds a ground-truth pair if its ranks fall within the window in any ordering, so only the ranks of
    those pairs are checked. ``comparisons`` is the cost per item. ``is_best`` marks the cheapest setting
    that meets the target or, if none does, the one with the highest recall.
    """
    spark = interactions.sparkSession
    groups = DuplicateGroups.of(materialize_set_cells(interactions))
    ground_truth, signatures = run_concurrently(
        spark,
        lambda: _materialize_pair_counts(find_exact_links(groups, COSINE, threshold)),
        lambda: materialize(
            compute_group_signatures(groups, Hyperplanes(max(bits), seed)), "signatures"
        ),
    )
    settings = [
        (n_orderings, window) for n_orderings in orderings for window in neighbours
    ]

    def compute_recall_counts(n_bits: int) -> DataFrame:
        ranks = beam_ranks(signatures, BeamSearch(n_bits, max(orderings), seed=seed))
        ranked = lookup_join(
            ground_truth, ranks.selectExpr("ordering", "id AS a", "rank AS rank_a"), "a"
        )
        ranked = lookup_join(
            ranked,
            ranks.selectExpr("ordering", "id AS b", "rank AS rank_b"),
            ["ordering", "b"],
        )
        min_gap_exprs = {
            f"gap_{n}": f"min(abs(rank_a - rank_b)) FILTER (WHERE ordering < {n})"
            for n in orderings
        }
        gaps = aggregate(ranked, ["a", "b", "n_pairs"], **min_gap_exprs)
        stack_args = ", ".join(
            f"{n}, {window}, sum(if(gap_{n} < {window}, n_pairs, 0))"
            for n, window in settings
        )
        return gaps.selectExpr(
            f"{n_bits} AS n_bits",
            f"stack({len(settings)}, {stack_args}) AS (n_orderings, n_neighbours, n_found)",
            "sum(n_pairs) AS n_true",
        )

    grid = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(compute_recall_counts, n_bits) for n_bits in bits)
        ),
    )
    grid = grid.fillna(0).selectExpr(
        "*",
        "n_orderings * (n_neighbours - 1) AS comparisons",
        "try_divide(n_found, n_true) AS pair_recall",
        f"n_found >= {target_recall} * n_true AS reaches_target",
    )
    return mark_best_trial(
        grid,
        [
            "if(reaches_target, 0, n_true - n_found)",
            "comparisons",
            "n_bits",
            "n_orderings",
        ],
    )


def _search_links(
    interactions: DataFrame, threshold: float, search: BeamSearch, min_recall: float
) -> Links:
    groups = DuplicateGroups.of(materialize_set_cells(interactions))
    return sparse_beam_links(
        groups, threshold, search.widened(groups.n_groups, threshold, min_recall)
    )


def _materialize_pair_counts(links: Links) -> DataFrame:
    return materialize(links.counted().select("a", "b", "n_pairs"), "links")
