"""Recommend unrated items with item-based or user-based collaborative filtering, and evaluate the hit rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate
from corated.functions.measures import DEFAULT_THRESHOLD
from corated.functions.numeric import round_to
from corated.operators.holdout import RATING_ROW_COLUMNS
from corated.operators.jaccard import find_exact_jaccard_links
from corated.operators.pairs import to_directed_edges
from corated.operators.ratings import KEY_COLUMNS, get_distinct_keys
from corated.plans.ranking import top_k
from corated.plans.skew import fan_out_join, lookup_join
from corated.plans.storage import materialize

# Users with fewer rated items than this produce spurious matches.
MIN_HISTORY = 5

SCORE_EXPR = round_to("sum(similarity * rating)")


def recommend_from_similar_items(
    train: DataFrame, k: int = 10, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each user's top ``k`` unrated items, scored by the similarity-weighted sum of the user's ratings.

    Items rated by exactly the same users get the same score, so scores are computed once per duplicate group
    and expanded to only the group's ``k`` smallest ids.
    """
    ratings = materialize(train.selectExpr(*RATING_ROW_COLUMNS), "train")
    links = find_exact_jaccard_links(
        ratings.selectExpr("item_id AS id", "user_id AS member"), threshold
    ).stored()
    edges = to_directed_edges(links.table.filter("a != b"))
    groups = links.groups
    ratings_with_group = lookup_join(
        ratings, groups.rows.selectExpr("id AS item_id", "leader AS a"), "item_id"
    )
    candidates = fan_out_join(ratings_with_group, edges, "a", "b").selectExpr(
        "user_id", "b AS item_id", "similarity", "rating"
    )
    scores = aggregate(
        lookup_join(candidates, ratings, KEY_COLUMNS, "left_anti"),
        KEY_COLUMNS,
        score=SCORE_EXPR,
    )
    return _best(groups.expand(scores, "item_id", groups.first_copies(k)), k)


def recommend_from_similar_users(
    train: DataFrame,
    k: int = 10,
    n_neighbours: int = 20,
    threshold: float = DEFAULT_THRESHOLD,
    min_items: int = MIN_HISTORY,
) -> DataFrame:
    """Return each user's top ``k`` unrated items, based on the ``n_neighbours`` most similar users.

    An item's score is the similarity-weighted sum of those users' ratings.
    """
    ratings = materialize(train.selectExpr(*RATING_ROW_COLUMNS), "train")
    links = find_exact_jaccard_links(
        ratings.selectExpr("user_id AS id", "item_id AS member"), threshold, min_items
    )
    neighbours = links.groups.nearest(
        to_directed_edges(links.table), n_neighbours
    ).selectExpr("a", "b AS user_id", "similarity")
    candidates = fan_out_join(
        materialize(neighbours, "peers"), ratings, "user_id", "item_id"
    )
    candidates = candidates.selectExpr(
        "a AS user_id", "item_id", "similarity", "rating"
    )
    return _best(
        aggregate(
            lookup_join(candidates, ratings, KEY_COLUMNS, "left_anti"),
            KEY_COLUMNS,
            score=SCORE_EXPR,
        ),
        k,
    )


def compute_hit_rate(
    recommendations: DataFrame, holdout: DataFrame, cutoffs: Sequence[int] = (1, 3, 10)
) -> DataFrame:
    """Compute hit count, precision and recall at each cutoff, for users in the holdout set."""
    holdout_keys = get_distinct_keys(holdout)
    holdout_recommendations = lookup_join(
        recommendations,
        holdout_keys.select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    item_counts = aggregate(
        lookup_join(
            holdout_recommendations,
            holdout_keys.selectExpr("*", "true AS is_hit"),
            KEY_COLUMNS,
            "left",
        ),
        ["item_id"],
        **{f"shown_{n}": f"count_if(place <= {n})" for n in cutoffs},
        **{f"hits_{n}": f"count_if(place <= {n} AND is_hit)" for n in cutoffs},
    )
    row_exprs = (
        f"{n}, zeroifnull(sum(shown_{n})), count_if(shown_{n} > 0), zeroifnull(sum(hits_{n}))"
        for n in cutoffs
    )
    counts = item_counts.selectExpr(
        f"stack({len(cutoffs)}, {', '.join(row_exprs)}) AS (cutoff, n_recommended, n_items, n_hits)"
    )
    return counts.withColumn(
        "n_test", holdout_keys.selectExpr("count(*)").scalar()
    ).selectExpr(
        "cutoff",
        "n_test",
        *counts.columns[1:],
        "try_divide(n_hits, n_recommended) AS hit_precision",
        "try_divide(n_hits, n_test) AS hit_recall",
    )


def _best(scores: DataFrame, k: int) -> DataFrame:
    return top_k(scores, ["user_id"], ["score DESC", "item_id"], k).selectExpr(
        "user_id", "place", "item_id", "score"
    )
