"""Clean a rating history and summarise it by user and by item."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns, cast_columns_strict
from corated.plans.ranking import add_row_numbers
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize

Side = Literal["user", "item"]

KEY_COLUMNS = ("user_id", "item_id")
SIDES = ("user", "item")
OTHER_SIDE = {"user": "item", "item": "user"}
MIN_STARS, MAX_STARS = 0.0, 5.0
CHUNK_SIZE = 1_000

HAS_IDS = "(user_id IS NOT NULL AND item_id IS NOT NULL)"
RATING_IN_RANGE = f"(rating >= {MIN_STARS}d AND rating <= {MAX_STARS}d)"
RATING_AGGREGATES = {
    "n": "count(*)",
    "total": "sum(rating)",
    "mean": "sum(rating) / count(*)",
}


def as_ratings(
    df: DataFrame,
    user_column: str = "user_id",
    item_column: str = "item_id",
    rating_column: str | None = "rating",
) -> DataFrame:
    """Cast raw columns to ``user_id``, ``item_id`` and, unless ``rating_column`` is None, ``rating``.

    A missing or non-numeric value fails the job with an error that includes the offending row.
    """
    rating_spec = {"rating": (rating_column, "double")} if rating_column else {}
    return cast_columns_strict(
        df, user_id=(user_column, "long"), item_id=(item_column, "long"), **rating_spec
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and a rating from 0 to 5. Null and NaN ratings are dropped."""
    return ratings.filter(f"{HAS_IDS} AND {RATING_IN_RANGE}")


def get_distinct_keys(df: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, item_id) pairs, regardless of rating."""
    return df.filter(HAS_IDS).selectExpr(*KEY_COLUMNS).distinct()


def current_ratings(ratings: DataFrame, *partition_columns: str) -> DataFrame:
    """Deduplicate a history to the latest valid rating per key, adding the key's valid row count as ``n_rows``.

    Ties go to the highest rating. Null timestamps sort as oldest, so without a ``rated_at`` column the highest rating
    is kept. ``partition_columns`` are retained and must be functionally dependent on the key; input that is already
    partitioned by them is not shuffled again.
    """
    timestamp_expr = "rated_at" if "rated_at" in ratings.columns else "timestamp(null)"
    latest_expr = f"max(struct({timestamp_expr} AS rated_at, rating))"
    deduplicated = aggregate(
        filter_valid_ratings(ratings),
        [*partition_columns, *KEY_COLUMNS],
        latest=latest_expr,
        n_rows="count(*)",
    )
    return deduplicated.selectExpr(
        *KEY_COLUMNS, "latest.rating", "latest.rated_at", "n_rows", *partition_columns
    )


def explode_by_side(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into a user row and an item row keyed by (``side``, ``id``), to aggregate both in one pass."""
    exploded = df.selectExpr("*", "explode(array('user', 'item')) AS side")
    return exploded.selectExpr(
        "side", "if(side = 'user', user_id, item_id) AS id", *columns
    )


def mean_ratings(ratings: DataFrame, by: Side | None = None) -> DataFrame:
    """Return the rating count, total and mean per user or item, or for both by (``side``, ``id``) if ``by`` is None."""
    if by is None:
        return aggregate(
            explode_by_side(ratings, "rating"), ["side", "id"], **RATING_AGGREGATES
        )
    return aggregate(ratings, [f"{by}_id"], **RATING_AGGREGATES)


def leave_one_out_means(ratings: DataFrame) -> DataFrame:
    """For each rating, compute the count and mean of the same user's other ratings. Keys must be unique."""
    materialized = materialize(ratings.select(*KEY_COLUMNS, "rating"), "ratings")
    return lookup_join(
        materialized, mean_ratings(materialized, "user"), "user_id"
    ).selectExpr(
        *KEY_COLUMNS,
        "rating",
        "n - 1 AS n_other",
        "try_divide(total - rating, n - 1) AS loo_mean",
    )


def item_user_sets(interactions: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Collect each item's ``n_users`` users into ascending ``user_ids`` arrays of at most ``chunk_size`` elements.

    ``chunk_no`` starts at 1. This is an export format for lookups by other systems; no operator uses it as input.
    """
    chunked_keys = _assign_chunks(get_distinct_keys(interactions), "item", chunk_size)
    chunks = aggregate(
        chunked_keys, ["item_id", "chunk_no"], user_ids="sort_array(array_agg(user_id))"
    )
    user_counts = aggregate(chunked_keys, ["item_id"], n_users="count(*)")
    return lookup_join(chunks, user_counts, "item_id").select(
        "item_id", "chunk_no", "n_users", "user_ids"
    )


def rating_profiles(
    ratings: DataFrame, by: Side = "user", chunk_size: int | None = CHUNK_SIZE
) -> DataFrame:
    """Collect each user's (or item's) ratings into parallel arrays of ``n`` ascending ids and ``stars``.

    Keys must be unique. Profiles are chunked as in ``item_user_sets``. With ``chunk_size=None``, each profile is a
    single row of unbounded size.
    """
    other_id_column = f"{OTHER_SIDE[by]}_id"
    group_columns = [f"{by}_id"]
    if chunk_size:
        ratings = _assign_chunks(ratings.select(*KEY_COLUMNS, "rating"), by, chunk_size)
        group_columns = [*group_columns, "chunk_no"]
    profiles = aggregate(
        ratings,
        group_columns,
        n="count(*)",
        cells=f"sort_array(array_agg(struct({other_id_column}, rating)))",
    )
    return profiles.selectExpr(
        *group_columns,
        "n",
        f"cells.{other_id_column} AS {other_id_column}s",
        "cells.rating AS stars",
    )


def build_quality_report(ratings: DataFrame) -> DataFrame:
    """Return one row of data quality metrics: null ids, invalid ratings, duplicate keys, ids over 32 bits and skew.

    The table is scanned once and rolled up from keys to users and items, then to overall totals.
    """
    valid_rating = f"if({HAS_IDS} AND {RATING_IN_RANGE}, rating, null)"
    key_stats = aggregate(
        ratings,
        KEY_COLUMNS,
        n_rows="count(*)",
        n_valid=f"count({valid_rating})",
        differ=f"min({valid_rating}) < max({valid_rating})",
    )
    id_overflows_int = (
        "try_cast(user_id AS int) IS NULL OR try_cast(item_id AS int) IS NULL"
    )
    metrics = {
        "n_rows": "n_rows",
        "n_null_id": f"if({HAS_IDS}, 0, n_rows)",
        "n_bad_rating": f"if({HAS_IDS}, n_rows - n_valid, 0)",
        "n_valid": "n_valid",
        "n_keys": "int(n_valid > 0)",
        "n_repeated_keys": "int(n_valid > 1)",
        "n_conflicting_keys": "int(differ)",
        "n_wide_id": f"if({id_overflows_int}, n_valid, 0)",
    }
    id_stats = aggregate(
        explode_by_side(with_sql_columns(key_stats, **metrics), *metrics),
        ["side", "id"],
        **{name: f"sum({name})" for name in metrics},
    )
    total_exprs = {
        name: f"zeroifnull(sum({name}) FILTER (WHERE side = 'item'))"
        for name in metrics
    }
    overflow_count_expr = total_exprs.pop("n_wide_id")
    report = aggregate(
        id_stats,
        **total_exprs,
        n_users="count_if(side = 'user' AND n_valid > 0)",
        n_items="count_if(side = 'item' AND n_valid > 0)",
        n_wide_id=overflow_count_expr,
        max_item_rows="zeroifnull(max(n_valid) FILTER (WHERE side = 'item'))",
    )
    return with_sql_columns(
        report, density="try_divide(n_keys, double(n_users) * n_items)"
    )


def _assign_chunks(df: DataFrame, by: Side, size: int) -> DataFrame:
    numbered = add_row_numbers(df, [f"{by}_id"], [f"{OTHER_SIDE[by]}_id"], "position")
    return with_sql_columns(numbered, chunk_no=f"int(position div {size} + 1)")
