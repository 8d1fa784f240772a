"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND rating BETWEEN 0 AND 5"

CELLS = f"cells AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE {HAS_IDS})"

LATEST = f"""
latest AS (
    SELECT user_id, item_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, item_id) AS n_rows
    FROM ratings WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

TRAIN = f"""{LATEST},
test_keys AS (SELECT DISTINCT user_id, item_id FROM test_ratings WHERE {HAS_IDS}),
test_rows AS (SELECT user_id, item_id, rating FROM test_ratings WHERE {IS_VALID_RATING}),
train AS MATERIALIZED (SELECT user_id, item_id, rating FROM latest ANTI JOIN test_keys USING (user_id, item_id))"""

MEANS = """
user_means AS (SELECT user_id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean FROM train GROUP BY ALL),
item_means AS (SELECT item_id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean FROM train GROUP BY ALL)"""

MERGED = f"""
versions AS (
    SELECT user_id, item_id, rating, rated_at, NULL::BIGINT AS change_id, false AS is_removal FROM ratings WHERE {IS_VALID_RATING}
    UNION ALL
    SELECT user_id, item_id, rating, changed_at, change_id, is_removal FROM rating_changes
    WHERE {HAS_IDS} AND (is_removal OR rating BETWEEN 0 AND 5)
),
merged AS (
    SELECT user_id, item_id, rating, rated_at, change_id FROM versions
    QUALIFY NOT is_removal AND 1 = row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, change_id DESC NULLS LAST, rating DESC
    )
)"""

LINES = r"""
split_lines AS (
    SELECT *, string_split(line_text, ',') AS field,
           line_text = first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_no) AS is_header
    FROM rating_lines
),
lines AS (
    SELECT *, CASE
        WHEN len(field) < 3 THEN 'short'
        WHEN NOT regexp_full_match(field[1], '[0-9]{1,18}') THEN 'bad_user'
        WHEN NOT regexp_full_match(field[2], '[0-9]{1,18}') THEN 'bad_item'
        WHEN NOT regexp_full_match(field[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
        WHEN (try_cast(field[3] AS DOUBLE) <= 5) IS NOT TRUE THEN 'bad_rating'
    END AS reason
    FROM split_lines
)"""

ERROR_SUMMARY = """
    count(error) AS n,
    count(*) FILTER (floor(round(abs(error), 6)) = 0) AS err_0_1,
    count(*) FILTER (floor(round(abs(error), 6)) = 1) AS err_1_2,
    count(*) FILTER (floor(round(abs(error), 6)) = 2) AS err_2_3,
    count(*) FILTER (floor(round(abs(error), 6)) = 3) AS err_3_4,
    count(*) FILTER (round(abs(error), 6) >= 4) AS err_4_up,
    sqrt(avg(error * error)) AS rmse"""

# Classic MinHash signatures with 20 hash values for each item in ``cells``.
MINHASHES = """
minhashes AS (
    SELECT item_id, p, min((((22 - p) * user_id::HUGEINT + 20 - p) % 2777 + 2777) % 2777)::BIGINT AS value
    FROM cells, range(20) AS positions(p) GROUP BY ALL
),
signatures AS (SELECT item_id, list(value ORDER BY p) AS signature FROM minhashes GROUP BY ALL),
bands AS (SELECT item_id, p // 2 AS band, list(value ORDER BY p) AS bucket FROM minhashes GROUP BY ALL)"""


def co_rated(
    source_table: str,
    cte_name: str = "co_rated",
    of: str = "item_id",
    shared: str = "user_id",
) -> str:
    """Build a CTE of all ``of`` pairs a < b with a ``shared`` value in common, with set sizes and similarities."""
    return f"""
{cte_name} AS (
    WITH sized AS (SELECT {of} AS id, {shared} AS member, count(*) OVER (PARTITION BY {of}) AS n FROM {source_table})
    SELECT x.id AS a, y.id AS b, x.n AS n_a, y.n AS n_b, count(*) AS n_shared,
           count(*) / (x.n + y.n - count(*)) AS jaccard, count(*) / sqrt(x.n * y.n) AS cosine
    FROM sized x JOIN sized y ON x.member = y.member AND x.id < y.id
    GROUP BY x.id, y.id, x.n, y.n
)"""


def build_banded_pairs_sql(first_match: bool) -> str:
    """Build the ``banded`` CTE: similar item pairs from ``cells`` that collide in at least one LSH band.

    Bands are indexed by position or, with ``first_match``, by the item's first band that has the same values.
    """
    return f"""{MINHASHES}, {co_rated("cells")},
numbered AS (SELECT item_id, bucket, {"min(band)" if first_match else "band"} AS band FROM bands GROUP BY ALL),
banded AS (
    SELECT DISTINCT a AS item_a, b AS item_b, jaccard AS similarity
    FROM co_rated
    JOIN numbered x ON x.item_id = a
    JOIN numbered y ON y.item_id = b AND x.band = y.band AND x.bucket = y.bucket
    WHERE jaccard >= 0.5
)"""
