"""DuckDB reference SQL for the ``preparation`` queries."""

from corated.queries.common_sql import (
    CELLS,
    HAS_IDS,
    LATEST,
    LINES,
    MEANS,
    MERGED,
    TRAIN,
    IS_VALID_RATING,
)

LOAD_RATING_FILES = f"""
WITH {LINES}
SELECT file_name, line_no, field[1]::BIGINT AS user_id, field[2]::BIGINT AS item_id, field[3]::DOUBLE AS rating
FROM lines WHERE NOT is_header AND reason IS NULL
"""

QUARANTINE_RATING_LINES = f"""
WITH {LINES}
SELECT file_name, line_no, line_text, reason FROM lines WHERE NOT is_header AND reason IS NOT NULL
"""

VALIDATE_RATING_FILES = f"""
WITH {LINES}
SELECT file_name,
       count(*) FILTER (is_header) AS n_header,
       count(*) FILTER (NOT is_header AND reason IS NULL) AS n_good,
       count(reason) FILTER (NOT is_header) AS n_bad,
       min(line_no) FILTER (NOT is_header AND reason IS NOT NULL) AS first_bad_line,
       arg_min(reason IS NULL, line_no) AS header_missing,
       n_bad = 0 AND NOT header_missing AS accepted
FROM lines GROUP BY file_name
"""

LOAD_LISTED_PAIRS = """
SELECT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b, count(*) AS n_listed
FROM listed_pairs WHERE item_a IS NOT NULL AND item_b IS NOT NULL GROUP BY 1, 2
"""

RATINGS_QUALITY_REPORT = f"""
WITH good AS (SELECT * FROM ratings WHERE {IS_VALID_RATING}),
keys AS (SELECT count(*) AS n, count(DISTINCT rating) AS n_ratings FROM good GROUP BY user_id, item_id)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings WHERE NOT ({HAS_IDS})) AS n_null_id,
       (SELECT count(*) FROM ratings WHERE {HAS_IDS}) - count(*) AS n_bad_rating,
       count(*) AS n_valid,
       (SELECT count(*) FROM keys) AS n_keys,
       (SELECT count(*) FROM keys WHERE n > 1) AS n_repeated_keys,
       (SELECT count(*) FROM keys WHERE n_ratings > 1) AS n_conflicting_keys,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       count(*) FILTER (greatest(user_id, item_id) > 2147483647 OR least(user_id, item_id) < -2147483648) AS n_wide_id,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM good GROUP BY item_id)) AS max_item_rows,
       (SELECT count(*) FROM keys) / nullif(n_users * n_items, 0) AS density
FROM good
"""

CURRENT_RATINGS = f"WITH {LATEST} SELECT * FROM latest"

MERGE_RATING_CHANGES = f"WITH {MERGED} SELECT * FROM merged"

EXCLUDE_TEST_KEYS = f"SELECT * FROM (FROM ratings WHERE {IS_VALID_RATING}) ANTI JOIN test_ratings USING (user_id, item_id)"

EXCLUDE_TEST_ROWS = f"""
SELECT * FROM (FROM ratings WHERE {IS_VALID_RATING}) ANTI JOIN test_ratings USING (user_id, item_id, rating)
"""

AUDIT_TEST_KEYS = f"""
WITH {TRAIN}, {MEANS},
counted AS (SELECT user_id, item_id, count(*) AS n_test_rows FROM test_ratings WHERE {HAS_IDS} GROUP BY ALL),
surviving AS (SELECT DISTINCT user_id, item_id, true AS survives FROM ({EXCLUDE_TEST_ROWS}))
SELECT user_id, item_id, n_test_rows, latest.n_rows IS NOT NULL AS in_ratings, survives IS NOT NULL AS leaks,
       coalesce(user_means.n, 0) AS n_user_train, coalesce(item_means.n, 0) AS n_item_train
FROM counted
LEFT JOIN latest USING (user_id, item_id)
LEFT JOIN surviving USING (user_id, item_id)
LEFT JOIN user_means USING (user_id)
LEFT JOIN item_means USING (item_id)
"""

USER_RATING_PROFILES = f"""
WITH {LATEST}
SELECT user_id, count(*) AS n, list(item_id ORDER BY item_id) AS item_ids, list(rating ORDER BY item_id) AS stars
FROM latest GROUP BY user_id
"""

ITEM_AUDIENCES = f"""
WITH {CELLS},
chunked AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_users,
           ((row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1) // 1000 + 1)::INTEGER AS chunk_no
    FROM cells
)
SELECT item_id, chunk_no, n_users, list(user_id ORDER BY user_id) AS user_ids FROM chunked GROUP BY ALL
"""

MEAN_RATINGS = f"""
WITH {LATEST}
SELECT 'user' AS side, user_id AS id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean FROM latest GROUP BY ALL
UNION ALL
SELECT 'item', item_id, count(*), sum(rating), avg(rating) FROM latest GROUP BY ALL
"""

LEAVE_ONE_OUT_MEANS = f"""
WITH {LATEST}
SELECT user_id, item_id, rating, count(*) OVER others AS n_other, avg(rating) OVER others AS loo_mean
FROM latest
WINDOW others AS (PARTITION BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

INCIDENCE_MATRIX = f"""
WITH {CELLS}
SELECT dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       item_id, user_id, 1::DOUBLE AS entry
FROM cells
"""

ID_DICTIONARY = f"""
WITH matrix AS ({INCIDENCE_MATRIX})
SELECT 'user' AS side, user_id AS id, user_idx AS idx FROM matrix UNION SELECT 'item', item_id, item_idx FROM matrix
"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE {CELLS},
peeled(user_id, item_id, is_stable) AS (
    SELECT user_id, item_id, false FROM cells
    UNION ALL
    SELECT user_id, item_id, is_stable FROM (
        SELECT user_id, item_id, stays, bool_and(stays) OVER () AS is_stable FROM (
            SELECT user_id, item_id,
                   least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)) >= 5 AS stays
            FROM peeled WHERE NOT is_stable
        )
    ) WHERE stays
)
SELECT item_id, n_core_users, n_users
FROM (SELECT item_id, count(*) AS n_core_users FROM peeled WHERE is_stable GROUP BY ALL)
JOIN (SELECT item_id, count(*) AS n_users FROM cells GROUP BY ALL) USING (item_id)
"""
