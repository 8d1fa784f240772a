"""DuckDB reference SQL for the ``scorers`` queries with exact results."""

from corated.queries.common_sql import ERROR_SUMMARY, HAS_IDS, MEANS, TRAIN

_FINITE_SCORES = f"finite AS (FROM logged_scores WHERE {HAS_IDS} AND isfinite(score))"

_MATCHES = f"""{TRAIN}, {_FINITE_SCORES},
best AS (SELECT scorer, user_id, item_id, max(score) AS prediction FROM finite GROUP BY ALL),
matches AS (SELECT *, rating - prediction AS error FROM best JOIN test_rows USING (user_id, item_id))"""

EXPORT_PREDICTION_FILES = f"""
WITH {_FINITE_SCORES}
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY first_id, second_id, score) AS line_no,
       first_id, second_id, score
FROM (SELECT *, least(user_id, item_id) AS first_id, greatest(user_id, item_id) AS second_id FROM finite)
"""

RESCALE_SCORES = f"""
WITH {_FINITE_SCORES}
SELECT *, (score - min(score) OVER batch) / nullif(max(score) OVER batch - min(score) OVER batch, 0) * 5 AS prediction
FROM finite WINDOW batch AS (PARTITION BY scorer)
"""

PREDICTION_ERRORS = f"""
WITH {_MATCHES} SELECT scorer, user_id, item_id, rating, prediction, abs(error) AS abs_error FROM matches
"""

SCORER_ERROR_REPORT = f"""
WITH {_MATCHES}
SELECT scorer, {ERROR_SUMMARY}
FROM (SELECT DISTINCT scorer FROM logged_scores) LEFT JOIN matches USING (scorer) GROUP BY scorer
"""

_ACTIVITY_TIER = "CASE WHEN {n} IS NULL THEN 'cold' WHEN {n} < 5 THEN 'light' WHEN {n} < 20 THEN 'medium' ELSE 'heavy' END"

ERROR_BY_ACTIVITY = f"""
WITH {_MATCHES}, {MEANS}
SELECT scorer, {_ACTIVITY_TIER.format(n="user_means.n")} AS user_tier, {_ACTIVITY_TIER.format(n="item_means.n")} AS item_tier,
       count(*) AS n, sqrt(avg(error * error)) AS rmse
FROM matches LEFT JOIN user_means USING (user_id) LEFT JOIN item_means USING (item_id) GROUP BY ALL
"""

RANKING_QUALITY = f"""
WITH {_MATCHES},
places AS (
    SELECT scorer, user_id, max(rating) AS gain,
           row_number() OVER (PARTITION BY scorer, user_id ORDER BY prediction DESC, item_id) AS place,
           row_number() OVER (PARTITION BY scorer, user_id ORDER BY max(rating) DESC) AS ideal_place
    FROM matches GROUP BY scorer, user_id, item_id, prediction
),
users AS (
    SELECT scorer, sum(gain / log2(place + 1)) FILTER (place <= 10) AS actual,
           sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ideal
    FROM places GROUP BY scorer, user_id HAVING count(*) >= 2 AND ideal > 0
)
SELECT scorer, count(*) AS n_users, avg(actual / ideal) AS ndcg FROM users GROUP BY ALL
"""
