"""DuckDB reference SQL for the ``neighbourhood`` queries."""

from corated.queries.common_sql import (
    ERROR_SUMMARY,
    MEANS,
    TRAIN,
    IS_VALID_RATING,
    build_banded_pairs_sql,
    co_rated,
)

_WEIGHTS = """
    count(x) AS n_shared,
    coalesce(round(sum(x * y) / nullif(sqrt(sum(x * x)) * sqrt(sum(y * y)), 0), 9), 0) AS pearson,
    coalesce(round(sum(x * y) / nullif(sqrt(sum(y * y)), 0) * sqrt(sum(x * x)), 9), 0) AS scaled"""

_USER_WEIGHTS = f"""{TRAIN}, {MEANS},
raters AS (SELECT k.user_id, item_id, t.user_id AS neighbour_id, rating FROM test_keys k JOIN train t USING (item_id)),
shared_items AS (
    SELECT p.user_id, neighbour_id, u.rating - avg(u.rating) OVER pair AS x, v.rating - avg(v.rating) OVER pair AS y
    FROM (SELECT DISTINCT user_id, neighbour_id FROM raters) p
    JOIN train u ON u.user_id = p.user_id
    JOIN train v ON v.user_id = neighbour_id AND v.item_id = u.item_id
    WINDOW pair AS (PARTITION BY p.user_id, neighbour_id)
),
weights AS (SELECT user_id, neighbour_id, {_WEIGHTS} FROM shared_items GROUP BY ALL)"""


def _build_user_based_sql(weight: str, kept: str = "true") -> str:
    return f"""
WITH {_USER_WEIGHTS},
ranked AS (
    SELECT r.user_id, item_id, coalesce({weight}, 0) AS w, rating - (total - rating) / (n - 1) AS deviation,
           row_number() OVER (PARTITION BY r.user_id, item_id ORDER BY w DESC, neighbour_id) AS place
    FROM raters r LEFT JOIN weights USING (user_id, neighbour_id) JOIN user_means m ON m.user_id = neighbour_id
),
shifts AS (
    SELECT user_id, item_id, sum(w * deviation) / sum(abs(w)) AS shift FROM ranked WHERE w != 0 AND {kept} GROUP BY ALL
)
SELECT user_id, item_id, mean + coalesce(shift, 0) AS prediction
FROM test_keys LEFT JOIN shifts USING (user_id, item_id) LEFT JOIN user_means USING (user_id)
"""


def _build_graph_ctes(first_match: bool) -> str:
    return f"""
cells AS (FROM train), {build_banded_pairs_sql(first_match)},
graph AS (
    SELECT item_a AS item_id, item_b AS neighbour_id, similarity, item_a::VARCHAR < item_b::VARCHAR AS is_forward
    FROM (FROM banded UNION ALL SELECT item_b, item_a, similarity FROM banded)
)"""


def build_item_based_ctes(
    weight: str, edges_sql: str = "SELECT 0 AS item_id, 0 AS neighbour_id LIMIT 0"
) -> str:
    """Build the ``weights``, ``best`` and ``predictions`` CTEs for ``test_keys``.

    Neighbours are restricted to the edges in ``edges_sql``; items with no edges are unrestricted.
    """
    return f"""{MEANS}, edges AS ({edges_sql}),
rated AS (
    SELECT user_id, k.item_id, t.item_id AS neighbour_id, rating FROM test_keys k JOIN train t USING (user_id)
    WHERE t.item_id != k.item_id
),
neighbours AS (
    FROM rated ANTI JOIN edges USING (item_id) UNION ALL FROM rated SEMI JOIN edges USING (item_id, neighbour_id)
),
centred AS (SELECT user_id, item_id, rating - mean AS deviation FROM train JOIN item_means USING (item_id)),
shared_users AS (
    SELECT i.item_id, j.item_id AS neighbour_id, i.deviation AS x, j.deviation AS y
    FROM centred i JOIN centred j USING (user_id)
),
weights AS (
    SELECT item_id, neighbour_id, {_WEIGHTS}
    FROM (SELECT DISTINCT item_id, neighbour_id FROM neighbours) LEFT JOIN shared_users USING (item_id, neighbour_id)
    GROUP BY ALL
),
best AS (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY {weight} DESC, neighbour_id)::INTEGER AS place,
           neighbour_id, {weight} AS weight, rating
    FROM neighbours JOIN weights USING (item_id, neighbour_id) QUALIFY place <= 3
),
predictions AS (
    SELECT user_id, item_id, coalesce(sum(weight * rating) / nullif(sum(abs(weight)), 0), mean) AS prediction
    FROM test_keys LEFT JOIN best USING (user_id, item_id) LEFT JOIN user_means USING (user_id)
    GROUP BY user_id, item_id, mean
)"""


def _build_error_report_sql(predictions_sql: str) -> str:
    return f"""
WITH {TRAIN}
SELECT {ERROR_SUMMARY}, count(*) - count(error) AS n_unscored
FROM (SELECT rating - prediction AS error FROM test_rows LEFT JOIN ({predictions_sql}) USING (user_id, item_id))
"""


USER_BASED_PREDICTION_JOB = _build_user_based_sql("scaled")
USER_BASED_ERROR_REPORT = _build_error_report_sql(USER_BASED_PREDICTION_JOB)
PREDICT_USER_PEARSON = _build_user_based_sql("pearson")
PREDICT_USER_TOP20 = _build_user_based_sql("pearson", kept="place <= 20")
USER_PAIR_WEIGHTS = f"WITH {_USER_WEIGHTS} SELECT * FROM weights WHERE n_shared >= 2"

USER_NEIGHBOUR_SUPPORT = f"""
WITH {_USER_WEIGHTS}
SELECT user_id, item_id, count(neighbour_id) AS n_neighbours, count(n_shared) AS n_overlapping,
       count(*) FILTER (n_shared >= 2) AS n_comparable
FROM test_keys LEFT JOIN raters USING (user_id, item_id) LEFT JOIN weights USING (user_id, neighbour_id)
GROUP BY ALL
"""

SIMILAR_ITEM_GRAPH = (
    f"WITH {TRAIN}, {_build_graph_ctes(first_match=False)} SELECT * FROM graph"
)

ITEM_BASED_PREDICTION_JOB = f"""
WITH {TRAIN}, {_build_graph_ctes(first_match=True)}, {build_item_based_ctes("scaled", "FROM graph WHERE is_forward")}
SELECT * FROM predictions
"""
ITEM_BASED_ERROR_REPORT = _build_error_report_sql(ITEM_BASED_PREDICTION_JOB)

_GRAPH_RESTRICTED_CTES = f"{TRAIN}, {_build_graph_ctes(first_match=False)}, {build_item_based_ctes('pearson', 'FROM graph')}"
ITEM_NEIGHBOUR_LISTS = f"WITH {_GRAPH_RESTRICTED_CTES} SELECT * FROM neighbours"
PREDICT_ITEM_PEARSON = f"WITH {_GRAPH_RESTRICTED_CTES} SELECT * FROM predictions"
PREDICT_ITEM_UNRESTRICTED = (
    f"WITH {TRAIN}, {build_item_based_ctes('pearson')} SELECT * FROM predictions"
)
EXPLAIN_ITEM_PREDICTIONS = (
    f"WITH {TRAIN}, {build_item_based_ctes('pearson')} SELECT * FROM best"
)
ITEM_PAIR_WEIGHTS = (
    f"WITH {TRAIN}, {build_item_based_ctes('pearson')} SELECT * FROM weights"
)

COMPARE_PREDICTORS = f"""
WITH {TRAIN}, {MEANS},
judged AS (FROM test_rows SEMI JOIN user_means USING (user_id) SEMI JOIN item_means USING (item_id)),
predicted(predictor, user_id, item_id, prediction) AS (
    SELECT 'overall_mean', user_id, item_id, (SELECT avg(rating) FROM train) FROM test_keys
    UNION ALL SELECT 'user_mean', user_id, item_id, mean FROM test_keys LEFT JOIN user_means USING (user_id)
    UNION ALL SELECT 'item_mean', user_id, item_id, mean FROM test_keys LEFT JOIN item_means USING (item_id)
    UNION ALL SELECT 'user_pearson', * FROM ({PREDICT_USER_PEARSON})
    UNION ALL SELECT 'item_pearson', * FROM ({PREDICT_ITEM_PEARSON})
    UNION ALL SELECT 'item_unrestricted', * FROM ({PREDICT_ITEM_UNRESTRICTED})
),
errors AS (SELECT predictor, rating - prediction AS error FROM predicted JOIN judged USING (user_id, item_id))
SELECT predictor, count(error) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM unnest(['overall_mean', 'user_mean', 'item_mean', 'user_pearson', 'item_pearson', 'item_unrestricted'])
    AS predictors(predictor)
LEFT JOIN errors USING (predictor) GROUP BY ALL
"""

_TOP_TEN = """
scored AS (
    SELECT user_id, item_id, round(sum(similarity * rating), 9) AS score
    FROM reached ANTI JOIN train USING (user_id, item_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS place, item_id, score
FROM scored QUALIFY place <= 10"""

_EDGES = """
edges AS (FROM (SELECT a, b, jaccard FROM co_rated UNION ALL SELECT b, a, jaccard FROM co_rated) WHERE jaccard >= 0.5)
"""

RECOMMEND_FROM_SIMILAR_ITEMS = f"""
WITH {TRAIN}, {co_rated("train")}, {_EDGES},
reached AS (SELECT user_id, b AS item_id, jaccard AS similarity, rating FROM train JOIN edges ON a = train.item_id),
{_TOP_TEN}
"""

RECOMMEND_FROM_SIMILAR_USERS = f"""
WITH {TRAIN}, active AS (FROM train QUALIFY count(*) OVER (PARTITION BY user_id) >= 5),
{co_rated("active", of="user_id", shared="item_id")}, {_EDGES},
peers AS (FROM edges QUALIFY row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) <= 20),
reached AS (SELECT a AS user_id, item_id, jaccard AS similarity, rating FROM peers JOIN train ON b = train.user_id),
{_TOP_TEN}
"""

RECOMMENDATION_HIT_RATE = f"""
WITH {TRAIN},
shown AS (
    SELECT place, item_id, k.user_id IS NOT NULL AS is_hit
    FROM (FROM ({RECOMMEND_FROM_SIMILAR_ITEMS}) SEMI JOIN test_keys USING (user_id))
    LEFT JOIN test_keys k USING (user_id, item_id)
),
counted AS (
    SELECT cutoff, (SELECT count(*) FROM test_keys) AS n_test, count(place) AS n_recommended,
           count(DISTINCT item_id) AS n_items, count(*) FILTER (is_hit) AS n_hits
    FROM (VALUES (1), (3), (10)) AS cutoffs(cutoff) LEFT JOIN shown ON place <= cutoff GROUP BY cutoff
)
SELECT *, n_hits / nullif(n_recommended, 0) AS hit_precision, n_hits / nullif(n_test, 0) AS hit_recall FROM counted
"""

CSV_PREDICTION_JOB = f"""
WITH ratings AS (SELECT user_id, item_id, rating, NULL::TIMESTAMP AS rated_at FROM main.ratings WHERE {IS_VALID_RATING}),
test_ratings AS (FROM main.test_ratings WHERE {IS_VALID_RATING}),
lines AS (
    SELECT least(user_id, item_id) AS first_id, greatest(user_id, item_id) AS second_id, prediction
    FROM ({USER_BASED_PREDICTION_JOB})
)
SELECT row_number() OVER (ORDER BY first_id, second_id, prediction NULLS FIRST) AS line_no, * FROM lines
"""
