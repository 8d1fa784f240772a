"""DuckDB reference SQL for the only ``models`` query with an exact expected result."""

from corated.queries.common_sql import TRAIN

_ITERATIONS = ",".join(f"""
items_{iteration} AS MATERIALIZED (
    SELECT item_id, sum(residual - user_offset) / (1.25 * count(*)) AS item_offset
    FROM residuals JOIN users_{iteration - 1} USING (user_id) GROUP BY ALL
),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(residual - item_offset) / (1.25 * count(*)) AS user_offset
    FROM residuals JOIN items_{iteration} USING (item_id) GROUP BY ALL
)""" for iteration in range(1, 11))

PREDICT_FROM_OFFSETS = f"""
WITH {TRAIN},
residuals AS MATERIALIZED (SELECT user_id, item_id, rating - avg(rating) OVER () AS residual FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS user_offset FROM train), {_ITERATIONS},
offsets AS (
    SELECT user_id, item_id, round(coalesce(user_offset, 0), 9) AS user_offset,
           round(coalesce(item_offset, 0), 9) AS item_offset
    FROM test_keys LEFT JOIN users_10 USING (user_id) LEFT JOIN items_10 USING (item_id)
)
SELECT user_id, item_id, (SELECT avg(rating) FROM train) + user_offset + item_offset AS prediction,
       user_offset, item_offset
FROM offsets
"""
