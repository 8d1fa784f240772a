"""DuckDB SQL equivalents of the final tables produced by the exact queries in ``streams``."""

from corated.queries.common_sql import (
    ERROR_SUMMARY,
    HAS_IDS,
    LATEST,
    MERGED,
    MINHASHES,
    IS_VALID_RATING,
    build_banded_pairs_sql,
)
from corated.queries.neighbourhood_sql import build_item_based_ctes
from corated.queries.preparation_sql import LOAD_RATING_FILES, MERGE_RATING_CHANGES

_ARRIVALS = f"arrivals AS (SELECT DISTINCT * FROM rating_changes WHERE {HAS_IDS} AND NOT is_removal)"

_ALL_CELLS = f"""{_ARRIVALS},
cells AS (SELECT user_id, item_id FROM ratings WHERE {HAS_IDS} UNION SELECT user_id, item_id FROM arrivals)"""

STREAM_RATING_FILES = LOAD_RATING_FILES

STREAM_CURRENT_RATINGS = MERGE_RATING_CHANGES

STREAM_ITEM_MEANS = f"""
WITH {MERGED} SELECT item_id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean FROM merged GROUP BY ALL
"""

STREAM_MINHASH_SIGNATURES = f"WITH {_ALL_CELLS}, {MINHASHES} SELECT * FROM signatures"

STREAM_SIMILAR_ITEMS = f"WITH {_ALL_CELLS}, {build_banded_pairs_sql(first_match=False)} SELECT * FROM banded"

STREAM_RATING_PREDICTIONS = f"""
WITH {LATEST}, {_ARRIVALS},
train AS (SELECT user_id, item_id, rating FROM latest),
test_keys AS (SELECT DISTINCT user_id, item_id FROM arrivals), {build_item_based_ctes("pearson")}
SELECT change_id, user_id, item_id, prediction FROM arrivals JOIN predictions USING (user_id, item_id)
"""

STREAM_DAILY_ERROR = f"""
WITH {LATEST}, {_ARRIVALS},
errors AS (
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS rating_day, rating - mean AS error
    FROM arrivals JOIN (SELECT item_id, avg(rating) AS mean FROM latest GROUP BY ALL) USING (item_id)
    WHERE {IS_VALID_RATING}
)
SELECT rating_day, {ERROR_SUMMARY} FROM errors GROUP BY rating_day
"""
