"""DuckDB SQL equivalents of the exact queries in ``similarity``."""

from corated.queries.common_sql import (
    CELLS,
    LATEST,
    LINES,
    MERGED,
    MINHASHES,
    build_banded_pairs_sql,
    co_rated,
)
from corated.queries.preparation_sql import LOAD_LISTED_PAIRS

JACCARD_SIMILAR_ITEMS_JOB = (
    f"WITH {CELLS}, {build_banded_pairs_sql(first_match=True)} SELECT * FROM banded"
)

SIMILAR_ITEMS_FROM_FILES = f"""
WITH {LINES},
cells AS (
    SELECT DISTINCT field[1]::BIGINT AS user_id, field[2]::BIGINT AS item_id FROM lines
    WHERE NOT is_header AND regexp_full_match(field[1] || ',' || field[2], '[0-9]{{1,18}},[0-9]{{1,18}}')
), {build_banded_pairs_sql(first_match=False)}
SELECT * FROM banded
"""

JACCARD_PRECISION_RECALL = f"""
SELECT count(similarity + n_listed) AS tp, count(similarity) AS n_found, count(n_listed) AS n_truth,
       tp / nullif(n_found, 0) AS pair_precision, tp / nullif(n_truth, 0) AS pair_recall
FROM ({JACCARD_SIMILAR_ITEMS_JOB}) FULL JOIN ({LOAD_LISTED_PAIRS}) USING (item_a, item_b)
"""

_ITEM_USER_COUNTS = (
    "sizes AS (SELECT item_id, count(*) AS n_users FROM cells GROUP BY ALL)"
)

MINHASH_SIGNATURES = f"WITH {CELLS}, {MINHASHES}, {_ITEM_USER_COUNTS} SELECT * FROM sizes JOIN signatures USING (item_id)"

MINHASH_BANDS = f"WITH {CELLS}, {MINHASHES} SELECT item_id, band::INTEGER AS band, bucket FROM bands"

BAND_BUCKET_LOAD = f"""
WITH {CELLS}, {MINHASHES}
SELECT band::INTEGER AS band, count(*) AS n_buckets, count(*) FILTER (n > 1) AS n_shared_buckets,
       max(n) AS max_items, sum(n * (n - 1) // 2)::BIGINT AS n_pairs
FROM (SELECT band, count(*) AS n FROM bands GROUP BY band, bucket) GROUP BY band
"""

JACCARD_EXACT_PAIRS = f"""
WITH {CELLS}, {co_rated("cells")}
SELECT a AS item_a, b AS item_b, jaccard AS similarity, n_shared FROM co_rated WHERE jaccard >= 0.5
"""

COSINE_EXACT_PAIRS = f"""
WITH {CELLS}, {co_rated("cells")}
SELECT a AS item_a, b AS item_b, cosine AS similarity, n_shared FROM co_rated WHERE cosine >= 0.5
"""

ITEM_SIMILARITY_MATRIX = f"""
WITH {CELLS}, {co_rated("cells")},
positions AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS idx FROM cells GROUP BY item_id)
SELECT x.idx AS row_idx, y.idx AS col_idx, a AS item_a, b AS item_b, cosine AS similarity
FROM co_rated JOIN positions x ON x.item_id = a JOIN positions y ON y.item_id = b WHERE cosine >= 0.5
"""

BANDING_RECALL = f"""
WITH {CELLS}, {MINHASHES}, {co_rated("cells")},
agreements AS (
    SELECT a, b, n_bands, 10 * n_shared // (n_a + n_b - n_shared) AS tenth, p // (20 // n_bands) AS band,
           bool_and(x.value = y.value) AS agrees
    FROM co_rated, (VALUES (20), (10), (5), (4)) AS layouts(n_bands), minhashes x JOIN minhashes y USING (p)
    WHERE jaccard >= 0.5 AND x.item_id = a AND y.item_id = b
    GROUP BY ALL
)
SELECT n_bands, tenth::INTEGER AS tenth, count(*) AS n_true, count(*) FILTER (is_found) AS n_found,
       n_found / n_true AS pair_recall
FROM (SELECT a, b, n_bands, tenth, bool_or(agrees) AS is_found FROM agreements GROUP BY ALL)
GROUP BY n_bands, tenth
"""

SCORE_LISTED_PAIRS = f"""
WITH {CELLS}, {_ITEM_USER_COUNTS}, {co_rated("cells")},
counted AS (
    SELECT item_a, item_b, coalesce(x.n_users, 0) AS n_a, coalesce(y.n_users, 0) AS n_b,
           coalesce(n_shared, 0) AS n_shared
    FROM ({LOAD_LISTED_PAIRS})
    LEFT JOIN sizes x ON x.item_id = item_a
    LEFT JOIN sizes y ON y.item_id = item_b
    LEFT JOIN co_rated ON a = item_a AND b = item_b
    WHERE item_a < item_b
)
SELECT *, n_shared / nullif(n_a + n_b - n_shared, 0) AS jaccard, n_shared / nullif(sqrt(n_a * n_b), 0) AS cosine
FROM counted
"""

SIMILAR_USERS = f"""
WITH {CELLS}, active AS (FROM cells QUALIFY count(*) OVER (PARTITION BY user_id) >= 5),
{co_rated("active", of="user_id", shared="item_id")}
SELECT a AS user_a, b AS user_b, jaccard AS similarity, n_shared FROM co_rated WHERE jaccard >= 0.5
"""

IDENTICAL_AUDIENCE_GROUPS = f"""
WITH {CELLS}
SELECT item_id, min(item_id) OVER equal AS group_id, count(*) OVER equal AS group_size, len(users) AS n_users
FROM (SELECT item_id, list(user_id ORDER BY user_id) AS users FROM cells GROUP BY ALL)
WINDOW equal AS (PARTITION BY users)
QUALIFY group_size > 1
"""

SIMILAR_ITEM_GROUPS = f"""
WITH RECURSIVE links AS ({JACCARD_EXACT_PAIRS}),
edges AS MATERIALIZED (SELECT item_a AS a, item_b AS b FROM links UNION ALL SELECT item_b, item_a FROM links),
reached(item_id, origin) AS (
    SELECT a, a FROM edges
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = item_id WHERE origin < b
)
SELECT item_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_links
FROM (SELECT item_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT a AS item_id, count(*) AS n_links FROM edges GROUP BY ALL) USING (item_id)
"""

REFRESH_SIMILAR_PAIRS = f"""
WITH {LATEST}, {MERGED}, {co_rated("latest", "earlier")}, {co_rated("merged", "later")}
SELECT a AS item_a, b AS item_b,
       CASE WHEN x.jaccard IS NULL THEN 'added' WHEN y.jaccard IS NULL THEN 'dropped' ELSE 'changed' END AS outcome,
       x.jaccard AS old_similarity, y.jaccard AS new_similarity
FROM (FROM earlier WHERE jaccard >= 0.5) x FULL JOIN (FROM later WHERE jaccard >= 0.5) y USING (a, b)
WHERE x.jaccard IS DISTINCT FROM y.jaccard
"""

RATING_WEIGHTED_COSINE_PAIRS = f"""
WITH {LATEST}, measured AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY item_id)) AS norm FROM latest)
SELECT x.item_id AS item_a, y.item_id AS item_b, round(sum(x.rating * y.rating) / (x.norm * y.norm), 9) AS similarity
FROM measured x JOIN measured y ON x.user_id = y.user_id AND x.item_id < y.item_id
WHERE x.norm > 0 AND y.norm > 0
GROUP BY x.item_id, y.item_id, x.norm, y.norm HAVING similarity >= 0.5
"""

TOP_SIMILAR_ITEMS = f"""
WITH {CELLS}, {co_rated("cells")},
edges AS (SELECT a, b, cosine, n_shared FROM co_rated UNION ALL SELECT b, a, cosine, n_shared FROM co_rated)
SELECT a AS item_id, row_number() OVER (PARTITION BY a ORDER BY round(cosine, 9) DESC, b)::INTEGER AS place,
       b AS neighbour_id, round(cosine, 9) AS similarity, n_shared
FROM edges QUALIFY place <= 10
"""

VALID_VECTORS = """
usable AS MATERIALIZED (
    SELECT item_id, features::DOUBLE[] AS features FROM item_vectors
    WHERE len(features) = 128 AND len([x FOR x IN features IF isfinite(x)]) = 128
      AND len([x FOR x IN features IF x != 0]) > 0
)"""

SCORE_LISTED_VECTORS = f"""
WITH {VALID_VECTORS}
SELECT item_a, item_b, round(list_cosine_similarity(x.features, y.features), 9) AS similarity
FROM ({LOAD_LISTED_PAIRS}) LEFT JOIN usable x ON x.item_id = item_a LEFT JOIN usable y ON y.item_id = item_b
WHERE item_a < item_b
"""

_SIGN_BITS = f"""{VALID_VECTORS},
planes AS (
    SELECT d, list(2 * (('0x' || md5('1:' || k)[:15])::BIGINT >> d & 1) - 1 ORDER BY k)::DOUBLE[] AS normal
    FROM range(128) AS dimensions(k), range(50) AS bit_numbers(d) GROUP BY d
),
sign_bits AS (SELECT item_id, d, (list_dot_product(features, normal) > 0)::BIGINT AS is_set FROM usable, planes)"""

HYPERPLANE_SIGNATURES = f"""
WITH {_SIGN_BITS} SELECT item_id, sum(is_set << d)::BIGINT AS signature FROM sign_bits GROUP BY ALL
"""

BEAM_COSINE_PAIRS = f"""
WITH {_SIGN_BITS},
bit_orders AS (
    SELECT p, d, 50 - row_number() OVER (PARTITION BY p ORDER BY md5('1:' || p || ':' || d)) AS shift
    FROM range(9) AS orderings(p), range(50) AS bit_numbers(d)
),
ranks AS (
    SELECT p, item_id, row_number() OVER (PARTITION BY p ORDER BY sum(is_set << shift), item_id) AS rank
    FROM sign_bits JOIN bit_orders USING (d) GROUP BY p, item_id
),
candidates AS (
    SELECT least(x.item_id, y.item_id) AS item_a, greatest(x.item_id, y.item_id) AS item_b, count(*) AS n_orderings
    FROM (SELECT p, item_id, rank + gap AS rank FROM ranks, range(1, 200) AS gaps(gap)) x JOIN ranks y USING (p, rank)
    GROUP BY ALL
)
SELECT item_a, item_b, round(list_cosine_similarity(x.features, y.features), 9) AS similarity,
       n_orderings::INTEGER AS n_orderings
FROM candidates JOIN usable x ON x.item_id = item_a JOIN usable y ON y.item_id = item_b
WHERE similarity >= 0.5
"""
