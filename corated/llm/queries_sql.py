"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INTEGER AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
sets AS (SELECT doc_id, line_no, list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words FROM lines),
tokens AS (SELECT doc_id, line_no, len(words) AS size, unnest(words) AS word FROM sets),
matches AS (
    SELECT DISTINCT later.doc_id, later.line_no, true AS gone
    FROM tokens later JOIN tokens earlier USING (word)
    WHERE (earlier.doc_id < later.doc_id OR earlier.doc_id = later.doc_id AND earlier.line_no < later.line_no)
        AND 5 * least(earlier.size, later.size) >= 4 * greatest(earlier.size, later.size)
    GROUP BY later.doc_id, later.line_no, later.size, earlier.doc_id, earlier.line_no, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
)
SELECT doc_id,
       CASE WHEN count(line) > 0
           THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '')
       END AS text,
       count(line) AS n_lines,
       count(gone) AS n_removed,
       coalesce(list(line_no ORDER BY line_no) FILTER (gone), []) AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN matches USING (doc_id, line_no) GROUP BY doc_id
"""

_WORDS_EXPR = rf"regexp_extract_all({_ASCII_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_DECONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, array_to_string(words[first : first + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first FROM items WHERE size > 0)
),
texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
ahead AS (
    SELECT doc_id, first,
           list(word) OVER (PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts)
),
passages AS (
    SELECT doc_id, first, size, array_to_string(words[:size], ' ') AS passage
    FROM ahead, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(first, first + size)) AS hit FROM passages NATURAL JOIN windows)
SELECT doc_id,
       n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

URL_FILTER = f"""
WITH rules(rule_host, rule_path, ruling) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
),
urls AS (
    SELECT page_id,
           {_ASCII_LOWER.format("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM urls LEFT JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
