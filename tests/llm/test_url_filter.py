"""Tests for sort-based URL filtering against brute-force matching of every rule to every URL. URLs are synthetic."""

import random
import re

import pyarrow as pa

from corated.llm import queries, queries_sql
from corated.llm.url_filter import filter_urls
from tests.llm.corpora import (
    assert_passes_columns_through,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_rows

EDGE_CASE_URLS = [
    None,
    "",
    "net/",
    "://",
    "x://net",
    "x://A.NET/?",
    "x://ä.net#/",
    "x://net./",
    "x://a.net:80/",
    "a?b=://b/",
]


def make_pages_df(spark, urls):
    return table(
        spark,
        [(index % 500 or None, url) for index, url in enumerate(urls)],
        page_id="int64",
        url="string",
    )


def make_rules_df(spark, rules):
    return table(spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string())


def classify_url(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(6)

    def generate_host():
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "net"], k=rng.randint(1, 4))
        )

    def generate_path():
        return "/" + "".join(rng.choices(["x", "y/", "é"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ] + [("net", "", "block")]
    urls = [f"http://{generate_host()}{generate_path()}?q=/x" for _ in range(600)] + [
        f"https://a.b.net{generate_path()}" for _ in range(400)
    ]
    urls += [*EDGE_CASE_URLS, "x://b.net/" + "x" * 100_000]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/", None),
        ("NET", None, "allow"),
    ]
    result = filter_urls(
        with_conflicting_columns(make_pages_df(spark, urls)),
        make_rules_df(spark, rules + invalid_rules),
    ).toArrow()
    actual = collect_sorted_rows(
        result.select(["url", "host", "path", "rule", "verdict"])
    )
    assert sorted(actual, key=repr) == sorted(
        (classify_url(url, rules) for url in urls), key=repr
    )
    assert_passes_columns_through(result)


def test_bare_hosts_ignores_userinfo_ports_and_trailing_dots(spark):
    pages_df = make_pages_df(
        spark, ["x://me@a.net/", "x://a.net:8080/", "x://a.net./", "x://a.net@b.org/"]
    )
    result_df = filter_urls(
        pages_df,
        make_rules_df(spark, [("a.net", "/", "allow")]),
        "block",
        bare_hosts=True,
    )
    assert [row.host for row in result_df.filter("verdict = 'block'").collect()] == [
        "a.net@b.org"
    ]


def test_empty_tables(spark):
    assert (
        filter_urls(make_pages_df(spark, ["x://a/"]), make_rules_df(spark, []))
        .first()
        .verdict
        == "allow"
    )
    assert (
        filter_urls(
            make_pages_df(spark, []), make_rules_df(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    assert filter_urls(make_pages_df(spark, []), make_rules_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        queries.url_filter(spark, medium_dir),
        run_sql(medium_dir, queries_sql.URL_FILTER),
    )
