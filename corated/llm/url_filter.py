"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing the labels of ``blog.example.org`` gives the key ``org.example.blog.``, so a host and all its subdomains
form one key interval. URLs and rules are sorted together, and a single pass maintains a stack of the active nested
intervals. Neither side is broadcast, so a blocklist can be as large as the crawl.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from corated.functions.columns import aggregate, with_sql_columns
from corated.llm.corpus import sample_by_hash, unpack_rows
from corated.plans.skew import get_task_count

ALLOW, BLOCK = "allow", "block"

# Keys sampled per range to estimate the partition bounds. This affects task balance but not the result.
_KEYS_PER_RANGE = 40

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MIN_SALT = -(2**63)


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Match each row's ``url`` against ``rules`` and add ``host``, ``path``, the applied ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest matching rule takes precedence; ties go to the longer host, then to the
    blocking rule. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is everything between ``://`` and the path, with A-Z lowercased. With ``bare_hosts``, matching ignores the
    user name, port and trailing dot. A null URL or one without ``://`` has an empty host and path and matches no rule.
    Rules without a host or verdict are ignored, and a null path matches all paths. Rows are evaluated independently,
    including duplicates, and either input may be empty.
    """
    host_expr, path_expr = (
        f"coalesce(regexp_extract(url, '{_HOST_AND_PATH_PATTERN}', {group}), '')"
        for group in (1, 2)
    )
    parsed = pages.selectExpr(
        "struct(*) AS row", f"{_ascii_lower(host_expr)} AS host", f"{path_expr} AS path"
    )
    match_host_expr = (
        "regexp_replace(host, '^.*@|[.]?(:[0-9]*)?$', '')" if bare_hosts else "host"
    )
    urls = with_sql_columns(
        parsed, key=_reversed_host_key(match_host_expr), salt="xxhash64(string(row))"
    )

    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL").selectExpr(
        f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    distinct_rules = aggregate(
        valid_rules,
        ["host", "path"],
        verdict=f"max_by(verdict, struct(verdict = '{BLOCK}', verdict))",
    )
    intervals = with_sql_columns(distinct_rules, key=_reversed_host_key("host"))

    n_ranges = get_task_count(pages.sparkSession)
    keys = urls.select("key", "salt").unionByName(
        intervals.selectExpr("key", "xxhash64(host, path) AS salt")
    )
    bounds = _compute_range_bounds(keys, n_ranges)
    # "/" sorts right after ".", so this is an exclusive upper bound on the keys of the host and its subdomains.
    end_key = F.expr("left(key, length(key) - 1) || '/'")
    first_range, last_range = (
        _range_partition_id(bounds, key, F.lit(_MIN_SALT))
        for key in (F.col("key"), end_key)
    )
    events = urls.withColumn(
        "range", _range_partition_id(bounds, F.col("key"), F.col("salt"))
    ).unionByName(
        intervals.withColumn("range", F.explode(F.sequence(first_range, last_range))),
        allowMissingColumns=True,
    )
    sorted_events = events.repartitionById(n_ranges, "range").sortWithinPartitions(
        "key", F.col("verdict").isNull()
    )

    def apply_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply_rules_to_sorted_urls(batches, default)

    result_fields = [
        StructField(name, StringType()) for name in ("host", "path", "rule", "verdict")
    ]
    evaluated = sorted_events.drop("salt", "range").mapInArrow(
        apply_rules, StructType([events.schema["row"], *result_fields]).toNullable()
    )
    return unpack_rows(evaluated, **{field.name: field.name for field in result_fields})


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _reversed_host_key(host: str) -> str:
    return f"array_join(reverse(split({host}, '[.]')), '.') || '.'"


def _compute_range_bounds(keys: DataFrame, n_ranges: int) -> list[tuple[str, int]]:
    """Compute balanced range bounds over (key, salt). Salting spreads a skewed host across several partitions."""
    sample = sorted(
        map(tuple, sample_by_hash(keys, "salt", n_ranges * _KEYS_PER_RANGE).collect())
    )
    return (
        [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)]
        if sample
        else []
    )


def _range_partition_id(
    bounds: list[tuple[str, int]], key: Column, salt: Column
) -> Column:
    def find_partition_ids(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist(), strict=True)
        return pa.array(
            [bisect_left(bounds, salted_key) for salted_key in salted_keys], pa.int32()
        )

    return F.arrow_udf(find_partition_ids, "int")(key, salt)


def _apply_rules_to_sorted_urls(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Assign a rule and verdict to each URL. Input rules and URLs must be sorted by key, with rules first on ties."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key, host))
                stack[-1].add(path, verdict)
                continue
            matches = filter(
                None, (host_rules.longest_fit(path) for host_rules in reversed(stack))
            )
            rule, verdict = max(
                matches, key=lambda match: len(match[0]), default=(None, default)
            )
            rules.append(rule)
            verdicts.append(verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["row", "host", "path"])
        yield urls.append_column("rule", pa.array(rules, pa.string())).append_column(
            "verdict", pa.array(verdicts, pa.string())
        )


class _ActiveHostRules:
    """Path rules for a host whose key interval contains the current scan position."""

    def __init__(self, key: str, host: str):
        self.key = key
        self.host = host
        self.verdicts: dict[str, str] = {}
        self.lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def longest_fit(self, path: str) -> tuple[str, str] | None:
        prefix = max(
            (
                path[:length]
                for length in self.lengths
                if path[:length] in self.verdicts
            ),
            default=None,
        )
        return None if prefix is None else (self.host + prefix, self.verdicts[prefix])
