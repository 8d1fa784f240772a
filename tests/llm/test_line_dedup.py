"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from corated.functions.columns import with_sql_columns
from corated.llm import line_dedup, queries, queries_sql
from corated.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    apply_random_edits,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, cluster_routes, collect_sorted_rows


def brute_force_line_dedup(rows, threshold):
    """Return each row's ID, deduplicated text, line count and removed line indices. Rows must be in document order."""
    seen_word_sets, results = [], {}
    for doc_id, text in dict.fromkeys(rows):
        lines, removed_lines = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            words = set(line.encode().split())
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                removed_lines.append(index)
            seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            removed_lines,
        )
    return [results[row] for row in rows]


def make_rows():
    rng = random.Random(1)
    originals = [
        generate_text(rng, n_words)
        for n_words in (2, 4, 5, 9, 10, 25, 64, 70, 150, 400)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, line, rng.randint(0, len(line) // 40 + 1))
            for line in rng.choices(originals, k=6)
        )
        for _ in range(60)
    ]
    overlapping_lines = "\n".join(
        " ".join(f"w{n}" for n in range(start, start + 9)) for start in range(4)
    )
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c d\n\ne d\tc b a\r\n\na b c x",
        overlapping_lines,
        generate_text(rng, 30_000),
        "one",
    ]
    return [*enumerate(texts, -3), (-3, texts[0]), (None, "one\nnew line\nline new")]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_removes_only_near_duplicates_of_earlier_lines(spark, threshold):
    rows = make_rows()
    with cluster_routes(spark):
        result = dedup_lines(
            with_conflicting_columns(documents(spark, rows)), float(threshold), 11
        ).toArrow()
    actual = collect_sorted_rows(
        result.select(["doc_id", "text", "n_lines", "removed_lines"])
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_line_dedup(rows, Fraction(threshold)), key=repr
    )
    assert_passes_columns_through(result)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    line = " ".join(f"w{index}" for index in range(60))
    corpus_df = documents(
        spark, [(doc_id, apply_random_edits(rng, line, 2)) for doc_id in range(2_000)]
    )
    candidate_counts = []
    original_verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    assert dedup_lines(corpus_df, rarity_bits=14).filter("n_removed = 0").count() == 1
    assert sum(candidate_counts) < 2_000 * 30


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    original_signatures = line_dedup._line_signatures
    monkeypatch.setattr(
        line_dedup,
        "_line_signatures",
        lambda *args: with_sql_columns(original_signatures(*args), set_hash="0L"),
    )
    corpus_df = documents(
        spark, [(1, "a b c"), (2, "d e f"), (2, "d e f"), (3, "f e d\nc b a")]
    )
    removed_counts_df = dedup_lines(corpus_df, rarity_bits=8).select(
        "doc_id", "n_removed"
    )
    assert collect_sorted_rows(removed_counts_df) == [(1, 0), (2, 0), (2, 0), (3, 2)]


def test_matches_pairs_at_threshold_when_unshared_words_are_rarest(spark):
    sizes = [
        (4, 0, 1),
        (4, 1, 0),
        (8, 1, 1),
        (40, 0, 10),
        (40, 10, 0),
        (40, 5, 5),
        (40, 4, 6),
        (40, 6, 5),
        (40, 0, 11),
    ]
    rows = [
        (
            pair_id * 2 + side,
            " ".join(
                f"{pair_id}-{n}-{side if n >= n_shared else 'both'}"
                for n in range(n_shared + n_unshared)
            ),
        )
        for pair_id, (n_shared, *unshared_counts) in enumerate(sizes)
        for side, n_unshared in enumerate(unshared_counts)
    ]
    duplicates_df = (
        dedup_lines(documents(spark, rows), rarity_bits=16)
        .filter("n_removed > 0")
        .select("doc_id")
    )
    assert collect_sorted_rows(duplicates_df) == [
        (doc_id,) for doc_id in range(1, 14, 2)
    ]


def test_empty_table(spark):
    assert dedup_lines(documents(spark, []), rarity_bits=4).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir):
    result_df = queries.line_dedup(spark, small_dir)
    assert_same_table(result_df, run_sql(small_dir, queries_sql.LINE_DEDUP))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
