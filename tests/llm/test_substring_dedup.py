"""Tests for suffix-array deduplication against a brute-force reference that tracks every substring seen."""

import hashlib
import random
from itertools import groupby

import pytest

from corated.llm import queries
from corated.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    apply_random_edits,
    generate_text,
    read,
    with_conflicting_columns,
)
from tests.support import cluster_routes, collect_sorted_rows


def brute_force_substring_dedup(rows, length):
    """Return each row's ID, byte count, removed spans and remaining bytes. Rows must be in document order."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(substring)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [{"start": run[0], "end": run[-1] + 1} for run in runs],
            deduped_bytes,
        )
    return [results[row] for row in rows]


def make_rows():
    rng = random.Random(3)
    passage = generate_text(rng, 30, "é ü 漢 a")
    original = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(30)
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(40)]
    rng.shuffle(texts)
    boundary_text = generate_text(rng, 60)[:160]
    texts += [
        *EDGE_CASE_TEXTS,
        boundary_text[:80],
        boundary_text[80:],
        boundary_text,
        boundary_text[:99],
        boundary_text[:100],
        "x" * 100,
        "y" * 101,
    ]
    texts += ["\0" * 300, "ab " * 5_000, generate_text(rng, 20_000) + original]
    return [*enumerate(texts, -3), (-3, texts[0]), (None, passage)]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 500_000), (100, 2_000), (21, 30_000)]
)
def test_removes_only_bytes_in_repeated_substrings(spark, length, shard_bytes):
    rows = make_rows()
    corpus_df = with_conflicting_columns(documents(spark, rows))
    with cluster_routes(spark):
        result = remove_repeated_substrings(corpus_df, length, shard_bytes).toArrow()
    actual = zip(
        *result.select(["doc_id", "n_bytes", "removed_spans", "kept"])
        .to_pydict()
        .values()
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, length), key=repr
    )
    assert_passes_columns_through(result, "kept")


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_query_on_sample_data(spark, medium_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in read(medium_dir, "documents"))
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, medium_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force_substring_dedup(
            rows, 100
        )
    ]
