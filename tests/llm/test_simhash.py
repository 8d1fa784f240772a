"""Tests for SimHash connected components against a brute-force comparison of all fingerprint pairs."""

import random
import re

import pytest
from xxhash import xxh64

from corated.llm import queries, simhash
from corated.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    apply_random_edits,
    generate_text,
    read,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def compute_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64(shingle.encode(), seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_simhash(rows):
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for fp in components:
        merged = set().union(
            *(
                components[other_fp]
                for other_fp in components
                if (fp ^ other_fp).bit_count() <= 2
            )
        )
        components |= dict.fromkeys(merged, merged)
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_rows():
    rng = random.Random(4)
    original = generate_text(rng, 400)
    texts = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "ONE", "Ü b c", "ü b c", generate_text(rng, 20_000)]
    return [
        *enumerate(texts, -3),
        (-3, texts[0]),
        (None, "one two"),
        (None, "all alone"),
    ]


@pytest.mark.parametrize("joined_bucket", [2, 1_000])
def test_components_include_transitive_near_duplicates(
    spark, monkeypatch, joined_bucket
):
    monkeypatch.setattr(simhash, "JOINED_BUCKET", joined_bucket)
    rows = make_rows()
    actual = collect_sorted_rows(
        simhash_components(documents(spark, rows)).select(
            "doc_id", "fingerprint", "component_id"
        )
    )
    assert sorted(
        ((doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual),
        key=repr,
    ) == sorted(brute_force_simhash(rows), key=repr)


def test_keeps_one_row_per_component(spark):
    rows = make_rows()
    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).toArrow()
    assert sorted(result["doc_id"].to_pylist(), key=repr) == sorted(
        {row[2] for row in brute_force_simhash(rows)}, key=repr
    )
    assert_passes_columns_through(result)


def test_query_on_sample_data(spark, small_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in read(small_dir, "documents"))
    actual = collect_sorted_rows(
        queries.simhash_near_dedup(spark, small_dir).drop("component_size")
    )
    assert actual == [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_simhash(rows)
    ]
