"""Tests that source mixing meets word-count targets, spreads sources evenly across slots and preserves document text."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from corated.llm import queries
from corated.llm.mixing import (
    mix_sources,
    build_source_schedule,
    assign_round_robin_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def count_words(text):
    return len((text or "").encode().split())


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (Fraction(3, 2) * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * scale > 2 * sizes[source]
            ]
        ):
            return sizes, targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(mixed_rows, input_rows):
    sizes, targets = compute_expected_targets(input_rows)
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (row[0], count_words(row[1])) for row in input_rows
    )
    sampled_word_counts = Counter()
    for row in mixed_rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_word_counts[row.source] += row.taken
    assert sampled_word_counts == {
        source: int(target) for source, target in targets.items()
    }


def make_rows():
    rng = random.Random(7)
    sources = ["big"] * 9 + ["Z", "a", "a", "é", "", None, None, "😀"]
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)), None, rng.choice(sources))
        for n in range(200)
    ]
    rows += [(-1 - n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (None, "no id", None, "Z"),
        (300, None, None, "void"),
        (301, generate_text(rng, 9_000), None, "big"),
    ]


def test_mix_meets_targets_and_is_deterministic(spark):
    rows = make_rows() + make_rows()[:5]
    runs = []
    for corpus_df in (
        with_conflicting_columns(documents(spark, rows)),
        documents(spark, rows[::-1]).repartition(7),
    ):
        mixed_df = queries.build_production_mix(corpus_df).documents
        assert_meets_targets(mixed_df.collect(), rows)
        runs.append(collect_sorted_rows(mixed_df))
    assert runs[0] == runs[1]


def test_slots_are_fixed_size_single_source_blocks_that_reconstruct_documents(spark):
    rows = make_rows()
    corpus_df = with_conflicting_columns(documents(spark, rows))
    mixture = mix_sources(
        corpus_df, assign_round_robin_weights(corpus_df, [3, 1, 2]), 1.5, block_words=50
    )
    slots = defaultdict(list)
    reconstructed = defaultdict(str)
    for chunk in mixture.texts(corpus_df).orderBy("slot", "slot_offset").collect():
        assert chunk.slot_offset == sum(
            previous.n_words for previous in slots[chunk.slot]
        )
        assert (chunk.first_word, chunk.n_words) == (
            count_words(reconstructed[chunk.doc_id, chunk.epoch]),
            count_words(chunk.text),
        )
        slots[chunk.slot].append(chunk)
        reconstructed[chunk.doc_id, chunk.epoch] += chunk.text
    assert list(slots) == list(range(len(slots))) and all(
        len({c.source for c in chunks}) == 1 for chunks in slots.values()
    )
    partial_slot_counts = Counter(
        chunks[0].source
        for chunks in slots.values()
        if sum(chunk.n_words for chunk in chunks) != 50
    )
    assert set(partial_slot_counts.values()) == {1}
    texts = {row[0]: row[1] for row in rows}
    assert all(
        texts[doc_id].startswith(prefix)
        for (doc_id, _), prefix in reconstructed.items()
    )
    assert sum(
        texts[doc_id] != prefix for (doc_id, _), prefix in reconstructed.items()
    ) <= len(partial_slot_counts)


def test_schedule_follows_van_der_corput_sequence(spark):
    block_sources = "a" * 300 + "b" + "c" * 77
    rows = [
        (source, block_sources.index(source), block_sources.count(source))
        for source in "abc"
    ]
    sources_df = table(
        spark, rows, source_key="string", first_block="int64", n_blocks="int64"
    )
    points = (int(f"{index:09b}"[::-1], 2) for index in range(512))
    schedule = [block_sources[point] for point in points if point < len(block_sources)]
    actual = collect_sorted_rows(
        build_source_schedule(sources_df, len(block_sources)).select(
            "slot", "source_key", "block"
        )
    )
    assert actual == [
        (slot, source, schedule[:slot].count(source))
        for slot, source in enumerate(schedule)
    ]
    assert all(
        abs(schedule[:slot].count("c") - slot * 77 / len(block_sources)) < 3
        for slot in range(len(block_sources))
    )


def test_sources_with_missing_or_invalid_weights_are_not_sampled(spark):
    corpus_df = documents(
        spark,
        [
            (doc_id, "one two three", None, source)
            for doc_id, source in enumerate("abcd")
        ],
    )
    weights_df = table(
        spark,
        [("a", 1.0), ("a", None), ("b", -1.0), ("c", math.nan)],
        source="string",
        weight="double",
    )
    assert collect_sorted_rows(
        mix_sources(corpus_df, weights_df).documents.select("doc_id", "taken")
    ) == [(0, 6), (1, 0), (2, 0), (3, 0)]


def test_query_on_sample_data(spark, small_dir):
    rows = [tuple(row.values())[:4] for row in read(small_dir, "documents")]
    assert_meets_targets(queries.source_mixing(spark, small_dir).collect(), rows)
