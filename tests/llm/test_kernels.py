"""Tests for executor-side kernels against plain Python reference implementations, using generated inputs."""

import math
import random
import subprocess
import sys
from collections import defaultdict
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from corated.kernels.graph import label_components
from corated.llm import entities, quality, surrogates, toxicity
from corated.llm.kernels import fingerprints, suffixes
from corated.llm.kernels.block_max import BlockMaxIndex, SparseRows
from corated.llm.kernels.crf import ChainModel
from corated.llm.kernels.lattice import SEGMENT_BYTES, Lattice, Vocabulary
from corated.llm.kernels.text import (
    tokenize_lowercase,
    merge_spans,
    get_bytes_and_offsets,
)
from tests.support import collect_by_key

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=30
).map(b"".join)

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


@hypothesis_settings
@given(REPETITIVE_BYTES.filter(len), st.integers(1, 40))
def test_suffix_and_lcp_arrays(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffixes.build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    unpadded = [
        (prefix, start)
        for prefix, start in zip(prefixes, suffix_array)
        if start + depth <= len(text)
    ]
    assert unpadded == sorted(unpadded)
    expected_lcp = [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert list(suffixes.build_lcp_array(data, suffix_array, depth)) == expected_lcp


def test_suffix_array_sorts_shard_too_large_for_packed_keys():
    half = np.random.default_rng(0).integers(256, size=2**20 + 9, dtype=np.uint8)
    data = np.append(half, half)
    suffix_array = suffixes.build_suffix_array(data, 8)
    keys = (
        np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 7)), 8)[suffix_array]
        .view(">u8")
        .ravel()
    )
    assert np.all(
        (keys[:-1] < keys[1:])
        | (keys[:-1] == keys[1:]) & (suffix_array[:-1] < suffix_array[1:])
    )


@hypothesis_settings
@given(st.lists(REPETITIVE_BYTES, max_size=4), st.integers(1, 30))
def test_duplicate_substrings_share_one_anchor_counted_as_repeated(texts, length):
    anchors_by_substring = defaultdict(list)
    counts = defaultdict(int)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "_SLICE", 37)
        for batch in suffixes.find_anchor_spans(
            *get_bytes_and_offsets(pa.array(texts, pa.binary())), length
        ):
            for row, anchor, span_start, span_end, count in zip(*batch.values()):
                counts[anchor] += count
                for start in range(span_start, span_end):
                    anchors_by_substring[texts[row][start : start + length]].append(
                        anchor
                    )
    assert sum(map(len, anchors_by_substring.values())) == sum(
        max(0, len(text) - length + 1) for text in texts
    )
    assert all(
        len(set(anchors)) == 1 and counts[anchors[0]] >= min(len(anchors), 2)
        for anchors in anchors_by_substring.values()
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    assert list(merged_starts) == sorted(
        pos for pos in covered if pos - 1 not in covered
    )
    assert list(merged_ends) == sorted(
        pos + 1 for pos in covered if pos + 1 not in covered
    )


def test_tokenizer_returns_lowercase_alphabetic_tokens():
    words = tokenize_lowercase(
        pa.array(["x", " ¿Qué—QUÉ? a1b ", None, "", "a"])[1:], digits=False
    )
    assert list(words.rows) == [0, 0, 0, 0, 3]
    assert words.distinct.take(words.codes).to_pylist() == ["qué", "qué", "a", "b", "a"]


def enumerate_segmentations(text, pieces):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            yield from (
                (pieces.index(text[:end]), *rest)
                for rest in enumerate_segmentations(text[end:], pieces)
            )


@hypothesis_settings
@given(st.lists(st.text("abé", min_size=1, max_size=5), min_size=1, max_size=4))
def test_lattice_marginalizes_over_all_segmentations(words):
    pieces = sorted(
        {
            b" a",
            b"ab",
            b"aba",
            b" bb",
            "é".encode(),
            "bé".encode(),
            *(bytes([n]) for n in range(256)),
        }
    )
    piece_probs = np.random.default_rng(1).random(len(pieces))
    lattice = Lattice(Vocabulary.of(pieces), pa.array(words))
    likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word in words:
        path_probs = {
            path: math.prod(piece_probs[list(path)])
            for path in enumerate_segmentations(f" {word}".encode(), pieces)
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            np.add.at(expected_counts, list(path), prob / likelihoods[-1])
    scores = np.log(piece_probs)[lattice.piece]
    assert lattice.log_likelihoods(scores) == pytest.approx(np.log(likelihoods))
    assert np.bincount(
        lattice.piece, lattice.posteriors(scores), len(pieces)
    ) == pytest.approx(expected_counts)


def test_lattice_scores_every_byte_of_a_long_word():
    lattice = Lattice(Vocabulary.of([]), pa.array(["a" * 5 * SEGMENT_BYTES, "b"]))
    assert lattice.log_likelihoods(np.full(len(lattice.piece), -1.0)) == pytest.approx(
        [-5 * SEGMENT_BYTES - 1, -2]
    )


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(20):
        model = ChainModel(rng.standard_normal(3), rng.standard_normal((2, 2)))
        features = rng.standard_normal((length + 2, 3))
        label_seqs = np.array(list(product([0, 1], repeat=length)))
        transition_scores = model.transitions[
            label_seqs[:, :-1], label_seqs[:, 1:]
        ].sum(axis=1)
        scores = np.exp(
            label_seqs @ features[:length] @ model.weights + transition_scores
        )
        assert model.decode(features[:length]) == list(label_seqs[scores.argmax()])
        marginals, transition_counts = model.marginals(
            features[:, None], np.arange(length + 2)[:, None] < length
        )
        assert marginals[:, 0] == pytest.approx(
            [*(scores @ label_seqs / scores.sum()), 0, 0]
        )
        assert transition_counts[0, 1] == pytest.approx(
            scores @ (np.diff(label_seqs) == 1).sum(axis=1) / scores.sum()
        )


@pytest.mark.parametrize("k", [1, 15, 2_000])
def test_block_max_search_is_exact_with_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (1_500, 12)) * (rng.random((1_500, 12)) < 0.15) / 3
    matrix[:, -1] = 0
    index = BlockMaxIndex(
        SparseRows(*np.nonzero(matrix), matrix[matrix > 0], len(matrix)), 12
    )
    for query in [*matrix[:40], np.eye(12)[-1]]:
        dot_products = (matrix @ query).round(9)
        top_k = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert list(rows) == list(top_k) and list(scores) == list(dot_products[top_k])


@pytest.mark.parametrize(
    ("distance", "free_bits"), [(1, 12), (2, 17), (2, 22), (3, 22)]
)
def test_large_fingerprint_bucket_components_match_brute_force(
    monkeypatch, distance, free_bits
):
    monkeypatch.setattr(fingerprints, "_COMPARED", 8)
    values = -1 - np.array(random.Random(free_bits).sample(range(2**free_bits), 700))
    edges = [
        (a, b)
        for a, b in combinations(values.tolist(), 2)
        if (a ^ b).bit_count() <= distance
    ]
    forest = fingerprints.find_spanning_links(values, distance)
    assert collect_by_key(forest, 1) == collect_by_key(
        label_components(pa.table(list(zip(*edges)), ["a", "b"])), 1
    )


def test_kernels_unpickle_without_the_package_installed(tmp_path):
    kernels = [
        entities.find_mentions,
        surrogates.surrogate,
        quality._compute_text_metrics,
        toxicity.ToxicityModel,
        Lattice,
    ]
    script = "import pickle, sys; assert pickle.load(sys.stdin.buffer)[0]('a@b.cd') and 'corated' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernels),
        cwd=tmp_path,
        check=True,
    )
