"""Detect near-duplicate documents with SimHash, joining on pigeonhole blocks (Manku, Jain and Das Sarma 2007)."""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.llm.corpus import (
    DOC_KEY,
    DocumentResults,
    deduplicate_by_key,
    select_with_doc_key,
    map_texts,
    pack_rows,
    unpack_rows,
    workspace,
)
from corated.llm.kernels.fingerprints import BITS, fingerprint, find_spanning_links
from corated.operators.components import connected_components
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize, materialize_with_count

# Fingerprints are split into max_distance + AGREEING_BLOCKS blocks, so near-duplicates match on at least this many.
AGREEING_BLOCKS = 4

# Maximum bucket size for pairwise comparison with a self-join.
JOINED_BUCKET = 16

_FINGERPRINT = pa.schema({"fingerprint": pa.int64()})


def simhash_fingerprints(
    documents: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of the XXH64 hashes of a text's word shingles, including duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words, seed)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return map_texts(documents, compute_fingerprints, _FINGERPRINT)


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``DOC_KEY``, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest ID in
    the component), ``component_size`` (its row count) and ``is_first`` (true for its earliest document). Texts without
    words form one component. Null IDs sort last, so ``component_id`` is null only if every ID in the component is
    null. Duplicate rows are preserved, and empty input returns no rows.
    """
    fingerprints = simhash_fingerprints(
        select_with_doc_key(documents, "doc_id", "text"), shingle_words
    ).drop("text")
    with workspace(documents.sparkSession) as in_outer_scope:
        fingerprints = materialize(fingerprints, "fingerprints")
        distinct_fingerprints = aggregate(
            fingerprints,
            ["fingerprint"],
            first="min(struct(doc_no, text_hash, doc_id))",
            n="count(*)",
        )
        distinct_fingerprints = materialize(distinct_fingerprints, "distinct")
        labels = connected_components(
            materialize(
                link_close_fingerprints(distinct_fingerprints, max_distance), "links"
            )
        )
        labelled = lookup_join(
            distinct_fingerprints,
            labels.toDF("fingerprint", "label"),
            "fingerprint",
            "left",
        )
        labelled = materialize(
            with_sql_columns(labelled, label="coalesce(label, fingerprint)"), "labelled"
        )
        components = aggregate(
            labelled, ["label"], first="min(first)", component_size="sum(n)"
        )
        members = lookup_join(
            fingerprints,
            lookup_join(labelled.select("fingerprint", "label"), components, "label"),
            "fingerprint",
        )
        is_first_expr = (
            "doc_no = first.doc_no AND text_hash = first.text_hash AS is_first"
        )
        result = members.selectExpr(
            *DOC_KEY,
            "doc_id",
            "fingerprint",
            "first.doc_id AS component_id",
            "component_size",
            is_first_expr,
        )
        return in_outer_scope(materialize, result, "components")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component of ``simhash_components``: a single copy of its earliest document."""
    components = simhash_components(documents, shingle_words, max_distance)
    key_counts = aggregate(
        components.filter("component_size > 1"),
        DOC_KEY,
        is_first="bool_or(is_first)",
        n="count(*)",
    )
    duplicate_keys = DocumentResults.store(key_counts.filter("n > 1 OR NOT is_first"))
    deduplicated = duplicate_keys.onto(pack_rows(documents), "left_anti")
    repeated_canonical_keys = DocumentResults.store(
        duplicate_keys.rows.filter("is_first").select(*DOC_KEY)
    )
    if repeated_canonical_keys.size:
        deduplicated = deduplicated.unionByName(
            deduplicate_by_key(
                repeated_canonical_keys.onto(pack_rows(documents), "inner"),
                order="string(row)",
            )
        )
    return unpack_rows(deduplicated)


def link_close_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same connected components as all pairs within ``max_distance``.

    The input ``fingerprint`` values must be materialized and distinct. Small buckets are self-joined and the candidate
    pairs verified. Large buckets, caused by big clusters of near-duplicates, emit only a spanning forest. A bucket
    always fits in one task: its members differ only in ``max_distance`` blocks, which limits it to 2^22 fingerprints
    at a distance of 2.
    """
    block_exprs = ", ".join(
        f"fingerprint & {mask}L" for mask in block_masks(max_distance)
    )
    buckets = distinct_fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({block_exprs})) AS (choice, bits)"
    )
    bucket_key = ["choice", "bits"]
    candidate_buckets, n_candidate_buckets = materialize_with_count(
        aggregate(buckets, bucket_key, n="count(*)").filter("n > 1"), "buckets"
    )
    members = materialize(
        lookup_join(
            buckets, candidate_buckets, bucket_key, at_most=n_candidate_buckets
        ),
        "members",
    )
    small_buckets = members.filter(f"n <= {JOINED_BUCKET}").select(
        *bucket_key, "fingerprint"
    )
    candidate_pairs = small_buckets.toDF(*bucket_key, "a").join(
        small_buckets.toDF(*bucket_key, "b"), bucket_key
    )
    verified_pairs = candidate_pairs.filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    ).select("a", "b")

    def build_spanning_forest(bucket: pa.Table) -> pa.Table:
        return find_spanning_links(bucket["fingerprint"].to_numpy(), max_distance)

    forests = (
        members.filter(f"n > {JOINED_BUCKET}")
        .drop("n")
        .groupBy(*bucket_key)
        .applyInArrow(build_spanning_forest, "a long, b long")
    )
    return verified_pairs.unionByName(forests.filter("a != b")).distinct()


def block_masks(max_distance: int) -> list[int]:
    """Return a signed bitmask for each combination of blocks on which near-duplicate fingerprints may match."""
    n_blocks = max_distance + AGREEING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, AGREEING_BLOCKS))
    return [int.from_bytes(mask.to_bytes(BITS // 8), signed=True) for mask in masks]
