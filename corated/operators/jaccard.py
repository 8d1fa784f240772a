"""Item similarity by Jaccard over user sets: MinHash LSH, the exact similarity join, and diagnostics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame

from corated.functions.columns import aggregate, with_sql_columns
from corated.functions.measures import DEFAULT_THRESHOLD, JACCARD, cosine, jaccard
from corated.functions.minhash import MinHash, signature_agreement
from corated.operators.copies import DuplicateGroups, Links, dedup_aggregates
from corated.operators.exact_join import find_exact_links, verify_candidates
from corated.operators.matrix import SparseMatrix, materialize_set_cells
from corated.operators.overlap import compute_pair_overlaps
from corated.operators.pairs import PAIR_COLUMNS, rename_pair_columns, normalize_pairs
from corated.operators.ratings import HAS_IDS, Side, get_distinct_keys
from corated.plans import limits
from corated.plans.skew import lookup_join, salted_join
from corated.plans.storage import materialize, materialize_with_metrics

BUCKET = ("band", "bucket")

# Buckets are oversized if verifying their pairs, once per band, would take more than this many lookups per cell.
BUCKET_LOOKUPS_PER_CELL = 20


def minhash_signatures(
    interactions: DataFrame, minhash: MinHash = MinHash(), with_sizes: bool = False
) -> DataFrame:
    """Compute each item's MinHash ``signature``. ``with_sizes`` adds ``n_users``, at the cost of deduplicating first."""
    signature = minhash.signature("user_id")
    if with_sizes:
        return aggregate(
            get_distinct_keys(interactions),
            ["item_id"],
            n_users="count(*)",
            signature=signature,
        )
    return aggregate(interactions.filter(HAS_IDS), ["item_id"], signature=signature)


def lsh_bands(signatures: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Explode ``signature`` into one row per distinct (``band``, ``bucket``)."""
    return _explode_bands(
        with_sql_columns(signatures, buckets=minhash.buckets("signature")).drop(
            "signature"
        ),
        minhash,
    )


def lsh_candidates(bands: DataFrame) -> DataFrame:
    """Return the distinct item pairs that share a bucket. Use ``compute_bucket_stats`` to bound their count first."""
    shared = materialize(
        _filter_shared_buckets(bands.selectExpr("item_id AS id", *BUCKET)), "buckets"
    )
    return rename_pair_columns(_pair_within_buckets(shared))


def compute_bucket_stats(bands: DataFrame) -> DataFrame:
    """Return each band's bucket count, shared bucket count, largest bucket size and candidate pair count."""
    return aggregate(
        aggregate(bands, BUCKET, size="count(*)"),
        ["band"],
        n_buckets="count(*)",
        n_shared_buckets="count_if(size > 1)",
        max_items="max(size)",
        n_pairs="sum(size * (size - 1) div 2)",
    )


def score_audience_pairs(pairs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute user counts, shared users, and exact Jaccard and cosine similarity per pair, excluding self-pairs."""
    overlaps = compute_pair_overlaps(
        SparseMatrix.of(materialize_set_cells(interactions)),
        normalize_pairs(pairs).toDF("a", "b"),
    )
    count_columns = "n_shared", "n_a", "n_b"
    return rename_pair_columns(overlaps).selectExpr(
        *PAIR_COLUMNS,
        "n_a",
        "n_b",
        "n_shared",
        f"{jaccard(*count_columns)} AS jaccard",
        f"{cosine(*count_columns)} AS cosine",
    )


def jaccard_scores(pairs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each candidate pair."""
    return score_audience_pairs(pairs, interactions).selectExpr(
        *PAIR_COLUMNS, "jaccard AS similarity"
    )


def estimate_jaccard(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Estimate the similarity of pairs from signatures alone. Valid only for independent (seeded) hashes."""
    signatures = materialize(signatures, "signatures")
    with_signatures = normalize_pairs(pairs)
    for suffix in "ab":
        signature_lookup = signatures.selectExpr(
            f"item_id AS item_{suffix}", f"signature AS signature_{suffix}"
        )
        with_signatures = lookup_join(
            with_signatures, signature_lookup, f"item_{suffix}"
        )
    return with_signatures.selectExpr(
        *PAIR_COLUMNS,
        f"{signature_agreement('signature_a', 'signature_b')} AS estimate",
    )


def banding_aggregates(minhash: MinHash) -> dict[str, str]:
    """Return the per-set aggregate expressions required by ``find_banded_links``."""
    return dedup_aggregates() | {"buckets": minhash.hashed_buckets("member")}


def find_banded_links(
    sets: DataFrame | SparseMatrix,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: MinHash = MinHash(),
    source_ids: DataFrame | None = None,
) -> Links:
    """Link the sets that share an LSH bucket and whose exact similarity meets the threshold.

    Self-joining oversized buckets would be quadratic. They occur when one member is in very many sets, which is
    detected at runtime, and on any sizeable input with the classic hash family, which has few distinct hash values.
    In those cases the two filters run in reverse order: the prefix-filtered join generates the pairs, which are
    kept if they share a bucket. Both orders give the same links.

    ``sets`` is a DataFrame of distinct cells, or a matrix built with ``banding_aggregates``. ``source_ids`` is
    passed to ``find_exact_links`` to restrict the search to links involving those ids.
    """
    matrix = (
        sets
        if isinstance(sets, SparseMatrix)
        else SparseMatrix.of(sets, **banding_aggregates(minhash))
    )
    groups = DuplicateGroups.among(matrix)
    if minhash.family != "classic" and source_ids is None:
        representatives = lookup_join(
            matrix.rows.selectExpr("id", "n", "buckets"),
            groups.leaders,
            "id",
            "left_semi",
        )
        shared, metrics = materialize_with_metrics(
            _filter_shared_buckets(_explode_bands(representatives, minhash)),
            "buckets",
            lookups="sum((size - 1) / 2 * n)",
        )
        if metrics["lookups"] <= BUCKET_LOOKUPS_PER_CELL * matrix.n_cells:
            return verify_candidates(
                groups, _pair_within_buckets(shared), JACCARD, threshold
            )
    exact_links = find_exact_links(groups, JACCARD, threshold, source_ids).table
    banded_links = matrix.describe(exact_links, "buckets").filter(
        minhash.share_a_bucket("buckets_a", "buckets_b")
    )
    return Links(groups, banded_links.selectExpr(*exact_links.columns))


def similar_items_jaccard(
    interactions: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the item pairs found by MinHash banding, with their exact ``similarity``.

    There are no false positives, but a pair above the threshold is missed if it shares no bucket.
    """
    return rename_pair_columns(
        find_banded_links(
            materialize_set_cells(interactions), threshold, minhash
        ).pairs()
    ).drop("n_shared")


def find_exact_jaccard_links(
    cells: DataFrame, threshold: float = DEFAULT_THRESHOLD, min_size: int = 1
) -> Links:
    """Link all sets of at least ``min_size`` members whose similarity meets the threshold."""
    return find_exact_links(DuplicateGroups.of(cells, min_size), JACCARD, threshold)


def exact_jaccard_pairs(
    interactions: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    of: Side = "item",
    min_size: int = 1,
) -> DataFrame:
    """Return all item (or user) pairs at or above the threshold, with ``similarity`` and ``n_shared``."""
    return rename_pair_columns(
        find_exact_jaccard_links(
            materialize_set_cells(interactions, of), threshold, min_size
        ).pairs(),
        of,
    )


def evaluate_banding_recall(
    interactions: DataFrame,
    band_counts: Sequence[int] = (20, 10, 5, 4),
    threshold: float = DEFAULT_THRESHOLD,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Compute banding recall against the exact join, per band count and similarity bin of width 0.1."""
    configs = {n: replace(minhash, bands=n) for n in band_counts}
    bucket_exprs = {
        f"buckets_{n}": config.hashed_buckets("member") for n, config in configs.items()
    }
    groups = DuplicateGroups.of(materialize_set_cells(interactions), **bucket_exprs)
    stack_args = (
        f"{n}, {config.share_a_bucket(f'buckets_{n}_a', f'buckets_{n}_b')}"
        for n, config in configs.items()
    )
    outcomes = groups.matrix.describe(
        find_exact_links(groups, JACCARD, threshold).counted(), "n", *bucket_exprs
    ).selectExpr(
        f"stack({len(band_counts)}, {', '.join(stack_args)}) AS (n_bands, found)",
        "int(10 * n_shared div (n_a + n_b - n_shared)) AS tenth",
        "n_pairs",
    )
    counts = aggregate(
        outcomes,
        ["n_bands", "tenth"],
        n_true="sum(n_pairs)",
        n_found="sum(if(found, n_pairs, 0))",
    )
    return with_sql_columns(counts, pair_recall="n_found / n_true")


def find_identical_audiences(interactions: DataFrame) -> DataFrame:
    """Group the items that have identical user sets, without generating pairs.

    Items are grouped by hash and then verified: in a valid group every user occurs once per item. A hash
    collision fails verification, and grouping is retried with another seed.
    """
    cells = materialize_set_cells(interactions)
    for seed in count():
        duplicates = materialize(
            DuplicateGroups.of(cells, seed=seed).rows.filter("copies > 1"), "copies"
        )
        occurrences = aggregate(
            lookup_join(cells, duplicates, "id"),
            ["leader", "copies", "member"],
            items="count(*)",
        )
        if occurrences.filter("items != copies").isEmpty():
            return duplicates.selectExpr(
                "id AS item_id",
                "leader AS group_id",
                "copies AS group_size",
                "n AS n_users",
            )


def _explode_bands(rows: DataFrame, minhash: MinHash) -> DataFrame:
    bands = rows.selectExpr("*", "posexplode(buckets) AS (band, bucket)")
    if minhash.band_index == "first_match":
        bands = bands.filter("array_position(buckets, bucket) = band + 1")
    return bands.drop("buckets")


def _filter_shared_buckets(bands: DataFrame) -> DataFrame:
    return lookup_join(
        bands, aggregate(bands, BUCKET, size="count(*)").filter("size > 1"), BUCKET
    )


def _pair_within_buckets(shared: DataFrame) -> DataFrame:
    left, right = (
        shared.selectExpr(*BUCKET, "size", f"id AS {id_column}") for id_column in "ab"
    )
    matches = salted_join(
        left, right, BUCKET, f"ceil(size / {limits.TILE_ROWS})", by=["a"]
    )
    return matches.filter("a < b").selectExpr("a", "b").distinct()
