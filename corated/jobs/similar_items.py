"""Jobs that find, evaluate and incrementally update similar item pairs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from corated.functions.measures import DEFAULT_THRESHOLD
from corated.functions.minhash import MinHash
from corated.operators.beam import BeamSearch
from corated.operators.cosine import DEFAULT_MIN_RECALL, similar_items_cosine
from corated.operators.evaluation import link_precision_recall
from corated.operators.jaccard import (
    find_banded_links,
    find_exact_jaccard_links,
    similar_items_jaccard,
)
from corated.operators.matrix import materialize_set_cells
from corated.operators.pair_refresh import to_pair_changes, compute_pair_diff
from corated.operators.pairs import PAIR_COLUMNS, rename_pair_columns
from corated.operators.rating_lines import (
    get_invalid_lines,
    classify_lines,
    get_valid_lines,
)
from corated.plans.concurrency import run_concurrently
from corated.plans.storage import materialize, scratch_scope
from corated.sources.keyed_table import KeyedTable
from corated.sources.rating_store import RatingStore
from corated.sources.readers import read_lines, read_pairs, read_ratings
from corated.sources.writers import write_similar_pairs

log = logging.getLogger(__name__)

# The Jaccard job counts duplicate bands within a signature only once.
JOB_MINHASH = MinHash(band_index="first_match")


class FileSearchResult(NamedTuple):
    pairs: DataFrame
    n_bad_lines: int


def jaccard_job(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: MinHash = JOB_MINHASH,
    single_file: bool = False,
) -> DataFrame:
    """Find items with similar user sets using MinHash LSH, write the sorted pair file and return the pairs."""
    with scratch_scope(spark) as run_in_outer_scope:
        pairs = similar_items_jaccard(
            read_ratings(spark, ratings_path, with_rating=False), threshold, minhash
        )
        return run_in_outer_scope(_write_pair_output, pairs, output_path, single_file)


def cosine_job(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    search: BeamSearch = BeamSearch(),
    min_recall: float = DEFAULT_MIN_RECALL,
    single_file: bool = False,
) -> DataFrame:
    """Find items whose user sets have high cosine similarity, write the sorted pair file and return the pairs."""
    with scratch_scope(spark) as run_in_outer_scope:
        interactions = read_ratings(spark, ratings_path, with_rating=False)
        pairs = similar_items_cosine(interactions, threshold, search, min_recall)
        return run_in_outer_scope(_write_pair_output, pairs, output_path, single_file)


def jaccard_job_from_files(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: MinHash = MinHash(),
    single_file: bool = False,
) -> FileSearchResult:
    """Like ``jaccard_job``, but read raw files directly, counting and skipping invalid lines."""
    with scratch_scope(spark) as run_in_outer_scope:
        lines = classify_lines(read_lines(spark, lines_path), with_rating=False)
        similar_pairs, n_bad_lines = run_concurrently(
            spark,
            lambda: similar_items_jaccard(get_valid_lines(lines), threshold, minhash),
            get_invalid_lines(lines).count,
        )
        pairs = run_in_outer_scope(
            _write_pair_output, similar_pairs, output_path, single_file
        )
    log.info("Passed over %d bad lines in %s", n_bad_lines, lines_path)
    return FileSearchResult(pairs, n_bad_lines)


def evaluate_jaccard_job(
    spark: SparkSession,
    ratings_path: str,
    truth_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    minhash: MinHash = JOB_MINHASH,
) -> DataFrame:
    """Compute the precision and recall of ``jaccard_job`` against ground-truth pairs in a table or headerless CSV."""
    links = find_banded_links(
        materialize_set_cells(read_ratings(spark, ratings_path, with_rating=False)),
        threshold,
        minhash,
    )
    return link_precision_recall(links, read_pairs(spark, truth_path))


def pair_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of similar item pairs at ``path``."""
    return KeyedTable(
        spark, path, "item_a long, item_b long, similarity double", PAIR_COLUMNS
    )


class SimilarPairStore:
    """Store for current ratings and the exact Jaccard item pairs derived from them, under one directory.

    The pair table records the ratings version that it reflects. If a run stops between the two table writes,
    the next run catches up on every batch not yet applied to the pair table.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, threshold: float = DEFAULT_THRESHOLD
    ):
        self.ratings = RatingStore(spark, f"{base_path}/ratings")
        self.pairs = pair_table(spark, f"{base_path}/pairs")
        self.threshold = threshold

    def initialize(self, history: DataFrame) -> None:
        """Populate a new store from a rating history. An existing store is left unchanged."""
        self.ratings.initialize(history)
        if self.pairs.version() < 0:
            item_users = self.ratings.ratings(0).selectExpr(
                "item_id AS id", "user_id AS member"
            )
            self.pairs.replace(
                rename_pair_columns(
                    find_exact_jaccard_links(item_users, self.threshold).pairs()
                ).drop("n_shared")
            )

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Merge a batch of rating changes, update the pair table and return the pair diff."""
        applied_changes = self.ratings.merge(changes)
        version = self.ratings.table.version()
        for missed_version in range(self.pairs.version() + 1, version):
            applied_changes = applied_changes.union(
                self.ratings.table.changes(missed_version)
            )
        inserts_and_deletes = applied_changes.filter(
            "(rating IS NULL) != (previous_rating IS NULL)"
        )
        with scratch_scope(changes.sparkSession) as run_in_outer_scope:
            pair_diff = compute_pair_diff(
                self.pairs.read(),
                self.ratings.ratings(),
                inserts_and_deletes,
                self.threshold,
            )
            pair_diff = run_in_outer_scope(materialize, pair_diff, "differences")
        self.pairs.apply(to_pair_changes(pair_diff), version)
        return pair_diff


def _write_pair_output(
    pairs: DataFrame, output_path: str, single_file: bool
) -> DataFrame:
    pairs = materialize(pairs, "similar-items")
    write_similar_pairs(pairs, output_path, single_file)
    return pairs
