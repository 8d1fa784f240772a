"""Find similar items and users by Jaccard and cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corated.functions.measures import DEFAULT_THRESHOLD
from corated.functions.minhash import MinHash
from corated.jobs import similar_items as jobs
from corated.operators import (
    beam,
    components,
    cosine,
    jaccard,
    nearest_items,
    vector_search,
    vectors,
)
from corated.operators.encoding import decode_pair_ids, index_ids
from corated.operators.pairs import rename_pair_columns
from corated.operators.ratings import HAS_IDS, current_ratings
from corated.operators.recommend import MIN_HISTORY
from corated.plans.skew import lookup_join
from corated.plans.storage import materialize
from corated.queries.inputs import destination, read_history, write_output
from corated.sources.tables import read_table, table_path, write_table
from corated.sources.writers import write_truth_pairs

VECTOR_DIMENSIONS = 128
SEEDED = MinHash(family="seeded")


def jaccard_similar_items_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find items with similar user sets by MinHash banding, verify the candidates and write the sorted pair file."""
    return jobs.jaccard_job(
        spark, table_path(data_dir, "ratings"), destination(spark, output)
    )


def similar_items_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the Jaccard search directly on the exported files, which need only a user and an item per line."""
    return jobs.jaccard_job_from_files(
        spark, table_path(data_dir, "rating_lines"), destination(spark, output)
    ).pairs


def jaccard_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard job's precision and recall against the editor-curated related items."""
    return jobs.evaluate_jaccard_job(
        spark, table_path(data_dir, "ratings"), table_path(data_dir, "listed_pairs")
    )


def minhash_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each item's user count and MinHash signature for later searches."""
    return write_output(
        jaccard.minhash_signatures(read_history(spark, data_dir), with_sizes=True),
        output,
    )


def minhash_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's bucket in every LSH band, as an index for downstream candidate lookups."""
    return jaccard.lsh_bands(jaccard.minhash_signatures(read_history(spark, data_dir)))


def band_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bucket sizes and the resulting candidate pair count for each LSH band."""
    return jaccard.compute_bucket_stats(minhash_bands(spark, data_dir))


def jaccard_exact_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ground truth of the Jaccard search: every item pair at or above the threshold."""
    return _export_ground_truth(
        jaccard.exact_jaccard_pairs(read_history(spark, data_dir)), output
    )


def jaccard_seeded_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Jaccard search with independent 64-bit hashes to avoid collisions between unrelated users."""
    return jaccard.similar_items_jaccard(read_history(spark, data_dir), minhash=SEEDED)


def banding_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recall of LSH band configurations at each similarity level."""
    return jaccard.evaluate_banding_recall(read_history(spark, data_dir))


def score_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard and cosine similarity of each curated pair."""
    return jaccard.score_audience_pairs(
        read_table(spark, data_dir, "listed_pairs"), read_history(spark, data_dir)
    )


def estimate_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each curated pair using only MinHash signatures."""
    signatures = jaccard.minhash_signatures(read_history(spark, data_dir), SEEDED)
    return jaccard.estimate_jaccard(
        read_table(spark, data_dir, "listed_pairs"), signatures
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all similar user pairs by exact Jaccard similarity, among users who rated at least five items."""
    return jaccard.exact_jaccard_pairs(
        read_history(spark, data_dir), of="user", min_size=MIN_HISTORY
    )


def identical_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items with identical user sets, such as bundles and duplicate listings."""
    return jaccard.find_identical_audiences(read_history(spark, data_dir))


def similar_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into the connected components of the similarity graph."""
    return components.similar_item_groups(read_history(spark, data_dir))


def refresh_similar_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the similar pairs, refresh them with the rating changes, and return the diff."""
    store = jobs.SimilarPairStore(spark, destination(spark, output))
    store.initialize(read_history(spark, data_dir))
    return store.refresh(read_table(spark, data_dir, "rating_changes"))


def cosine_similar_items_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find items whose user sets have high cosine similarity, verify the candidates and write the sorted pair file."""
    return jobs.cosine_job(
        spark, table_path(data_dir, "ratings"), destination(spark, output)
    )


def cosine_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine job's precision and recall against the ground truth pairs."""
    return cosine.evaluate_cosine_search(read_history(spark, data_dir))


def cosine_exact_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ground truth of the cosine search: every item pair at or above the threshold."""
    return _export_ground_truth(
        cosine.exact_cosine_pairs(read_history(spark, data_dir)), output
    )


def item_similarity_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sparse, index-encoded item-item cosine similarity matrix, and return the decoded entries."""
    output_dir = destination(spark, output)
    interactions = read_history(spark, data_dir).filter(HAS_IDS)
    index = write_table(index_ids(interactions, "item_id"), f"{output_dir}/dictionary")
    encoded = lookup_join(
        interactions, index.toDF("idx", "item_id"), "item_id"
    ).selectExpr("user_id", "idx AS item_id")
    entries = cosine.exact_cosine_pairs(encoded).selectExpr(
        "item_a AS row_idx", "item_b AS col_idx", "similarity"
    )
    matrix = write_table(entries, f"{output_dir}/matrix")
    encoded_pairs = matrix.selectExpr(
        "row_idx", "col_idx", "row_idx AS item_a", "col_idx AS item_b", "similarity"
    )
    return decode_pair_ids(encoded_pairs, index)


def tune_cosine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall across search configurations and flag the cheapest one that reaches 80% recall."""
    return cosine.tune_cosine_search(read_history(spark, data_dir))


def rating_weighted_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all similar item pairs by the exact cosine similarity of their rating vectors."""
    return cosine.exact_cosine_join(
        vectors.rating_vectors(current_ratings(read_history(spark, data_dir)))
    )


def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by user-set similarity, even if none reaches the threshold."""
    return nearest_items.top_similar_items(read_history(spark, data_dir))


def hyperplane_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reproducible 50-bit random hyperplane signature for each content vector."""
    return beam.hyperplane_signatures(
        _read_content_vectors(spark, data_dir)
    ).withColumnRenamed("id", "item_id")


def beam_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a reproducible cosine join on the content vectors with 50 bits, 9 permutations and 200 neighbours."""
    return rename_pair_columns(
        beam.dense_beam_pairs(_read_content_vectors(spark, data_dir), DEFAULT_THRESHOLD)
    )


def vector_cosine_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate cosine join on the content vectors that maintains recall as the catalogue grows."""
    return vector_search.vector_cosine_join(_read_content_vectors(spark, data_dir))


def score_listed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each curated pair's content vectors, including items with no ratings."""
    return cosine.cosine_scores(
        read_table(spark, data_dir, "listed_pairs"),
        _read_content_vectors(spark, data_dir),
    )


def cold_item_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cold-start (unrated) item to the rated item with the most similar content vector."""
    return vector_search.cold_item_lookalikes(
        _read_content_vectors(spark, data_dir), read_history(spark, data_dir)
    )


def _read_content_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.dense_vectors(
        read_table(spark, data_dir, "item_vectors"), VECTOR_DIMENSIONS
    )


def _export_ground_truth(pairs: DataFrame, output: str | None) -> DataFrame:
    pairs = materialize(pairs, "true-pairs")
    write_truth_pairs(pairs, destination(pairs.sparkSession, output))
    return pairs
