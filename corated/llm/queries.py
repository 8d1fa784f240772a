"""Queries that run each operator with its production settings on the corpus tables in a directory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corated.llm.decontamination import find_contamination
from corated.llm.language_id import (
    fit_language_model,
    identify_languages,
    read_vocabulary,
)
from corated.llm.line_dedup import dedup_lines
from corated.llm.mixing import Mixture, mix_sources, assign_round_robin_weights
from corated.llm.pii import replace_personal_data
from corated.llm.quality import fit_line_model, evaluate_quality, build_weak_line_labels
from corated.llm.simhash import simhash_components
from corated.llm.substring_dedup import remove_repeated_substrings
from corated.llm.tables import read_table
from corated.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from corated.llm.url_filter import ALLOW, BLOCK, filter_urls

SURROGATE_KEY_SETTING = "spark.corated.surrogates.secret"

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

# Predicates for the documents whose labels are held out of training to evaluate model accuracy.
LANGUAGE_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"
TOXICITY_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"


def build_production_mix(documents: DataFrame) -> Mixture:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights of 3, 1 and 2 and at most two epochs."""
    return mix_sources(
        documents,
        assign_round_robin_weights(documents, [3, 1, 2]),
        volume=1.5,
        max_epochs=2,
    )


def fit_production_toxicity_model(documents: DataFrame, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the ``labels`` table in ``sf_dir``, excluding held-out documents."""
    labels = read_table(documents.sparkSession, sf_dir, "labels")
    return fit_toxicity_model(documents, labels.filter(f"NOT {TOXICITY_HELD_OUT}"))


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with synthetic values.

    The secret key is read from the Spark config ``SURROGATE_KEY_SETTING``. The default key is public and only suitable
    for testing: anyone who knows the key can verify guesses of the original values.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "trial key")
    pseudonymized = replace_personal_data(_read_texts(spark, sf_dir), key.encode())
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(entities)) AS n_entities", "entities"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line in the corpus."""
    return dedup_lines(_read_texts(spark, sf_dir))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 75% training split."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_language_model(
        documents.filter(f"NOT {LANGUAGE_HELD_OUT}"), read_vocabulary()
    )
    predictions = identify_languages(_read_texts(spark, sf_dir), model)
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document counts and a hash of the remaining text."""
    return remove_repeated_substrings(_read_texts(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    return simhash_components(_read_texts(spark, sf_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share and quality filter flags."""
    documents = _read_texts(spark, sf_dir)
    model = fit_line_model(
        build_weak_line_labels(documents, read_table(spark, sf_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(documents, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams and summarize the matching items."""
    return find_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that contributed to it."""
    documents = _read_texts(spark, sf_dir)
    scored = score_toxicity(documents, fit_production_toxicity_model(documents, sf_dir))
    return scored.selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        "predicted",
        "evidence",
        "terms",
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate ``URL_RULES`` for each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES, strict=True)), names=["host", "path", "verdict"])
    )
    return filter_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that ``build_production_mix`` samples from each document."""
    mix_summary = build_production_mix(read_table(spark, sf_dir, "documents")).documents
    return mix_summary.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
