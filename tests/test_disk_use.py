"""Test that completed steps clean up their shuffle files and intermediate tables."""

import time

import corated
from corated.plans import storage
from tests.support import session_settings

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark):
    files = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
    )
    return {name for name in files.mkString("\n").splitlines() if "shuffle_" in name}


def test_materialize_cleans_up_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    materialized = storage.materialize(spark.range(1_000).repartition(5), "probe")
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list_shuffle_files(spark) - existing_files
    assert (
        materialized.count() == 1_000 and spark.conf.get(CLEANUP_SETTING, None) is None
    )


def test_materialize_preserves_explicit_shuffle_cleanup_setting(spark):
    with session_settings(spark, {CLEANUP_SETTING: "false"}):
        storage.materialize(spark.range(10), "probe")
        assert spark.conf.get(CLEANUP_SETTING) == "false"


def make_ratings_grid(spark):
    return spark.range(200).selectExpr(
        "id div 10 AS user_id", "id % 10 AS item_id", "double(id % 6) AS rating"
    )
