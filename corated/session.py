"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def job_session(job_name: str) -> SparkSession:
    """Get or create a session and apply any ``SETTINGS`` not already set by ``spark-submit``."""
    spark = SparkSession.builder.appName(f"corated {job_name}").getOrCreate()
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
