"""SparkSession creation and recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Keep Arrow batches small: sending one to Python holds several copies in off-heap memory.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
RECOMMENDED_SETTINGS = {
    **SMALL_ARROW_BATCHES,
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # With thousands of partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    # The JVM does not JIT-compile larger methods, so generating them would only slow a stage down.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A refresh generates several hundred classes, most of them reusable across runs and increments.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Results do not depend on these settings; in particular, every job computes in UTC regardless of
    the session time zone.
    """
    builder = SparkSession.builder.appName("chartlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default file listing to one task per core instead of one per file."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(
        spark, {config_key: str(spark.sparkContext.defaultParallelism)}
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
