"""Readers for the source tables that hold deliveries before conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_SCHEMA = "archive_id long, feed string, fetched_at timestamp, content binary"
BUNDLE_SCHEMA = "bundle_id long, feed string, fetched_at timestamp, content string"
FILE_SCHEMA = "path string, modified_at timestamp, content string"
LEDGER_SCHEMA = "feed string, ingested_at string, transformed_at string"


def read_source_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ZIP archive fetched from a feed."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/source_archives.parquet"
    )


def read_fhir_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per FHIR bundle fetched from a feed, with its content as a JSON string."""
    return spark.read.schema(BUNDLE_SCHEMA).parquet(f"{data_dir}/fhir_bundles.parquet")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a landing folder stored as a table, with one row per file and its relative path."""
    return spark.read.schema(FILE_SCHEMA).parquet(f"{data_dir}/landing_files.parquet")


def read_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger of landing folder batches that have already been converted."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{data_dir}/batch_ledger.parquet")
