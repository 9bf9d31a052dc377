"""Ingestion jobs and reports over the tables in a data directory.

Jobs that write output start from empty storage in the session's shared directory.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently
from chartlake.entities import BATCH_COLUMN, ENTITIES, PATIENTS
from chartlake.ingest import bundles, conversion, discovery, landing
from chartlake.ingest.ledger import Ledger
from chartlake.quality.profiles import compute_batch_totals, profile_delivered_columns
from chartlake.sources.deliveries import (
    read_batch_ledger,
    read_fhir_bundles,
    read_landing_files,
    read_source_archives,
)
from chartlake.sources.raw import RawTables
from chartlake.workspace import new_scratch_folder

RECONVERSION_TIME = datetime(2025, 1, 2, tzinfo=UTC)
SECOND_RUN_START = datetime(2024, 11, 1, tzinfo=UTC)


def land_source_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fetched archives into a landing directory and report each member's status."""
    archives = read_source_archives(spark, data_dir)
    return landing.land_archives(archives, new_scratch_folder(spark, "landing"))


def classify_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file by feed, batch and entity, or report why it is ignored."""
    return discovery.classify_files(read_landing_files(spark, data_dir).select("path"))


def landing_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed batch is processed, new or late, and its missing entities."""
    files = read_landing_files(spark, data_dir)
    return discovery.get_batch_status(files, read_batch_ledger(spark, data_dir))


def landed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landed file headers with the entity schemas to detect drift before loading."""
    return discovery.detect_header_drift(read_landing_files(spark, data_dir))


def read_landed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed patient files as strings, regardless of quoting, column order or line endings."""
    files = discovery.batch_files(read_landing_files(spark, data_dir), [PATIENTS.name])
    landing_dir = new_scratch_folder(spark, "landing")
    landing.restore_landing_folder(files.where("verdict = 'accepted'"), landing_dir)
    return conversion.read_landed(spark, landing_dir, PATIENTS)


def convert_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert batches newer than their feed's high-water mark and report each file's status."""
    landing_dir = new_scratch_folder(spark, "landing")
    landing.restore_landing_folder(read_landing_files(spark, data_dir), landing_dir)
    raw = RawTables(spark, new_scratch_folder(spark, "raw"))
    report = conversion.convert_new_batches(
        landing_dir, raw, _load_ledger(spark, data_dir)
    )
    return report.drop("problem")


def convert_undeclared_data(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_RUN_START
) -> DataFrame:
    """Convert all entities and columns, including undeclared ones, and profile the stored columns.

    Batches before ``cutoff`` are converted first, so the second run exercises schema evolution.
    """
    files = discovery.batch_files(read_landing_files(spark, data_dir))
    root = new_scratch_folder(spark, "lake")
    raw = RawTables(spark, f"{root}/raw")
    ledger = Ledger(spark, f"{root}/ledger")
    for batch_filter in (F.col(BATCH_COLUMN) < cutoff, F.col(BATCH_COLUMN) >= cutoff):
        landing.restore_landing_folder(files.where(batch_filter), f"{root}/landing")
        conversion.convert_new_batches(f"{root}/landing", raw, ledger, expected=[])
    return profile_delivered_columns(raw)


def ingest_fhir_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fetched FHIR bundles into the six raw tables and return the records as JSON."""
    raw = RawTables(spark, new_scratch_folder(spark, "raw"))
    bundles.ingest_bundles(read_fhir_bundles(spark, data_dir), raw)
    return bundles.records_as_json(raw)


def batch_ledger_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = RECONVERSION_TIME
) -> DataFrame:
    """Upsert all landed batches into the ledger, marking them as reconverted at ``run_time``."""
    batches = discovery.batch_files(read_landing_files(spark, data_dir))
    return _load_ledger(spark, data_dir).record(batches, run_time)


def publish_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw tables partitioned by batch, register SQL views and return stored batch totals."""
    source_tables = RawTables(spark, data_dir)
    target_tables = RawTables(spark, new_scratch_folder(spark, "raw"))
    map_concurrently(
        spark,
        lambda entity: target_tables.publish(entity, source_tables.read(entity)),
        ENTITIES,
    )
    target_tables.register_views()
    totals = (
        compute_batch_totals(target_tables.read(entity), entity) for entity in ENTITIES
    )
    return reduce(DataFrame.unionByName, totals)


def _load_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    ledger = Ledger(spark, new_scratch_folder(spark, "ledger"))
    ledger.restore(read_batch_ledger(spark, data_dir))
    return ledger
