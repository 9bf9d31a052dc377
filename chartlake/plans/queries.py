"""Warehouse jobs over the tables in a data folder. Each job starts from empty storage.

Incremental jobs load the history in two runs: first the batches ingested before ``cutoff``, then
all batches.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently
from chartlake.entities import (
    BATCH_COLUMN,
    CONDITIONS,
    ENCOUNTERS,
    EVENT_ENTITIES,
    MEDICATIONS,
    ORGANIZATIONS,
    PATIENTS,
    PROVIDERS,
    Entity,
)
from chartlake.models import intermediate, staging
from chartlake.models.records import Records
from chartlake.operators.joins import skew_join
from chartlake.plans import research, upkeep
from chartlake.plans.daily import run_daily
from chartlake.plans.dictionary import publish_dictionary
from chartlake.plans.erasure import erase_patients
from chartlake.plans.warehouse import DIMENSIONS, Warehouse
from chartlake.quality.suites import intermediate_checks
from chartlake.sources.deliveries import read_source_archives
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from chartlake.workspace import new_scratch_folder

CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)
LATE_PERIOD = (datetime(2024, 3, 1, tzinfo=UTC), datetime(2024, 4, 1, tzinfo=UTC))
RETAINED_SINCE = date(2023, 1, 1)
# This value is public, so only use it to test the extract on synthetic data.
SAMPLE_SECRET = "not a secret"


def daily_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Run the full daily job on the fetched archives and return the monthly encounter mart."""
    archives = read_source_archives(spark, data_dir)
    root = new_scratch_folder(spark, "daily")
    run_daily(archives.where(F.col("fetched_at") < cutoff), root)
    mart = run_daily(archives, root).warehouse.model("fact_encounters_by_month")
    return mart.select(
        "encounter_class",
        "encounter_month_timestamp",
        "encounter_count",
        "total_claim_cost",
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh with data quality checks and return each model's row count."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.refresh(full=True)
    return warehouse.row_counts()


def publish_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model and document each column with its type, lineage and null count."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.refresh(full=True)
    return publish_dictionary(warehouse)


def export_research_extract(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_SECRET, k: int = 5
) -> DataFrame:
    """Export a pseudonymised extract and return its events joined to the patient profiles."""
    destination = new_scratch_folder(spark, "research")
    extract = research.export_extract(
        Records.at(spark, data_dir), destination, secret, k
    )
    events = (
        rows.withColumn("entity", F.lit(name)) for name, rows in extract.events.items()
    )
    return skew_join(
        reduce(DataFrame.union, events), extract.patients, ["patient_token"]
    ).select(
        "entity",
        "patient_token",
        "encounter_token",
        *research.QUASI_IDENTIFIERS,
        "code",
        "start_year",
    )


def erase_patient_records(
    spark: SparkSession, data_dir: str, died_before: date = RETAINED_SINCE
) -> DataFrame:
    """Rewrite storage without patients who died before ``died_before`` and return the audit."""
    records = Records.at(spark, data_dir)
    patients = records.current(PATIENTS, "patient_id", "death_date")
    expired = patients.where(F.col("death_date") < died_before)
    return erase_patients(
        records.raw, expired, new_scratch_folder(spark, "erased")
    ).audit


def dim_patients(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert the latest version of each patient into the patient dimension."""
    return _load_dimension_incrementally(
        Warehouse.temporary(spark, data_dir), PATIENTS, cutoff
    )


def dim_organizations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert the latest version of each organization into the organization dimension."""
    return _load_dimension_incrementally(
        Warehouse.temporary(spark, data_dir), ORGANIZATIONS, cutoff
    )


def dim_providers(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert the latest version of each provider into the provider dimension."""
    return _load_dimension_incrementally(
        Warehouse.temporary(spark, data_dir), PROVIDERS, cutoff
    )


def merge_encounter_batches(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load encounters incrementally: enrich only new batches and merge them by id."""
    return _load_events_incrementally(
        Warehouse.temporary(spark, data_dir), ENCOUNTERS, cutoff
    )


def merge_condition_batches(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load diagnoses incrementally: enrich only new batches and merge by encounter and code."""
    return _load_events_incrementally(
        Warehouse.temporary(spark, data_dir), CONDITIONS, cutoff
    )


def merge_medication_batches(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load prescriptions incrementally: enrich only new batches and merge by surrogate key."""
    return _load_events_incrementally(
        Warehouse.temporary(spark, data_dir), MEDICATIONS, cutoff
    )


def merge_encounters_removing_stale(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load encounters incrementally, deleting those whose new version has no age band."""
    warehouse = Warehouse.temporary(spark, data_dir)
    return _load_events_incrementally(warehouse, ENCOUNTERS, cutoff, remove_stale=True)


def repair_merged_encounters(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load encounters incrementally, then reconcile the result with a full rebuild."""
    warehouse = Warehouse.temporary(spark, data_dir)
    for run in (warehouse.before(cutoff), warehouse):
        run.load(PATIENTS)
        run.load(ENCOUNTERS)
    age_column = intermediate.get_age_column_name(ENCOUNTERS, "start")
    return upkeep.repair_table(warehouse, ENCOUNTERS).selectExpr(
        "encounter_id",
        "action",
        f"stored.{BATCH_COLUMN} AS stored_ingested_at",
        f"stored.{age_column} AS stored_age_years",
        f"rebuilt.{BATCH_COLUMN} AS rebuilt_ingested_at",
        f"rebuilt.{age_column} AS rebuilt_age_years",
    )


def late_batch_backfill(
    spark: SparkSession,
    data_dir: str,
    late_period: tuple[datetime, datetime] = LATE_PERIOD,
) -> DataFrame:
    """Merge the encounter batches in ``late_period`` last and return the action taken per key."""
    raw = RawTables(spark, data_dir).read(ENCOUNTERS)
    is_late = (F.col(BATCH_COLUMN) >= late_period[0]) & (
        F.col(BATCH_COLUMN) < late_period[1]
    )
    table = StoredTable(
        spark, new_scratch_folder(spark, "current_encounters"), key=["id"]
    )
    table.replace(staging.get_latest_raw_records(raw.where(~is_late), ENCOUNTERS))
    upsert_result = upkeep.upsert_late_rows(table, raw.where(is_late))
    output_columns = [BATCH_COLUMN, "start_at", "total_claim_cost"]
    staged = staging.stage(
        upsert_result, ENCOUNTERS, ["encounter_id", *output_columns], keep=["action"]
    )
    return staged.select("encounter_id", "action", *output_columns)


def dropped_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events without an age band to quarantine tables and return them with the reason."""
    records = Records.at(spark, data_dir)
    root = new_scratch_folder(spark, "quarantine")
    birth_dates = records.births()

    def quarantine(entity: Entity) -> DataFrame:
        dropped = upkeep.get_unbanded_events(
            records.raw.read(entity), birth_dates, entity
        )
        quarantined = StoredTable(spark, f"{root}/{entity.name}").replace(dropped)
        return quarantined.select(
            F.lit(entity.name).alias("entity"),
            F.col("id" if entity is ENCOUNTERS else "encounter").alias("encounter_id"),
            "code",
            F.col("patient").alias("patient_id"),
            F.col("start").alias("start_text"),
            BATCH_COLUMN,
            "reason",
        )

    return reduce(DataFrame.union, map_concurrently(spark, quarantine, EVENT_ENTITIES))


def _load_dimension_incrementally(
    warehouse: Warehouse, entity: Entity, cutoff: datetime
) -> DataFrame:
    for run in (warehouse.before(cutoff), warehouse):
        run.load(entity)
        run.load_dimension(entity)
    warehouse.check({DIMENSIONS[entity]: intermediate_checks(entity)})
    return warehouse.model(DIMENSIONS[entity])


def _load_events_incrementally(
    warehouse: Warehouse, entity: Entity, cutoff: datetime, remove_stale: bool = False
) -> DataFrame:
    for run in (warehouse.before(cutoff), warehouse):
        run.load(PATIENTS)
        run.load(entity, remove_stale=remove_stale)
    warehouse.check({entity.intermediate_model: intermediate_checks(entity)})
    return warehouse.model(entity.intermediate_model)
