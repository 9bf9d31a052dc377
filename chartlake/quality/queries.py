"""Data quality reports on the raw tables in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, CONDITIONS, ENTITIES, MEDICATIONS
from chartlake.models.records import Records
from chartlake.plans.warehouse import Warehouse
from chartlake.quality import audits, profiles, suites
from chartlake.quality.checks import Suite, list_failures
from chartlake.sources.raw import RawTables


def staging_check_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the staging model checks and return the failure count for each.

    Failures are logged as an error once all checks have run; with ``strict`` they also raise.
    """
    return _run_check_suite(
        Warehouse.temporary(spark, data_dir), suites.STAGING_SUITE, strict
    )


def blank_text_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count blank required IDs, codes and names, including empty strings that null checks miss."""
    return _run_check_suite(
        Warehouse.temporary(spark, data_dir), suites.BLANK_TEXT_SUITE, strict
    )


def model_check_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the intermediate tables, then run key and null checks on them and the encounter fact.

    Failures are logged as an error once all checks have run; with ``strict`` they also raise.
    """
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.load_all(full=True)
    return _run_check_suite(warehouse, suites.MODEL_SUITE, strict)


def staging_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staging check failures by record and batch so that sites can correct them."""
    records = Records.at(spark, data_dir)
    failure_dfs = (
        list_failures(
            records.staged(entity),
            suites.staging_checks(entity),
            (entity.key[0], BATCH_COLUMN),
        )
        .withColumnRenamed(entity.key[0], "record_id")
        .select(F.lit(entity.staging_model).alias("model"), "*")
        for entity in ENTITIES
    )
    return reduce(DataFrame.union, failure_dfs)


def duplicate_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescriptions that were delivered more than once within a batch."""
    return audits.find_duplicate_prescriptions(
        Records.at(spark, data_dir).staged(MEDICATIONS)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: row count, missing values, cardinality and unparsable values."""
    raw_tables = RawTables(spark, data_dir)
    return profiles.profile_columns(
        {entity: raw_tables.read(entity) for entity in ENTITIES}
    )


def batch_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged records for each entity and batch."""
    raw_tables = RawTables(spark, data_dir)
    summary_dfs = (
        profiles.summarise_batch_changes(raw_tables.read(entity), entity)
        for entity in ENTITIES
    )
    return reduce(DataFrame.union, summary_dfs)


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key references that are orphaned or arrived before their parent record."""
    return audits.build_foreign_key_report(Records.at(spark, data_dir))


def standard_code_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a standard description per diagnosis and medication code, and count the variants."""
    records = Records.at(spark, data_dir)
    code_dfs = (
        records.current(entity, f"{prefix}_code", f"{prefix}_description")
        .toDF("code", "description")
        .withColumn("entity", F.lit(entity.name))
        for entity, prefix in ((CONDITIONS, "condition"), (MEDICATIONS, "medication"))
    )
    return audits.get_standard_descriptions(reduce(DataFrame.union, code_dfs))


def _run_check_suite(warehouse: Warehouse, suite: Suite, strict: bool) -> DataFrame:
    results = warehouse.check(suite)
    if strict:
        results.raise_if_failed()
    return results.report
