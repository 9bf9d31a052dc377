"""Standalone queries that build each model from the raw tables in a data directory.

Each model is registered as a temp view under its name. Models that the warehouse stores as tables
are first written to the session's shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.entities import (
    CONDITIONS,
    ENCOUNTERS,
    MEDICATIONS,
    ORGANIZATIONS,
    PATIENTS,
    PROVIDERS,
    Entity,
)
from chartlake.functions.age_bands import BAND_COLUMNS
from chartlake.models import intermediate, marts
from chartlake.models.records import Records
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from chartlake.workspace import new_scratch_folder, materialize_to_parquet


def stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage patients: standardize column names and parse dates and amounts."""
    return _build_staging_view(spark, data_dir, PATIENTS)


def stg_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage organizations: standardize column names; parse coordinates, revenue and utilization."""
    return _build_staging_view(spark, data_dir, ORGANIZATIONS)


def stg_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage providers: standardize column names and parse coordinates."""
    return _build_staging_view(spark, data_dir, PROVIDERS)


def stg_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage encounters: standardize column names and parse timestamps, dates and costs."""
    return _build_staging_view(spark, data_dir, ENCOUNTERS)


def stg_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage conditions: standardize column names and parse start and stop dates."""
    return _build_staging_view(spark, data_dir, CONDITIONS)


def stg_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage medications: standardize column names, parse values and add a surrogate key."""
    return _build_staging_view(spark, data_dir, MEDICATIONS)


def int_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient table as a full load, keeping the latest record per patient."""
    return _build_register_table(spark, data_dir, PATIENTS)


def int_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the organization table as a full load, keeping the latest record per organization."""
    return _build_register_table(spark, data_dir, ORGANIZATIONS)


def int_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider table as a full load, keeping the latest record per provider."""
    return _build_register_table(spark, data_dir, PROVIDERS)


def int_patient_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounter table: latest records with ages, durations, class label and age band."""
    return _build_event_table(spark, data_dir, ENCOUNTERS)


def int_patient_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the condition table: latest records with parsed description, ages and age band."""
    return _build_event_table(spark, data_dir, CONDITIONS)


def int_patient_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the medication table and also register it as the medication fact view."""
    return _create_view(
        "fact_patient_medications", _build_event_table(spark, data_dir, MEDICATIONS)
    )


def dim_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of distinct diagnosed conditions."""
    conditions = Records.at(spark, data_dir).model(CONDITIONS)
    return _create_view("dim_conditions", marts.condition_dimension(conditions))


def dim_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of distinct prescribed medications."""
    records = Records.at(spark, data_dir)
    medications = records.model(
        MEDICATIONS, "medication_code", "medication_description"
    )
    return _create_view("dim_medications", marts.medication_dimension(medications))


def dim_patients_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient dimension without government IDs, names or sub-county locations."""
    patients = Records.at(spark, data_dir).current(PATIENTS)
    return _create_view(
        "dim_patients_restricted", marts.drop_direct_identifiers(patients)
    )


def fact_patient_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with days since the first for the same patient, organization and class."""
    records = Records.at(spark, data_dir)
    encounters = records.model(ENCOUNTERS)
    visits = records.model(ENCOUNTERS, *marts.VISIT_COLUMNS)
    return _create_view(
        "fact_patient_encounters", marts.encounter_fact(encounters, visits=visits)
    )


def fact_encounter_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters and seven-day readmissions per class and day."""
    columns = (*marts.VISIT_COLUMNS, "start_date")
    encounters = materialize_to_parquet(
        Records.at(spark, data_dir).model(ENCOUNTERS, *columns)
    )
    readmissions = marts.daily_readmissions(marts.encounter_fact(encounters))
    return _table("fact_encounter_readmissions", readmissions)


def fact_encounters_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly encounter volume and claim cost per class."""
    records = Records.at(spark, data_dir)
    encounters = records.model(
        ENCOUNTERS, "encounter_class", "start_date", "total_claim_cost"
    )
    return _table("fact_encounters_by_month", marts.monthly_encounters(encounters))


def fact_patient_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the condition fact by joining each condition to its encounter class."""
    records = Records.at(spark, data_dir)
    encounters = records.model(ENCOUNTERS, "encounter_id", "encounter_class")
    fact_df = marts.condition_fact(records.model(CONDITIONS), encounters)
    return _create_view("fact_patient_conditions", fact_df)


def fact_patient_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the medication fact: latest records with ages, duration and age band."""
    return _create_view(
        "fact_patient_medications", Records.at(spark, data_dir).model(MEDICATIONS)
    )


def fact_medications_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum dispenses per medication, age band and start date."""
    medication_columns = ("medication_code", "medication_description")
    records = Records.at(spark, data_dir)
    medications = records.model(
        MEDICATIONS, *medication_columns, *BAND_COLUMNS, "start_date", "dispenses"
    )
    return _create_view(
        "fact_medications_by_age_group", marts.dispenses_by_age_group(medications)
    )


def _build_staging_view(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return _create_view(
        entity.staging_model, Records.at(spark, data_dir).staged(entity)
    )


def _build_register_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    raw_df = RawTables(spark, data_dir).read(entity)
    return _table(
        entity.intermediate_model, intermediate.build_register_model(raw_df, entity)
    )


def _build_event_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return _table(entity.intermediate_model, Records.at(spark, data_dir).model(entity))


def _table(name: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return _create_view(
        name, StoredTable(spark, new_scratch_folder(spark, name)).replace(df)
    )


def _create_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
