"""Report queries that run directly on the raw tables in a data directory.

Reports that scan their input more than once materialize the required columns first, so
deduplication and parsing run only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.analytics import (
    conditions,
    costs,
    identity,
    inspection,
    medications,
    network,
    patients,
    readmissions,
    stays,
    volumes,
)
from chartlake.entities import (
    CONDITIONS,
    ENCOUNTERS,
    MEDICATIONS,
    ORGANIZATIONS,
    PATIENTS,
    PROVIDERS,
)
from chartlake.functions.age_bands import BAND_COLUMNS
from chartlake.models import marts
from chartlake.models.marts import VISIT_SERIES_KEY
from chartlake.models.records import Records
from chartlake.plans.warehouse import Warehouse
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from chartlake.workspace import new_scratch_folder, materialize_to_parquet

REPORTING_DATE = date(2024, 12, 31)

_DIAGNOSIS_COLUMNS = ("patient_id", "condition_code")
_STAY_COLUMNS = (*VISIT_SERIES_KEY, "start_at", "stop_at")
_SUPPLY_COLUMNS = ("patient_id", "medication_code", "start_date", "stop_date")


def encounter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range covered by the encounters table."""
    return inspection.get_date_range(
        Records.at(spark, data_dir).model(ENCOUNTERS, "start_date")
    )


def organization_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities that have a care site."""
    return Records.at(spark, data_dir).current(ORGANIZATIONS, "city").distinct()


def first_patients_preview(
    spark: SparkSession, data_dir: str, limit: int = 8
) -> DataFrame:
    """Preview the first staged patient rows, ordered by ID."""
    return inspection.preview_patients(
        Records.at(spark, data_dir).staged(PATIENTS), limit
    )


def raw_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw patient rows and those with a numeric latitude."""
    staged = Records.at(spark, data_dir).staged(PATIENTS, "lat")
    return staged.agg(
        F.count("*").alias("row_count"), F.count("lat").alias("located_count")
    )


def latest_months_preview(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Preview the most recent rows of the monthly encounter mart."""
    columns = ("encounter_class", "start_date", "total_claim_cost")
    mart = marts.monthly_encounters(
        Records.at(spark, data_dir).model(ENCOUNTERS, *columns)
    )
    return mart.orderBy(F.desc("encounter_month_timestamp"), "encounter_class").limit(
        limit
    )


def encounter_medication_lookup(
    spark: SparkSession, data_dir: str, encounter_id: str | None = None
) -> DataFrame:
    """Return all raw medication rows for an encounter, defaulting to the one with the most rows."""
    raw = RawTables(spark, data_dir).read(MEDICATIONS)
    target_id = (
        inspection.most_frequent_value(raw, "encounter")
        if encounter_id is None
        else encounter_id
    )
    return raw.where(F.col("encounter") == target_id)


def encounter_review_sample(
    spark: SparkSession, data_dir: str, rows_per_class: int = 100
) -> DataFrame:
    """Sample encounters for manual review, stratified by class."""
    columns = ("encounter_id", "encounter_class", "patient_id", "start_at")
    encounters = materialize_to_parquet(
        Records.at(spark, data_dir).current(ENCOUNTERS, *columns)
    )
    return inspection.sample_by_class(encounters, rows_per_class)


def earliest_past_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each encounter with the index encounter used to measure its readmission gap."""
    columns = (
        "encounter_id",
        *_STAY_COLUMNS,
        "encounter_code",
        "encounter_description",
    )
    encounters = materialize_to_parquet(
        Records.at(spark, data_dir).model(ENCOUNTERS, *columns)
    )
    return readmissions.compute_gaps_to_first(encounters)


def previous_encounter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since the patient's previous encounter with the same site and class."""
    columns = ("encounter_id", *VISIT_SERIES_KEY, "start_at")
    encounters = materialize_to_parquet(
        Records.at(spark, data_dir).model(ENCOUNTERS, *columns)
    )
    return readmissions.compute_gaps_to_previous(encounters)


def readmissions_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readmission mart by encounter class."""
    columns = (*marts.VISIT_COLUMNS, "start_date")
    encounters = materialize_to_parquet(
        Records.at(spark, data_dir).model(ENCOUNTERS, *columns)
    )
    return readmissions.aggregate_by_class(
        marts.daily_readmissions(marts.encounter_fact(encounters))
    )


def early_return_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-routine encounters less than eight days after the first in their visit series."""
    columns = ("encounter_id", *_STAY_COLUMNS, "total_claim_cost")
    encounters = materialize_to_parquet(
        Records.at(spark, data_dir).model(ENCOUNTERS, *columns)
    )
    return readmissions.find_early_returns(marts.encounter_fact(encounters))


def inpatient_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day inpatient readmission rates per site and discharge year."""
    encounters = Records.at(spark, data_dir).current(
        ENCOUNTERS, "encounter_id", *_STAY_COLUMNS
    )
    return readmissions.compute_inpatient_readmission_rates(
        materialize_to_parquet(stays.filter_inpatient_stays(encounters))
    )


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied beds, admissions and discharges per site and day."""
    return stays.compute_daily_census(
        Records.at(spark, data_dir).current(ENCOUNTERS, *_STAY_COLUMNS)
    )


def length_of_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay percentiles per encounter class and age band."""
    columns = ("encounter_class", "age_group_id", "encounter_duration_hours")
    return stays.compute_duration_percentiles(
        Records.at(spark, data_dir).model(ENCOUNTERS, *columns)
    )


def monthly_volume_by_facility_specialty(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report monthly visits, patients and claim cost by site, specialty and class."""
    records = Records.at(spark, data_dir)
    columns = (
        "encounter_id",
        *VISIT_SERIES_KEY,
        "provider_id",
        "start_date",
        "total_claim_cost",
    )
    return volumes.aggregate_by_facility_and_specialty(
        materialize_to_parquet(records.model(ENCOUNTERS, *columns)),
        records.current(ORGANIZATIONS, "organization_id", "name"),
        records.current(PROVIDERS, "provider_id", "speciality"),
    )


def regional_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visits, patients and claim cost by county, state and country."""
    records = Records.at(spark, data_dir)
    return volumes.roll_up_by_region(
        records.model(ENCOUNTERS, "patient_id", "start_date", "total_claim_cost"),
        records.current(PATIENTS, "patient_id", "state", "county"),
    )


def monthly_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's monthly visits with moving average and year-over-year change."""
    records = Records.at(spark, data_dir)
    return volumes.compute_site_trends(
        records.current(ENCOUNTERS, "organization_id", "start_date")
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct patient count, per year and overall."""
    columns = ("patient_id", "organization_id", "start_date")
    return volumes.estimate_distinct_patients(
        Records.at(spark, data_dir).current(ENCOUNTERS, *columns)
    )


def payer_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of encounter and medication costs by payer and year."""
    records = Records.at(spark, data_dir)
    claim_columns = ("payer_id", "start_date", "payer_coverage")
    return costs.payer_coverage(
        records.current(ENCOUNTERS, *claim_columns, "total_claim_cost"),
        records.current(MEDICATIONS, *claim_columns, "total_cost"),
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of claim cost by patient percentile, highest cost first."""
    records = Records.at(spark, data_dir)
    return costs.compute_cost_concentration(
        records.current(ENCOUNTERS, "patient_id", "total_claim_cost")
    )


def approx_claim_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of claim cost per class and year."""
    columns = ("encounter_class", "start_date", "total_claim_cost")
    encounters = materialize_to_parquet(
        Records.at(spark, data_dir).current(ENCOUNTERS, *columns)
    )
    return costs.estimate_cost_percentiles(encounters)


def condition_prevalence_by_county(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each condition's prevalence among living patients per county."""
    return conditions.compute_county_prevalence(
        *_load_patients_and_conditions(spark, data_dir), as_of
    )


def age_standardized_prevalence(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each condition's age-standardized prevalence per state."""
    return conditions.compute_standardized_prevalence(
        *_load_patients_and_conditions(spark, data_dir), as_of
    )


def condition_incidence_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly diagnosed patients per condition and month."""
    records = Records.at(spark, data_dir)
    return conditions.compute_monthly_incidence(
        records.current(CONDITIONS, *_DIAGNOSIS_COLUMNS, "start_date")
    )


def survival_after_diagnosis(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate survival curves from first diagnosis, per condition."""
    records = Records.at(spark, data_dir)
    return conditions.estimate_survival_curves(
        records.current(PATIENTS, "patient_id", "death_date"),
        records.current(CONDITIONS, *_DIAGNOSIS_COLUMNS, "start_date"),
        as_of,
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of conditions that co-occur in patients and compute their lift."""
    return conditions.find_comorbidity_pairs(
        Records.at(spark, data_dir).current(CONDITIONS, *_DIAGNOSIS_COLUMNS)
    )


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four conditions that co-occur in patients."""
    records = Records.at(spark, data_dir)
    return conditions.find_frequent_condition_sets(
        records.current(CONDITIONS, *_DIAGNOSIS_COLUMNS)
    )


def top_medications(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Rank the most dispensed medications."""
    prescriptions = Records.at(spark, data_dir).model(
        MEDICATIONS, "medication_description", "dispenses"
    )
    return medications.get_top_medications(prescriptions, limit)


def top_medications_per_age_group(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank the most dispensed medications in each age band."""
    columns = (*BAND_COLUMNS, "patient_id", "medication_description", "dispenses")
    prescriptions = Records.at(spark, data_dir).model(MEDICATIONS, *columns)
    return medications.get_top_medications_by_age(prescriptions, limit)


def medications_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medication prescribing rates at encounters where each condition is diagnosed."""
    records = Records.at(spark, data_dir)
    return medications.compute_prescribing_rates(
        records.staged(CONDITIONS, "encounter_id", "condition_code"),
        records.staged(MEDICATIONS, "encounter_id", "medication_code"),
    )


def medication_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or closely spaced prescriptions into treatment episodes."""
    records = Records.at(spark, data_dir)
    return medications.build_treatment_episodes(
        records.current(MEDICATIONS, *_SUPPLY_COLUMNS)
    )


def concurrent_medication_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's peak concurrent medication count and days on five or more."""
    return medications.compute_concurrent_load(
        Records.at(spark, data_dir).current(MEDICATIONS, *_SUPPLY_COLUMNS)
    )


def patients_by_age_group(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Write the age band table and count the patients in each band."""
    bands = Warehouse.temporary(spark, data_dir).store_age_bands()
    return patients.count_by_age_band(
        Records.at(spark, data_dir).births(), bands, as_of
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits, costs, diagnoses and medications per patient across all sites."""
    records = Records.at(spark, data_dir)
    return patients.summarize_patients(
        records.current(PATIENTS, "patient_id", "gender", "birth_date"),
        records.current(ENCOUNTERS, *_STAY_COLUMNS, "total_claim_cost"),
        records.current(CONDITIONS, *_DIAGNOSIS_COLUMNS),
        records.current(MEDICATIONS, "patient_id", "medication_code", "total_cost"),
    )


def patient_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 patient address history table."""
    history = patients.build_address_history(RawTables(spark, data_dir).read(PATIENTS))
    return StoredTable(
        spark, new_scratch_folder(spark, "patient_address_history")
    ).replace(history)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link a person's patient IDs across sites using shared ID document numbers."""
    records = Records.at(spark, data_dir)
    return identity.cluster_by_id_documents(
        records.current(PATIENTS, "patient_id", *identity.ID_DOCUMENT_COLUMNS)
    )


def likely_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of patient IDs with the same birth date and a fuzzy name match."""
    columns = ("patient_id", "birth_date", "first_name", "last_name")
    return identity.find_similar_name_pairs(
        materialize_to_parquet(Records.at(spark, data_dir).current(PATIENTS, *columns))
    )


def nearest_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the site nearest to each patient's home as a measure of access to care."""
    records = Records.at(spark, data_dir)
    return network.find_nearest_sites(
        records.current(PATIENTS, "patient_id", "lat", "lon"),
        records.current(ORGANIZATIONS, "organization_id", "lat", "lon"),
    )


def organization_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score care sites by PageRank in the graph of patient transitions between sites."""
    columns = ("patient_id", "organization_id", "start_at")
    encounters = materialize_to_parquet(
        Records.at(spark, data_dir).current(ENCOUNTERS, *columns)
    )
    return network.compute_referral_ranks(encounters)


def _load_patients_and_conditions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = Records.at(spark, data_dir)
    return (
        records.current(
            PATIENTS, "patient_id", "birth_date", "death_date", "state", "county"
        ),
        records.current(CONDITIONS, *_DIAGNOSIS_COLUMNS, "start_date", "stop_date"),
    )
