"""Patient reports: age distribution, per-patient summaries and address history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, PATIENTS
from chartlake.functions.age_bands import band_id
from chartlake.functions.text import non_blank
from chartlake.functions.times import age_in_years
from chartlake.operators.versions import latest_per_key

_ADDRESS_COLUMNS = ("address", "city", "state", "county", "zip")


def count_by_age_band(patients: DataFrame, bands: DataFrame, as_of: date) -> DataFrame:
    """Count patients in each age band on ``as_of``, including deceased patients."""
    ages = patients.select(age_in_years("birth_date", F.lit(as_of)).alias("age"))
    band = band_id(F.col("age")).alias("age_group_id")
    counts = ages.groupBy(band).agg(F.count("*").alias("patient_count"))
    return bands.join(counts, "age_group_id", "left").fillna({"patient_count": 0})


def summarize_patients(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
) -> DataFrame:
    """Return one summary row per patient across all sites, aggregating events before joining."""

    def count_distinct_non_blank(column: str) -> Column:
        return F.count_distinct(F.when(non_blank(column), F.col(column)))

    encounter_totals = encounters.groupBy("patient_id").agg(
        F.count("*").alias("encounter_count"),
        F.min("start_at").alias("first_encounter_at"),
        F.max("start_at").alias("last_encounter_at"),
        count_distinct_non_blank("organization_id").alias("organization_count"),
        F.sum("total_claim_cost").alias("claim_cost"),
    )
    condition_totals = conditions.groupBy("patient_id").agg(
        count_distinct_non_blank("condition_code").alias("condition_count")
    )
    medication_totals = medications.groupBy("patient_id").agg(
        count_distinct_non_blank("medication_code").alias("medication_count"),
        F.sum("total_cost").alias("medication_cost"),
    )
    summary = patients.where(non_blank("patient_id"))
    for totals in (encounter_totals, condition_totals, medication_totals):
        summary = summary.join(totals, "patient_id", "left")
    distinct_count_columns = [
        "organization_count",
        "condition_count",
        "medication_count",
    ]
    return summary.fillna(0, ["encounter_count", *distinct_count_columns]).select(
        "patient_id",
        "gender",
        "birth_date",
        "encounter_count",
        "first_encounter_at",
        "last_encounter_at",
        *distinct_count_columns,
        "claim_cost",
        "medication_cost",
    )


def build_address_history(raw_patients: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of patient addresses, with validity ranges defined by batch.

    Records are first deduplicated to one per patient and batch to bound the window partitions.
    """
    tiebreak_columns = PATIENTS.columns_through(*_ADDRESS_COLUMNS)
    versions = raw_patients.where(non_blank("id")).select(
        *tiebreak_columns, BATCH_COLUMN
    )
    window = Window.partitionBy("id").orderBy(BATCH_COLUMN)
    address = F.struct(*_ADDRESS_COLUMNS)
    return (
        latest_per_key(versions, ["id", BATCH_COLUMN], order_by=[])
        .withColumn("has_moved", ~address.eqNullSafe(F.lag(address).over(window)))
        .where("has_moved")
        .select(
            F.col("id").alias("patient_id"),
            F.row_number().over(window).alias("version_number"),
            *_ADDRESS_COLUMNS,
            F.col(BATCH_COLUMN).alias("valid_from"),
            F.lead(BATCH_COLUMN).over(window).alias("valid_to"),
        )
    )
