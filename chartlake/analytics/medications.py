"""Medication reports: rankings, prescribing rates, treatment episodes and polypharmacy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import non_blank
from chartlake.operators.intervals import split_into_disjoint_intervals, merge_intervals
from chartlake.operators.itemsets import count_cooccurrences
from chartlake.operators.joins import skew_join
from chartlake.operators.ranking import get_top_rows, get_top_rows_per_group

EPISODE_GAP_DAYS = 30
POLYPHARMACY_LOAD = 5

_TREATMENT_KEY = ["patient_id", "medication_code"]


def get_top_medications(medications: DataFrame, limit: int) -> DataFrame:
    """Return the most dispensed medications, grouped by description regardless of code."""
    totals = medications.groupBy("medication_description").agg(
        F.sum("dispenses").alias("total_dispenses")
    )
    return get_top_rows(totals, _dispense_sort_order(), limit).select(
        "position", *totals.columns
    )


def get_top_medications_by_age(medications: DataFrame, limit: int) -> DataFrame:
    """Return the most dispensed medications per age band, with distinct patient counts."""
    band_keys = ["age_group_id", "age_group_name"]
    totals = (
        medications.where("dispenses IS NOT NULL")
        .groupBy(*band_keys, "medication_description")
        .agg(
            F.sum("dispenses").alias("total_dispenses"),
            F.count_distinct("patient_id").alias("patient_count"),
        )
    )
    ranked = get_top_rows_per_group(totals, band_keys, _dispense_sort_order(), limit)
    return ranked.select(*band_keys, "position", *totals.columns[len(band_keys) :])


def compute_prescribing_rates(
    conditions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Compute the share of each condition's encounters at which each medication was ordered."""

    def select_distinct_codes(df: DataFrame, code_column: str) -> DataFrame:
        return (
            df.where(non_blank("encounter_id", code_column))
            .select("encounter_id", code_column)
            .distinct()
        )

    diagnoses = select_distinct_codes(conditions, "condition_code")
    pairs = count_cooccurrences(
        diagnoses, select_distinct_codes(medications, "medication_code"), "encounter_id"
    )
    totals = diagnoses.groupBy("condition_code").agg(
        F.count("*").alias("condition_encounters")
    )
    return (
        skew_join(pairs, totals, ["condition_code"])
        .withColumnRenamed("basket_count", "encounter_count")
        .withColumn(
            "prescribed_share", F.expr("encounter_count / condition_encounters")
        )
    )


def build_treatment_episodes(
    medications: DataFrame, max_gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Merge prescriptions into episodes per patient and drug, with proportion of days covered."""
    return merge_intervals(
        _get_supply_intervals(medications), _TREATMENT_KEY, max_gap_days
    ).selectExpr(
        *_TREATMENT_KEY,
        "first_day AS episode_start",
        "last_day AS episode_end",
        "interval_count AS prescription_count",
        "covered_days",
        "covered_days / (datediff(last_day, first_day) + 1) AS covered_share",
    )


def compute_concurrent_load(medications: DataFrame) -> DataFrame:
    """Compute each patient's peak concurrent medication count and the date it first occurred.

    Also counts polypharmacy days, meaning days with five or more concurrent medications.
    """
    exposure_intervals = split_into_disjoint_intervals(
        _get_supply_intervals(medications), _TREATMENT_KEY
    )
    load_intervals = split_into_disjoint_intervals(exposure_intervals, ["patient_id"])
    interval_days = F.datediff("last_day", "first_day") + 1
    return load_intervals.groupBy("patient_id").agg(
        F.max("depth").alias("peak_load"),
        F.min(F.struct(-F.col("depth"), "first_day"))["first_day"].alias("peak_date"),
        F.sum(
            F.when(F.col("depth") >= POLYPHARMACY_LOAD, interval_days).otherwise(0)
        ).alias("polypharmacy_days"),
    )


def _dispense_sort_order() -> list[Column]:
    return [F.desc("total_dispenses"), F.asc("medication_description")]


def _get_supply_intervals(medications: DataFrame) -> DataFrame:
    """Return the date interval covered by each prescription.

    If the stop date is null or precedes the start date, only the start date is covered.
    """
    return medications.where(
        non_blank(*_TREATMENT_KEY) & F.isnotnull("start_date")
    ).selectExpr(
        *_TREATMENT_KEY,
        "start_date AS first_day",
        "greatest(start_date, stop_date) AS last_day",
    )
