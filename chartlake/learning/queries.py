"""Queries that fit and apply each model using the raw tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartlake.entities import CONDITIONS, ENCOUNTERS, PATIENTS
from chartlake.learning import claim_cost, forecast, matching, return_risk, segments
from chartlake.models.records import Records

HELD_OUT_YEAR = 2024


def return_visit_risk_model(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Score the encounters in ``year`` for the risk of a return visit within 30 days.

    The final December of both the training and scoring periods is excluded, because its outcome
    window extends into the next year.
    """
    return return_risk.predict_return_risks(
        Records.at(spark, data_dir).model(ENCOUNTERS, *return_risk.INPUTS),
        train_before=date(year - 1, 12, 1),
        score_from=date(year, 1, 1),
        score_through=date(year, 11, 30),
    )


def claim_cost_model(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict claim costs from ``year`` onwards with a model trained on earlier claims."""
    encounters = Records.at(spark, data_dir).model(
        ENCOUNTERS, *claim_cost.INPUT_COLUMNS
    )
    return claim_cost.predict_claim_costs(encounters, train_before=date(year, 1, 1))


def patient_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster patients into segments by care utilization."""
    records = Records.at(spark, data_dir)
    utilization = segments.compute_utilization(
        records.current(
            ENCOUNTERS, "patient_id", "encounter_class", "total_claim_cost"
        ),
        records.current(CONDITIONS, "patient_id", "condition_code"),
    )
    return segments.with_segments(utilization, count)


def monthly_volume_forecast(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast each site's monthly visits in ``year`` from the previous five years."""
    encounters = Records.at(spark, data_dir).current(
        ENCOUNTERS, "organization_id", "start_date"
    )
    return forecast.forecast_year(encounters, year)


def probabilistic_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate patient match probabilities from names, birth dates, addresses and ID documents."""
    patients = Records.at(spark, data_dir).current(PATIENTS)
    return matching.assign_person_ids(matching.estimate_match_probabilities(patients))
