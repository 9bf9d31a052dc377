"""Tests for the ML models: label correctness, held-out accuracy and data leakage."""

import os
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chartlake.analytics.identity import ID_DOCUMENT_COLUMNS, cluster_by_id_documents
from chartlake.concurrency import map_concurrently
from chartlake.entities import BATCH_COLUMN, ENCOUNTERS, PATIENTS
from chartlake.learning import (
    claim_cost,
    forecast,
    matching,
    queries,
    return_risk,
    segments,
    sql,
)
from chartlake.models.records import Records
from chartlake.models.sql import build_model_query
from tests.comparison import assert_same_rows, run_sql
from tests.tables import utc, write_tables


@pytest.fixture(scope="module")
def large_dir(samples_root) -> str:
    """Return the path of a sample large enough for over 100 patients to have multiple IDs."""
    return os.path.join(samples_root, "sf0.1")


@pytest.mark.parametrize(
    ("query", "statement", "estimate", "highest"),
    [
        (queries.return_visit_risk_model, sql.RETURN_OUTCOMES, "risk", 1),
        (queries.claim_cost_model, sql.HELD_OUT_CLAIMS, "expected_cost", 1e30),
        (queries.patient_segments, sql.CARE_UTILIZATION, "segment", 4),
        (queries.monthly_volume_forecast, sql.HELD_OUT_VOLUMES, "forecast_count", 1e9),
    ],
    ids=["risk", "cost", "segments", "forecast"],
)
def test_deterministic_columns_match_sql_and_predictions_are_in_range(
    spark, data_dirs, query, statement, estimate, highest
):
    def compare(data_dir):
        actual = query(spark, data_dir).toArrow()
        assert_same_rows(actual.drop_columns(estimate), run_sql(statement, data_dir))
        assert all(0 <= value <= highest for value in actual[estimate].to_pylist())

    map_concurrently(spark, compare, data_dirs)


def test_return_risk_meets_auc_threshold(spark, sample_dir):
    scored = queries.return_visit_risk_model(spark, sample_dir).toPandas()
    num_positives = scored.returned.sum()
    num_negatives = (~scored.returned).sum()
    auc = (
        scored.risk.rank()[scored.returned].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.75


def test_return_risk_does_not_leak_future_encounters(spark, sample_dir):
    encounters = Records.at(spark, sample_dir).model(ENCOUNTERS, *return_risk.INPUTS)
    split_dates = (date(2023, 12, 1), date(2024, 1, 1), date(2024, 1, 31))
    with_future, without_future = (
        return_risk.predict_return_risks(df, *split_dates)
        .toPandas()
        .sort_values("encounter_id")
        .risk
        for df in (encounters, encounters.where(F.col("start_date") <= split_dates[-1]))
    )
    np.testing.assert_allclose(with_future, without_future, atol=1e-4)


def test_cost_model_outperforms_median_baseline(spark, sample_dir):
    scored = queries.claim_cost_model(spark, sample_dir).toPandas()
    training_median_sql = build_model_query(
        """SELECT median(total_claim_cost::double) FROM int_patient_encounters
           WHERE total_claim_cost > 0 AND year(start_at) < 2024"""
    )
    median = run_sql(training_median_sql, sample_dir)[0][0].as_py()
    cost = scored.total_claim_cost.astype(float)
    assert (cost - scored.expected_cost).abs().mean() <= 0.5 * (
        cost - median
    ).abs().mean()


def test_reloaded_cost_model_scores_unbilled_encounters(spark, awkward_dir, tmp_path):
    encounters = Records.at(spark, awkward_dir).model(
        ENCOUNTERS, *claim_cost.INPUT_COLUMNS
    )
    model = claim_cost.CostModel.fit(encounters.where("total_claim_cost > 0"))
    model.pipeline.save(f"{tmp_path}/model")
    loaded = replace(model, pipeline=PipelineModel.load(f"{tmp_path}/model"))
    unbilled = encounters.drop("total_claim_cost")
    assert_same_rows(
        loaded.score(unbilled), model.score(encounters).drop("total_claim_cost")
    )


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    patients = queries.patient_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(patients[list(segments.UTILIZATION_METRICS)].astype(float))
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = standardized - standardized.groupby(patients.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.3 * (standardized**2).to_numpy().sum()
    assert (
        patients.groupby(list(segments.UTILIZATION_METRICS)).segment.nunique().max()
        == 1
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecasts = queries.monthly_volume_forecast(spark, sample_dir).toPandas()
    errors = (
        forecasts[["forecast_count", "prior_year_count"]]
        .sub(forecasts.actual_count, axis=0)
        .abs()
    )
    assert errors.forecast_count.sum() <= 0.9 * errors.prior_year_count.sum()


def test_forecast_does_not_leak_target_year(spark, sample_dir):
    encounters = Records.at(spark, sample_dir).current(
        ENCOUNTERS, "organization_id", "start_date"
    )
    with_target_year, without_target_year = (
        forecast.forecast_year(df, 2024).drop("actual_count")
        for df in (encounters, encounters.where("year(start_date) < 2024"))
    )
    assert_same_rows(with_target_year, without_target_year)


def test_matching_without_id_documents_meets_recall_and_precision_thresholds(
    spark, large_dir
):
    def get_linked_pairs(members: pd.DataFrame) -> set[tuple]:
        pairs = members.merge(members, on="person_id").query(
            "patient_id_x < patient_id_y"
        )
        return set(zip(pairs.patient_id_x, pairs.patient_id_y))

    patients = Records.at(spark, large_dir).current(PATIENTS)
    document_clusters = cluster_by_id_documents(patients).withColumnRenamed(
        "cluster_id", "person_id"
    )
    true_pairs = get_linked_pairs(document_clusters.toPandas())

    masked_patients = patients.withColumns(
        dict.fromkeys(ID_DOCUMENT_COLUMNS, F.lit(""))
    )
    matches = (
        matching.assign_person_ids(
            matching.estimate_match_probabilities(masked_patients)
        )
        .dropna()
        .toPandas()
    )
    members = matches.melt(
        "person_id", ["patient_a", "patient_b"], value_name="patient_id"
    )
    predicted_pairs = get_linked_pairs(members)
    assert len(true_pairs) > 100
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.8 * len(predicted_pairs)


def test_matching_finds_household_duplicates_regardless_of_id_order(spark, tmp_path):
    # This family is synthetic test data.
    family = [
        ("Alice", "1950-02-02"),
        ("Jonathan", "1980-05-11"),
        ("Jonathon", "1980-05-17"),
        ("Zoe", "2010-09-30"),
        ("Zoe", "2010-09-30"),
    ]
    shared_fields = {
        "last": "Miller",
        "address": "1 Elm Row",
        "zip": "01234",
        BATCH_COLUMN: utc("2024-01-01"),
    }

    def get_match_weights(ids: str) -> dict:
        rows = [
            shared_fields | dict(id=i, first=name, birthdate=dob)
            for i, (name, dob) in zip(ids, family)
        ]
        data_dir = write_tables(tmp_path / ids, raw_patients=rows)
        pairs = (
            queries.probabilistic_patient_matching(spark, data_dir).dropna().collect()
        )
        return {
            frozenset(map(ids.index, pair[:2])): round(pair.match_weight, 6)
            for pair in pairs
        }

    original_weights, permuted_weights = map_concurrently(
        spark, get_match_weights, ["abcde", "ceadb"]
    )
    assert original_weights == permuted_weights
    assert set(original_weights) == {frozenset({1, 2}), frozenset({3, 4})}


def test_matching_handles_edge_cases_and_empty_input(spark, awkward_dir, empty_dir):
    pairs = queries.probabilistic_patient_matching(spark, awkward_dir).toPandas()
    assert len(pairs) and not pairs.duplicated(["patient_a", "patient_b"]).any()
    assert (
        pairs.patient_a < pairs.patient_b
    ).all() and pairs.match_probability.between(0, 1).all()
    assert queries.probabilistic_patient_matching(spark, empty_dir).isEmpty()
