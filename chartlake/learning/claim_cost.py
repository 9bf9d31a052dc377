"""Predict each encounter's expected claim cost as a baseline for detecting outliers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.learning.features import (
    AGE_COLUMN,
    VISIT_TYPE_COLUMNS,
    build_feature_stages,
)
from chartlake.operators.joins import skew_join
from chartlake.workspace import materialize

INPUT_COLUMNS = (
    "encounter_id",
    "organization_id",
    "start_date",
    "encounter_duration_hours",
    "total_claim_cost",
    AGE_COLUMN,
    *VISIT_TYPE_COLUMNS,
)

_NUMERIC_FEATURES = {
    "age": f"greatest({AGE_COLUMN}, 0)",
    "has_duration": "if(encounter_duration_hours > 0, 1, 0)",
    "log_duration": "if(encounter_duration_hours > 0, ln(encounter_duration_hours), 0)",
}
# Pseudo-count of average claims used to shrink each organization's price level towards the mean.
_PRIOR_CLAIMS = 5


@dataclass(frozen=True)
class CostModel:
    """Linear regression on log cost, since price effects are multiplicative.

    Back-transformed predictions estimate the typical claim rather than the mean and are capped at
    the maximum training cost (``dearest``). The number of organizations grows with the data, so
    their price levels are joined from a table instead of fitted as coefficients. Fitting is
    skipped if all claims have the same cost.
    """

    dearest: float
    pipeline: PipelineModel | None = None
    price_levels: DataFrame | None = None

    @classmethod
    def fit(cls, claims: DataFrame) -> CostModel:
        """Fit the model on encounters with a positive claim cost."""
        training_data = claims.withColumn("label", F.ln("total_claim_cost"))
        max_cost, has_label_variance = training_data.selectExpr(
            "coalesce(double(max(total_claim_cost)), 0)", "min(label) < max(label)"
        ).first()
        if not has_label_variance:
            return cls(max_cost)
        regression = LinearRegression(solver="normal", regParam=0.001)
        stages = [
            *build_feature_stages(_NUMERIC_FEATURES, VISIT_TYPE_COLUMNS),
            regression,
        ]
        pipeline = Pipeline(stages=stages).fit(training_data)
        smoothed_residual = F.expr(
            f"sum(label - prediction) / (count(*) + {_PRIOR_CLAIMS}) AS price_level"
        )
        price_levels = (
            pipeline.transform(training_data)
            .groupBy("organization_id")
            .agg(smoothed_residual)
        )
        return cls(max_cost, pipeline, price_levels)

    def score(self, encounters: DataFrame) -> DataFrame:
        """Add each encounter's ``expected_cost`` without using its actual costs."""
        if self.pipeline is None:
            return encounters.withColumn("expected_cost", F.lit(self.dearest))
        predictions = self.pipeline.transform(encounters)
        with_price_levels = skew_join(
            predictions, self.price_levels, ["organization_id"], "left"
        )
        expected_cost = F.expr(
            f"least(exp(prediction + coalesce(price_level, 0)), {self.dearest}D)"
        )
        return with_price_levels.select(
            *encounters.columns, expected_cost.alias("expected_cost")
        )


def predict_claim_costs(encounters: DataFrame, train_before: date) -> DataFrame:
    """Train on positive-cost claims before ``train_before`` and score those on or after it."""
    claims = materialize(
        encounters.where("total_claim_cost > 0").select(*INPUT_COLUMNS)
    )
    model = CostModel.fit(claims.where(F.col("start_date") < train_before))
    scored_claims = model.score(claims.where(F.col("start_date") >= train_before))
    return scored_claims.select("encounter_id", "total_claim_cost", "expected_cost")
