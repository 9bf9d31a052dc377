"""Predict at the start of an encounter whether the patient will return within 30 days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.learning.features import (
    AGE_COLUMN,
    VISIT_TYPE_COLUMNS,
    build_feature_stages,
)
from chartlake.operators.joins import skew_join
from chartlake.operators.sequences import with_event_within
from chartlake.workspace import materialize, materialize_to_parquet

INPUTS = (
    "encounter_id",
    "patient_id",
    "start_at",
    "start_date",
    AGE_COLUMN,
    *VISIT_TYPE_COLUMNS,
)
RETURN_HORIZON = timedelta(days=30)

_LOOKBACK_DAYS = (30, 365, 1095)
_NUMERIC_FEATURES = {
    "age": f"greatest({AGE_COLUMN}, 0)",
    "is_first": "int(days_since_last IS NULL)",
    "recency": "log1p(coalesce(days_since_last, 0))",
    "history_length": "log1p(days_since_first)",
    **{f"frequency_{days}": f"log1p(visits_{days})" for days in _LOOKBACK_DAYS},
}


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression, or just the base rate if training had under two classes."""

    base_rate: float
    pipeline: PipelineModel | None = None

    @classmethod
    def fit(cls, examples: DataFrame) -> RiskModel:
        """Fit the model on the output of ``build_labelled_examples``."""
        base_rate = examples.agg(F.avg("label")).first()[0]
        if base_rate in (None, 0.0, 1.0):
            return cls(0.5 if base_rate is None else base_rate)
        regression = LogisticRegression(regParam=0.003, maxIter=20, tol=1e-4)
        stages = [
            *build_feature_stages(_NUMERIC_FEATURES, VISIT_TYPE_COLUMNS),
            regression,
        ]
        return cls(base_rate, Pipeline(stages=stages).fit(examples))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a ``risk`` column with the predicted probability of a return visit."""
        if self.pipeline is None:
            return examples.withColumn("risk", F.lit(self.base_rate))
        risk = vector_to_array("probability")[1].alias("risk")
        return self.pipeline.transform(examples).select(*examples.columns, risk)


def predict_return_risks(
    encounters: DataFrame, train_before: date, score_from: date, score_through: date
) -> DataFrame:
    """Train on earlier encounters and return the outcome and risk for the scoring period."""
    examples = build_labelled_examples(encounters)
    model = RiskModel.fit(examples.where(F.col("start_date") < train_before))
    scored = model.score(
        examples.where(F.col("start_date").between(score_from, score_through))
    )
    return scored.select("encounter_id", "patient_id", "returned", "risk")


def build_labelled_examples(encounters: DataFrame) -> DataFrame:
    """Return each encounter with its point-in-time features and ``returned`` label."""
    visits = materialize_to_parquet(encounters.select(*INPUTS))
    labelled = with_event_within(
        visits, ["patient_id"], "start_at", "start_at", RETURN_HORIZON, "returned"
    ).withColumn("label", F.col("returned").cast("double"))
    return materialize(
        skew_join(
            labelled, _build_history_features(visits), ["patient_id", "start_date"]
        )
    )


def _build_history_features(visits: DataFrame) -> DataFrame:
    """Compute patient history features as of the start of each day with an encounter.

    Windows run over daily aggregates rather than encounters, so the date range bounds their size.
    """
    daily_counts = visits.groupBy("patient_id", "start_date").agg(
        F.count("*").alias("visits")
    )
    window = Window.partitionBy("patient_id").orderBy(F.unix_date("start_date"))
    lookback_counts = (
        F.coalesce(F.sum("visits").over(window.rangeBetween(-n, -1)), F.lit(0)).alias(
            f"visits_{n}"
        )
        for n in _LOOKBACK_DAYS
    )
    return daily_counts.select(
        "patient_id",
        "start_date",
        F.datediff("start_date", F.lag("start_date").over(window)).alias(
            "days_since_last"
        ),
        F.datediff("start_date", F.min("start_date").over(window)).alias(
            "days_since_first"
        ),
        *lookback_counts,
    )
