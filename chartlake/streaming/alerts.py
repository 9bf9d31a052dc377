"""Readmission alerts for patients returning to the same site and encounter class within a week."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ENCOUNTERS
from chartlake.functions.text import class_label, non_blank
from chartlake.models.marts import READMISSION_DAYS, VISIT_SERIES_KEY
from chartlake.models.staging import stage
from chartlake.operators.joins import skew_join
from chartlake.operators.sequences import with_event_within
from chartlake.sources.growing import (
    AppendOnlyTable,
    collect_periods,
    with_adjacent_periods,
)
from chartlake.streaming.runner import run_available_now
from chartlake.workspace import materialize

ALERT_HORIZON = timedelta(days=READMISSION_DAYS)

_VISIT_KEY = [*VISIT_SERIES_KEY, "start_at"]


def raise_readmission_alerts(encounters: DataFrame, root: str) -> DataFrame:
    """Append one alert per readmission within ``ALERT_HORIZON`` and return the alert table.

    The earlier visit may arrive years late, so all visits are kept in a history table. Each
    micro-batch reads only its own and adjacent periods, and re-evaluates only its own visit series.
    Appends to both tables are idempotent, so a micro-batch is safe to retry after a failure.
    """
    spark = encounters.sparkSession
    visits = (
        stage(encounters, ENCOUNTERS, _VISIT_KEY)
        .where(non_blank(*VISIT_SERIES_KEY) & F.isnotnull("start_at"))
        .withColumn("encounter_class", class_label("encounter_class"))
    )
    history, alerts = (
        AppendOnlyTable(spark, f"{root}/{name}", visits.schema, "start_at")
        for name in ("visits", "alerts")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_visits = materialize(batch_df.distinct())
        periods = collect_periods(new_visits, "start_at")
        history.add(new_visits, periods)
        series_keys = new_visits.select(*VISIT_SERIES_KEY).distinct()
        scan_periods = with_adjacent_periods(periods)
        candidates = materialize(
            skew_join(
                history.read(scan_periods), series_keys, VISIT_SERIES_KEY, "left_semi"
            )
        )
        flagged = with_event_within(
            candidates,
            VISIT_SERIES_KEY,
            "start_at",
            "start_at",
            -ALERT_HORIZON,
            "is_return",
        )
        alerts.add(flagged.where("is_return").select(*_VISIT_KEY), scan_periods)

    run_available_now(
        spark, visits.writeStream.foreachBatch(process_batch), f"{root}/progress"
    )
    return alerts.read()
