"""Append-only tables derived from raw streams, for consumers that need each record exactly once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, MEDICATIONS
from chartlake.functions.text import class_label, non_blank
from chartlake.models.staging import stage
from chartlake.operators.joins import skew_join
from chartlake.operators.versions import deduplicate_stream
from chartlake.sources.growing import (
    AppendOnlyTable,
    collect_periods,
    with_adjacent_periods,
)
from chartlake.streaming.runner import run_available_now
from chartlake.workspace import materialize

MAX_DELIVERY_GAP = timedelta(days=31)


def deduplicate_prescriptions(medications: DataFrame) -> DataFrame:
    """Emit each prescription key once, on its first occurrence.

    Sites repeatedly resend their full history, so there is no watermark and state is never evicted.
    """
    return deduplicate_stream(stage(medications, MEDICATIONS, MEDICATIONS.key))


def match_diagnoses(
    conditions: DataFrame, encounters: DataFrame, root: str
) -> DataFrame:
    """Join diagnoses to their encounters where the batch timestamps are at most 31 days apart.

    Each match is appended once to the returned table. A batch may arrive long after newer ones,
    and a watermark would drop it. Both inputs are therefore kept in a history table partitioned by
    batch time, and each micro-batch reads only its own and adjacent periods.
    """
    spark = conditions.sparkSession
    diagnoses = conditions.select("encounter", BATCH_COLUMN, F.lit(True), "code")
    visits = encounters.select(
        "id", BATCH_COLUMN, F.lit(False), class_label("encounterclass")
    )
    events = diagnoses.union(visits).toDF(
        "encounter_id", BATCH_COLUMN, "is_diagnosis", "detail"
    )
    history = AppendOnlyTable(spark, f"{root}/delivered", events.schema, BATCH_COLUMN)
    matches = AppendOnlyTable(
        spark, f"{root}/matches", _matches(events).schema, f"condition_{BATCH_COLUMN}"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_events = materialize(batch_df.where(non_blank("encounter_id")).distinct())
        periods = collect_periods(new_events, BATCH_COLUMN)
        history.add(new_events, periods)
        encounter_ids = new_events.select("encounter_id").distinct()
        scan_periods = with_adjacent_periods(periods)
        candidates = materialize(
            skew_join(
                history.read(scan_periods), encounter_ids, ["encounter_id"], "left_semi"
            )
        )
        matches.add(_matches(candidates), scan_periods)

    run_available_now(
        spark, events.writeStream.foreachBatch(process_batch), f"{root}/progress"
    )
    return matches.read()


def _matches(events: DataFrame) -> DataFrame:
    diagnoses = events.where("is_diagnosis")
    visits = events.where("NOT is_diagnosis")
    joined = skew_join(
        diagnoses.selectExpr(
            "encounter_id",
            "detail condition_code",
            f"{BATCH_COLUMN} condition_{BATCH_COLUMN}",
        ),
        visits.selectExpr(
            "encounter_id",
            f"{BATCH_COLUMN} encounter_{BATCH_COLUMN}",
            "detail encounter_class",
        ),
        ["encounter_id"],
    )
    gap_micros = F.unix_micros(f"condition_{BATCH_COLUMN}") - F.unix_micros(
        f"encounter_{BATCH_COLUMN}"
    )
    return joined.where(
        F.abs(gap_micros) <= MAX_DELIVERY_GAP // timedelta(microseconds=1)
    )
