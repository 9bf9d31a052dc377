"""Monthly encounter totals from a stream in which corrections replace earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, ENCOUNTERS
from chartlake.functions.parsing import parse_number, parse_time
from chartlake.functions.text import class_label
from chartlake.functions.times import month_start, utc_date
from chartlake.operators.versions import reconcile
from chartlake.sources.literals import empty_table
from chartlake.sources.stored import StoredTable
from chartlake.streaming.runner import run_available_now, rebind_to_session
from chartlake.workspace import COMPACT_CODEC, working_tables

_GROUP_KEYS = ("encounter_class", "month_start")
_MEASURES = ("encounter_count", "costed_count", "total_claim_cost")


def maintain_monthly_volume(encounters: DataFrame, root: str) -> DataFrame:
    """Incrementally update and return the totals by class and month stored in ``root``.

    Each micro-batch adds the new versions of changed encounters and retracts their previous
    versions, reading only the files that contain their ids. The totals are written first and
    tagged with the micro-batch id, so a micro-batch replayed after a restart is not
    double-counted.
    """
    spark = encounters.sparkSession
    versions = StoredTable(spark, f"{root}/versions", key=["id"])
    totals = StoredTable(spark, f"{root}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = rebind_to_session(spark, batch_df)
        existing = (
            versions.read_around(batch_df) if versions.exists() else batch_df.limit(0)
        )
        reconciled = reconcile(existing, batch_df, versions.key, [BATCH_COLUMN])
        with working_tables(spark, COMPACT_CODEC) as store:
            changes = store(reconciled.where("NOT before <=> after"))
            update_totals(changes, f"increment_{batch_id}")
            versions.merge(changes.select("id", "after.*"))

    def update_totals(changes: DataFrame, tag: str) -> None:
        if totals.last_tag() != tag:
            contributions = _signed_deltas(changes)
            contributions = (
                contributions.unionByName(totals.read())
                if totals.exists()
                else contributions
            )
            new_totals = contributions.groupBy(*_GROUP_KEYS).agg(
                *(F.sum(name).alias(name) for name in _MEASURES)
            )
            totals.replace(new_totals.where("encounter_count > 0"), tag)

    projected = encounters.select(
        *ENCOUNTERS.columns_through("total_claim_cost"), BATCH_COLUMN
    )
    run_available_now(
        spark, projected.writeStream.foreachBatch(process_batch), f"{root}/progress"
    )
    if not totals.exists():
        process_batch(empty_table(spark, projected.schema.toDDL()), batch_id=-1)
    return totals.read().selectExpr(
        *_GROUP_KEYS,
        "encounter_count",
        "if(costed_count > 0, total_claim_cost, NULL) total_claim_cost",
    )


def _signed_deltas(changes: DataFrame) -> DataFrame:
    """Return a positive delta for each new version and a negative delta for the one it replaces."""
    signed = changes.selectExpr("stack(2, 1L, after, -1L, before) AS (sign, version)")
    parsed = signed.select(
        class_label("version.encounterclass").alias("encounter_class"),
        month_start(utc_date(parse_time(F.col("version.start")))).alias("month_start"),
        parse_number(F.col("version.total_claim_cost")).alias("cost"),
        "sign",
    )
    return parsed.where("month_start IS NOT NULL").selectExpr(
        *_GROUP_KEYS,
        "sign AS encounter_count",
        "if(cost IS NULL, 0, sign) AS costed_count",
        "if(sign > 0, cost, -cost) AS total_claim_cost",
    )
