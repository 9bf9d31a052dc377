"""Tests that erasure with a large encounter list does not shuffle unrelated patients' events."""

from chartlake.entities import ENCOUNTERS, PATIENTS
from chartlake.plans import erasure
from chartlake.sources.raw import RawTables
from chartlake.workspace import materialize_to_parquet
from tests.comparison import sorted_rows
from tests.traffic import NO_BROADCASTS, measure_shuffle_bytes


def test_erasure_shuffles_only_candidate_events(
    spark, tmp_path, configure, monkeypatch
):
    configure(NO_BROADCASTS)
    original_broadcast = erasure.broadcast_if_small
    shuffle_bytes = []
    monkeypatch.setattr(
        erasure, "broadcast_if_small", lambda df: original_broadcast(df, max_bytes=100)
    )
    raw = RawTables(spark, str(tmp_path))
    raw.create()
    encounters = spark.range(20_000).selectExpr(
        "string(id) AS id", "string(id % 1000) AS patient"
    )
    encounters = encounters.union(spark.sql("SELECT '1007', ''"))
    raw.append(ENCOUNTERS, encounters.selectExpr("*", "now() AS ingested_at"))
    raw.append(
        PATIENTS,
        spark.range(1000).selectExpr("string(id) AS id", "now() AS ingested_at"),
    )

    def measure_and_materialize(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize_to_parquet(df)

    targets = erasure._ErasureTargets.find(
        raw, spark.sql("SELECT '7' AS patient_id"), measure_and_materialize
    )
    assert 0 < sum(shuffle_bytes) < 50_000
    assert sorted_rows(targets.strays) == [("", "1007")]
