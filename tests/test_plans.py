"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics import identity, queries
from chartlake.entities import PATIENTS
from chartlake.models import intermediate, marts
from chartlake.models.records import Records
from chartlake.operators.joins import skew_join
from chartlake.operators.sequences import with_event_within
from chartlake.plans.queries import CUTOFF
from chartlake.plans.warehouse import Warehouse, filter_new_batches
from chartlake.sources.growing import AppendOnlyTable, collect_periods
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from chartlake.streaming.queries import stream_encounter_enrichment
from tests.comparison import QUERIES, STATEMENTS, assert_same_rows, run_sql


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return execute_and_explain


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower the skew thresholds so small tables act like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def encounters(spark) -> DataFrame:
    """Return skewed encounters where a third share the same patient, site, class and start time."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS encounter_id",
        "string(if(id % 3 = 0, 0, id % 5000)) AS patient_id",
        "'site' AS organization_id",
        "'Emergency' AS encounter_class",
        "timestamp_seconds(1.6e9 + if(id % 3 = 0, 0, id * 999)) AS start_at",
        "date(start_at) AS start_date",
    )


@pytest.fixture
def patients(encounters) -> DataFrame:
    """Return the distinct patients in `encounters`, already partitioned by patient ID."""
    patient_ids = encounters.select("patient_id").distinct()
    return patient_ids.selectExpr(
        "*", "date_from_unix_date(int(patient_id)) AS birth_date"
    )


def assert_no_skew(df: DataFrame, expected_count: int) -> None:
    """Assert the row count and that each of 32 partitions is under twice the average size."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert len(partition_ids) == expected_count
    assert max(Counter(partition_ids).values()) < 2 * expected_count / 32


def test_hot_patient_key_is_salted_without_aqe(encounters, patients, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    diagnoses = encounters.selectExpr(
        "patient_id",
        "start_date",
        "encounter_id AS condition_code",
        "string(NULL) AS encounter_id",
    )
    for df in (
        intermediate.with_age_band(encounters, patients),
        intermediate.with_age_band(diagnoses, patients),
        marts.encounter_fact(encounters),
        marts.encounter_fact(encounters, since="previous"),
        with_event_within(
            encounters, ["patient_id"], "start_at", "start_at", timedelta(30), "hit"
        ),
    ):
        assert_no_skew(df, 60_000)


@pytest.mark.usefixtures("as_if_large")
def test_placeholder_name_pairs_are_evenly_partitioned(spark):
    patients = spark.range(2000).selectExpr(
        "string(id) patient_id",
        "'N' first_name",
        "'N' last_name",
        "date'1900-01-01' birth_date",
    )
    assert_no_skew(identity.find_similar_name_pairs(patients), 1_999_000)


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_optimization_applies_between_aggregations(
    encounters, patients, final_plan
):
    joined = skew_join(encounters, patients, ["patient_id"])
    per_patient = joined.groupBy("patient_id").agg(
        F.max("encounter_id"), F.max("birth_date")
    )
    assert "SortMergeJoin(skew=true)" in final_plan(per_patient)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "fact_patient_encounters",
        "int_patient_medications",
        "dropped_event_quarantine",
        "earliest_past_encounter",
        "previous_encounter_gaps",
        "inpatient_readmission_rates",
        "length_of_stay_percentiles",
        "monthly_volume_by_facility_specialty",
        "likely_duplicate_patients",
        "medications_by_condition",
        "nearest_organization",
    ],
)
def test_query_without_broadcast_matches_sql_and_avoids_cross_join_and_single_partition(
    spark, awkward_dir, final_plan, name
):
    df = QUERIES[name](spark, awkward_dir)
    assert_same_rows(df, run_sql(STATEMENTS[name], awkward_dir))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", final_plan(df))


def test_deduplication_uses_partial_aggregation_and_column_pruning(
    spark, sample_dir, final_plan
):
    plan = final_plan(Records.at(spark, sample_dir).births())
    assert re.search(r"Exchange hashpartitioning\(id.*\n.*partial_max", plan)
    assert (
        "ReadSchema: struct<id:string,birthdate:string,ingested_at:timestamp>" in plan
    )


def test_sampling_applies_partial_limit_before_shuffle(spark, sample_dir, final_plan):
    plan = final_plan(queries.encounter_review_sample(spark, sample_dir))
    assert re.search("WindowGroupLimit.*100, Partial", plan)


def test_id_filter_is_pushed_down_to_scan(spark, awkward_dir, final_plan):
    df = queries.encounter_medication_lookup(spark, awkward_dir, "enc0")
    assert "EqualTo(encounter,enc0)" in final_plan(df)


def test_incremental_load_prunes_old_partitions(
    spark, awkward_dir, tmp_path, final_plan
):
    raw = RawTables(spark, f"{tmp_path}/raw")
    raw.publish(PATIENTS, RawTables(spark, awkward_dir).read(PATIENTS))
    warehouse = Warehouse(raw, f"{tmp_path}/warehouse")
    warehouse.before(CUTOFF).load(PATIENTS)
    new_rows = filter_new_batches(raw.read(PATIENTS), warehouse.table("int_patients"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*ingested_at#\d+ >", final_plan(new_rows)
    )


def test_append_only_table_prunes_partitions_by_period(
    spark, encounters, tmp_path, final_plan
):
    table = AppendOnlyTable(spark, str(tmp_path), encounters.schema, "start_at")
    periods = collect_periods(encounters, "start_at")
    for _ in range(2):
        table.add(encounters, periods)
    assert table.read().count() == 60_000
    assert re.search(
        r"PartitionFilters: \[[^\]]*period#", final_plan(table.read([max(periods)]))
    )


def test_micro_batch_joins_run_with_aqe_enabled(spark, empty_dir, monkeypatch):
    original_merge = StoredTable.merge
    aqe_settings = []

    def merge_spy(table, df, **options):
        aqe_settings.append(df.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        original_merge(table, df, **options)

    monkeypatch.setattr(StoredTable, "merge", merge_spy)
    stream_encounter_enrichment(spark, empty_dir)
    assert set(aqe_settings) == {"true"}
