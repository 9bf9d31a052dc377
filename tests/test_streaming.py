"""Test that streaming results are unaffected by arrival order, failures and restarts."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from chartlake.concurrency import map_concurrently
from chartlake.entities import CONDITIONS, ENCOUNTERS, ENTITIES, MEDICATIONS, PATIENTS
from chartlake.models.records import Records
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from chartlake.streaming import (
    alerts,
    feeds,
    jobs,
    landing,
    replay,
    sql,
    upserts,
    volumes,
)
from chartlake.streaming.runner import append_to_table, read_raw_stream
from tests.comparison import assert_same_rows, run_sql, sorted_rows
from tests.stops import stop_at
from tests.tables import utc, write_folder


@pytest.fixture
def newest_first(spark, awkward_dir, tmp_path):
    """Return a function that streams edge-case data newest first, then replays the oldest rows."""

    def make_stream(entity):
        periods = replay.split_into_periods(RawTables(spark, awkward_dir).read(entity))
        for df in (*reversed(periods), periods[0]):
            df.write.parquet(f"{tmp_path}/inbox", mode="append")
        return read_raw_stream(
            spark, f"{tmp_path}/inbox", entity, files_per_increment=1
        )

    return make_stream


def test_late_patient_version_does_not_overwrite_newer(
    newest_first, awkward_dir, tmp_path
):
    versions = newest_first(PATIENTS)
    with stop_at(StoredTable, "merge", call=2, after=True):
        upserts.upsert_dimension(versions, PATIENTS, str(tmp_path))
    table = upserts.upsert_dimension(versions, PATIENTS, str(tmp_path))
    assert_same_rows(table.read(), run_sql(sql.STREAM_PATIENT_UPSERT, awkward_dir))


def test_deleted_encounter_is_not_reinserted(
    spark, newest_first, awkward_dir, tmp_path
):
    births = Records.at(spark, awkward_dir).births()
    job_args = (newest_first(ENCOUNTERS), births, ENCOUNTERS, str(tmp_path))
    with stop_at(StoredTable, "merge", call=2):
        upserts.upsert_events(*job_args)
    expected = run_sql(sql.STREAM_ENCOUNTER_ENRICHMENT, awkward_dir)
    assert_same_rows(upserts.upsert_events(*job_args).read(), expected)


def test_monthly_totals_count_replayed_micro_batch_once(
    newest_first, awkward_dir, tmp_path
):
    job_args = (newest_first(ENCOUNTERS), str(tmp_path))
    for fail_after in (False, True):
        with stop_at(StoredTable, "merge", call=2, after=fail_after):
            volumes.maintain_monthly_volume(*job_args)
    expected = run_sql(sql.STREAM_MONTHLY_VOLUME, awkward_dir)
    assert_same_rows(volumes.maintain_monthly_volume(*job_args), expected)


def test_out_of_order_encounter_raises_exactly_one_alert(
    newest_first, awkward_dir, tmp_path
):
    job_args = (newest_first(ENCOUNTERS), str(tmp_path))
    for call in (3, 4):
        with stop_at(DataFrameWriter, "parquet", call, after=True):
            alerts.raise_readmission_alerts(*job_args)
    expected = run_sql(sql.STREAM_READMISSION_ALERTS, awkward_dir)
    assert_same_rows(alerts.raise_readmission_alerts(*job_args), expected)


def test_prescriptions_are_deduplicated_across_restarts(spark, awkward_dir, tmp_path):
    raw_df = RawTables(spark, awkward_dir).read(MEDICATIONS)
    for df in (replay.split_into_periods(raw_df)[0], raw_df):
        df.write.parquet(f"{tmp_path}/inbox", mode="append")
        stream = read_raw_stream(spark, f"{tmp_path}/inbox", MEDICATIONS)
        table = append_to_table(feeds.deduplicate_prescriptions(stream), str(tmp_path))
    assert_same_rows(table, run_sql(sql.STREAM_NEW_PRESCRIPTIONS, awkward_dir))


@pytest.mark.parametrize("order", [(CONDITIONS, ENCOUNTERS), (ENCOUNTERS, CONDITIONS)])
def test_stream_join_handles_either_arrival_order(
    spark, awkward_dir, tmp_path, configure, order
):
    configure({"spark.sql.shuffle.partitions": "2"})
    source = RawTables(spark, awkward_dir)
    inbox = RawTables(spark, f"{tmp_path}/inbox")
    inbox.create()
    # The cutoff falls inside one ingestion batch, splitting it across two micro-batches.
    before_cutoff = (
        "(ingested_at, coalesce(code, '')) < (timestamp'2024-04-01 00:00:00Z', 'A')"
    )
    for entity in order:
        for predicate in (before_cutoff, f"NOT {before_cutoff}"):
            source.read(entity).where(predicate).write.parquet(
                inbox.path(entity), mode="append"
            )
            matches = jobs.matched_diagnoses(inbox, str(tmp_path))
    assert_same_rows(matches, run_sql(sql.STREAM_CONDITION_ENCOUNTER_JOIN, awkward_dir))


def test_jobs_ingest_late_batches_with_old_modification_times(
    spark, awkward_dir, tmp_path
):
    sql_by_job = {
        jobs.patients: sql.STREAM_PATIENT_UPSERT,
        jobs.encounters: sql.STREAM_ENCOUNTER_ENRICHMENT,
        jobs.monthly_volume: sql.STREAM_MONTHLY_VOLUME,
        jobs.readmission_alerts: sql.STREAM_READMISSION_ALERTS,
        jobs.new_prescriptions: sql.STREAM_NEW_PRESCRIPTIONS,
        jobs.matched_diagnoses: sql.STREAM_CONDITION_ENCOUNTER_JOIN,
    }
    source = RawTables(spark, awkward_dir)
    raw = RawTables(spark, f"{tmp_path}/raw")

    def run_all():
        return map_concurrently(
            spark, lambda f: f(raw, f"{tmp_path}/{f.__name__}"), sql_by_job
        )

    raw.create()
    assert all(table.isEmpty() for table in run_all())
    raw.publish(PATIENTS, source.read(PATIENTS))
    for batch_filter in ("month(ingested_at) > 3", "true"):
        existing_files = set(tmp_path.glob("raw/*/*/*.parquet"))
        for entity in ENTITIES:
            raw.publish(entity, source.read(entity).where(batch_filter))
        if batch_filter == "true":
            for late_file in set(tmp_path.glob("raw/*/*/*.parquet")) - existing_files:
                os.utime(late_file, (utc("2020-01-01").timestamp(),) * 2)
        tables = run_all()
    for table, reference_sql in zip(tables, sql_by_job.values()):
        assert_same_rows(table, run_sql(reference_sql, awkward_dir))


def test_landed_files_convert_once_even_if_late_or_interrupted(spark, tmp_path):
    raw = RawTables(spark, f"{tmp_path}/raw")
    job_args = (f"{tmp_path}/landing", raw, f"{tmp_path}/job")
    write_folder(
        tmp_path / "landing",
        {"site/2024-02-01T00:00:00Z/patients.csv": "id\nnew\nnew\n"},
    )
    with stop_at(RawTables, "append", after=True):
        landing.convert_arriving_files(*job_args)
    write_folder(
        tmp_path / "landing", {"site/2024-01-01T00:00:00Z/Patients.CSV": "ID\nlate\n"}
    )
    report = landing.convert_arriving_files(*job_args)
    assert sorted_rows(report.select("row_count")) == [(1,), (2,)]
    assert sorted_rows(raw.read(PATIENTS).select("id")) == [
        ("late",),
        ("new",),
        ("new",),
    ]


def test_empty_hidden_and_unexpected_files_are_converted_or_reported(spark, tmp_path):
    contents = {"encounters.csv": "", "_labs.csv": "x\n1\n", "patients.csv": "id\n1\n"}
    files = {
        f"site/2024-02-01T00:00:00Z/{name}": text for name, text in contents.items()
    }
    folder = write_folder(tmp_path / "in", files)
    raw = RawTables(spark, f"{tmp_path}/raw")
    report = landing.convert_arriving_files(
        folder, raw, f"{tmp_path}/job", "encounters,_labs"
    )
    assert sorted_rows(report.select("entity", "status", "problem")) == [
        ("_labs", "converted", None),
        ("encounters", "failed", "no_header"),
        ("patients", "unexpected", None),
    ]


def test_streams_preserve_session_config(spark, newest_first, tmp_path):
    versions = newest_first(PATIENTS)
    original_conf = spark.conf.getAll
    upserts.upsert_dimension(versions, PATIENTS, str(tmp_path))
    assert spark.conf.getAll == original_conf
