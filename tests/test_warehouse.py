"""Test warehouse refresh, validation and repair, and the daily job end to end."""

import pytest

from chartlake.concurrency import map_concurrently
from chartlake.entities import (
    BATCH_COLUMN,
    ENCOUNTERS,
    ENTITIES,
    EVENT_ENTITIES,
    PATIENTS,
    get_entity,
)
from chartlake.ingest.ledger import Ledger
from chartlake.models import sql as model_sql
from chartlake.models.records import Records
from chartlake.plans import queries, sql, upkeep
from chartlake.plans.daily import run_daily
from chartlake.plans.warehouse import LAYERS, Warehouse
from chartlake.sources.deliveries import read_source_archives
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from tests import by_hand
from tests.comparison import STATEMENTS, assert_same_rows, run_sql, sorted_rows
from tests.stops import stop_at
from tests.tables import read_folder, read_table, utc, write_tables

MONTHLY_MART_OF_TWO_LOADS = f"""
    SELECT encounter_class, date_trunc('month', start_date)::timestamp AS encounter_month_timestamp,
           count(*) AS encounter_count, sum(total_claim_cost) AS total_claim_cost
    FROM ({sql.MERGE_ENCOUNTER_BATCHES}) GROUP BY ALL"""


def convert_archives_reference(data_dir: str, output_dir) -> str:
    """Convert archives to raw tables with the reference implementation; return the output path."""
    _, files = by_hand.land(read_table(data_dir, "source_archives"))
    rows = {f"raw_{entity.name}": [] for entity in ENTITIES}
    for file in by_hand.batch_files(
        {path: content.decode() for path, content in files.items()}
    ):
        columns = get_entity(file.entity).columns
        for values in by_hand.project(file.records, columns) if file.records else []:
            rows[f"raw_{file.entity}"].append(
                dict(zip(columns, values)) | {BATCH_COLUMN: file.batch}
            )
    return write_tables(output_dir, **rows)


def test_daily_job_matches_reference_mart(spark, data_dirs, tmp_path):
    def compare(data_dir):
        converted = convert_archives_reference(
            data_dir, tmp_path / str(data_dirs.index(data_dir))
        )
        expected = run_sql(MONTHLY_MART_OF_TWO_LOADS, converted)
        assert_same_rows(queries.daily_refresh(spark, data_dir), expected)

    map_concurrently(spark, compare, data_dirs)


def test_daily_job_recovers_from_failures_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    archives = read_source_archives(spark, awkward_dir)
    root = str(tmp_path / "root")
    for target_class, method, call in (
        (Ledger, "record", 1),
        (StoredTable, "replace", 5),
    ):
        with stop_at(target_class, method, call):
            run_daily(archives, root)
    converted = convert_archives_reference(awkward_dir, tmp_path / "by_hand")

    def compare(name):
        assert_same_rows(spark.table(name), run_sql(STATEMENTS[name], converted))

    for _ in range(2):
        run = run_daily(archives, root)
        map_concurrently(
            spark, compare, [name for name in LAYERS if name != "age_group"]
        )
    assert run.files.isEmpty()
    assert run.checks.failed


@pytest.fixture
def merged(spark, awkward_dir, tmp_path) -> Warehouse:
    """Return a warehouse with intermediate tables built by two incremental loads."""
    warehouse = Warehouse(RawTables(spark, awkward_dir), str(tmp_path))
    for run in (warehouse.before(queries.CUTOFF), warehouse):
        run.load_all()
    return warehouse


def test_reload_leaves_rows_and_files_unchanged(merged, tmp_path):
    names = [name for name, layer in LAYERS.items() if layer == "intermediate"]
    rows_before = [sorted_rows(merged.model(name)) for name in names]
    files = read_folder(tmp_path)
    merged.load_all()
    assert [sorted_rows(merged.model(name)) for name in names] == rows_before
    assert files == read_folder(tmp_path)


def test_repair_matches_full_rebuild_and_is_idempotent(spark, merged):
    def check_repair(entity):
        actions = {row.action for row in upkeep.repair_table(merged, entity).collect()}
        assert actions == {"insert", "update", "delete"}
        rebuilt = Records(merged.raw).model(entity)
        assert_same_rows(merged.model(entity.intermediate_model), rebuilt)
        assert upkeep.repair_table(merged, entity).isEmpty()

    map_concurrently(spark, check_repair, EVENT_ENTITIES)


def test_repair_backfills_late_arriving_batches(spark, awkward_dir, tmp_path):
    source = RawTables(spark, awkward_dir)
    raw = RawTables(spark, f"{tmp_path}/raw")
    warehouse = Warehouse(raw, f"{tmp_path}/warehouse")
    for batch_filter in ("month(ingested_at) > 5", "true"):
        for entity in ENTITIES:
            raw.publish(entity, source.read(entity).where(batch_filter))
        warehouse.load_all()
    assert not upkeep.repair_warehouse(warehouse)["patients"].isEmpty()
    for name in ("dim_patients", "int_patient_medications", "fact_encounters_by_month"):
        assert_same_rows(warehouse.model(name), run_sql(STATEMENTS[name], awkward_dir))


def test_full_load_rebuilds_incrementally_merged_table(merged, awkward_dir):
    merged.load(ENCOUNTERS, full=True)
    expected = run_sql(model_sql.INT_PATIENT_ENCOUNTERS, awkward_dir)
    assert_same_rows(merged.model("int_patient_encounters"), expected)


def test_incremental_merge_with_corrections_and_late_arriving_patients(spark, tmp_path):
    june, july = utc("2024-06-01"), utc("2024-07-01")

    def make_encounter(encounter_id, patient_id, batch, start="2020-01-01"):
        return {
            "id": encounter_id,
            "patient": patient_id,
            "start": start,
            BATCH_COLUMN: batch,
        }

    data_dir = write_tables(
        tmp_path,
        raw_patients=[
            {"id": "corrected", "birthdate": "2000-01-01", BATCH_COLUMN: june},
            {"id": "corrected", "birthdate": "1990-01-01", BATCH_COLUMN: july},
            {"id": "late", "birthdate": "2010-01-01", BATCH_COLUMN: july},
        ],
        raw_encounters=[
            make_encounter("keeps its age", "corrected", june),
            make_encounter("stays stale", "corrected", june),
            make_encounter("stays stale", "corrected", july, start="unknown"),
            make_encounter("is not retried", "late", june),
            make_encounter("is added", "corrected", july),
        ],
    )
    result = queries.merge_encounter_batches(spark, data_dir)
    ages = dict(
        result.select("encounter_id", "patient_age_at_encounter_start_years").collect()
    )
    assert ages == {"keeps its age": 20, "stays stale": 20, "is added": 30}


def test_late_row_upsert_keeps_latest_versions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    raw_df = RawTables(spark, awkward_dir).read(PATIENTS)
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(raw_df.limit(0))
    late_df = raw_df.where("month(ingested_at) = 3")
    for df in (raw_df.exceptAll(late_df), late_df):
        upkeep.upsert_late_rows(table, df)
    assert {
        row.action for row in upkeep.upsert_late_rows(table, late_df).collect()
    } == {"ignored"}
    expected = run_sql(
        model_sql.build_model_query("FROM current_patients"), awkward_dir
    )
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("entity", EVENT_ENTITIES, ids=lambda entity: entity.name)
def test_every_current_event_is_modelled_or_quarantined_unchanged(
    spark, awkward_dir, entity
):
    records = Records.at(spark, awkward_dir)
    raw_df = records.raw.read(entity)
    quarantined = sorted_rows(
        upkeep.get_unbanded_events(raw_df, records.births(), entity)
    )
    assert (
        len(quarantined) + records.model(entity).count()
        == records.current(entity).count()
    )
    assert {row[:-1] for row in quarantined} <= set(sorted_rows(raw_df))
    assert len({row[-1] for row in quarantined}) == 4
