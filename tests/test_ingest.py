"""Tests for landing, conversion and the ledger. The corrupt archives and files are synthetic."""

import zipfile
from collections import Counter, defaultdict
from unittest import mock

import pytest

from chartlake.concurrency import map_concurrently
from chartlake.entities import ENCOUNTERS, ENTITIES, ENTITY_NAMES, PATIENTS, get_entity
from chartlake.ingest import landing, queries
from chartlake.ingest.conversion import (
    INCOMPLETE_BATCHES,
    UNREADABLE_FILES,
    convert_new_batches,
)
from chartlake.ingest.landing import land_archives, restore_landing_folder
from chartlake.ingest.ledger import INVALID_ENTRIES, Ledger
from chartlake.sources.deliveries import (
    ARCHIVE_SCHEMA,
    LEDGER_SCHEMA,
    read_landing_files,
    read_source_archives,
)
from chartlake.sources.raw import RawTables
from chartlake.streaming.queries import stream_landed_files
from tests import by_hand
from tests.comparison import sort_tuples, sorted_rows
from tests.stops import stop_at
from tests.tables import read_folder, read_table, utc, write_folder, make_zip

JANUARY, FEBRUARY, MARCH = (f"site/2024-0{month}-01T00:00:00Z" for month in (1, 2, 3))


def landed(data_dir: str) -> list[by_hand.BatchFile]:
    files = read_table(data_dir, "landing_files")
    return by_hand.batch_files({file["path"]: file["content"] for file in files})


def get_convertible_files(data_dir: str) -> list[by_hand.BatchFile]:
    return [
        file
        for file in landed(data_dir)
        if file.records and file.entity in ENTITY_NAMES
    ]


def expected_members(data_dir):
    return by_hand.land(read_table(data_dir, "source_archives"))[0]


def expected_patients(data_dir):
    for file in get_convertible_files(data_dir):
        if file.entity == "patients":
            for row in by_hand.project(file.records, PATIENTS.columns):
                yield file.path, file.batch, *row


def expected_drift(data_dir):
    for file in get_convertible_files(data_dir):
        schema = get_entity(file.entity).columns
        header = list(dict.fromkeys(name.lower() for name in file.records[0]))
        missing = sorted({*schema} - {*header})
        extra = sorted({*header} - {*schema})
        reordered = [n for n in header if n in schema] != [
            n for n in schema if n in header
        ]
        yield file.path, file.entity, ",".join(missing), ",".join(extra), reordered


def expected_conversions(data_dir):
    ledger_entries = [
        (entry["feed"], by_hand.parse_batch_timestamp(entry["ingested_at"]))
        for entry in read_table(data_dir, "batch_ledger")
        if all(
            by_hand.parse_batch_timestamp(entry[column])
            for column in ("ingested_at", "transformed_at")
        )
    ]
    recorded_batches = {
        (file.feed, file.batch) for file in get_convertible_files(data_dir)
    }
    for file in landed(data_dir):
        if all(
            file.batch > batch for feed, batch in ledger_entries if feed == file.feed
        ):
            outcome = (
                ("converted", len(file.records) - 1)
                if file.records
                else ("failed", None)
            )
            outcome = outcome if file.entity in ENTITY_NAMES else ("unexpected", None)
            yield *file[:4], *outcome, (file.feed, file.batch) in recorded_batches


def expected_columns(data_dir):
    row_counts = Counter()
    values_by_column = defaultdict(list)
    for file in landed(data_dir):
        if file.records:
            column_names = list(
                {name.lower() for name in file.records[0]} - {"", "ingested_at"}
            )
            row_counts[file.entity] += len(file.records) - 1
            for name, column in zip(
                column_names, zip(*by_hand.project(file.records, column_names))
            ):
                values_by_column[file.entity, name] += [
                    (file.batch, value) for value in column
                ]
    for (entity, name), cells in values_by_column.items():
        batches, values = zip(*cells)
        counts = len(values), values.count(""), sum(map(len, values))
        yield entity, name, row_counts[entity], *counts, min(batches)


def expected_stream_totals(data_dir):
    file_counts, row_counts = Counter(), Counter()
    for file in get_convertible_files(data_dir):
        file_counts[file.entity, file.batch] += 1
        row_counts[file.entity, file.batch] += len(file.records) - 1
    return [(*key, file_counts[key], row_counts[key]) for key in file_counts]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.land_source_archives, expected_members),
        (queries.read_landed_patients, expected_patients),
        (queries.landed_header_drift, expected_drift),
        (queries.convert_landed_batches, expected_conversions),
        (queries.convert_undeclared_data, expected_columns),
        (stream_landed_files, expected_stream_totals),
    ],
)
def test_query_matches_reference_implementation(spark, data_dirs, query, expected):
    def compare(data_dir):
        assert sorted_rows(query(spark, data_dir)) == sort_tuples(expected(data_dir))

    map_concurrently(spark, compare, data_dirs)


def test_landing_is_idempotent_and_preserves_member_bytes(
    spark, awkward_dir, tmp_path, caplog
):
    _, expected_files = by_hand.land(read_table(awkward_dir, "source_archives"))
    for _ in range(2):
        land_archives(read_source_archives(spark, awkward_dir), str(tmp_path))
        assert read_folder(tmp_path) == expected_files
    assert "cannot be unpacked" in caplog.text and "skipped members" in caplog.text


def test_corrupt_member_fails_entire_archive(spark, tmp_path):
    valid_zip = make_zip(
        {"patients.csv": "id\n1\n", "encounters.csv": "id\nabc\n"}, zipfile.ZIP_STORED
    )
    rows = [
        (1, "damaged", utc("2024-01-01"), valid_zip.replace(b"abc", b"abd")),
        (2, "site", utc("2024-01-01"), valid_zip),
    ]
    report = land_archives(
        spark.createDataFrame(rows, ARCHIVE_SCHEMA), str(tmp_path), "Patients"
    )
    statuses = sorted_rows(report.select("archive_id", "member_number", "status"))
    assert statuses == [(1, 0, "failed"), (2, 1, "landed"), (2, 2, "skipped")]
    assert read_folder(tmp_path) == {f"{JANUARY}/patients.csv": b"id\n1\n"}


def test_archives_are_extracted_once_and_late_arrivals_do_not_overwrite_newer_files(
    spark, tmp_path
):
    def land(
        members_by_archive: dict[int, dict], expected_entities: str = "patients"
    ) -> list[tuple]:
        rows = [
            (n, "site", utc("2024-01-01"), make_zip(members))
            for n, members in members_by_archive.items()
        ]
        archives = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
        report = land_archives(
            archives, f"{tmp_path}/landing", expected_entities, f"{tmp_path}/log"
        )
        return sorted_rows(report.select("archive_id", "entity", "status"))

    def get_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    fetched_archives = {5: {"patients.csv": "five", "notes.csv": "x"}, 6: {}}
    land(fetched_archives)
    fetched_archives[4] = {"patients.csv": "four"}
    expected = [
        (4, "patients", "overwritten"),
        (5, "notes", "skipped"),
        (5, "patients", "landed"),
    ]
    assert land(fetched_archives) == expected
    assert read_folder(tmp_path / "landing") == {f"{JANUARY}/patients.csv": b"five"}

    mtimes_before = get_mtimes()
    with mock.patch.object(landing, "unpack_members", side_effect=AssertionError):
        assert land(fetched_archives) == expected
    assert get_mtimes() == mtimes_before
    assert (5, "notes", "landed") in land(fetched_archives, "patients,notes")


@pytest.mark.parametrize("names", ["", " , ", []])
def test_landing_rejects_empty_expected_entities(spark, awkward_dir, tmp_path, names):
    with pytest.raises(ValueError, match="at least one"):
        land_archives(
            read_source_archives(spark, awkward_dir), str(tmp_path), expected=names
        )


@pytest.fixture
def storage(spark, tmp_path):
    """Return a landing directory path, raw tables and a ledger, all empty."""
    raw = RawTables(spark, f"{tmp_path}/raw")
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    return f"{tmp_path}/landing", raw, ledger


def test_conversion_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, storage, caplog
):
    landing_dir, raw, ledger = storage
    restore_landing_folder(read_landing_files(spark, awkward_dir), landing_dir)
    with stop_at(RawTables, "append", call=3):
        convert_new_batches(*storage)
    with stop_at(Ledger, "record"):
        convert_new_batches(*storage)
    convert_new_batches(*storage)

    files = get_convertible_files(awkward_dir)
    for entity in ENTITIES:
        assert sorted_rows(raw.read(entity)) == sort_tuples(
            (*row, file.batch)
            for file in files
            if file.entity == entity.name
            for row in by_hand.project(file.records, entity.columns)
        )
    assert ledger.entries().count() == len({(file.feed, file.batch) for file in files})
    assert "unreadable files" in caplog.text and "lack entities" in caplog.text


def test_late_batch_is_converted_only_with_include_late(tmp_path, storage):
    _, raw, _ = storage

    def ingest_batches(*batches: str, **options) -> list[str]:
        files = {f"{batch}/encounters.csv": f"id\n{batch}\n" for batch in batches}
        write_folder(tmp_path / "landing", files)
        convert_new_batches(*storage, **options)
        return sorted(row.id for row in raw.read(ENCOUNTERS).collect())

    assert ingest_batches(FEBRUARY) == [FEBRUARY]
    assert ingest_batches(JANUARY, MARCH) == [FEBRUARY, MARCH]
    assert ingest_batches(include_late=True) == [JANUARY, FEBRUARY, MARCH]


def test_expected_entity_without_schema_uses_header_columns(spark, tmp_path, storage):
    files = {
        f"{JANUARY}/Observations.csv": "Code,VALUE (mg.)\n7,0.50\n",
        f"{FEBRUARY}/observations.csv": "source,code\nlab,8\n",
        f"{FEBRUARY}/patients.csv": "id\n1\n",
    }
    write_folder(tmp_path / "landing", files)
    report = convert_new_batches(*storage, expected="observations")
    assert Counter(row.status for row in report.collect()) == {
        "converted": 2,
        "unexpected": 1,
    }
    observations = spark.read.parquet(f"{tmp_path}/raw/raw_observations.parquet")
    rows = sorted_rows(observations.select("code", "source", "`value (mg.)`"))
    assert rows == [("7", None, "0.50"), ("8", "lab", None)]


def test_keeps_all_files_and_columns_without_expected_entities(tmp_path, storage):
    _, raw, _ = storage
    files = {
        f"{JANUARY}/patients.csv": "Id\n1\n",
        f"{FEBRUARY}/patients.csv": "id,Income,,ingested_at,_source\n2,9,a,b,c\n",
        f"{FEBRUARY}/lab [new].csv": "x\n3\n",
    }
    write_folder(tmp_path / "landing", files)
    convert_new_batches(*storage, expected=[])
    assert [entity.name for entity in raw.delivered_entities()] == [
        "lab [new]",
        "patients",
    ]
    rows = sorted_rows(raw.read_as_delivered(PATIENTS).drop("ingested_at"))
    assert rows == [("a", "c", "b", "2", "9"), (None, None, None, "1", None)]


def test_persists_all_findings_and_logs_their_path(spark, tmp_path, storage, caplog):
    _, raw, ledger = storage
    ledger.restore(
        spark.createDataFrame([(str(n), "", None) for n in range(7)], LEDGER_SCHEMA)
    )
    files = {
        f"feed {n}/2024-01-01T00:00:00Z/patients.csv": 'id\n"cut' for n in range(8)
    }
    write_folder(tmp_path / "landing", files)
    for _ in range(2):
        convert_new_batches(*storage)
        assert ledger.findings.read(INVALID_ENTRIES).count() == 7
        assert {
            row.path for row in raw.findings.read(UNREADABLE_FILES).collect()
        } == set(files)
        assert raw.findings.read(INCOMPLETE_BATCHES).count() == 8
    assert f"8 unreadable files, listed in {tmp_path}/raw/findings/" in caplog.text
