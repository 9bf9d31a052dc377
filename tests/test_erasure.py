"""Tests for erasing patients by rewriting data to a new location. The patients are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartlake.cli import main
from chartlake.entities import BATCH_COLUMN, CONDITIONS, ENCOUNTERS, PATIENTS
from chartlake.models.queries import int_patient_conditions
from chartlake.plans.erasure import erase_patients
from chartlake.sources.raw import RawTables
from tests.comparison import assert_same_rows, sort_tuples, sorted_rows
from tests.stops import stop_at
from tests.tables import read_folder, utc, write_tables

MAY, JUNE = utc("2024-05-01"), utc("2024-06-01")
ERASED_ID = "forget-me"


def ids(spark, *patient_ids: str | None):
    return spark.createDataFrame(
        [(patient_id,) for patient_id in patient_ids], "patient_id string"
    )


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> RawTables:
    patients = [(ERASED_ID, MAY), (ERASED_ID, JUNE), ("other", MAY), ("", MAY)]
    encounters = [
        ("e", ERASED_ID),
        ("e", ERASED_ID),
        ("e", None),
        ("", ERASED_ID),
        ("f", "other"),
    ]
    conditions = [
        ("own", None, ERASED_ID),
        ("blank patient", "e", ""),
        ("unknown patient", "e", "nobody"),
        ("kept: known patient", "e", "other"),
        ("kept: blank encounter", "", ""),
        ("kept: other encounter", "f", ERASED_ID.upper()),
    ]
    defaults = {"start": "2024-01-01", BATCH_COLUMN: MAY}
    data_dir = write_tables(
        tmp_path_factory.mktemp("before"),
        raw_patients=[
            {"id": p, "birthdate": "1980-01-01", BATCH_COLUMN: ts} for p, ts in patients
        ],
        raw_encounters=[{"id": e, "patient": p} | defaults for e, p in encounters],
        raw_conditions=[
            {"code": c, "encounter": e, "patient": p} | defaults
            for c, e, p in conditions
        ],
        raw_organizations=[{"id": "site", BATCH_COLUMN: MAY}],
    )
    return RawTables(spark, data_dir)


def test_interrupted_erasure_resumes_and_output_excludes_erased_patient(
    spark, raw, tmp_path
):
    original_files = read_folder(Path(raw.root))
    ids_df = ids(spark, ERASED_ID, ERASED_ID, "", None)
    with stop_at(RawTables, "append", call=3):
        erase_patients(raw, ids_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        erase_patients(raw, ids(spark, "other"), str(tmp_path))
    result = erase_patients(raw, ids_df, str(tmp_path))

    may, june = (batch.replace(tzinfo=None) for batch in (MAY, JUNE))
    expected_audit = [("patients", may, 1, 2), ("patients", june, 1, 0)]
    expected_audit += [("encounters", may, 4, 1), ("conditions", may, 3, 3)]
    assert sorted_rows(result.audit) == sort_tuples(expected_audit)
    target_raw = result.warehouse.raw
    read_model = result.warehouse.model
    assert_same_rows(
        target_raw.read(CONDITIONS), raw.read(CONDITIONS).where("code LIKE 'kept%'")
    )
    assert_same_rows(
        read_model("int_patient_conditions"),
        int_patient_conditions(spark, target_raw.root),
    )
    assert read_model("dim_organizations").count() == 1
    files = [file for file in tmp_path.rglob("*.parquet") if file.is_file()]
    assert files and not any(
        ERASED_ID in str(pq.ParquetFile(f).read().to_pylist()) for f in files
    )
    assert read_folder(Path(raw.root)) == original_files


def test_rejects_target_directory_already_in_use(spark, raw):
    with pytest.raises(FileExistsError):
        erase_patients(raw, ids(spark, ERASED_ID), raw.root)


def test_erase_command_preserves_added_columns_and_row_lineage(spark, raw, tmp_path):
    source_raw = RawTables(spark, f"{tmp_path}/raw")
    source_raw.create()
    source_raw.publish(
        PATIENTS, raw.read(PATIENTS).withColumn("ward", F.lit("west")), "first"
    )
    source_raw.publish(ENCOUNTERS, raw.read(ENCOUNTERS))
    (tmp_path / "ids.txt").write_text(f"{ERASED_ID}\n")
    assert (
        main(
            ["erase", source_raw.root, f"{tmp_path}/ids.txt", f"{tmp_path}/next"], spark
        )
        == 0
    )
    retained_df = RawTables(spark, f"{tmp_path}/next/raw").read_with_sources(PATIENTS)
    expected = [("", "west", "first"), ("other", "west", "first")]
    assert sorted_rows(retained_df.select("id", "ward", "_source")) == expected
