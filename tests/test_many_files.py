"""Tests that small and large CSV files parse identically. The malformed files are synthetic."""

import pytest

from chartlake.sources import csv_files
from chartlake.sources.files import list_files
from chartlake.workspace import materialize_to_parquet
from tests import by_hand
from tests.comparison import sort_tuples
from tests.tables import write_folder
from tests.test_csv_files import (
    COLUMNS,
    REGULAR_FRAGMENTS,
    IRREGULAR_FRAGMENTS,
    random_files,
    read,
)


def test_only_large_file_paths_are_collected_to_driver(spark, tmp_path):
    files = {f"{n}.csv": "a\nx\n" for n in range(50)} | {
        "large.csv": "a\n" + "y\n" * 600_000
    }
    root = write_folder(tmp_path, files)
    file_metadata = materialize_to_parquet(
        csv_files.inspect_files(list_files(spark, root), root)
    )
    records = csv_files.read_records(file_metadata, ["a"], [])
    input_files = [
        file.rpartition("/")[2]
        for file in records.inputFiles()
        if file.endswith(".csv")
    ]
    assert input_files == ["large.csv"]
    assert dict(records.groupBy("a").count().collect()) == {"x": 50, "y": 600_000}


@pytest.mark.parametrize(
    ("atoms", "small_bytes"),
    [(IRREGULAR_FRAGMENTS, 0), (REGULAR_FRAGMENTS, 0), (REGULAR_FRAGMENTS, 40)],
)
def test_parsing_is_independent_of_small_file_threshold(
    spark, tmp_path, monkeypatch, atoms, small_bytes
):
    monkeypatch.setattr(csv_files, "_SMALL_FILE_BYTES", small_bytes)
    monkeypatch.setattr(csv_files, "_MIN_TASK_BYTES", 50)
    files = random_files(1, atoms, 400)
    files |= dict.fromkeys(["a b+%41é/x", "_under", "c:d", "[x]/{y,z}*"], "a\nx\n")
    parsed = {
        path: rows for path, text in files.items() if (rows := by_hand.parse_csv(text))
    }
    assert read(spark, tmp_path, files)[1] == sort_tuples(
        (path, *row)
        for path, rows in parsed.items()
        for row in by_hand.project(rows, COLUMNS)
    )
