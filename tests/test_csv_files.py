"""Tests for whole-file and chunked CSV parsing. The malformed files are synthetic."""

import io
import random

import pytest
from pyspark.sql import functions as F

from chartlake.sources import csv_files
from chartlake.sources.csv_check import check_file, write_normalized_csv
from chartlake.sources.files import list_files, write_files
from chartlake.workspace import materialize_to_parquet
from tests import by_hand
from tests.comparison import sort_tuples, sorted_rows
from tests.tables import read_folder, write_folder

COLUMNS = ["a", "b", "absent"]
HEADERS = [
    "a,b,c,d,e\n",
    '\ufeff"a\n",b,a,,\r\n',
    "\n\n\r\n\n\n\nb,c,d,a\n",
    "\ufeffa,b,c\r\n",
    "",
]
IRREGULAR_FRAGMENTS = [
    "x",
    "é",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n",
    "\r\n",
    "\r",
    ',"p\nq\n\nr"',
    '\n"\n"',
]
REGULAR_FRAGMENTS = [
    *(
        sep + field
        for sep in (",", "\n")
        for field in ("x", " é\\ ", "#", '""', '"a""b"')
    ),
    *("\r\nNA", "\n", ',"p\nq"', ',"p\r\nq"', '\n""""', ',"""x,"""'),
]


def read(spark, directory, files: dict):
    """Write CSV files and return their inspection results and records, identified by file stem."""
    root = write_folder(
        directory, {f"{name}.csv": content for name, content in files.items()}
    )
    inspected_df = materialize_to_parquet(
        csv_files.inspect_files(list_files(spark, root), root)
    )
    inspected_df = inspected_df.withColumn(
        "name", F.expr("left(path, length(path) - 4)")
    )
    records_df = csv_files.read_records(inspected_df, COLUMNS, ["name"])
    return {row.name: row for row in inspected_df.collect()}, sorted_rows(records_df)


def random_files(seed: int, fragments: list[str], num_files: int) -> dict[str, str]:
    rng = random.Random(seed)
    return {
        str(n): rng.choice(HEADERS)
        + "".join(rng.choices(fragments, k=rng.randrange(25)))
        for n in range(num_files)
    }


def test_preserves_raw_field_values(spark, tmp_path):
    content = (
        '\ufeff"B",x,A,b\r\nNA,1, 007 \n\n"x,""y""\r\nz",,back\\slash"\r\n""\nlone\rcr'
    )
    _, records = read(spark, tmp_path, {"f": content})
    values = [
        (" 007 ", "NA"),
        ('back\\slash"', 'x,"y"\r\nz'),
        ("", ""),
        ("", "lone\rcr"),
    ]
    assert records == sort_tuples(("f", *pair, None) for pair in values)


def test_malformed_files_report_an_error_and_yield_no_records(spark, tmp_path):
    files = {
        "not_utf8": b"a,b\n1,\xff\n",
        "no_header": "\ufeff\n\r\n",
        "open_quote": 'a,b\n1,2\n3,"cut ""',
        "wide_record": "a,b\n1,2\n1,2,\n",
    }
    file_info, records = read(spark, tmp_path, files | {"empty": "", "bare": "a,b"})
    errors = {path: row.problem for path, row in file_info.items()}
    assert errors == dict(zip(files, files)) | {"empty": "no_header", "bare": None}
    assert (file_info["bare"].row_count, records) == (0, [])


def test_very_long_fields(spark, tmp_path):
    value = 'line "one",\n' * 200_000
    content = 'a,b\n"' + value.replace('"', '""') + '",2\n'
    _, records = read(spark, tmp_path, {"f": content})
    assert records == [("f", value, "2", None)]


@pytest.mark.parametrize(
    "atoms", [IRREGULAR_FRAGMENTS, REGULAR_FRAGMENTS], ids=["wild", "orderly"]
)
def test_reader_matches_reference_parser_on_random_files(spark, tmp_path, atoms):
    files = random_files(1, atoms, 400)
    file_info, records = read(spark, tmp_path, files)

    expected = {
        path: rows for path, text in files.items() if (rows := by_hand.parse_csv(text))
    }
    row_counts = {
        path: row.row_count for path, row in file_info.items() if not row.problem
    }
    assert 80 < len(expected) < 380
    assert row_counts == {path: len(rows) - 1 for path, rows in expected.items()}
    assert records == sort_tuples(
        (path, *row)
        for path, rows in expected.items()
        for row in by_hand.project(rows, COLUMNS)
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 40])
def test_validation_and_normalization_are_independent_of_block_size(block_bytes):
    for text in random_files(block_bytes, IRREGULAR_FRAGMENTS, 2000).values():
        result = check_file(io.BytesIO(text.encode()), block_bytes)
        rows = by_hand.parse_csv(text)
        assert (result["problem"] is None) == (rows is not None)
        if rows:
            write_normalized_csv(
                io.BytesIO(text.encode()), output := io.BytesIO(), block_bytes
            )
            assert by_hand.parse_csv(output.getvalue().decode()) == rows
            assert (result["header"], result["row_count"]) == (rows[0], len(rows) - 1)


def test_reads_regular_files_in_place_and_supports_special_file_names(spark, tmp_path):
    regular = {
        "_feed/2024-01-01T00:00:00Z/lines": '\ufeffb,a\r\n"1,5",x\r\n',
        "a b+%41é/breaks": 'a,b\nx,"1\r\n5"\n',
        "both ends": 'a,b\r\nx,"1\n5"\r\n',
    }
    special = dict.fromkeys(
        ["_under", ".dot", "c:d", "[x]/{y,z}*", "back\\slash"], "a\nx\n"
    )
    file_info, records = read(spark, tmp_path, regular | special)
    assert {
        name for name, row in file_info.items() if str(tmp_path) in row.location
    } == set(regular)
    assert [file_info[name].record_end for name in regular] == [None, "\n", "\r\n"]
    values = dict(zip(regular, ["1,5", "1\r\n5", "1\n5"]))
    assert records == sort_tuples(
        (name, "x", values.get(name), None) for name in regular | special
    )


def test_write_files_prevents_path_traversal(spark, tmp_path):
    paths = ["../escape.csv", "./_hidden/.name", "a b/100%/c:d.csv.gz"]
    files_df = spark.createDataFrame(
        [(path, "é") for path in paths], "path string, content string"
    )
    write_files(files_df, str(tmp_path / "in side%20"))
    assert sorted_rows(list_files(spark, str(tmp_path / "in side%20"))) == [
        (p, 2) for p in paths
    ]
    assert all(path.startswith("in side%20/") for path in read_folder(tmp_path))
