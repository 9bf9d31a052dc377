"""Helpers for comparing DataFrames with DuckDB reference results."""

from __future__ import annotations

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.catalog import AREAS, discover_queries

QUERIES = discover_queries()
STATEMENTS = {
    name.lower(): statement
    for area in AREAS
    for name, statement in vars(import_module(f"chartlake.{area}.sql")).items()
    if name.lower() in QUERIES
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with naive UTC timestamps and all fields nullable."""
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by their non-float values and then by their floats."""
    table = normalize_table(data)
    return sort_tuples(zip(*(column.to_pylist() for column in table.columns)))


def sort_tuples(rows) -> list[tuple]:
    """Sort tuples in the same order as ``sorted_rows``."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small float tolerance."""
    actual = normalize_table(actual)
    expected = normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
