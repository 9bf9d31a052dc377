"""Staging: standardize column names and parse values without dropping malformed rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, Entity, Field, FieldType
from chartlake.functions.parsing import parse_date, parse_number, parse_time
from chartlake.functions.text import surrogate_key
from chartlake.functions.times import utc_date
from chartlake.operators.versions import latest_per_key, sieved_latest_per_key

PARSERS = {
    FieldType.NUMBER: parse_number,
    FieldType.DATE: parse_date,
    FieldType.TIME: parse_time,
}


def stage(
    raw_df: DataFrame,
    entity: Entity,
    columns: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert every raw row to the staging schema, selecting only ``columns`` if given.

    Dates and timestamps keep their raw string alongside the parsed value so that data quality
    checks can report it. Columns of ``raw_df`` listed in ``keep`` are passed through.
    """
    expressions = _staged_columns(entity)
    names = columns or list(expressions)
    parsed_df = _with_parsed_values(raw_df, _get_source_fields(entity, names))
    return parsed_df.select(*(expressions[name] for name in names), *keep)


def get_staged_column_names(entity: Entity) -> list[str]:
    """Return the column names of the entity's staging model."""
    return list(_staged_columns(entity))


def with_record_key(raw_df: DataFrame, entity: Entity) -> tuple[DataFrame, list[str]]:
    """Return the raw rows with their record key columns, and the names of those columns.

    String fields are used as is. Timestamps and numbers are compared by value regardless of
    formatting, so a parsed column is added for each.
    """
    key_fields = _get_source_fields(entity, entity.key)
    return _with_parsed_values(raw_df, key_fields), [
        _get_value_column_name(field) for field in key_fields
    ]


def get_latest_raw_records(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's raw row from its latest batch, breaking ties by greatest column values."""
    return latest_per_key(*with_record_key(raw_df, entity), [BATCH_COLUMN]).select(
        *raw_df.columns
    )


def current(
    raw_df: DataFrame, entity: Entity, columns: Sequence[str] = (), sieved: bool = False
) -> DataFrame:
    """Return the latest staged row per record key, selecting only ``columns`` if given.

    Raw columns that cannot affect the result are pruned from the scan and shuffle. If ``sieved``
    is set, records without duplicates also bypass the shuffle, at the cost of two extra scans.
    """
    required_fields = (
        _get_source_fields(entity, [*columns, *entity.key])
        if columns
        else entity.fields
    )
    pruned_df = raw_df.select(
        *entity.columns_through(*(field.raw for field in required_fields)), BATCH_COLUMN
    )
    deduplicate = sieved_latest_per_key if sieved else latest_per_key
    return stage(
        deduplicate(*with_record_key(pruned_df, entity), [BATCH_COLUMN]),
        entity,
        columns,
    )


def _get_source_fields(entity: Entity, names: Sequence[str]) -> list[Field]:
    """Return the raw fields that the given staged columns are derived from."""
    required_columns = (
        {*names, *entity.key} if entity.surrogate_key in names else set(names)
    )
    return [
        field
        for field in entity.fields
        if required_columns & _expand_field(field).keys()
    ]


def _with_parsed_values(raw_df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add only the parsed columns missing from ``raw_df``, so that no field is parsed twice."""
    existing_columns = raw_df.columns
    parsed_columns = [
        _parse_field(field)
        for field in fields
        if _get_value_column_name(field) not in existing_columns
    ]
    return raw_df.select("*", *parsed_columns) if parsed_columns else raw_df


def _get_value_column_name(field: Field) -> str:
    return field.raw if field.kind is FieldType.TEXT else f"_{field.raw}_value"


@cache
def _parse_field(field: Field) -> Column:
    return PARSERS[field.kind](F.col(field.raw)).alias(_get_value_column_name(field))


@cache
def _staged_columns(entity: Entity) -> dict[str, Column]:
    """Map each staged column, in schema order, to its expression over raw and parsed columns."""
    columns = {
        name: expr
        for field in entity.fields
        for name, expr in _expand_field(field).items()
    }
    if entity.surrogate_key:
        key_parts = (
            F.unix_micros(columns[n]) if n.endswith("_at") else columns[n]
            for n in entity.key
        )
        columns = {entity.surrogate_key: surrogate_key(*key_parts)} | columns
    return {name: expr.alias(name) for name, expr in columns.items()} | {
        BATCH_COLUMN: F.col(BATCH_COLUMN)
    }


@cache
def _expand_field(field: Field) -> dict[str, Column]:
    """Return the staged columns derived from one raw field."""
    raw_value = F.col(field.raw)
    parsed_value = F.col(_get_value_column_name(field))
    if field.kind is FieldType.DATE:
        return {
            f"{field.name}_date_string": raw_value,
            f"{field.name}_date": parsed_value,
        }
    if field.kind is FieldType.TIME:
        return {
            f"{field.name}_at_string": raw_value,
            f"{field.name}_at": parsed_value,
            f"{field.name}_date": utc_date(parsed_value),
        }
    return {field.name: parsed_value}
