"""The data dictionary: column descriptions, lineage and null counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from chartlake.concurrency import map_concurrently
from chartlake.plans.warehouse import MODEL_INPUTS, LAYERS, MARTS, Warehouse
from chartlake.sources.literals import literal_table

_SCHEMA = """model string, layer string, column_name string, position int, data_type string,
    description string, source_tables string, row_count long, null_count long"""


def publish_dictionary(warehouse: Warehouse) -> DataFrame:
    """Write and return ``data_dictionary``, with one row per column of each built model.

    Also writes ``model_lineage``, which lists each model's direct upstream models and raw tables.
    """
    edges = (
        {"model": name, "built_from": source}
        for name in LAYERS
        for source in MODEL_INPUTS[name]
    )
    lineage = literal_table(warehouse.spark, edges, "model string, built_from string")
    warehouse.table("model_lineage").replace(lineage)
    entries_by_model = map_concurrently(
        warehouse.spark, partial(_build_dictionary_entries, warehouse), LAYERS
    )
    dictionary = literal_table(
        warehouse.spark,
        (entry for entries in entries_by_model for entry in entries),
        _SCHEMA,
    )
    return warehouse.table("data_dictionary").replace(dictionary)


def raw_sources(name: str) -> set[str]:
    """Return the raw tables that a model depends on, directly or transitively."""
    return (
        set().union(*map(raw_sources, MODEL_INPUTS[name]))
        if name in MODEL_INPUTS
        else {name}
    )


def _build_dictionary_entries(warehouse: Warehouse, name: str) -> list[dict]:
    rows = warehouse.model(name)
    # Count lookup columns separately so that their joins do not shuffle all the other columns.
    lookup_cols = MARTS[name].looked_up if name in MARTS else ()
    row_count, non_null_counts = _counts(rows.drop(*lookup_cols))
    if lookup_cols:
        non_null_counts |= _counts(rows.select(*lookup_cols))[1]
    return [
        {
            "model": name,
            "layer": LAYERS[name],
            "column_name": field.name,
            "position": position,
            "data_type": field.dataType.simpleString(),
            "description": field.metadata["comment"],
            "source_tables": ",".join(sorted(raw_sources(name))),
            "row_count": row_count,
            "null_count": row_count - non_null_counts[field.name],
        }
        for position, field in enumerate(rows.schema, 1)
    ]


def _counts(rows: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the non-null count of each column."""
    row_count, *non_null_counts = rows.selectExpr(
        "count(*)", *(f"count(`{c}`)" for c in rows.columns)
    ).first()
    return row_count, dict(zip(rows.columns, non_null_counts))
