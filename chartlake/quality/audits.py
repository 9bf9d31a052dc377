"""Cross-record audits for orphaned foreign keys, duplicates and inconsistent code descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import (
    BATCH_COLUMN,
    CONDITIONS,
    ENCOUNTERS,
    MEDICATIONS,
    ORGANIZATIONS,
    PATIENTS,
    PROVIDERS,
    Entity,
)
from chartlake.functions.text import non_blank
from chartlake.models.records import Records
from chartlake.operators.versions import find_duplicate_keys
from chartlake.sources.literals import literal_table

# The raw foreign key columns of each entity, and the entity each column references.
_FOREIGN_KEYS = {
    ENCOUNTERS: ("patient", "organization", "provider"),
    PROVIDERS: ("organization",),
    CONDITIONS: ("patient", "encounter"),
    MEDICATIONS: ("patient", "encounter"),
}
_REFERENCED_ENTITIES = {
    "patient": PATIENTS,
    "organization": ORGANIZATIONS,
    "provider": PROVIDERS,
    "encounter": ENCOUNTERS,
}


def build_foreign_key_report(records: Records) -> DataFrame:
    """Count current rows per foreign key that are blank, orphaned or ingested before their parent.

    Rows are pre-aggregated by id and batch, so hot keys do not skew the join.
    """
    zero_counts = literal_table(
        records.raw.spark,
        (
            {"entity": entity.name, "column_name": column, "rows": 0}
            for entity, columns in _FOREIGN_KEYS.items()
            for column in columns
        ),
        f"entity string, column_name string, id string, {BATCH_COLUMN} timestamp, rows long",
    )
    foreign_keys = reduce(
        DataFrame.union,
        (_unpivot_foreign_keys(records, entity) for entity in _FOREIGN_KEYS),
    )
    parent_ids = (
        records.raw.read(parent).select(
            F.lit(column).alias("column_name"), "id", BATCH_COLUMN
        )
        for column, parent in _REFERENCED_ENTITIES.items()
    )
    parents = (
        reduce(DataFrame.union, parent_ids)
        .where(non_blank("id"))
        .groupBy("column_name", "id")
        .agg(F.min(BATCH_COLUMN).alias("first_seen"))
    )
    grouped = foreign_keys.union(zero_counts).groupBy(
        "entity", "column_name", "id", BATCH_COLUMN
    )
    return (
        grouped.agg(F.sum("rows").alias("rows"))
        .join(parents, ["column_name", "id"], "left")
        .withColumn("orphan", F.expr("if(id != '' AND first_seen IS NULL, id, NULL)"))
        .groupBy("entity", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(if(id != '', 0, rows))").alias("blank_count"),
            F.expr("sum(if(orphan IS NULL, 0, rows))").alias("orphan_count"),
            F.count_distinct("orphan").alias("orphan_ids"),
            F.expr(f"sum(if(first_seen > {BATCH_COLUMN}, rows, 0))").alias(
                "early_count"
            ),
        )
    )


def _unpivot_foreign_keys(records: Records, entity: Entity) -> DataFrame:
    columns = _FOREIGN_KEYS[entity]
    stack_args = ", ".join(f"'{column}', {column}_id" for column in columns)
    return records.current(
        entity, *(f"{column}_id" for column in columns), BATCH_COLUMN
    ).selectExpr(
        f"'{entity.name}' AS entity",
        f"stack({len(columns)}, {stack_args}) AS (column_name, id)",
        BATCH_COLUMN,
        "1L AS rows",
    )


def find_duplicate_prescriptions(medications: DataFrame) -> DataFrame:
    """Find prescriptions duplicated within a batch, ignoring cost and dispense count."""
    key = ("encounter_id", "medication_code", "start_at", "stop_at", BATCH_COLUMN)
    return find_duplicate_keys(medications, key)


def get_standard_descriptions(coded_records: DataFrame) -> DataFrame:
    """Return the most frequent ``description`` and variant count per ``entity`` and ``code``."""
    description_counts = (
        coded_records.where(non_blank("code"))
        .groupBy("entity", "code", "description")
        .agg(F.count("*").alias("rows"))
    )
    sort_key = F.when(non_blank("description"), F.struct(-F.col("rows"), "description"))
    return description_counts.groupBy("entity", "code").agg(
        F.min(sort_key)["description"].alias("description"),
        F.count_if(non_blank("description")).alias("wording_count"),
        F.sum("rows").alias("record_count"),
    )
