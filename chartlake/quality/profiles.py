"""Column-level and batch-level profiling of the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, Entity, FieldType
from chartlake.models.staging import PARSERS, with_record_key
from chartlake.sources.literals import empty_table, literal_table
from chartlake.sources.raw import RawTables, original_name


def compute_batch_totals(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Compute per-batch control totals for reconciling a copy with its source."""

    def sum_over_columns(template: str) -> str:
        return f"sum({' + '.join(template.format(f'`{column}`') for column in entity.columns)})"

    return raw_df.groupBy(F.lit(entity.name).alias("entity"), BATCH_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.expr(sum_over_columns("int({} IS NULL)")).alias("null_values"),
        F.expr(sum_over_columns("int({} <=> '')")).alias("empty_values"),
        F.expr(sum_over_columns("coalesce(length({}), 0L)")).alias("characters"),
    )


def profile_delivered_columns(raw_tables: RawTables) -> DataFrame:
    """Report completeness and first non-null batch per entity and named column ever delivered."""
    schema = (
        f"entity string, {BATCH_COLUMN} timestamp, column_name string, value string"
    )
    unpivoted_df = empty_table(raw_tables.spark, schema)
    for entity in raw_tables.delivered_entities():
        df = raw_tables.read_as_delivered(entity)
        names = [original_name(column) for column in df.drop(BATCH_COLUMN).columns]
        values = F.map_from_arrays(
            F.lit(names), F.expr(f"array(* EXCEPT ({BATCH_COLUMN}))")
        )
        unpivoted_df = unpivoted_df.union(
            df.select(F.lit(entity.name), BATCH_COLUMN, F.explode(values))
        )
    named_columns_df = unpivoted_df.where(~F.col("column_name").isin("", BATCH_COLUMN))
    return named_columns_df.groupBy("entity", "column_name").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.count_if(F.col("value") == "").alias("empty_count"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("characters"),
        F.min(F.when(F.isnotnull("value"), F.col(BATCH_COLUMN))).alias(
            f"first_{BATCH_COLUMN}"
        ),
    )


def profile_columns(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute row, null, empty, distinct and unparsable counts and max length per raw column.

    Rows are pre-aggregated by value, so each distinct string is measured and parsed only once.
    """
    fields = [(entity, field) for entity in tables for field in entity.fields]
    unpivoted_df = reduce(
        DataFrame.union,
        (
            _unpivot_values(df, e, fields.index((e, e.fields[0])))
            for e, df in tables.items()
        ),
    )
    value_counts_df = unpivoted_df.groupBy("field", "value").agg(
        F.count("*").alias("rows")
    )

    def has_field_type(kind: FieldType) -> Column:
        return F.col("field").isin(
            [i for i, (_, field) in enumerate(fields) if field.kind is kind]
        )

    value = F.col("value")
    is_unparsable = F.coalesce(
        *(
            F.when(has_field_type(kind), parse(value).isNull())
            for kind, parse in PARSERS.items()
        )
    )
    stats_df = value_counts_df.groupBy("field").agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(rows) FILTER (WHERE value IS NULL)").alias("null_count"),
        F.expr("sum(rows) FILTER (WHERE value = '')").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        F.sum(F.when(is_unparsable & (value != ""), F.col("rows"))).alias(
            "unparsed_count"
        ),
    )

    field_metadata_df = literal_table(
        unpivoted_df.sparkSession,
        (
            {
                "field": i,
                "entity": entity.name,
                "column_name": field.raw,
                "kind": field.kind.value,
            }
            for i, (entity, field) in enumerate(fields)
        ),
        "field int, entity string, column_name string, kind string",
    )
    count_columns = ("row_count", "null_count", "empty_count", "distinct_count")
    return field_metadata_df.join(stats_df, "field", "left").selectExpr(
        "entity",
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        "max_length",
        f"if(kind = '{FieldType.TEXT.value}', NULL, coalesce(unparsed_count, 0)) AS unparsed_count",
    )


def _unpivot_values(raw_df: DataFrame, entity: Entity, field_offset: int) -> DataFrame:
    """Unpivot to one row per ``value``, identifying columns by index for cheaper grouping."""
    columns = ", ".join(f"`{column}`" for column in entity.columns)
    unpivoted_df = raw_df.selectExpr(
        f"posexplode(array({columns})) AS (position, value)"
    )
    return unpivoted_df.selectExpr(f"position + {field_offset} AS field", "value")


def summarise_batch_changes(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the rows and the new, changed and unchanged records in each batch.

    Records are first deduplicated to one version per batch to bound the window partition size.
    """
    keyed_df, key_columns = with_record_key(raw_df, entity)
    value_columns = [column for column in entity.columns if column not in key_columns]
    versions_df = keyed_df.groupBy(*key_columns, BATCH_COLUMN).agg(
        F.max(F.struct(*value_columns)).alias("version"), F.count("*").alias("rows")
    )
    previous_version = F.lag("version").over(
        Window.partitionBy(*key_columns).orderBy(BATCH_COLUMN)
    )
    return (
        versions_df.withColumn("previous", previous_version)
        .groupBy(F.lit(entity.name).alias("entity"), BATCH_COLUMN)
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("count_if(previous IS NULL)").alias("new_count"),
            F.expr("count_if(previous != version)").alias("changed_count"),
            F.expr("count_if(previous = version)").alias("unchanged_count"),
        )
    )
