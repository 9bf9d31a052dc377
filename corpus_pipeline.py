"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory, which also contains
``labels`` and ``benchmark``. Every stage except the last preserves its input columns. See
``chartlake.llm`` for the handling of null, empty and very long texts, duplicate rows and extra
columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.decontamination import find_contamination
from chartlake.llm.near_duplicates import group_near_duplicates
from chartlake.llm.queries import (
    read_table,
    explode_sequence_pieces,
    build_training_sequences,
    remove_duplicate_lines,
)
from chartlake.llm.rules import filter_documents_by_quality
from chartlake.llm.tasks import text_job
from chartlake.workspace import materialize_to_parquet, working_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including null and empty texts."""
    return filter_documents_by_quality(docs, read_table(spark, sf_dir, "labels")).kept


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Only one row is kept per id.
    """
    deduplicated = remove_duplicate_lines(_wrap_rows(docs)).where(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    return deduplicated.select(F.inline(F.array(row)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, plus all rows with no words or no id."""
    return group_near_duplicates(_wrap_rows(docs)).where("kept").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    checked = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return checked.where("NOT contaminated").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each piece's position. Null text counts as empty."""
    with text_job(spark):
        return materialize_to_parquet(
            explode_sequence_pieces(build_training_sequences(docs))
        )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in ``row`` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
