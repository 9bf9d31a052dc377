"""Queries that run each corpus operator on the tables of a data directory with production settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import warc
from chartlake.llm.classifier import fit_quality_model, score_quality
from chartlake.llm.decontamination import find_contamination
from chartlake.llm.documents import is_held_out
from chartlake.llm.language import UNDETERMINED, identify_language, learn_dictionaries
from chartlake.llm.lines import remove_repeated_lines
from chartlake.llm.near_duplicates import group_near_duplicates
from chartlake.llm.packing import pack_documents
from chartlake.llm.paragraphs import remove_repeated_paragraphs
from chartlake.llm.rules import filter_documents_by_quality
from chartlake.llm.substrings import remove_repeated_substrings
from chartlake.llm.tokens import ID_BYTES
from chartlake.operators.joins import skew_join
from chartlake.workspace import new_scratch_folder, materialize_to_parquet

_TOKENIZER_FILE = "word_bpe_49k.json"
_END_OF_DOCUMENT_ID = 1
_MIN_GOOD_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not held out.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    predictions = identify_language(
        docs, learn_dictionaries(docs.where("NOT held_out"))
    )
    rejected_expr = f"language = '{UNDETERMINED}' AS rejected"
    return predictions.selectExpr(
        "doc_id", "held_out", "best_lang AS lang_pred", "score", "margin", rejected_expr
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and maximum item coverage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.coverage), 0) AS coverage",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= _MIN_GOOD_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier paragraphs and report the bytes removed per document.

    Compares every line and every block of short lines that is long enough for a five-word shingle.
    """
    cleaned = remove_repeated_paragraphs(
        read_table(spark, data_dir, "documents"), least_words=5
    )
    return cleaned.select("doc_id", "n_removed", "text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise them, and read back each record's metadata.

    A revisit record takes its payload size and digest from the response that it refers to.
    """
    raw_dir, indexed_dir = (
        new_scratch_folder(spark, purpose) for purpose in ("warc", "indexed-warc")
    )
    warc.write_archives(
        read_table(spark, data_dir, "pages"), raw_dir, datetime.now(UTC)
    )
    if (
        error_row := warc.normalise_archives(spark, raw_dir, indexed_dir)
        .dropna(subset="error")
        .first()
    ):
        raise OSError(f"{error_row.archive} is damaged: {error_row.error}")
    records = materialize_to_parquet(
        warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir).selectExpr(
            f"bigint(fields['{warc.PAGE_ID_FIELD}']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "fields['warc-type'] AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response",
        )
    )
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    originals = responses.withColumnRenamed("page_id", "refers_to").drop("record_type")
    resolved = skew_join(revisits, originals, ["response"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and summarise each document."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), keep_first=False
    )
    return cleaned.selectExpr(
        "doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return explode_sequence_pieces(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    return pack_documents(docs, path, _END_OF_DOCUMENT_ID, by_word=True)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with a checksum of its token ids in the packed sequence."""

    def with_checksum(piece):
        token_ids = F.substring(
            "ids", piece.offset * ID_BYTES + 1, piece.length * ID_BYTES
        )
        return piece.withField("ids_crc32", F.crc32(token_ids))

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes its language's calibrated rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = filter_documents_by_quality(docs, labels).verdicts
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select("doc_id", *signal_cols, "base_failed", "kept", failed_rules)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence."""
    cleaned = remove_duplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed", "text")


def remove_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Remove all but the first occurrence of each line, except for likely coincidental matches.

    A line is exempt if it has under five words, occurs only twice and is in no repeated line block.
    """
    return remove_repeated_lines(
        docs, min_lines=2, gram_lines=1, min_words=5, min_copies=3
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
