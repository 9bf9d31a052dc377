"""UTF-8 byte ranges within documents, used to avoid shuffling the text they refer to."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import semi_join
from chartlake.llm.ranges import RANGE_COLUMNS
from chartlake.llm.words import RaggedArray
from chartlake.workspace import Store

RANGE_SCHEMA = "doc_id long, start int, end int"


def to_document_ranges(
    docs: pa.RecordBatch, text: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert batch-relative byte ranges to document-relative ranges."""
    row_indices = np.searchsorted(text.offsets, starts, "right") - 1
    bounds = (
        (offsets - text.offsets[row_indices]).astype(np.int32)
        for offsets in (starts, ends)
    )
    return pa.record_batch(
        [docs["doc_id"].take(row_indices), *bounds], names=RANGE_COLUMNS
    )


def with_range_text(ranges: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """Add the ``text`` of each range. Ranges are grouped so each document is joined only once."""
    range_list = F.collect_list(F.struct(*ranges.drop("doc_id").columns)).alias(
        "places"
    )
    ranges_by_doc = store(ranges.groupBy("doc_id").agg(range_list))
    doc_bytes = semi_join(texts, ranges_by_doc.select("doc_id")).selectExpr(
        "doc_id", "binary(text) AS bytes"
    )

    def with_text(byte_range: Column) -> Column:
        substring = F.substring(
            "bytes", byte_range.start + 1, byte_range.end - byte_range.start
        )
        return byte_range.withField("text", substring.cast("string"))

    ranges_with_text = F.transform("places", with_text)
    return doc_bytes.join(ranges_by_doc, "doc_id").select(
        "doc_id", F.inline(ranges_with_text)
    )
