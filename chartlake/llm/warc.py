"""Write WARC archives, make them seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses it once, recompresses each record as a separate gzip member, and
stores the member offsets in a sidecar index. Any task can then read any record.

Files are written atomically, under names that depend only on the input. Task retries are therefore
idempotent: a retried task overwrites its own files and creates no duplicates.
"""

from __future__ import annotations

import gzip
import json
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.documents import deduplicate_by_key
from chartlake.llm.tasks import CHUNK_BYTES, Batches, iter_chunks, text_job
from chartlake.llm.warc_records import (
    CORRUPTION_ERRORS,
    iter_gzip_members,
    parse_gzip_member,
)
from chartlake.llm.words import to_utf8_bytes
from chartlake.operators.joins import broadcast_if_small, skew_join
from chartlake.operators.partitioning import repartition_across_cores, get_task_count
from chartlake.sources.files import TaskFolder, list_files
from chartlake.sources.folders import HadoopFolder
from chartlake.workspace import materialize_to_parquet

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = (
    "archive string, offset long, length long, type string, id string, uri string"
)
_BYTES_PER_READER = 4 << 20


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    level: int = 1,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``), in one gzip stream per partition.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisit records that refer to it. For duplicate ids, only the row
    with the greatest HTML value is written. A page without an id is always a response, and a
    missing URL defaults to ``about:blank``. ``folder`` must be new or empty.
    """
    target = HadoopFolder(pages_df.sparkSession, folder)
    if target.names():
        raise ValueError(f"{folder} is not empty")
    target.create()
    uri = target.uri

    def write_partition(batches: Batches) -> Batches:
        name = f"part-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
        chunks = iter_chunks(batches)
        if (first_chunk := next(chunks, None)) is not None:
            with (
                TaskFolder(uri).create(name) as file,
                gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
            ):
                for chunk in chain([first_chunk], chunks):
                    stream.write(to_utf8_bytes(chunk["text"]).values)
            yield pa.record_batch({"archive": [name]})

    payloads_df = deduplicate_by_key(
        pages_df.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    hashed_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    with text_job(pages_df.sparkSession) as store:
        eligible_df = hashed_df.where(F.length("payload") >= min_revisit_bytes)
        revisits_df = store(
            _find_revisits(store(eligible_df.select("page_id", "digest")))
        )
        joined_df = skew_join(
            hashed_df, broadcast_if_small(revisits_df), ["page_id"], "left"
        )
        records_df = joined_df.select(_build_record(captured_at).alias("text"))
        records_df.mapInArrow(write_partition, "archive string").write.save(
            format="noop", mode="append"
        )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` under ``source`` into ``target``, with a sidecar index.

    Records are preserved byte for byte, regardless of the source's gzip member boundaries. The
    index has one JSON line per record. Returns one row per ``archive`` with its ``records`` count
    and, if it is corrupt, an ``error``. Records before the corruption are still written and indexed.
    """
    target_folder = HadoopFolder(spark, target)
    source_uri = HadoopFolder(spark, source).uri
    target_uri = target_folder.uri
    if f"{target_uri}/".startswith(f"{source_uri}/"):
        raise ValueError("the target must lie outside the source")
    target_folder.create()

    def normalise_partition(batches: Batches) -> Batches:
        schema = pa.schema({"archive": "string", "records": "int64", "error": "string"})
        for batch in batches:
            for path in batch["path"].to_pylist():
                report = _normalise_archive(
                    TaskFolder(source_uri), TaskFolder(target_uri), path, level
                )
                yield pa.RecordBatch.from_pylist([report], schema)

    archives_df = list_files(spark, source).where(
        F.col("path").endswith(ARCHIVE_SUFFIX)
    )
    partitioned_df = archives_df.repartitionByRange(get_task_count(spark), "path")
    return materialize_to_parquet(
        partitioned_df.mapInArrow(
            normalise_partition, "archive string, records long, error string"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, ``type``, ``id`` and ``uri``."""
    pattern = f"*{ARCHIVE_SUFFIX}{INDEX_SUFFIX}"
    reader = spark.read.schema(_INDEX_SCHEMA)
    return reader.json(
        folder, mode="FAILFAST", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the header ``fields`` and ``payload`` of only the records listed in ``index_df``."""
    uri = HadoopFolder(index_df.sparkSession, folder).uri
    schema = pa.schema(
        {"fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
    )

    def read_partition(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for record in _fetch_records(TaskFolder(uri), batches):
            records.append(record)
            buffered_bytes += len(record[1]) + sum(map(len, record[0].values()))
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch(list(zip(*records)), schema=schema)
                records, buffered_bytes = [], 0
        if records:
            yield pa.record_batch(list(zip(*records)), schema=schema)

    split_id = F.floor(F.col("offset") / _BYTES_PER_READER).alias("stretch")
    locations_df = repartition_across_cores(
        index_df.select("archive", "offset", "length", split_id), "archive", "stretch"
    )
    sorted_df = locations_df.drop("stretch").sortWithinPartitions("archive", "offset")
    return sorted_df.mapInArrow(
        read_partition, "fields map<string, string>, payload binary"
    )


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    """Map each duplicate ``page_id`` to its ``original``, the smallest id with the same digest."""
    originals_df = digests_df.groupBy("digest").agg(F.min("page_id").alias("original"))
    return (
        skew_join(digests_df, originals_df, ["digest"])
        .where("page_id > original")
        .drop("digest")
    )


def _build_record(captured_at: datetime) -> Column:
    """Build a page's WARC record as bytes. Revisits include the HTTP header but no payload."""
    is_revisit = F.col("original").isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    target_uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in "\r\n\t ":
        target_uri = F.replace(
            target_uri, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    page_key = F.coalesce(
        F.col("page_id").cast("string"), F.concat(target_uri, "digest")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(page_key, captured_at),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": _build_record_id(
            F.col("original").cast("string"), captured_at
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        PAGE_ID_FIELD.title(): F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        _build_header("WARC/1.1", fields), http_header, body, F.lit(b"\r\n\r\n")
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header and its trailing blank line as bytes, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _build_record_id(page_key: Column, captured_at: datetime) -> Column:
    """Build a deterministic UUID from the capture time and page key, or null if the key is null."""
    hex_digest = F.md5(F.concat(F.lit(f"{captured_at.timestamp()} "), page_key))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _normalise_archive(
    source: TaskFolder, target: TaskFolder, path: str, level: int
) -> dict[str, object]:
    """Rewrite one archive. The index is committed last and serves as the completion marker."""
    report = {"archive": path, "records": 0, "error": None}
    offset = 0
    # Escape path components that start with . or _, which Spark's readers skip as hidden.
    index_path = re.sub(r"(^|/)(?=[._])", r"\1~", path) + INDEX_SUFFIX
    with (
        source.open(path) as file,
        target.create(index_path) as index,
        target.create(path) as out,
    ):
        try:
            for fields, member in iter_gzip_members(file, level):
                entry = {
                    "archive": path,
                    "offset": offset,
                    "length": len(member),
                    "type": fields.get("warc-type"),
                    "id": fields.get("warc-record-id"),
                    "uri": fields.get("warc-target-uri"),
                }
                out.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                offset += len(member)
                report["records"] += 1
        except CORRUPTION_ERRORS as error:
            report["error"] = str(error)
    return report


def _fetch_records(
    folder: TaskFolder, batches: Batches
) -> Iterator[tuple[dict[str, str], bytes]]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for archive, entries in groupby(rows, itemgetter("archive")):
        with folder.open(archive) as file:
            for entry in entries:
                file.seek(entry["offset"])
                yield parse_gzip_member(file.read(entry["length"]))
