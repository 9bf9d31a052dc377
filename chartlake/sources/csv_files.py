"""Read CSV files as string columns, resolving column names from each file's own header.

Spark does the parsing but cannot detect malformed files, so each file is first validated in a
lightweight pass that also determines its header and reader options.

Spark's CSV reader needs the path and status of every file on the driver, so it is used only for
large files. Small files, of which there may be millions, are read on the executors and parsed with
column expressions.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
from collections.abc import Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartlake.operators.joins import BROADCAST_BYTES
from chartlake.operators.partitioning import get_task_count
from chartlake.sources.csv_check import CHECK_SCHEMA, check_file, write_normalized_csv
from chartlake.sources.files import Batches, TaskFolder
from chartlake.sources.folders import HadoopFolder
from chartlake.workspace import new_scratch_folder

# Paths Spark reads literally: no globs, "." or ".." segments, hidden files or colons in file names.
_SPARK_SAFE_PATH = re.compile(
    r"(?:(?!\.\.?/)[^/*?{}\[\]\\]+/)*(?![._])[^/*?{}\[\]\\:]+(?i:\.csv)"
)
_FILESYSTEM_AND_PATH = re.compile(r"([^/]*(?://[^/]*)?/)(.*)", re.DOTALL)
# These patterns assume an ``is_regular`` file: quotes only enclose fields or are doubled in them.
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'
_FIELD = r'((?:"[^"]*+")++|[^,]*+),'
_SMALL_FILE_BYTES = 1 << 20
_MIN_TASK_BYTES = 4 << 20
_FILE_OPEN_COST_BYTES = 16 << 10
_INSPECTED_SCHEMA = CHECK_SCHEMA.append(pa.field("location", pa.string()))


def inspect_files(
    files_df: DataFrame, root: str, only_if: Column | None = None
) -> DataFrame:
    """Add the ``check_file`` results and a ``location`` for each ``path`` under ``root``.

    ``location`` is the path Spark should read. In the rare case that Spark would misinterpret a
    file's name or quoting, it points to a fully quoted copy in the session's shared scratch folder.
    Files that do not match ``only_if`` are not opened and get null results.
    """
    spark = files_df.sparkSession
    folders = HadoopFolder(spark, root), HadoopFolder(
        spark, new_scratch_folder(spark, "regular_csv")
    )
    (root_uri, root_path), (scratch_uri, scratch_path) = (
        (folder.uri, folder.path) for folder in folders
    )

    def inspect_file(path: str) -> dict:
        with TaskFolder(root_uri).open(path) as file:
            result = check_file(file)
            if (
                result["problem"]
                or result["is_regular"]
                and _SPARK_SAFE_PATH.fullmatch(path)
            ):
                return result | {"location": f"{root_path}/{path}"}
            name = f"{hashlib.sha256(path.encode()).hexdigest()}.csv"
            file.seek(0)
            with TaskFolder(scratch_uri).create(name) as normalized_file:
                write_normalized_csv(file, normalized_file)
        return result | {"location": f"{scratch_path}/{name}", "record_end": "\n"}

    @F.arrow_udf(from_arrow_schema(_INSPECTED_SCHEMA))
    def inspect_batch(paths: pa.Array) -> pa.Array:
        results = [path and inspect_file(path) for path in paths.to_pylist()]
        return pa.array(results, pa.struct(_INSPECTED_SCHEMA))

    path_col = F.col("path") if only_if is None else F.when(only_if, F.col("path"))
    inspected_df = files_df.repartition(get_task_count(spark)).withColumn(
        "_found", inspect_batch(path_col)
    )
    return inspected_df.select(*files_df.columns, "_found.*")


def inspect_contents(files_df: DataFrame) -> DataFrame:
    """Replace the ``content`` column with the ``check_file`` results for each file."""

    @F.arrow_udf(from_arrow_schema(CHECK_SCHEMA))
    def check_batch(contents: pa.Array) -> pa.Array:
        results = [check_file(io.BytesIO(content.as_py())) for content in contents]
        return pa.array(results, pa.struct(CHECK_SCHEMA))

    checked_df = files_df.withColumn(
        "content", check_batch(F.col("content").cast("binary"))
    )
    return checked_df.select("*", "content.*").drop("content")


def read_records(
    inspected_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per record in the valid files: file-level ``keep`` columns, then ``columns``.

    ``inspected_df`` is a materialized result of ``inspect_files`` with each file's ``size``.
    Columns missing from the header are null; fields missing from a short record are empty strings.
    Fields are read by position and then mapped using each file's header, so four scans cover all
    schemas.
    """
    position_expr = "int(nullif(array_position(header, name), 0) - 1)"
    files_df = (
        inspected_df.where("problem IS NULL AND row_count > 0")
        .withColumn(
            "_names", F.from_json(F.lit(json.dumps(list(columns))), "array<string>")
        )
        .withColumn("_at", F.expr(f"transform(_names, name -> {position_expr})"))
    )
    is_small = F.col("size") <= _SMALL_FILE_BYTES
    small_bytes, large_file_count = files_df.agg(
        F.sum(F.when(is_small, F.col("size") + _FILE_OPEN_COST_BYTES)),
        F.count_if(~is_small),
    ).first()
    records_df = _read_small_files(files_df.where(is_small), keep, small_bytes or 0)
    if large_file_count:
        records_df = records_df.union(
            _read_large_files(files_df.where(~is_small), keep, len(columns))
        )
    value_exprs = (
        f"nvl2(_at[{i}], nvl(get(_fields, _at[{i}]), ''), NULL)"
        for i in range(len(columns))
    )
    return records_df.selectExpr(*keep, *value_exprs).toDF(*keep, *columns)


def _read_small_files(
    files_df: DataFrame, keep: Sequence[str], total_bytes: int
) -> DataFrame:
    """Return ``keep``, ``_at`` and ``_fields`` per record without sending paths to the driver."""

    def load_contents(batches: Batches) -> Batches:
        get_folder = cache(TaskFolder)
        for batch in batches:
            remaining = batch.drop_columns("_text")
            contents = []
            buffered_size = 0
            for location in batch["_text"].to_pylist():
                filesystem_uri, path = _FILESYSTEM_AND_PATH.fullmatch(location).groups()
                with get_folder(filesystem_uri).open(path) as file:
                    contents.append(file.read().decode("utf-8-sig"))
                buffered_size += len(contents[-1])
                if buffered_size >= _MIN_TASK_BYTES or len(contents) == len(remaining):
                    yield remaining[: len(contents)].append_column(
                        "_text", pa.array(contents)
                    )
                    remaining = remaining[len(contents) :]
                    contents = []
                    buffered_size = 0

    num_partitions = min(
        1 + total_bytes // _MIN_TASK_BYTES, get_task_count(files_df.sparkSession)
    )
    paths_df = files_df.selectExpr(*keep, "_at", "location AS _text").repartition(
        num_partitions
    )
    lines = F.posexplode(F.regexp_extract_all("_text", F.lit(_RECORD), 0)).alias(
        "_number", "_line"
    )
    records_df = paths_df.mapInArrow(load_contents, paths_df.schema).select(
        *keep, "_at", lines
    )
    return records_df.where("_number > 0").select(
        *keep, "_at", _split_fields("_line").alias("_fields")
    )


def _split_fields(record_column: str) -> Column:
    """Split a record from an ``is_regular`` CSV file into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(record_column, F.lit(",")), F.lit(_FIELD), 1)
    has_quotes = F.col(record_column).contains('"')
    return F.when(has_quotes, F.transform(fields, unquote)).otherwise(
        F.split(record_column, ",")
    )


def _read_large_files(
    files_df: DataFrame, keep: Sequence[str], column_count: int
) -> DataFrame:
    """Like ``_read_small_files``, but use Spark's CSV reader so files can be split across tasks."""
    spark = files_df.sparkSession
    files = files_df.selectExpr(
        "location", "record_end", "size", "size(header) AS width"
    ).collect()
    width = max(file.width for file in files)
    scan_dfs = (
        _scan(
            spark,
            [file.location for file in files if file.record_end == line_sep],
            line_sep,
            width,
        )
        for line_sep in {file.record_end for file in files}
    )
    # Coalesce because Spark's multi-megabyte file open cost would create a task per few small files.
    num_partitions = (
        1 + sum(file.size + _FILE_OPEN_COST_BYTES for file in files) // _MIN_TASK_BYTES
    )
    records_df = reduce(DataFrame.union, scan_dfs).coalesce(num_partitions)

    file_metadata_df = files_df.select(*keep, "location", "_at")
    if (
        sum(2 * len(file.location) + 4 * column_count for file in files)
        <= BROADCAST_BYTES
    ):
        file_metadata_df = F.broadcast(file_metadata_df)
    return records_df.join(file_metadata_df, "location").select(*keep, "_at", "_fields")


def _scan(
    spark: SparkSession, paths: list[str], record_end: str | None, width: int
) -> DataFrame:
    """Read CSV files and return each record's ``_fields`` and source file ``location``."""
    names = [f"field_{i}" for i in range(width)]
    reader = spark.read.schema(", ".join(f"{name} string" for name in names))
    reader = reader.options(
        header=True, escape='"', mode="PERMISSIVE", maxColumns=width + 1
    )
    records_df = reader.csv(paths, multiLine=bool(record_end), lineSep=record_end)
    decode_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    location_expr = f"if(contains(_metadata.file_path, '%'), {decode_expr}, _metadata.file_path) AS location"
    return records_df.selectExpr(f"array({', '.join(names)}) AS _fields", location_expr)
