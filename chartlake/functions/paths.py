"""Column expressions for source file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.times import format_batch_timestamp

LANDING_PATH_PATTERN = "[^/]+/[^/]+/[^/]+"


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def entity_name(path: Column | str) -> Column:
    """Return the lowercase base name minus its last extension. Leading dots do not start one."""
    return F.lower(F.regexp_replace(base_name(path), r"(?s)\A(\.*+.+)\.[^.]*\z", "$1"))


def landing_path(
    feed: Column | str, fetched_at: Column | str, file_name: Column | str
) -> Column:
    """Build a source file's landing path: ``<feed>/<batch timestamp>/<base name>``."""
    return F.concat_ws(
        "/", feed, format_batch_timestamp(fetched_at), base_name(file_name)
    )
