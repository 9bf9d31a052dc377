"""Date and timestamp arithmetic in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def month_start(date: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date, "month")


def format_instant(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ssZ``, adding fractional seconds if nonzero."""
    utc_timestamp_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return F.concat(F.translate(utc_timestamp_ntz.cast("string"), " ", "T"), F.lit("Z"))


def format_batch_timestamp(timestamp: Column | str) -> Column:
    """Format a batch timestamp, truncating it to whole seconds."""
    return format_instant(F.timestamp_seconds(F.unix_seconds(timestamp)))


def age_in_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the calendar months since birth divided by 12, ignoring the day of the month."""
    months = (
        (F.year(as_of_date) - F.year(birth_date)) * 12
        + F.month(as_of_date)
        - F.month(birth_date)
    )
    return months / 12


def seconds_between(start: Column | str, stop: Column | str) -> Column:
    """Return the elapsed seconds after truncating both timestamps to whole seconds."""
    return F.unix_seconds(stop) - F.unix_seconds(start)


def hours_between(start: Column | str, stop: Column | str) -> Column:
    """Return ``seconds_between`` converted to hours."""
    return seconds_between(start, stop) / SECONDS_PER_HOUR


def days_between(start: Column | str, stop: Column | str) -> Column:
    """Return ``seconds_between`` converted to days."""
    return seconds_between(start, stop) / SECONDS_PER_DAY
