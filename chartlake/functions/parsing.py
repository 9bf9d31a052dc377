"""Strict parsing of source strings into dates, timestamps and numbers. Invalid input returns null.

Spark's casts are lenient: they parse ``2020`` as a date and accept non-ASCII digits. Each cast is
therefore guarded by a regex that defines the accepted format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE = "decimal(38,9)"

# These patterns run on every value, so they only check the format and never backtrack. The cast
# validates the actual date, time or mantissa.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6}+)?+"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"
_NUMBER_PATTERN = r" *+[+-]?+[\d.]++(?:[eE][+-]?+0*\d{1,5})?+ *+"
# Matches zero with any exponent, or a negative exponent too large for the cast to expand.
_ZERO_OR_UNDERFLOW_PATTERN = r" *+[+-]?+(?:(?:0++\.?+0*+|\.0++)[eE][+-]?+|(?:\d++\.?+\d*+|\.\d++)[eE]-0*+\d{5})\d++ *+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format, for years 0001 to 9999."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp with optional time, fractional seconds and time zone (UTC by default)."""
    text_with_timezone = (
        F.when(
            is_full_match(
                text,
                f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:Z|{_FRACTION_PATTERN}{_TIMEZONE_PATTERN})",
            ),
            text,
        )
        .when(
            is_full_match(
                text, f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_FRACTION_PATTERN}"
            ),
            F.concat(text, F.lit("Z")),
        )
        .when(is_full_match(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_timezone.try_cast("timestamp")


def parse_number(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation, rounding half away from zero to nine places."""
    return F.coalesce(
        F.when(is_full_match(text, _NUMBER_PATTERN), text.try_cast(NUMBER_TYPE)),
        F.when(
            is_full_match(text, _ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(NUMBER_TYPE)
        ),
    )


def parse_batch_timestamp(text: Column) -> Column:
    """Parse a valid batch timestamp in strict ``YYYY-MM-DDThh:mm:ssZ`` format."""
    return F.when(
        is_full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        text.try_cast("timestamp"),
    )
