"""Column expressions for source strings."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters in a label: whitespace and ASCII punctuation, except ' = and `.
_WORD_BREAK = r"([\s\p{Punct}&&[^'=`]])"


def non_blank(*columns: str) -> Column:
    """Return a predicate that is true when all columns are non-null and non-empty."""
    return reduce(and_, (F.col(column) != "" for column in columns))


def class_label(text: Column | str) -> Column:
    """Convert text to title case, e.g. ``URGENT-care`` to ``Urgent-Care``.

    ``initcap`` only splits on spaces, so a temporary space is inserted after each delimiter.
    The common case, a single alphabetic word, skips these replacements.
    """
    padded = F.regexp_replace(text, _WORD_BREAK, "$1 ")
    label = F.regexp_replace(F.initcap(padded), f"{_WORD_BREAK} ", "$1")
    return F.when(F.rlike(text, F.lit(r"\A[a-zA-Z]*+\z")), F.initcap(text)).otherwise(
        label
    )


def description_type(description: Column) -> Column:
    """Return the first parenthetical's text if the description ends with one, otherwise ``''``."""
    first_match = F.regexp_extract(description, r"\(([^)]++)\)", 1)
    return F.when(
        _ends_in_parentheses(description), F.nullif(first_match, F.lit(""))
    ).otherwise("")


def description_text(description: Column) -> Column:
    """Strip all parentheticals if the description ends with one, otherwise return it unchanged."""
    without_parentheticals = F.regexp_replace(description, r"\s*+\([^)]*+\)", "")
    trimmed = F.btrim(without_parentheticals, F.lit(" \t\n\x0b\f\r"))
    return F.when(_ends_in_parentheses(description), trimmed).otherwise(description)


def _ends_in_parentheses(description: Column) -> Column:
    return description.contains("(") & description.endswith(")")


def surrogate_key(*values: Column) -> Column:
    """Hash the values into a deterministic, null-safe surrogate key (32-digit MD5 hex digest).

    Only non-null values are CSV-quoted, so no string can collide with a separator or a null.
    """
    quote = F.lit('"')
    # A plain cast would format small decimals differently depending on the session's ANSI mode.
    escaped = (
        F.replace(value.try_cast("string"), quote, F.lit('""')) for value in values
    )
    quoted = (F.concat(quote, text, quote) for text in escaped)
    return F.md5(F.concat_ws(",", *(F.coalesce(text, F.lit("")) for text in quoted)))
