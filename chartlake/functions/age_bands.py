"""Age band definitions shared by all models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class AgeBand(NamedTuple):
    """An age range defined by ``min_age < age <= max_age``."""

    age_group_id: int
    age_group_name: str
    min_age: float
    max_age: float
    age_group_description: str


# Reporting bands with 1-based IDs. Events dated before the birth month fall in the "invalid" band.
AGE_BANDS = (
    AgeBand(1, "infant", -0.001, 1.0, "0-1 (Infant)"),
    AgeBand(2, "toddler", 1.0, 5.0, "1-4 (Toddler)"),
    AgeBand(3, "child", 5.0, 13.0, "5-12 (Child)"),
    AgeBand(4, "adolescent", 13.0, 18.0, "13-17 (Adolescent)"),
    AgeBand(5, "young_adult", 18.0, 26.0, "18-25 (Young Adult)"),
    AgeBand(6, "adult", 26.0, 45.0, "26-44 (Adult)"),
    AgeBand(7, "middle_age", 45.0, 65.0, "45-64 (Middle Age)"),
    AgeBand(8, "senior", 65.0, 120.0, "65+ (Senior)"),
    AgeBand(9, "invalid", -999.0, -0.001, "Invalid Age"),
)

BAND_COLUMNS = ("age_group_id", "age_group_name", "age_group_description")


def band_id(age: Column) -> Column:
    """Return the ID of the band containing ``age``, or null if there is none.

    Equivalent to a range join against the band table, but written as a single expression to avoid
    a shuffle or nested loop join.
    """
    sorted_bands = sorted(AGE_BANDS, key=lambda band: band.max_age)
    case_expr = F.when(age <= sorted_bands[0].min_age, None)
    for band in sorted_bands:
        case_expr = case_expr.when(age <= band.max_age, band.age_group_id)
    return case_expr


def has_band(age: Column) -> Column:
    """Check whether ``age`` falls in any band. Cheaper than filtering on ``band_id``."""
    min_age = min(b.min_age for b in AGE_BANDS)
    max_age = max(b.max_age for b in AGE_BANDS)
    return (age > min_age) & (age <= max_age)


def band_labels(age_group_id: Column) -> dict[str, Column]:
    """Return the name and description columns for a band ID."""
    return {
        label: F.get(
            F.lit([getattr(band, label) for band in AGE_BANDS]), age_group_id - 1
        )
        for label in BAND_COLUMNS[1:]
    }
