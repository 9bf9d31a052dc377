"""Generic data quality checks. All row-level checks on a table run in a single scan."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from chartlake.concurrency import map_concurrently
from chartlake.operators.versions import find_duplicate_keys
from chartlake.sources.literals import literal_table
from chartlake.sources.stored import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A row fails if it matches the SQL predicate ``fails``."""

    kind: str
    column_name: str
    fails: str

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.where(self.fails)


@dataclass(frozen=True)
class KeyCheck:
    """A uniqueness check on one or more key columns."""

    kind: str
    column_name: str
    key: tuple[str, ...]
    ignore_nulls: bool

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the duplicate keys with their ``row_count``."""
        return find_duplicate_keys(
            df.dropna(subset=self.key) if self.ignore_nulls else df, self.key
        )


Check = RowCheck | KeyCheck
# Maps each model name to its checks.
Suite = Mapping[str, Sequence[Check]]


def not_null(column: str) -> RowCheck:
    """Require non-null values. Empty strings pass."""
    return RowCheck("not_null", column, f"`{column}` IS NULL")


def not_blank(column: str) -> RowCheck:
    """Require non-null, non-empty strings. IDs need this because empty CSV fields are not null."""
    return RowCheck("not_blank", column, f"coalesce(`{column}`, '') = ''")


def has_format(column: str, pattern: str, optional: bool = False) -> RowCheck:
    """Require a full match of ``pattern``. Nulls pass, as do empty strings if ``optional``."""
    anchored_pattern = rf"\A(?:{pattern}){'?' if optional else ''}\z".replace(
        "'", r"\x27"
    )
    return RowCheck("format", column, f"`{column}` NOT RLIKE r'{anchored_pattern}'")


def unique(column: str) -> KeyCheck:
    """Require unique values, ignoring nulls."""
    return KeyCheck("unique", column, (column,), ignore_nulls=True)


def unique_combination(*columns: str, kind: str = "unique_combination") -> KeyCheck:
    """Require a unique composite key, treating nulls as equal."""
    return KeyCheck(kind, "key", columns, ignore_nulls=False)


def list_failures(
    df: DataFrame, checks: Sequence[Check], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per failure with the check, ``id_columns``, ``bad_value`` and ``row_count``.

    ``id_columns`` must be part of the key of every key check.
    """

    def get_label_exprs(check: Check) -> list[str]:
        return [f"'{check.kind}'", f"'{check.column_name}'"]

    failure_dfs = [
        check.failures(df).selectExpr(
            *get_label_exprs(check), *id_columns, "string(NULL)", "row_count"
        )
        for check in checks
        if isinstance(check, KeyCheck)
    ]
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        stack_args = ", ".join(
            ", ".join(
                [*get_label_exprs(check), f"string(`{check.column_name}`)", check.fails]
            )
            for check in row_checks
        )
        stack_expr = f"stack({len(row_checks)}, {stack_args}) AS (_kind, _column, _value, _failed)"
        failure_dfs.append(
            df.where(" OR ".join(f"({check.fails})" for check in row_checks))
            .selectExpr(*id_columns, stack_expr)
            .where("_failed")
            .selectExpr("_kind", "_column", *id_columns, "_value", "1L")
        )
    columns = ("kind", "column_name", *id_columns, "bad_value", "row_count")
    return reduce(
        DataFrame.union, (failure_df.toDF(*columns) for failure_df in failure_dfs)
    )


class CheckOutcome(NamedTuple):
    """The failure count for one check on one model."""

    model: str
    kind: str
    column_name: str
    failures: int


def count_failures(
    model: str, df: DataFrame, checks: Sequence[Check]
) -> list[CheckOutcome]:
    """Return the failure count for each check, including checks that pass."""
    count_rows = (
        list_failures(df, checks).groupBy("kind", "column_name").count().collect()
    )
    failure_counts = {
        (kind, column_name): failures for kind, column_name, failures in count_rows
    }
    labels = ((check.kind, check.column_name) for check in checks)
    return [
        CheckOutcome(model, *label, failure_counts.get(label, 0)) for label in labels
    ]


class ChecksFailed(Exception):
    """Raised when at least one data quality check fails."""


@dataclass(frozen=True)
class CheckResults:
    """The persisted report and failed outcomes of a check run."""

    report: DataFrame
    failed: list[CheckOutcome]

    def summary(self) -> str:
        """Return a one-line summary of the failed checks."""
        return "; ".join(
            f"{o.model}.{o.column_name} {o.kind}: {o.failures}" for o in self.failed
        )

    def raise_if_failed(self) -> None:
        """Raise ``ChecksFailed`` unless every check passed."""
        if self.failed:
            raise ChecksFailed(self.summary())


def run_checks(
    suite: Suite, read_model: Callable[[str], DataFrame], table: StoredTable
) -> CheckResults:
    """Run each model's checks, write the report to ``table``, and log an error if any fail."""

    def check_model(name: str) -> list[CheckOutcome]:
        return count_failures(name, read_model(name), suite[name])

    outcomes = sorted(chain(*map_concurrently(table.spark, check_model, suite)))
    report_df = literal_table(
        table.spark,
        map(CheckOutcome._asdict, outcomes),
        "model string, kind string, column_name string, failures long",
    )
    results = CheckResults(
        table.replace(report_df), [o for o in outcomes if o.failures]
    )
    if results.failed:
        logger.error("%d checks failed: %s", len(results.failed), results.summary())
    return results
