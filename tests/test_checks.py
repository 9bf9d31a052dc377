"""Tests for each type of data quality check and for failure reporting."""

import pytest

from chartlake.quality import checks, queries
from chartlake.quality.suites import DATE_FORMAT
from tests.comparison import sort_tuples, sorted_rows

VALUES = [None, None, "", "2021-02-31", "2021-02-31", "2021-13-01", "2021-01-01\n"]


@pytest.mark.parametrize(
    ("make_check", "failures"),
    [
        (checks.not_null, [(None,), (None,)]),
        (checks.not_blank, [(None,), (None,), ("",)]),
        (checks.unique, [("2021-02-31", 2)]),
        (checks.unique_combination, [("2021-02-31", 2), (None, 2)]),
        (
            lambda c: checks.has_format(c, DATE_FORMAT),
            [("",), ("2021-13-01",), ("2021-01-01\n",)],
        ),
        (
            lambda c: checks.has_format(c, DATE_FORMAT, True),
            [("2021-13-01",), ("2021-01-01\n",)],
        ),
    ],
)
def test_check_returns_failing_rows(spark, make_check, failures):
    df = spark.createDataFrame([(value,) for value in VALUES], "day string").coalesce(1)
    check = make_check("day")
    assert sorted_rows(check.failures(df)) == sort_tuples(failures)
    failure_counts = checks.count_failures("days", df, [check])
    assert failure_counts == [("days", check.kind, check.column_name, len(failures))]


def test_strict_mode_raises_after_running_all_checks(spark, awkward_dir, caplog):
    with pytest.raises(checks.ChecksFailed, match="stg_conditions.*stg_providers"):
        queries.staging_check_report(spark, awkward_dir, strict=True)
    assert [record.levelname for record in caplog.records] == ["ERROR"]


def test_strict_mode_does_not_raise_or_log_when_all_checks_pass(
    spark, empty_dir, caplog
):
    assert queries.staging_check_report(spark, empty_dir, strict=True).count() == 32
    assert not caplog.records
