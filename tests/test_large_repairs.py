"""Tests that diffing two large tables shuffles only the rows that differ."""

from chartlake.operators.versions import diff_tables
from tests.comparison import sort_tuples, sorted_rows
from tests.traffic import NO_BROADCASTS, measure_shuffle_bytes, make_wide_rows


def test_diff_does_not_shuffle_equal_rows_and_detects_swapped_nulls(spark, configure):
    configure(NO_BROADCASTS)
    stored = make_wide_rows(spark, -1, 2000).selectExpr(
        "*", "'x' AS a", "string(NULL) AS b"
    )
    rebuilt = make_wide_rows(spark, 0, 2001).selectExpr(
        "*", "if(k != '7', 'x', NULL) AS a", "if(k = '7', 'x', NULL) AS b"
    )
    diff = diff_tables(stored, rebuilt, ["k"])
    assert 0 < measure_shuffle_bytes(diff) < 500_000
    assert sorted_rows(diff.select("k", "action")) == sort_tuples(
        [("-1", "delete"), (None, "update"), ("7", "update"), ("2000", "insert")]
    )
