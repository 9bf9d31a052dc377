"""Tests that merging an increment too large to broadcast shuffles only the affected rows."""

import pytest

from chartlake.operators import sieves
from chartlake.operators.versions import reconcile
from chartlake.sources.stored import StoredTable
from chartlake.streaming import queries, sql
from tests.comparison import assert_same_rows, sort_tuples, run_sql
from tests.traffic import NO_BROADCASTS, measure_shuffle_bytes, make_wide_rows


def test_only_keys_with_multiple_versions_are_shuffled(spark, configure):
    stored = make_wide_rows(spark, 0, 2000)
    incoming = make_wide_rows(spark, -2000, 20, version=2).union(
        make_wide_rows(spark, -10, 30, version=0)
    )
    expected = reconcile(stored, incoming, ["k"], ["version"]).collect()
    configure(NO_BROADCASTS)
    actual = reconcile(stored, incoming, ["k"], ["version"])
    assert 0 < measure_shuffle_bytes(actual) < 500_000
    assert sort_tuples(actual.collect()) == sort_tuples(expected)


def test_merge_does_not_shuffle_unaffected_rows(
    spark, tmp_path, configure, monkeypatch
):
    configure(NO_BROADCASTS)
    table = StoredTable(spark, str(tmp_path), ["k"])
    original_write = StoredTable._write
    shuffle_bytes = []

    def measure_and_write(self, df, folder):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_write(self, df, folder)

    table.replace(make_wide_rows(spark, 0, 2000))
    monkeypatch.setattr(StoredTable, "_write", measure_and_write)
    table.merge(incoming := make_wide_rows(spark, -2000, 20, version=2))
    assert 0 < sum(shuffle_bytes) < 500_000
    assert_same_rows(table.read(), incoming.union(make_wide_rows(spark, 20, 2000)))


@pytest.mark.parametrize(
    ("how", "kept"), [("left_semi", (0, 100)), ("left_anti", (100, 300))]
)
def test_saturated_bloom_filter_does_not_change_results(
    spark, configure, monkeypatch, how, kept
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(sieves, "_WORD", f"pmod({sieves.KEY_HASH}, 2)")
    actual = sieves.filter_by_keys(
        make_wide_rows(spark, 0, 300), make_wide_rows(spark, -99, 100), ["k"], how
    )
    assert_same_rows(actual, make_wide_rows(spark, *kept))


def test_monthly_totals_are_the_same_without_broadcasts(spark, awkward_dir, configure):
    configure(NO_BROADCASTS)
    expected = run_sql(sql.STREAM_MONTHLY_VOLUME, awkward_dir)
    assert_same_rows(queries.stream_monthly_volume(spark, awkward_dir), expected)
