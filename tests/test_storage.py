"""Test versioned tables, raw tables and the shared checkpoint directory."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake import workspace
from chartlake.entities import ENCOUNTERS, PATIENTS
from chartlake.sources.folders import HadoopFolder
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from tests.comparison import assert_same_rows, sort_tuples, sorted_rows
from tests.stops import stop_at
from tests.tables import read_folder, utc


def make_key_value_df(spark, values: dict):
    return spark.createDataFrame(list(values.items()), "k string, v int").coalesce(1)


def test_merge_upserts_and_deletes_idempotently(spark, tmp_path):
    table, expected = StoredTable(spark, str(tmp_path), ["k"]), {}
    change_batches = [
        {"a": 1, None: 1, "": 1, "never": None},
        {None: 2, "b": 2, "a": None},
        {"a": 3, "b": None},
        {None: None, "c": 4},
        {None: 5, "d": 5},
        {None: 5, "d": 5},
    ]
    for changes in change_batches:
        table.merge(make_key_value_df(spark, changes), remove_if=F.isnull("v"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        reopened = StoredTable(spark, str(tmp_path), ["k"])
        assert sorted_rows(reopened.read()) == sort_tuples(expected.items())


def test_merged_table_keeps_unchanged_files_and_reads_without_shuffle(
    spark, tmp_path, capsys
):
    table = StoredTable(spark, str(tmp_path), ["k"], mark=F.col("v"))
    (original_file,) = table.replace(make_key_value_df(spark, {"a": 9})).inputFiles()
    table.merge(make_key_value_df(spark, {"b": 2, "c": 2}))
    table.merge(make_key_value_df(spark, {"c": 3}))
    assert sorted_rows(table.read()) == [("a", 9), ("b", 2), ("c", 3)]
    assert original_file in table.read().inputFiles()
    assert sorted_rows(spark.read.parquet(*table.superseded_files())) == [
        ("b", 2),
        ("c", 2),
    ]
    assert sorted_rows(table.read_around(make_key_value_df(spark, {"b": 0}))) == [
        ("b", 2)
    ]
    assert table.high_water_mark() == 9
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["k"])
    table.replace(make_key_value_df(spark, {"a": 1}), tag="first")
    with pytest.raises(PySparkException):
        table.merge(
            make_key_value_df(spark, {"a": 2}).withColumn(
                "v", F.raise_error("stop").cast("int")
            )
        )
    assert (sorted_rows(table.read()), table.last_tag()) == ([("a", 1)], "first")
    table.merge(make_key_value_df(spark, {"a": 2}))
    assert sorted_rows(table.read()) == [("a", 2)]


def test_missing_table_has_no_high_water_mark_and_raises_on_read(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "absent"))
    assert not table.exists()
    assert table.high_water_mark() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_published_batches_round_trip_without_duplicates(spark, awkward_dir, tmp_path):
    source = RawTables(spark, awkward_dir)
    published = RawTables(spark, str(tmp_path))
    published.publish(PATIENTS, source.before(utc("2024-07-01")).read(PATIENTS))
    initial_files = read_folder(tmp_path)
    published.publish(PATIENTS, source.read(PATIENTS))
    assert_same_rows(published.read(PATIENTS), source.read(PATIENTS))
    assert initial_files.items() <= read_folder(tmp_path).items()
    partition = (
        tmp_path / "raw_patients.parquet" / "ingested_at=2024-03-10T02%3A30%3A00Z"
    )
    assert list(partition.glob("*.snappy.parquet"))


def test_publish_retry_completes_partially_committed_batch(
    spark, awkward_dir, tmp_path
):
    df = RawTables(spark, awkward_dir).read(PATIENTS)
    published = RawTables(spark, str(tmp_path))
    published.publish(PATIENTS, df, source="one site")
    with stop_at(HadoopFolder, "rename", call=2):
        published.publish(PATIENTS, df, source="another site")
    published.publish(PATIENTS, df, source="another site")
    assert_same_rows(published.read(PATIENTS), df.union(df))


def test_working_tables_are_removed_after_use(spark):
    with workspace.working_tables(spark) as materialize:
        (file,) = materialize(make_key_value_df(spark, {"a": 1})).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).parent.exists()


def test_missing_column_reads_as_null(spark, tmp_path):
    raw = RawTables(spark, str(tmp_path))
    raw.append(ENCOUNTERS, spark.sql("SELECT 'e' AS id, now() AS ingested_at"))
    assert raw.read(ENCOUNTERS).select("id", "payer").collect() == [("e", None)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.new_scratch_folder(spark, "trial") for _ in range(2))
    shared_dir = spark.conf.get(
        workspace.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert Path(first).parent == Path(shared_dir)


def test_cluster_requires_checkpoint_dir_setting():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace._get_local_temp_folder("yarn")
