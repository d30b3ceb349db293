"""Tests that tables preserve their rows across failed, repeated and interrupted writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airledger.operators.versions import latest_rows
from airledger.sources import table as table_module
from airledger.sources.scratch import scratch_path, get_checkpoint_folder
from airledger.sources.table import Table
from tests.support import list_data_files, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), "numbers", "day")


def make_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, version int, day int").coalesce(1)


def upsert(table: Table, *rows) -> None:
    updates_df = make_df(table.spark, *rows)
    table.merge(
        updates_df,
        table.partitions_of(updates_df),
        lambda df: latest_rows(df, ["key"], ["version"]),
    )


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="numbers"):
        table.read()


def test_merge_rewrites_only_affected_partitions_and_removes_staging_files(
    table, tmp_path
):
    upsert(table, ("a", 1, 1), ("b", 1, 2), ("c", 1, None))
    unaffected_files = list_data_files(f"{table.path}/day=2")
    upsert(table, ("a", 2, 1), ("c", 0, None), ("d", 1, None))
    assert collect_sorted_rows(table.read()) == [
        ("a", 2, 1),
        ("b", 1, 2),
        ("c", 1, None),
        ("d", 1, None),
    ]
    assert list_data_files(f"{table.path}/day=2") == unaffected_files
    assert not list_data_files(f"{tmp_path}/_state")


def test_merge_interrupted_during_partition_swap_loses_no_data(
    table, tmp_path, monkeypatch
):
    def fail_after_moving_old_partition(*_):
        Path(f"{table.path}/day=1").rename(tmp_path / "lost")
        raise KeyboardInterrupt

    upsert(table, ("a", 1, 1), ("b", 1, 1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            table_module, "overwrite_partitions", fail_after_moving_old_partition
        )
        upsert(table, ("a", 2, 1))
    upsert(table, ("c", 1, 2))
    upsert(table, ("a", 2, 1))
    upsert(table, ("c", 2, 2))
    assert collect_sorted_rows(table.read()) == [("a", 2, 1), ("b", 1, 1), ("c", 2, 2)]


def test_replace_clears_target_partitions_without_new_rows(spark, table):
    table.replace(make_df(spark, ("a", 1, 1), ("b", 1, 2), ("c", 1, None), ("d", 1, 3)))
    table.replace(make_df(spark, ("a", 2, 1)), ["1", "2", None])
    assert collect_sorted_rows(table.read()) == [("a", 2, 1), ("d", 1, 3)]


def test_full_replace_overwrites_rows_and_schema(spark, table):
    table.replace(make_df(spark, ("a", 1, 1)))
    table.replace(make_df(spark, ("b", 1, 2)).drop("version"))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    snapshot = Table(spark, str(tmp_path), "snapshot")
    snapshot.replace(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        snapshot.replace(
            spark.range(5).filter(F.assert_true(F.col("id") < 4, "on purpose").isNull())
        )
    assert collect_sorted_rows(snapshot.read()) == [(0,), (1,)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.replace(make_df(spark, ("a", 1, 1)))
    table.replace(make_df(spark, ("b", 1, 2)).withColumn("note", F.lit("new")), ["2"])
    assert collect_sorted_rows(table.read(), "key", "note") == [
        ("a", None),
        ("b", "new"),
    ]
    with pytest.raises(TypeError, match="note"):
        table.replace(make_df(spark, ("b", 1, 2)).withColumn("note", F.lit(1)), ["2"])


def test_append_missing_deduplicates_rows(spark, table):
    table.append_missing(make_df(spark, ("a", None, 1), ("a", None, 1)), ["1"])
    initial_files = list_data_files(table.path)
    table.append_missing(make_df(spark, ("a", None, 1), ("a", 1, 1)), ["1"])
    assert collect_sorted_rows(table.read()) == [("a", None, 1), ("a", 1, 1)]
    assert initial_files < list_data_files(table.path)


def test_append_ignores_task_output_from_interrupted_append(spark, table):
    stale_task_path = f"{table.path}/_temporary/0/task_202603250500_0001_m_000000"
    make_df(spark, ("a", 1, 1)).write.parquet(stale_task_path, partitionBy="day")
    table.append_missing(make_df(spark, ("a", 1, 1)), ["1"])
    assert collect_sorted_rows(table.read()) == [("a", 1, 1)]


def test_scratch_path_is_under_session_checkpoint_folder(spark):
    assert scratch_path(spark, "probe").startswith(get_checkpoint_folder(spark))


def test_cluster_without_checkpoint_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_splits_task_output_at_max_file_rows(spark, table, monkeypatch):
    monkeypatch.setattr("airledger.sources.partitions.MAX_FILE_ROWS", 4)
    rows = [("a", version, 1) for version in range(10)]
    table.replace(make_df(spark, *rows))
    assert collect_sorted_rows(
        table.read().groupBy(F.input_file_name()).count(), "count"
    ) == [(2,), (4,), (4,)]
    assert collect_sorted_rows(table.read()) == rows
