"""Tests for partition sizing: larger inputs increase the task count, not the task size."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from airledger.cli import get_named_queries
from airledger.layers import silver
from airledger.sources import files, inputs, sizing
from tests.support import assert_same_rows, query_expected_rows
from tests.test_physical_plans import get_physical_plan
from tests.test_sql_agreement import STATEMENTS

FULL_SCAN_QUERIES = [
    "dashboard_municipality_facet",
    "dashboard_variable_facet",
    "map_cell_summary",
    "municipality_rollup",
    "gold_incremental_refresh",
    "dashboard_selection_answers",
    "geo_latest_with_trend",
    "forecast_changes_hourly",
    "gold_daily_avg",
    "gold_hourly",
    "gold_kpis",
]


@pytest.fixture
def bronze_path(spark, awkward_dir, monkeypatch) -> str:
    """Return the bronze readings path, with TASK_BYTES patched to a quarter of the data size."""
    path = f"{awkward_dir}/bronze_readings.parquet"
    monkeypatch.setattr(sizing, "TASK_BYTES", files.total_bytes(spark, path) // 4)
    return path


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_municipality_facet",
        "dashboard_variable_facet",
        "geo_hourly",
        "map_cell_summary",
        "municipality_rollup",
        "gold_incremental_refresh",
        "dashboard_selection_answers",
        "geo_latest_with_trend",
        "selection_point_in_time",
        "forecast_changes_hourly",
        "gold_daily_avg",
        "gold_hourly",
    ],
)
def test_large_input_is_split_across_tasks_with_same_result(
    spark, awkward_dir, bronze_path, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    assert_same_rows(
        get_named_queries()[name](session, awkward_dir),
        query_expected_rows(awkward_dir, *STATEMENTS[name]),
    )
    assert session.read.parquet(bronze_path).rdd.getNumPartitions() >= 4
    assert int(session.conf.get("spark.sql.shuffle.partitions")) >= 8


def test_tuning_preserves_finer_partition_settings(spark, bronze_path):
    session = spark.newSession()
    finer_settings = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.shuffle.partitions": "500",
    }
    for name, value in finer_settings.items():
        session.conf.set(name, value)
    sizing.tune_partition_sizes(session, bronze_path)
    assert {name: session.conf.get(name) for name in finer_settings} == finer_settings


def test_small_input_leaves_settings_unchanged(spark, awkward_dir):
    session = spark.newSession()
    settings = dict(session.conf.getAll)
    sizing.tune_partition_sizes(session, f"{awkward_dir}/bronze_readings.parquet")
    assert dict(session.conf.getAll) == settings


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def large_row_group(spark, bronze_path, monkeypatch):
    """Return readings stored in a single row group, with TASK_ROWS patched to a third of the row count."""
    readings = spark.read.parquet(bronze_path)
    monkeypatch.setattr(sizing, "TASK_ROWS", readings.count() // 3)
    return readings


def test_large_row_group_is_split_into_small_tasks_without_data_loss(
    spark, awkward_dir, large_row_group
):
    readings = inputs.read_bronze(spark.newSession(), awkward_dir)
    assert max_partition_rows(readings) <= sizing.TASK_ROWS
    assert_same_rows(readings, large_row_group)


@pytest.mark.parametrize("name", FULL_SCAN_QUERIES)
def test_scan_tasks_are_small_and_do_not_sort(
    spark, awkward_dir, large_row_group, name
):
    with (
        patch.object(
            silver, "accepted_readings", wraps=silver.accepted_readings
        ) as accepted_readings_spy,
        patch.object(
            silver, "latest_rows", wraps=silver.latest_rows
        ) as latest_rows_spy,
    ):
        result = get_named_queries()[name](spark.newSession(), awkward_dir)
    assert (
        max_partition_rows(accepted_readings_spy.call_args_list[0].args[0])
        <= sizing.TASK_ROWS
    )
    assert (
        "Sort "
        not in get_physical_plan(
            silver.latest_rows(*latest_rows_spy.call_args_list[0].args)
        ).rpartition("Exchange")[2]
    )
    assert_same_rows(result, query_expected_rows(awkward_dir, *STATEMENTS[name]))


def test_highly_compressed_input_is_split_by_row_count(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    path = f"{tmp_path}/bronze_readings.parquet"
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.range(12_000, numPartitions=12).selectExpr(
        "'AQI' AS variable"
    ).write.parquet(path)
    monkeypatch.setattr(sizing, "TASK_BYTES", files.total_bytes(spark, path) // 2)
    monkeypatch.setattr(sizing, "TASK_ROWS", 1000)
    readings = inputs.read_bronze(session, str(tmp_path))
    assert (readings.count(), max_partition_rows(readings)) == (12_000, 1000)
    assert all(path in file for file in readings.inputFiles())
    assert session.conf.get("spark.sql.shuffle.partitions") == "24"


def test_large_batch_into_small_store_increases_shuffle_partitions(
    spark, awkward_dir, monkeypatch
):
    session = spark.newSession()
    name = "gold_incremental_refresh"
    session.conf.set("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(
        sizing,
        "TASK_ROWS",
        inputs.read_input(spark, awkward_dir, inputs.LANDING_LINES).count() // 4,
    )
    assert_same_rows(
        get_named_queries()[name](session, awkward_dir),
        query_expected_rows(awkward_dir, *STATEMENTS[name]),
    )
    assert int(session.conf.get("spark.sql.shuffle.partitions")) >= 4
