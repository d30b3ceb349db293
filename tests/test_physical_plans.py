"""Tests for physical plan properties that determine whether queries scale to large and skewed data."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from airledger.cli import get_named_queries
from airledger.layers import gold, silver
from airledger.operators.ranking import number_rows
from airledger.sources import scratch
from airledger.sources.inputs import read_bronze
from airledger.sources.scratch import materialize
from tests.support import collect_sorted_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def query_plan(spark, small_dir):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return lambda name: get_physical_plan(get_named_queries()[name](session, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_selection_answers",
        "dashboard_top_stations",
        "landing_file_audit",
        "request_manifest",
        "request_retry_list",
        "selection_point_in_time",
        "variable_correlation",
    ],
)
def test_plan_has_no_keyless_joins_broadcasts_or_python_udfs(query_plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|EvalPython", query_plan(name)
    )


def count_exploded_broadcasts(node, is_broadcast: bool = False) -> int:
    """Count the Generate nodes whose output is broadcast without being aggregated first."""
    name = node.nodeName()
    is_broadcast = name == "BroadcastExchange" or (
        is_broadcast and "Aggregate" not in name
    )
    children = [node.children().apply(n) for n in range(node.children().size())]
    children = [node.executedPlan()] if name == "AdaptiveSparkPlan" else children
    return (is_broadcast and name == "Generate") + sum(
        count_exploded_broadcasts(child, is_broadcast) for child in children
    )


def test_spark_broadcasts_exploded_rows_by_default(spark):
    exploded = spark.range(10).select(F.explode(F.sequence(F.lit(0), "id")).alias("id"))
    assert (
        count_exploded_broadcasts(
            spark.range(10**9).join(exploded, "id")._jdf.queryExecution().executedPlan()
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_selection_answers",
        "request_retry_list",
        "selection_point_in_time",
    ],
)
def test_no_step_broadcasts_exploded_rows(spark, small_dir, name):
    with patch.object(scratch, "_stored", wraps=scratch._stored) as stored_spy:
        result = get_named_queries()[name](spark, small_dir)
    steps = [result, *(call.args[0] for call in stored_spy.call_args_list)]
    assert not any(
        count_exploded_broadcasts(step._jdf.queryExecution().executedPlan())
        for step in steps
    )


@pytest.mark.parametrize(
    "name", ["station_series", "forecast_as_of", "dashboard_map_points"]
)
def test_readings_are_deduplicated_before_first_shuffle(query_plan, name):
    scan_stages = [
        part.partition("FileScan")[0]
        for part in query_plan(name).split("Exchange")
        if "Scan" in part
    ]
    assert re.search(r"WindowGroupLimit .* Partial", scan_stages[0])
    assert all(
        re.search(r"WindowGroupLimit .* Partial|Aggregate.*partial_", stage)
        for stage in scan_stages
    )


def test_dashboard_variable_filter_is_pushed_down(query_plan):
    assert "EqualTo(variable,AQI)" in query_plan("dashboard_map_points")


def test_series_query_prunes_station_name_column(query_plan):
    assert "station_name" not in query_plan("rolling_means")


def test_timestamps_and_json_are_parsed_once(query_plan):
    assert query_plan("station_series").count("regexp_extract(time_from") == 1
    with patch.object(scratch, "_stored", wraps=scratch._stored) as stored_spy:
        audit_plan = query_plan("landing_file_audit")
    assert (
        "".join(
            [
                audit_plan,
                *(
                    get_physical_plan(call.args[0])
                    for call in stored_spy.call_args_list
                ),
            ]
        ).count("from_json(")
        == 1
    )
    assert "Window" not in audit_plan


def test_outlook_filters_hours_before_first_shuffle(query_plan):
    scan_stage = query_plan("municipality_outlook").rpartition("Exchange")[2]
    assert re.search(r"Filter .*hour_ts >= 2026-03-31", scan_stage)
    assert "EqualTo(variable,AQI)" in scan_stage


def test_wide_hourly_table_requires_one_shuffle(spark, small_dir):
    current = materialize(silver.build_current_readings(read_bronze(spark, small_dir)))
    assert (
        get_physical_plan(gold.with_completeness(gold.hourly_peaks(current))).count(
            "Exchange"
        )
        == 1
    )


def test_global_row_numbering_avoids_single_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered = number_rows(session.range(1000).repartition(5), [F.desc("id")])
    assert collect_sorted_rows(numbered) == [(n, 1000 - n) for n in range(1000)]
    assert len(numbered.inputFiles()) > 1
