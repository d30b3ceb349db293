"""Tests for the silver, gold and dashboard layers, using small inputs with hand-computed expected results."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from airledger.layers import dashboard, gold, silver
from airledger.layers.bronze import with_load_time
from airledger.operators.rules import failing_rows, passing_rows, rule_counts
from airledger.operators.versions import valid_at
from airledger.sources.inputs import read_bronze
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_reading,
    collect_sorted_rows,
    utc,
)


def test_with_load_time_adds_processing_time_to_any_dataframe(spark):
    assert (
        with_load_time(spark.range(3), column="loaded_at")
        .filter("loaded_at IS NOT NULL")
        .count()
        == 3
    )


def test_cleaning_casts_types_and_adds_record_hash(spark):
    bronze = make_bronze_df(spark, [make_reading("42", time_to="2026-03-25T11:00:00Z")])
    expected_hash = hashlib.sha256(
        b"2026-03-25T10:00:00Z||2026-03-25T11:00:00Z||AQI||S1"
    ).hexdigest()
    assert collect_sorted_rows(
        silver.clean_readings(bronze),
        "time_from_ts",
        "time_to_ts",
        "value_double",
        "record_hash",
    ) == [(utc("2026-03-25 10:00"), utc("2026-03-25 11:00"), 42.0, expected_hash)]


def test_cleaning_keeps_unparseable_rows_and_unknown_columns(spark):
    rows = [
        make_reading("high", at="soon"),
        make_reading(1, at=None),
        make_reading(1, variable=None),
    ]
    bronze = make_bronze_df(spark, rows).withColumn("units", F.lit("ppb"))
    cleaned = silver.clean_readings(bronze)
    assert set(bronze.columns) - set(cleaned.columns) == {"value"}
    assert collect_sorted_rows(
        cleaned, "time_from", "time_from_ts", "value_double", "units"
    ) == [("soon", None, None, "ppb")]


def test_rule_evaluating_to_null_counts_as_failure(spark):
    df = spark.createDataFrame([(1, 5), (1, -1), (1, None)], "load int, v int")
    rules = {"present": "v IS NOT NULL", "positive": "v > 0"}
    assert collect_sorted_rows(passing_rows(df, rules), "v") == [(5,)]
    assert collect_sorted_rows(failing_rows(df, rules), "failed_rules") == [
        (["positive"],),
        (["present", "positive"],),
    ]
    assert collect_sorted_rows(rule_counts(df, rules, ["load"])) == [
        (1, "positive", 1, 2, 2),
        (1, "present", 2, 1, 2),
    ]


def test_current_readings_use_latest_load_even_if_value_is_null(spark):
    rows = [make_reading(9, "2026-03-25 05:00"), make_reading(None, "2026-03-25 06:00")]
    assert collect_sorted_rows(
        silver.build_current_readings(make_bronze_df(spark, rows)), "value_double"
    ) == [(None,)]


def test_unknown_columns_of_any_type_are_final_tiebreakers(spark):
    map_col = F.create_map(F.lit("k"), F.col("n"))
    bronze = make_bronze_df(spark, [make_reading(1)]).withColumn(
        "n", F.explode(F.lit([2, 3, 1]))
    )
    current = silver.build_current_readings(
        bronze.withColumn("odd.name", map_col).drop("n")
    )
    assert collect_sorted_rows(current.select(F.col("`odd.name`")["k"])) == [(3,)]


def test_history_creates_one_version_per_load_and_ignores_duplicates(spark):
    t1 = "2026-03-25 01:00"
    t2 = "2026-03-25 02:00"
    t3 = "2026-03-25 03:00"
    bronze = make_bronze_df(
        spark,
        [
            make_reading(10, t1),
            make_reading(12, t3),
            make_reading(10, t2),
            make_reading(12, t3),
        ],
    )
    assert collect_sorted_rows(
        silver.build_reading_history(bronze), "valid_from", "valid_to", "value_double"
    ) == [
        (utc(t1), utc(t2), 10.0),
        (utc(t2), utc(t3), 10.0),
        (utc(t3), None, 12.0),
    ]


def test_time_travel_returns_history_rows_valid_at_timestamp(spark, awkward_dir):
    bronze = read_bronze(spark, awkward_dir)
    as_of = utc("2026-03-29 12:00")
    expected = silver.build_reading_history(bronze).filter(valid_at(F.lit(as_of)))
    assert_same_rows(silver.get_readings_as_of(bronze, as_of), expected)


def test_each_gold_table_has_its_own_interval_rule(spark):
    values_by_end = {
        "25T10:00:00": 1,
        "25T10:59:59": 2,
        "25T09:00:00": 3,
        "25T11:00:00": 4,
        "26T10:00:00": 8,
    }
    rows = [
        make_reading(value, time_to=f"2026-03-{end}Z")
        for end, value in values_by_end.items()
    ] + [make_reading(16, time_to=None)]
    bronze = make_bronze_df(spark, rows)
    current = silver.build_current_readings(bronze)
    assert collect_sorted_rows(gold.hourly_peaks(current), "AQI") == [(16.0,)]
    assert collect_sorted_rows(gold.located_hourly_peaks(current), "value") == [(4.0,)]
    assert collect_sorted_rows(
        gold.forecast_changes(silver.build_reading_history(bronze)), "value_double"
    ) == [(3.0,)]
    assert collect_sorted_rows(
        gold.daily_averages(current), "avg_value", "n_values"
    ) == [(2.0, 3)]
    assert collect_sorted_rows(
        gold.daily_averages(current, intervals=silver.AT_MOST_AN_HOUR), "avg_value"
    ) == [(2.5,)]


def test_hourly_kpis_pivot_to_one_row_and_list_missing_metrics(spark):
    rows = [
        make_reading(4, "2026-03-25 10:00", "2026-03-25T10:15:00Z"),
        make_reading(
            "NaN",
            "2026-03-25 09:00",
            "2026-03-25T10:30:00Z",
            variable="pm25_concentration",
        ),
        make_reading(
            31, "2026-03-25 09:00", "2026-03-25T10:45:00Z", variable="no2_concentration"
        ),
    ]
    kpis = gold.with_completeness(
        gold.hourly_peaks(silver.build_current_readings(make_bronze_df(spark, rows)))
    )
    assert collect_sorted_rows(
        kpis,
        "hour_ts",
        "AQI",
        "no2_concentration",
        "is_prediction",
        "missing_metrics",
        "is_complete",
    ) == [
        (
            utc("2026-03-25 10:00"),
            4.0,
            31.0,
            False,
            ["pm10_concentration", "o3_concentration"],
            False,
        )
    ]


def test_hourly_peaks_accept_string_timestamps_and_missing_station_column(spark):
    rows = [("2026-03-25 10:20:00Z", "AQI", 2.0, "2026-03-25 09:00:00Z")]
    current = spark.createDataFrame(
        rows, ["time_from_ts", "variable", "value_double", "_ingest_ts"]
    )
    peaks = gold.hourly_peaks(current)
    assert collect_sorted_rows(peaks, "hour_ts", "AQI", "is_prediction") == [
        (utc("2026-03-25 10:00"), 2.0, True)
    ]


def test_forecast_changes_compare_with_previous_load_even_if_value_is_null(spark):
    rows = [
        make_reading(value, f"2026-03-25 0{load_hour}:00")
        for load_hour, value in enumerate([0, 5, 4, None, -2, -1])
    ]
    changes = gold.forecast_changes(
        silver.build_reading_history(make_bronze_df(spark, rows))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            changes, "forecast_run_ts", "prev_value", "delta", "pct_change"
        )
    ] == [
        (None, None, None),
        (0.0, 5.0, None),
        (5.0, -1.0, -0.2),
        (4.0, None, None),
        (None, None, None),
        (-2.0, 1.0, -0.5),
    ]


def test_gold_tables_can_be_grouped_by_station(spark):
    bronze = make_bronze_df(
        spark, [make_reading(1), make_reading(5, "2026-03-25 06:00", station_eoi="S2")]
    )
    averages = gold.daily_averages(
        silver.build_current_readings(bronze), by=["station_eoi"]
    )
    changes = gold.forecast_changes(
        silver.build_reading_history(bronze), by=["station_eoi"]
    )
    assert collect_sorted_rows(averages, "station_eoi", "avg_value") == [
        ("S1", 1.0),
        ("S2", 5.0),
    ]
    assert collect_sorted_rows(changes, "station_eoi", "prev_value") == [
        ("S1", None),
        ("S2", None),
    ]


def test_latest_with_trend_respects_as_of_time_and_flat_tolerance(spark):
    values_by_time = {
        "2020-01-01T10:00:00Z": 1.0,
        "2020-01-05T10:00:00Z": 1.5,
        "2999-01-01T10:00:00Z": 9.0,
    }
    bronze = make_bronze_df(
        spark, [make_reading(value, at=ts) for ts, value in values_by_time.items()]
    )
    peaks = gold.located_hourly_peaks(silver.build_current_readings(bronze))
    assert collect_sorted_rows(gold.get_latest_with_trend(peaks), "value", "trend") == [
        (1.5, "Increasing")
    ]
    assert collect_sorted_rows(
        gold.get_latest_with_trend(peaks, flat_within=0.5), "value", "trend"
    ) == [(1.5, "Flat")]
    assert collect_sorted_rows(
        gold.get_latest_with_trend(peaks, utc("2020-01-05 09:59")), "value", "trend"
    ) == [(1.0, "No trend")]
    assert (
        collect_sorted_rows(gold.get_latest_with_trend(peaks, utc("2019-01-01 00:00")))
        == []
    )


def test_municipality_filter_uses_current_station_location(spark):
    rows = [
        make_reading(1, kommune="Old"),
        make_reading(2, at="2026-03-25T11:00:00Z", kommune="New"),
    ]
    peaks = gold.located_hourly_peaks(
        silver.build_current_readings(make_bronze_df(spark, rows))
    )
    latest = gold.get_latest_with_trend(peaks, utc("2026-03-26 00:00"))
    assert collect_sorted_rows(dashboard.select_points(latest, "AQI", "Old")) == []
    assert collect_sorted_rows(
        dashboard.select_points(latest, "AQI", "New"), "value", "delta"
    ) == [(2.0, 1.0)]


def test_top_stations_sum_by_name_and_break_ties_by_name(spark):
    points = [
        ("Torget", 2.0),
        ("Torget", 1.0),
        ("Åsen", 3.0),
        (None, 3.0),
        ("Kaia", None),
        ("Brua", 4.0),
    ]
    selected = spark.createDataFrame(points, "station_name string, value double")
    selected = selected.withColumns(
        {"kommune": F.lit("K"), "hour_ts": F.lit(utc("2026-03-25 10:00"))}
    )
    assert collect_sorted_rows(
        dashboard.get_top_stations(selected, k=4),
        "bar_rank",
        "station_name",
        "total_value",
    ) == [
        (1, "Brua", 4.0),
        (2, "Torget", 3.0),
        (3, "Åsen", 3.0),
        (4, None, 3.0),
    ]
