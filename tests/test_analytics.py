"""Tests for analytics and reports, using small inputs with hand-computed expected results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

import pytest

from airledger.analytics import daily, health, revisions, selections, series
from airledger.domain import OZONE, TOTAL_DUST
from airledger.layers import silver
from airledger.monitoring import polling, readings, stations
from airledger.sources.inputs import DASHBOARD_SELECTIONS, read_bronze, read_input
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_reading,
    collect_sorted_rows,
    utc,
)


def hour(offset: int) -> datetime:
    return utc("2026-03-25 00:00") + timedelta(hours=offset)


def make_hourly_rows(
    values: Iterable, station: str = "S1", variable: str = "AQI", first: int = 0
) -> list[tuple]:
    """Return time series rows for consecutive hours, skipping hours whose value is None."""
    return [
        (station, variable, hour(n), float(value))
        for n, value in enumerate(values, first)
        if value is not None
    ]


@pytest.fixture
def series_of(spark):
    schema = "station_eoi string, variable string, hour_ts timestamp, value double"
    return lambda *row_lists: spark.createDataFrame(
        [row for rows in row_lists for row in rows], schema
    )


def make_successive_runs(spark, values: Iterable):
    return make_bronze_df(
        spark,
        [make_reading(value, f"2026-03-25 0{n}:00") for n, value in enumerate(values)],
    )


def test_rolling_means_use_time_range_not_row_count(series_of):
    means = series.with_rolling_means(
        series_of(make_hourly_rows([1, 3, None, 8])), spans=[3]
    )
    assert collect_sorted_rows(means, "value", "mean_3h", "n_3h") == [
        (1, 1, 1),
        (3, 2, 2),
        (8, 5.5, 2),
    ]


def test_all_gaps_are_reported_and_only_short_gaps_are_filled(series_of):
    df = series_of(make_hourly_rows([1, None, None, 4, *[None] * 7, 9]))
    assert collect_sorted_rows(series.find_gaps(df), "first_missing_ts", "n_hours") == [
        (hour(1), 2),
        (hour(4), 7),
    ]
    assert collect_sorted_rows(
        series.fill_short_gaps(df).filter("is_filled"), "hour_ts", "value"
    ) == [(hour(1), 2), (hour(2), 3)]


def test_spike_detection_uses_exclusive_threshold_and_skips_flat_series(series_of):
    spikes = series.detect_spikes(
        series_of(
            make_hourly_rows([2, 9, 9, 10, 10, 10, 11, 11, 19]),
            make_hourly_rows([5, 5, 5, 900], "flat"),
        )
    )
    assert collect_sorted_rows(spikes, "station_eoi", "value", "score") == [
        ("S1", 19, 9)
    ]


def test_episodes_split_on_missing_hour_but_not_at_midnight(series_of):
    episodes = series.find_exceedance_episodes(
        series_of(make_hourly_rows([3, 4, 4, None, 5, 2.9], first=22))
    )
    assert collect_sorted_rows(
        episodes, "first_hour_ts", "n_hours", "peak_hour_ts"
    ) == [
        (hour(22), 3, hour(23)),
        (hour(26), 1, hour(26)),
    ]


def test_dst_start_day_is_complete_with_23_hours(series_of):
    days = series.aggregate_by_local_day(
        series_of(make_hourly_rows([1] * 24, first=4 * 24 - 1)), "Europe/Oslo"
    )
    assert collect_sorted_rows(days, "local_date", "n_hours", "hours_in_day") == [
        (date(2026, 3, 29), 23, 23),
        (date(2026, 3, 30), 1, 24),
    ]


def test_previous_day_rank_can_be_outside_top_k(series_of):
    previous_day = [
        make_hourly_rows([value], station)
        for station, value in {"A": 5, "B": 2, "C": 2}.items()
    ]
    ranked = daily.rank_stations_by_daily_peak(
        series_of(
            *previous_day,
            make_hourly_rows([9], "C", first=24),
            make_hourly_rows([8], "D", first=24),
        ),
        k=2,
    )
    assert collect_sorted_rows(
        ranked.filter("date = '2026-03-26'"), "station_eoi", "prev_place"
    ) == [("C", 3), ("D", None)]


def test_guideline_exceedances_skip_low_coverage_days_and_use_max_8h_mean_for_ozone(
    series_of,
):
    dust = make_hourly_rows([46] * 24 + [45] * 24 + [99] * 17, variable=TOTAL_DUST)
    ozone = make_hourly_rows([20] * 8 + [101] * 8 + [20] * 8, variable=OZONE)
    exceedances = health.count_guideline_exceedances(series_of(dust, ozone), "UTC")
    assert collect_sorted_rows(
        exceedances, "variable", "n_days", "n_days_above", "highest_level"
    ) == [
        (OZONE, 1, 1, 101),
        (TOTAL_DUST, 2, 1, 46),
    ]


def test_outlook_starts_at_next_hour(spark):
    values = {"S1": [9, 2, 3, 4, 9], "S2": [9, 1, 1, 3, 9]}
    rows = [
        make_reading(value, at=hour(n).isoformat(), station_eoi=code, kommune="K")
        for code in values
        for n, value in enumerate(values[code])
    ]
    outlook = health.summarize_municipality_outlook(
        make_bronze_df(spark, rows), utc("2026-03-25 00:59"), hours=3
    )
    assert collect_sorted_rows(outlook) == [("K", 3, 4, hour(3), 2, hour(2), 2)]


def test_unchanged_runs_do_not_count_as_reversals(spark):
    stability = revisions.compute_forecast_stability(
        revisions.get_forecasts_per_run(
            make_successive_runs(spark, [1, 3, 3, 2, 2, 1, 4])
        )
    )
    assert collect_sorted_rows(
        stability, "n_runs", "spread", "total_change", "n_reversals"
    ) == [(7, 3, 7, 2)]


def test_compaction_merges_only_consecutive_unchanged_versions(spark):
    compacted = revisions.compact_unchanged_versions(
        silver.build_reading_history(
            make_successive_runs(spark, [1, 1, None, None, None, 1])
        )
    )
    assert collect_sorted_rows(
        compacted, "valid_from", "valid_to", "value_double", "prev_value", "n_versions"
    ) == [
        (hour(0), hour(2), 1, None, 2),
        (hour(2), hour(5), None, 1, 3),
        (hour(5), None, 1, None, 1),
    ]


def test_stale_overwrite_is_reported_until_newer_run_is_loaded(spark):
    rows = [
        make_reading(2, "2026-03-25 02:00"),
        make_reading(1, "2026-03-25 03:00", ingested_at_utc="2026-03-25T01:00:00Z"),
    ]
    overwrites_before, overwrites_after = (
        readings.find_stale_overwrites(
            silver.build_reading_history(make_bronze_df(spark, loaded_rows))
        )
        for loaded_rows in (rows, [*rows, make_reading(4, "2026-03-25 04:00")])
    )
    assert collect_sorted_rows(
        overwrites_before, "run_ts", "value_double", "newest_run_ts", "newest_value"
    ) == [(hour(1), 1, hour(2), 2)]
    assert overwrites_after.isEmpty()


def test_skipped_run_changes_station_coverage_but_not_metadata_version(spark):
    codes_by_run = {0: "AB", 1: "A", 2: "BC"}
    rows = [
        make_reading(1, f"2026-03-25 0{run}:00", station_eoi=code)
        for run, codes in codes_by_run.items()
        for code in codes
    ]
    coverage = collect_sorted_rows(
        polling.coverage_by_run(make_bronze_df(spark, rows)),
        "first_ingest_ts",
        "n_lost",
        "n_gained",
    )
    assert coverage == [(hour(0), None, None), (hour(1), 1, 0), (hour(2), 1, 2)]
    metadata_history = stations.build_metadata_history(make_bronze_df(spark, rows))
    assert collect_sorted_rows(metadata_history, "station_eoi", "n_runs") == [
        ("A", 2),
        ("B", 2),
        ("C", 1),
    ]


def test_as_of_selection_values_match_for_full_and_pruned_history(spark, awkward_dir):
    bronze = read_bronze(spark, awkward_dir)
    selections_df = read_input(spark, awkward_dir, DASHBOARD_SELECTIONS)
    histories = (
        silver.build_reading_history(bronze),
        selections.build_selection_history(bronze),
    )
    assert_same_rows(
        *(
            selections.get_values_as_of_selection(selections_df, history)
            for history in histories
        )
    )
