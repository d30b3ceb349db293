"""Analytics queries that read their inputs from a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics import daily, health, maps, revisions, selections, series
from airledger.domain import INDEX
from airledger.layers import gold, silver
from airledger.layers.snapshot import (
    LOCAL_ZONE,
    SNAPSHOT_CLOCK,
    read_current,
    read_current_values,
    read_latest_values,
)
from airledger.sources.inputs import (
    DASHBOARD_SELECTIONS,
    STATIONS,
    read_bronze,
    read_input,
)


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_index_series(read_current_values(spark, data_dir))


def _read_run_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.get_forecasts_per_run(read_bronze(spark, data_dir))


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one usable value per station, variable and hour, as input to the time series and spatial analyses."""
    return series.build_hourly_series(read_current_values(spark, data_dir))


def station_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide hourly KPI table with completeness, at station rather than network grain."""
    current = read_current_values(spark, data_dir)
    return gold.with_completeness(
        gold.hourly_peaks(
            current.filter(F.col("time_from_ts").isNotNull()), ["station_eoi"]
        )
    )


def station_local_daily(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return mean, peak and coverage per series and local calendar day, accounting for DST transitions."""
    return series.aggregate_by_local_day(station_series(spark, data_dir), zone)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing means over 8 and 24 hours, the standard averaging periods for air quality."""
    return series.with_rolling_means(station_series(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing hours in each series."""
    return series.find_gaps(station_series(spark, data_dir))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with gaps of up to six hours filled by linear interpolation."""
    return series.fill_short_gaps(station_series(spark, data_dir))


def series_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each series, since a single spike can determine the network-wide peak."""
    return series.detect_spikes(station_series(spark, data_dir))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's episodes of consecutive hours with poor air quality."""
    return series.find_exceedance_episodes(_index(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per series and UTC hour of day."""
    return series.compute_diurnal_profile(station_series(spark, data_dir))


def variable_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each pair of variables per station."""
    return series.compute_correlations(station_series(spark, data_dir))


def history_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the forecast history to the loads that changed a value."""
    return revisions.compact_unchanged_versions(
        silver.get_value_versions(read_bronze(spark, data_dir))
    )


def station_forecast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's forecast per station, variable and hour, with its change from the previous run."""
    return revisions.with_change(_read_run_forecasts(spark, data_dir))


def largest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest station forecast revisions per run and variable."""
    return revisions.get_largest_revisions(_read_run_forecasts(spark, data_dir))


def forecast_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revision magnitude and direction reversals per station, variable and target hour."""
    return revisions.compute_forecast_stability(_read_run_forecasts(spark, data_dir))


def lead_time_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast error against the final value, by variable and lead time."""
    return revisions.compute_error_by_lead_time(_read_run_forecasts(spark, data_dir))


def exceedance_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill metrics for forecasts of poor air quality, by lead time."""
    return revisions.compute_skill_by_lead_time(
        revisions.get_forecasts_per_run(read_bronze(spark, data_dir), [INDEX])
    )


def municipality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics at station, municipality and network level in one table."""
    return daily.rollup_daily_stats(
        gold.located_hourly_peaks(read_current(spark, data_dir, in_bundles=True))
    )


def daily_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by peak value per day and variable, with their previous day's rank."""
    return daily.rank_stations_by_daily_peak(station_series(spark, data_dir))


def guideline_exceedances(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count the days on which the forecast exceeds the health guideline, per station and pollutant."""
    return health.count_guideline_exceedances(station_series(spark, data_dir), zone)


def municipality_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Summarise the timing and extent of poor air quality per municipality over the next 24 hours."""
    return health.summarize_municipality_outlook(read_bronze(spark, data_dir), as_of)


def dashboard_selection_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest values for each recorded dashboard selection."""
    selections_df = read_input(spark, data_dir, DASHBOARD_SELECTIONS)
    return selections.summarize_selections(
        selections_df, read_latest_values(spark, data_dir, in_bundles=True)
    )


def selection_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time lookup for each dashboard selection, without leaking later forecasts."""
    selections_df = read_input(spark, data_dir, DASHBOARD_SELECTIONS)
    return selections.get_values_as_of_selection(
        selections_df, selections.build_selection_history(read_bronze(spark, data_dir))
    )


def map_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate map points into grid cells at three zoom levels."""
    return maps.summarize_grid_cells(
        read_latest_values(spark, data_dir, in_bundles=True)
    )
