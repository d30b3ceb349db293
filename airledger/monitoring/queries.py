"""Monitoring report queries that read their inputs from a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics.series import build_hourly_series
from airledger.layers import silver
from airledger.layers.snapshot import (
    SNAPSHOT_CLOCK,
    read_current_values,
    read_latest_values,
)
from airledger.layers.stations import flatten_stations
from airledger.monitoring import polling, readings, sketches, stations
from airledger.plans.queries import station_registry_refresh
from airledger.sources.inputs import (
    FORECAST_RESPONSES,
    LANDING_LINES,
    STATIONS,
    read_bronze,
    read_input,
)
from airledger.sources.store import Store


def request_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's planned requests that received no usable response and must be retried."""
    responses = read_input(spark, data_dir, FORECAST_RESPONSES)
    return polling.requests_to_retry(responses, read_input(spark, data_dir, STATIONS))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, corrupt lines, duplicate deliveries and arrival delay of each landing file."""
    return polling.audit_files(read_input(spark, data_dir, LANDING_LINES))


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, valid values, loads and stations lost or gained in each polling run."""
    return polling.coverage_by_run(read_bronze(spark, data_dir))


def silver_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merge metrics for each load into the current table."""
    return readings.compute_merge_metrics(read_bronze(spark, data_dir))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw timestamps and values that fail to parse and silently become null during cleaning."""
    return readings.parse_failures(read_bronze(spark, data_dir))


def interval_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current readings that the gold tables' interval rules include or exclude."""
    return readings.interval_lengths(read_current_values(spark, data_dir))


def respelled_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate forecasts caused by the same timestamps arriving in different formats."""
    return readings.find_time_format_duplicates(read_current_values(spark, data_dir))


def late_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current forecasts where late-arriving data from an older run overwrote newer values."""
    return readings.find_stale_overwrites(
        silver.get_value_versions(read_bronze(spark, data_dir))
    )


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stations that a registry refresh adds, removes, renames, moves or reassigns to a new municipality."""
    old_registry = flatten_stations(read_input(spark, data_dir, STATIONS))
    return stations.compare_registries(
        old_registry, station_registry_refresh(spark, data_dir)
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered stations with no readings, and reporting stations missing from the registry."""
    return stations.reconcile_registry(
        read_input(spark, data_dir, STATIONS), read_bronze(spark, data_dir)
    )


def station_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each station's name, location and municipality history, which the registry does not retain."""
    return stations.build_metadata_history(read_bronze(spark, data_dir))


def stale_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Find map points that show a stale or null value, since the latest values have no age limit."""
    latest = read_latest_values(spark, data_dir, as_of, in_bundles=True)
    return stations.stale_points(latest, read_input(spark, data_dir, STATIONS), as_of)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's median and upper percentiles, per day and over the whole period."""
    return sketches.value_quantiles(
        build_hourly_series(read_current_values(spark, data_dir))
    )


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per load date and use them to estimate the growth of the silver tables."""
    table = Store.in_scratch(spark).table("quality", "daily_key_sketches", "load_date")
    table.replace(sketches.daily_key_sketches(read_bronze(spark, data_dir)))
    return sketches.key_growth(table.read())


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that account for an estimated 5% or more of a load's rows."""
    return sketches.heavy_hitter_stations(read_bronze(spark, data_dir))
