"""Queries for cleaned readings, time travel and dashboard widgets, computed directly from a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.domain import INDEX, READING_KEY
from airledger.layers import dashboard, silver
from airledger.layers.snapshot import (
    MAIN_MUNICIPALITY,
    POINT_IN_TIME_AS_OF,
    read_latest_values,
)
from airledger.layers.stations import plan_requests
from airledger.sources.inputs import STATIONS, read_bronze, read_input


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a polling run: one request per registry record and variable."""
    return plan_requests(read_input(spark, data_dir, STATIONS))


def silver_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that pass the drop rules, with typed columns and a record hash."""
    return silver.clean_readings(read_bronze(spark, data_dir))


def forecast_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = POINT_IN_TIME_AS_OF
) -> DataFrame:
    """Return the forecast versions that were current in the store at `moment`."""
    versions = silver.get_readings_as_of(
        silver.select_value_columns(read_bronze(spark, data_dir)), moment
    )
    return versions.select(
        *READING_KEY, "valid_from", "valid_to", "value_double", "ingested_at_utc"
    )


def dashboard_map_points(
    spark: SparkSession,
    data_dir: str,
    variable: str = INDEX,
    kommune: str | None = None,
) -> DataFrame:
    """Return one map point per station, with its latest value and trend."""
    return dashboard.get_map_points(
        dashboard.select_points(read_latest_values(spark, data_dir), variable, kommune)
    )


def dashboard_station_totals(
    spark: SparkSession,
    data_dir: str,
    variable: str = INDEX,
    kommune: str | None = None,
) -> DataFrame:
    """Sum the latest values per municipality, hour and station name."""
    return dashboard.compute_station_totals(
        dashboard.select_points(read_latest_values(spark, data_dir), variable, kommune)
    )


def dashboard_top_stations(
    spark: SparkSession,
    data_dir: str,
    variable: str = INDEX,
    kommune: str | None = None,
) -> DataFrame:
    """Return bar chart data for the top ten station names by sum of latest values."""
    return dashboard.get_top_stations(
        dashboard.select_points(read_latest_values(spark, data_dir), variable, kommune)
    )


def dashboard_variable_facet(
    spark: SparkSession, data_dir: str, kommune: str | None = MAIN_MUNICIPALITY
) -> DataFrame:
    """List the variable filter options, with station counts for the selected municipality."""
    return dashboard.compute_variable_facet(
        read_latest_values(spark, data_dir, in_bundles=True), kommune
    )


def dashboard_municipality_facet(
    spark: SparkSession, data_dir: str, variable: str = INDEX
) -> DataFrame:
    """List the municipality filter options, with station counts for the selected variable."""
    return dashboard.compute_municipality_facet(
        read_latest_values(spark, data_dir, in_bundles=True), variable
    )
