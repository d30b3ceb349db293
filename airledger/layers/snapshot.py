"""Derive the layers for the named queries on demand from a data directory, which is a snapshot of a store.

Intermediate results are not materialized, so a variable filter is pushed down to the scan of the raw readings. Queries
that need every variable set `in_bundles`.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from airledger.layers import gold, silver
from airledger.sources.inputs import read_bronze

# Defaults for the named queries. Reference times are fixed so that snapshot results are reproducible.
SNAPSHOT_CLOCK = datetime(2026, 3, 31, 5, 30, tzinfo=timezone.utc)
CLOCK_AFTER_LANDING = datetime(2026, 3, 31, 23, 30, tzinfo=timezone.utc)
CLOCK_AFTER_POLLING = datetime(2026, 4, 1, 12, 30, tzinfo=timezone.utc)
POINT_IN_TIME_AS_OF = datetime(2026, 3, 29, 12, 0, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2026, 3, 30, tzinfo=timezone.utc)
LATE_LOAD_DATE = date(2026, 3, 29)
MAIN_MUNICIPALITY = "Vørnhavn"
LOCAL_ZONE = "Europe/Oslo"


def read_current(
    spark: SparkSession, data_dir: str, in_bundles: bool = False
) -> DataFrame:
    """Return the current reading for each key."""
    return silver.build_current_readings(read_bronze(spark, data_dir), in_bundles)


def read_current_values(
    spark: SparkSession, data_dir: str, in_bundles: bool = False
) -> DataFrame:
    """Return the current readings without station attributes, to avoid scanning and shuffling those columns."""
    return silver.build_current_readings(
        silver.select_value_columns(read_bronze(spark, data_dir)), in_bundles
    )


def read_latest_values(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_CLOCK,
    in_bundles: bool = False,
) -> DataFrame:
    """Return the dashboard's source table: the latest value and trend per series."""
    return gold.get_latest_with_trend(
        gold.located_hourly_peaks(read_current(spark, data_dir, in_bundles)), as_of
    )
