"""Repartition readings into bundles of related rows to improve compression.

Shuffling by the full key scatters a station's rows, so its code and attributes are written in full for nearly every
row, both in the shuffle and in the output files. A bundle holds one station's readings for one day whose start times
share the same minute and second. That is at most 24 distinct start times, regardless of reporting frequency.

The bundle ID is derived from the key, so adding it to a window or grouping key gives the same result with no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.domain import READING_KEY
from airledger.functions.columns import exact_column
from airledger.layers.names import BUNDLE
from airledger.operators.skew import PartitionStats, compute_partition_stats


def _with_bundle_id(readings: DataFrame) -> DataFrame:
    """Add the bundle ID. Readings with a null station code may span many stations, so they are hashed on the full key."""
    start_without_hour = F.overlay("time_from", F.lit(""), 12, 2)
    station_hash = F.when(
        F.col("station_eoi").isNotNull(), F.hash("station_eoi", start_without_hour)
    )
    return readings.withColumn(BUNDLE, station_hash.otherwise(F.hash(*READING_KEY)))


def _swap_hours_and_year(readings: DataFrame) -> DataFrame:
    """Swap the start and end hours with the start year, if both strings include an hour. A second call reverses it."""
    start, end = F.col("time_from"), F.col("time_to")
    hours = F.concat(start.substr(12, 2), end.substr(12, 2))
    swapped = {
        "time_from": F.overlay(
            start, F.concat(hours, start.substr(5, 7), start.substr(1, 2)), 1
        ),
        "time_to": F.overlay(end, start.substr(3, 2), 12),
    }
    has_hours = (F.length(start) > 13) & (F.length(end) > 13)
    return readings.withColumns(
        {
            name: F.when(has_hours, swapped[name]).otherwise(F.col(name))
            for name in swapped
        }
    )


def _repartition_by_bundle(readings: DataFrame) -> DataFrame:
    """Repartition by bundle ID. Rows in a bundle differ in value and hours, which compress best when adjacent.

    A shuffled row stores numbers before string data, so the value goes last and `time_from`, led by the hours, first.
    """
    column_order = sorted(
        readings.columns, key=lambda name: (name != "time_from", name == "value_double")
    )
    encoded = _swap_hours_and_year(readings).select(*map(exact_column, column_order))
    return _swap_hours_and_year(encoded.repartition(BUNDLE)).select(
        *map(exact_column, readings.columns)
    )


def measure_bundle_distribution(
    readings: DataFrame, partition_by: str
) -> PartitionStats:
    """Return the table partitions the readings belong to, and whether a shuffle by bundle would be balanced."""
    return compute_partition_stats(_with_bundle_id(readings), partition_by, [BUNDLE])


def bundle_readings(readings: DataFrame, is_balanced: bool = True) -> DataFrame:
    """Add the `BUNDLE` column and repartition by it unless the data is skewed.

    Skewed data is left to the next step's shuffle, where Spark can drop a hot key's duplicates on the map side.
    """
    keyed = _with_bundle_id(readings)
    return _repartition_by_bundle(keyed) if is_balanced else keyed


def bundle_unless_skewed(readings: DataFrame) -> DataFrame:
    """Check for skew, then apply `bundle_readings`. The check eagerly counts the rows per bundle."""
    keys = readings.select(*READING_KEY, F.lit(0).alias("whole"))
    return bundle_readings(readings, measure_bundle_distribution(keys, "whole").is_even)
