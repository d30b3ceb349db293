"""Build and analyse hourly time series with one usable value per station, variable and hour.

Readings are aggregated to hourly grain first. Each series then has at most one row per hour,
regardless of its station's data volume, so window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.domain import INDEX, POOR_AIR_THRESHOLD, SERIES_KEY, VARIABLES
from airledger.functions import instants
from airledger.functions.instants import epoch_hour, from_epoch_hour, hour_start
from airledger.functions.numbers import is_finite, pearson
from airledger.layers import silver


def filter_known_series(readings: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Keep the readings of the given variables that have a non-null station code."""
    return readings.filter(
        F.col("station_eoi").isNotNull() & F.col("variable").isin(*variables)
    )


def is_usable() -> Column:
    """Return whether a cleaned reading has a finite value and a parseable interval of at most an hour."""
    return is_finite("value_double") & silver.AT_MOST_AN_HOUR.holds()


def build_hourly_series(
    current: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the maximum usable current value per station, variable and hour, ignoring station name and location changes."""
    usable = filter_known_series(current, variables).filter(is_usable())
    return usable.groupBy(*SERIES_KEY, hour_start("time_from_ts").alias("hour_ts")).agg(
        F.max("value_double").alias("value"), F.count("*").alias("n_readings")
    )


def build_index_series(current: DataFrame) -> DataFrame:
    """Return `station_eoi`, `hour_ts` and `value` of the air-quality index."""
    return build_hourly_series(current, [INDEX]).select(
        "station_eoi", "hour_ts", "value"
    )


def _peak_hour() -> Column:
    return F.min_by("hour_ts", F.struct(-F.col("value"), "hour_ts")).alias(
        "peak_hour_ts"
    )


def aggregate_by_local_day(series: DataFrame, zone: str) -> DataFrame:
    """Return mean, peak and coverage per series and calendar day in `zone`."""
    daily = series.groupBy(
        *SERIES_KEY, instants.local_date("hour_ts", zone).alias("local_date")
    ).agg(
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        _peak_hour(),
        F.count("*").alias("n_hours"),
    )
    return daily.withColumn(
        "hours_in_day", instants.hours_in_local_day("local_date", zone)
    )


def with_rolling_means(series: DataFrame, spans: Sequence[int] = (8, 24)) -> DataFrame:
    """Add a trailing mean and value count for each window length in `spans`, in hours, including the current hour."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    rolling_cols = []
    for hours in spans:
        rolling_window = series_window.rangeBetween(1 - hours, Window.currentRow)
        rolling_cols += [
            F.avg("value").over(rolling_window).alias(f"mean_{hours}h"),
            F.count("*").over(rolling_window).alias(f"n_{hours}h"),
        ]
    return series.withColumn("hour", epoch_hour("hour_ts")).select(
        *SERIES_KEY, "hour_ts", "value", *rolling_cols
    )


def _with_next_row(series: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    return series.withColumn("hour", epoch_hour("hour_ts")).withColumns(
        {
            "step": F.lead("hour").over(series_window) - F.col("hour"),
            "next_value": F.lead("value").over(series_window),
        }
    )


def find_gaps(series: DataFrame) -> DataFrame:
    """Return the ranges of missing hours between consecutive rows of each series."""
    rows_before_gaps = _with_next_row(series).filter("step > 1")
    return rows_before_gaps.select(
        *SERIES_KEY,
        from_epoch_hour(F.col("hour") + 1).alias("first_missing_ts"),
        from_epoch_hour(F.col("hour") + F.col("step") - 1).alias("last_missing_ts"),
        (F.col("step") - 1).alias("n_hours"),
    )


def fill_short_gaps(series: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate gaps of up to `max_hours`, flagging new rows with `is_filled`. Longer gaps are not filled."""
    n_to_fill = F.when(F.col("step") <= max_hours + 1, F.col("step") - 1).otherwise(0)
    exploded = _with_next_row(series).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), n_to_fill))
    )
    is_filled = F.col("ahead") > 0
    interpolated_value = F.col("value") + (
        F.col("next_value") - F.col("value")
    ) * F.col("ahead") / F.col("step")
    return exploded.select(
        *SERIES_KEY,
        from_epoch_hour(F.col("hour") + F.col("ahead")).alias("hour_ts"),
        F.when(is_filled, interpolated_value).otherwise(F.col("value")).alias("value"),
        is_filled.alias("is_filled"),
    )


def detect_spikes(series: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Return the values more than `threshold` median absolute deviations (`mad`) from their series' median."""
    series_window = Window.partitionBy(*SERIES_KEY)
    deviation = F.col("value") - F.col("median_value")
    return (
        series.withColumn("median_value", F.median("value").over(series_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(series_window))
        .filter((F.col("mad") > 0) & (F.abs(deviation) > threshold * F.col("mad")))
        .select(
            *SERIES_KEY,
            "hour_ts",
            "value",
            "median_value",
            "mad",
            F.try_divide(deviation, "mad").alias("score"),
        )
    )


def get_exceedance_hours(
    index_series: DataFrame, threshold: float = POOR_AIR_THRESHOLD
) -> DataFrame:
    """Return the hours at or above `threshold`, with a unique `episode` ID per station and sequence of consecutive hours."""
    row_number = F.row_number().over(
        Window.partitionBy("station_eoi").orderBy("hour_ts")
    )
    episode_id = F.concat_ws(":", epoch_hour("hour_ts") - row_number, "station_eoi")
    return index_series.filter(F.col("value") >= threshold).withColumn(
        "episode", episode_id
    )


def find_exceedance_episodes(
    index_series: DataFrame, threshold: float = POOR_AIR_THRESHOLD
) -> DataFrame:
    """Return each station's episodes of consecutive exceedance hours, with their duration and peak."""
    by_episode = get_exceedance_hours(index_series, threshold).groupBy(
        "station_eoi", "episode"
    )
    return by_episode.agg(
        F.min("hour_ts").alias("first_hour_ts"),
        F.max("hour_ts").alias("last_hour_ts"),
        F.count("*").alias("n_hours"),
        F.max("value").alias("peak_value"),
        _peak_hour(),
    ).drop("episode")


def compute_diurnal_profile(series: DataFrame) -> DataFrame:
    """Return the count, mean, median and maximum per series and UTC hour of day."""
    return series.groupBy(
        *SERIES_KEY, instants.hour_of_day("hour_ts").alias("hour_of_day")
    ).agg(
        F.count("*").alias("n_days"),
        F.avg("value").alias("mean_value"),
        F.median("value").alias("median_value"),
        F.max("value").alias("max_value"),
    )


def pivot_variables(
    series: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Pivot to one row per station and hour, with one column per variable."""
    pivot_cols = (
        F.max(F.when(F.col("variable") == name, F.col("value"))).alias(name)
        for name in variables
    )
    return series.groupBy("station_eoi", "hour_ts").agg(*pivot_cols)


def compute_correlations(
    series: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the Pearson correlation of each pair of variables per station, over the hours where both have a value."""
    pairs = (
        F.struct(
            F.lit(a).alias("variable_a"),
            F.lit(b).alias("variable_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(sorted(variables), 2)
    )
    paired_values = (
        pivot_variables(series, variables)
        .select("station_eoi", F.inline(F.array(*pairs)))
        .dropna()
    )
    return paired_values.groupBy("station_eoi", "variable_a", "variable_b").agg(
        F.count("*").alias("n_hours"),
        pearson(F.col("a"), F.col("b")).alias("correlation"),
    )
