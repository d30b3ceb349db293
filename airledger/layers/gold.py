"""Gold layer: hourly and daily aggregates, forecast revisions and the latest values per station.

The default interval filters intentionally differ: the wide hourly table accepts all intervals, the map
tables accept up to an hour, and daily averages and revisions accept only those under an hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.domain import (
    LOAD_TIME,
    REQUIRED_VARIABLES,
    SERIES_KEY,
    STATION_ATTRIBUTES,
    VARIABLES,
)
from airledger.functions.instants import hour_start, timestamp_literal, utc_date
from airledger.functions.numbers import DECREASING, trend_label
from airledger.layers.silver import AT_MOST_AN_HOUR, UNDER_AN_HOUR, IntervalRule
from airledger.operators.ranking import top_per_group

# Maximum absolute change that still counts as a flat trend.
FLAT_TREND_TOLERANCE = 1e-3

# A renamed or relocated station can have two rows in the same hour, so the ordering needs tie-breakers.
_SERIES_ORDER = ("hour_ts", "value", *STATION_ATTRIBUTES)


def hourly_peaks(
    current: DataFrame, by: Sequence[str] = (), variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Pivot to one row per hour and optional `by` columns, with the maximum of each variable.

    An hour is a prediction if it starts after the latest load time of its readings. Unparseable start times are
    grouped under a null hour. Conditional aggregation needs one shuffle, whereas `pivot` would need two.
    """
    peak_exprs = [
        F.max(F.when(F.col("variable") == name, F.col("value_double"))).alias(name)
        for name in variables
    ]
    last_load = F.max(LOAD_TIME)
    grouped = current.withColumn("hour_ts", hour_start("time_from_ts")).groupBy(
        *by, "hour_ts"
    )
    return grouped.agg(
        *peak_exprs,
        last_load.alias(LOAD_TIME),
        (F.col("hour_ts") > last_load).alias("is_prediction"),
    )


def with_completeness(
    hourly: DataFrame, required: Sequence[str] = REQUIRED_VARIABLES
) -> DataFrame:
    """Add `missing_metrics` (the required variables that are null) and `is_complete` to the wide hourly table."""
    missing = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in required))
    )
    return hourly.withColumns(
        {"missing_metrics": missing, "is_complete": F.size(missing) == 0}
    )


def daily_averages(
    current: DataFrame, by: Sequence[str] = (), intervals: IntervalRule = UNDER_AN_HOUR
) -> DataFrame:
    """Return the average and count of non-null values per UTC date, variable and optional `by` columns."""
    grouped = current.filter(intervals.holds()).groupBy(
        *by, utc_date("time_from_ts").alias("date"), "variable"
    )
    return grouped.agg(
        F.avg("value_double").alias("avg_value"),
        F.count("value_double").alias("n_values"),
    )


def forecast_changes(
    history: DataFrame, by: Sequence[str] = (), intervals: IntervalRule = UNDER_AN_HOUR
) -> DataFrame:
    """Return each load's peak forecast per target hour and variable, compared with the previous load.

    `pct_change` is the delta divided by the signed previous value, or null when that value is 0. Each window
    partition has one row per load, regardless of the number of stations.
    """
    target_keys = [*by, "target_hour_ts", "variable"]
    peaks = (
        history.filter(intervals.holds() & F.col("valid_from").isNotNull())
        .withColumn("target_hour_ts", hour_start("time_from_ts"))
        .groupBy("valid_from", *target_keys)
        .agg(F.max("value_double").alias("peak"))
    )
    previous = F.lag(F.struct("valid_from", "peak")).over(
        Window.partitionBy(*target_keys).orderBy("valid_from")
    )
    delta = F.col("peak") - F.col("before.peak")
    relative_change = F.try_divide(delta, "before.peak")
    return peaks.withColumn("before", previous).select(
        F.col("valid_from").alias("forecast_run_ts"),
        utc_date("valid_from").alias("forecast_run_date"),
        *target_keys,
        F.col("peak").alias("value_double"),
        F.col("before.valid_from").alias("prev_forecast_run_ts"),
        F.col("before.peak").alias("prev_value"),
        delta.alias("delta"),
        F.abs(delta).alias("abs_delta"),
        relative_change.alias("pct_change"),
        F.abs(relative_change).alias("abs_pct_change"),
    )


def located_hourly_peaks(
    current: DataFrame, intervals: IntervalRule = AT_MOST_AN_HOUR
) -> DataFrame:
    """Return the peak per hour, station code, station attributes and variable, for readings with both coordinates.

    Partitioning by series and date greatly improves compression, and lets downstream aggregations and top-N filters
    reduce the data before their own shuffle. Current readings are deduplicated, so duplicates cannot skew a partition.
    """
    typed = current.withColumns(
        {name: F.col(name).try_cast("double") for name in ("latitude", "longitude")}
    )
    return (
        typed.filter(
            intervals.holds()
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
        )
        .withColumn("hour_ts", hour_start("time_from_ts"))
        .withColumn("date", utc_date("hour_ts"))
        .repartition(*SERIES_KEY, "date")
        .groupBy(
            "date",
            "hour_ts",
            "station_eoi",
            "station_name",
            "latitude",
            "longitude",
            "variable",
            "kommune",
        )
        .agg(F.max("value_double").alias("value"))
        .drop("date")
    )


def get_latest_two_rows(located_peaks: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep the latest two rows for each series and optional `per` period, ranked by `recency`."""
    return top_per_group(
        located_peaks,
        [*per, *SERIES_KEY],
        [F.desc(name) for name in _SERIES_ORDER],
        2,
        "recency",
    )


def get_latest_with_trend(
    located_peaks: DataFrame,
    as_of: datetime | None = None,
    flat_within: float = FLAT_TREND_TOLERANCE,
    null_value_label: str = DECREASING,
) -> DataFrame:
    """Return the latest row per series up to `as_of`, with its change from the previous row, regardless of the time gap."""
    peaks_as_of = located_peaks.filter(
        F.col("hour_ts")
        <= (timestamp_literal(as_of) if as_of else F.current_timestamp())
    )
    previous = F.lead("value").over(Window.partitionBy(*SERIES_KEY).orderBy("recency"))
    latest = (
        get_latest_two_rows(peaks_as_of)
        .withColumn("previous", previous)
        .filter("recency = 1")
    )
    delta = F.col("value") - F.col("previous")
    return latest.select(
        *(
            "hour_ts",
            "station_eoi",
            "station_name",
            "latitude",
            "longitude",
            "variable",
            "value",
        ),
        delta.alias("delta"),
        F.abs(delta).alias("abs_delta"),
        trend_label(
            F.col("value"), F.col("previous"), flat_within, null_value_label
        ).alias("trend"),
        "kommune",
    )
