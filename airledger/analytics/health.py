"""Health metrics: daily guideline exceedances and the short-term outlook per municipality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.analytics.series import is_usable, with_rolling_means
from airledger.domain import (
    FINE_DUST,
    INDEX,
    NITROGEN_DIOXIDE,
    OZONE,
    POOR_AIR_THRESHOLD,
    SERIES_KEY,
    STATION_ATTRIBUTES,
    SULPHUR_DIOXIDE,
    TOTAL_DUST,
)
from airledger.functions.instants import (
    epoch_hour,
    from_epoch_hour,
    hour_start,
    timestamp_literal,
    local_date,
    parse_instant,
)
from airledger.layers import silver
from airledger.operators.projection import with_columns_once

# The World Health Organization's 2021 short-term guideline levels in µg/m³. The ozone guideline applies to the daily
# maximum 8-hour mean, and the others to the daily mean.
GUIDELINES = {
    FINE_DUST: 15.0,
    TOTAL_DUST: 45.0,
    NITROGEN_DIOXIDE: 25.0,
    OZONE: 100.0,
    SULPHUR_DIOXIDE: 40.0,
}

# Minimum fraction of a period's hours that must have a value for its mean to be valid.
_MIN_COVERAGE = 0.75


def count_guideline_exceedances(
    series: DataFrame, zone: str, guidelines: Mapping[str, float] = GUIDELINES
) -> DataFrame:
    """Count, per series, the calendar days in `zone` with sufficient coverage and how many exceed the guideline."""
    hourly = with_rolling_means(
        series.filter(F.col("variable").isin(*guidelines)), spans=[8]
    )
    max_8h_mean = F.max(F.when(F.col("n_8h") >= 8 * _MIN_COVERAGE, F.col("mean_8h")))
    level = F.when(F.col("variable") == OZONE, max_8h_mean).otherwise(F.avg("value"))
    daily = hourly.groupBy(*SERIES_KEY, local_date("hour_ts", zone).alias("date")).agg(
        F.when(F.count("*") >= 24 * _MIN_COVERAGE, level).alias("level")
    )
    guideline = F.map_from_arrays(
        F.lit(list(guidelines)), F.lit(list(guidelines.values()))
    )[F.col("variable")]
    is_exceedance = F.col("level") > guideline
    valid_days_by_series = daily.dropna(subset="level").groupBy(*SERIES_KEY)
    return valid_days_by_series.agg(
        guideline.alias("guideline"),
        F.count("*").alias("n_days"),
        F.count_if(is_exceedance).alias("n_days_above"),
        F.max(F.when(is_exceedance, F.col("date"))).alias("last_date_above"),
        F.max("level").alias("highest_level"),
    )


def summarize_municipality_outlook(
    bronze: DataFrame,
    as_of: datetime,
    hours: int = 24,
    threshold: float = POOR_AIR_THRESHOLD,
) -> DataFrame:
    """Summarise the usable current index forecasts per municipality for the `hours` after the hour containing `as_of`.

    Coordinates are not required, and readings with a null station code count as one station. The start time is part
    of the reading key, so the time filter can be applied before deduplicating to the current readings.
    """
    first_hour, last_hour = (
        from_epoch_hour(epoch_hour(timestamp_literal(as_of)) + offset)
        for offset in (1, hours)
    )
    index_readings = bronze.filter(F.col("variable") == INDEX).select(
        *silver.VALUE_COLUMNS, *STATION_ATTRIBUTES
    )
    with_hour = with_columns_once(
        index_readings, {"hour_ts": hour_start(parse_instant("time_from"))}
    )
    upcoming = silver.build_current_readings(
        with_hour.filter(F.col("hour_ts").between(first_hour, last_hour))
    ).filter(is_usable())
    exceeding_station = F.when(
        F.col("value_double") >= threshold, F.struct("station_eoi")
    )
    hourly = upcoming.groupBy("kommune", "hour_ts").agg(
        F.max("value_double").alias("peak"),
        F.count_distinct(exceeding_station).alias("n_poor"),
    )
    is_exceedance = F.col("peak") >= threshold
    return hourly.groupBy("kommune").agg(
        F.count("*").alias("n_hours"),
        F.max("peak").alias("peak_value"),
        F.min_by("hour_ts", F.struct(-F.col("peak"), "hour_ts")).alias("peak_hour_ts"),
        F.count_if(is_exceedance).alias("n_poor_hours"),
        F.min(F.when(is_exceedance, F.col("hour_ts"))).alias("first_poor_hour_ts"),
        F.max("n_poor").alias("most_poor_stations"),
    )
