"""Forecast revisions between runs and forecast accuracy by lead time.

No observations are available, so the last value issued for an hour is used as ground truth. Every
window partition in this module has at most one row per polling run or load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.analytics.series import is_usable, filter_known_series
from airledger.domain import (
    LOAD_TIME,
    POOR_AIR_THRESHOLD,
    READING_KEY,
    SERIES_KEY,
    SORT_KEY,
    VARIABLES,
)
from airledger.functions.instants import epoch_hour, hour_start
from airledger.layers import silver
from airledger.operators.ranking import top_per_group
from airledger.operators.versions import collapse_unchanged

TARGET_KEY = (*SERIES_KEY, "target_hour_ts")


def _revision_window() -> WindowSpec:
    return Window.partitionBy(*TARGET_KEY).orderBy("run_ts")


def get_forecasts_per_run(
    bronze: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return each run's maximum usable value per station, variable and target hour, with its lead time."""
    usable = silver.with_run_time(
        silver.clean_readings(filter_known_series(bronze, variables)).filter(
            is_usable()
        )
    )
    by_target_run = usable.withColumn(
        "target_hour_ts", hour_start("time_from_ts")
    ).groupBy(*TARGET_KEY, "run_ts")
    lead_hours = epoch_hour("target_hour_ts") - epoch_hour("run_ts")
    return by_target_run.agg(
        lead_hours.alias("lead_hours"), F.max("value_double").alias("value")
    )


def with_change(forecasts: DataFrame) -> DataFrame:
    """Add the previous run's timestamp and value, plus the delta and relative change from that value."""
    lagged = forecasts.withColumns(
        {
            f"prev_{name}": F.lag(name).over(_revision_window())
            for name in ("run_ts", "value")
        }
    )
    delta = F.col("value") - F.col("prev_value")
    return lagged.withColumns(
        {"delta": delta, "pct_change": F.try_divide(delta, "prev_value")}
    )


def with_final_value(forecasts: DataFrame) -> DataFrame:
    """Add `final_value`, the last run's value for the same target, and an `is_final` flag marking that run."""
    all_runs_window = _revision_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return forecasts.withColumns(
        {
            "final_value": F.last("value").over(all_runs_window),
            "is_final": F.col("run_ts") == F.max("run_ts").over(all_runs_window),
        }
    )


def get_superseded_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts superseded by a later run, with their `final_value`."""
    return with_final_value(forecasts).filter("NOT is_final").drop("is_final")


def get_largest_revisions(forecasts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` forecasts per run and variable by absolute change from the previous run."""
    revised = (
        with_change(forecasts).filter("delta != 0").withColumn("size", F.abs("delta"))
    )
    top_k = top_per_group(
        revised,
        ["run_ts", "variable"],
        [F.desc("size"), "station_eoi", "target_hour_ts"],
        k,
    )
    return top_k.select(
        "run_ts",
        "variable",
        "place",
        "station_eoi",
        "target_hour_ts",
        "value",
        "prev_value",
        "delta",
    )


def compute_forecast_stability(forecasts: DataFrame) -> DataFrame:
    """Summarise the spread, total absolute change and direction reversals across runs for each target."""
    direction = F.when(F.col("delta") != 0, F.signum("delta"))
    prior_runs_window = _revision_window().rowsBetween(Window.unboundedPreceding, -1)
    is_reversal = direction != F.last(direction, ignorenulls=True).over(
        prior_runs_window
    )
    changes = with_change(forecasts).withColumn("is_reversal", is_reversal)
    return changes.groupBy(*TARGET_KEY).agg(
        F.count("*").alias("n_runs"),
        F.min_by("value", "run_ts").alias("first_value"),
        F.max_by("value", "run_ts").alias("final_value"),
        (F.max("value") - F.min("value")).alias("spread"),
        F.zeroifnull(F.sum(F.abs("delta"))).alias("total_change"),
        F.count_if("is_reversal").alias("n_reversals"),
    )


def compute_error_by_lead_time(forecasts: DataFrame) -> DataFrame:
    """Return bias, mean absolute error and root mean squared error per variable and lead time."""
    error = F.col("value") - F.col("final_value")
    by_lead_time = get_superseded_forecasts(forecasts).groupBy("variable", "lead_hours")
    return by_lead_time.agg(
        F.count("*").alias("n_errors"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def compute_skill_by_lead_time(
    index_forecasts: DataFrame, threshold: float = POOR_AIR_THRESHOLD
) -> DataFrame:
    """Return the confusion matrix, detection rate and false alarm ratio of exceedance forecasts per lead time."""
    predicted = F.col("value") >= threshold
    actual = F.col("final_value") >= threshold
    hits = F.count_if(predicted & actual)
    false_alarms = F.count_if(predicted & ~actual)
    by_lead_time = get_superseded_forecasts(index_forecasts).groupBy("lead_hours")
    return by_lead_time.agg(
        hits.alias("n_hits"),
        F.count_if(~predicted & actual).alias("n_misses"),
        false_alarms.alias("n_false_alarms"),
        F.count_if(~predicted & ~actual).alias("n_quiet"),
        F.try_divide(hits, F.count_if(actual)).alias("detection_rate"),
        F.try_divide(false_alarms, F.count_if(predicted)).alias("false_alarm_ratio"),
    )


def compact_unchanged_versions(versions: DataFrame) -> DataFrame:
    """Merge consecutive versions with equal values and add the previous value. Expects one row per key and load."""
    compacted = collapse_unchanged(versions, SORT_KEY, LOAD_TIME, ["value_double"])
    prev_value = F.col("previous.value_double").alias("prev_value")
    return compacted.select(
        *READING_KEY, "valid_from", "valid_to", "value_double", prev_value, "n_versions"
    )
