"""Fallbacks for data the service did not deliver: index imputation and a next-day forecast."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.analytics.series import pivot_variables
from airledger.domain import INDEX, MAIN_CONCENTRATIONS, REQUIRED_VARIABLES, SERIES_KEY
from airledger.functions.instants import epoch_hour, from_epoch_hour, timestamp_literal
from airledger.sources.scratch import materialize

# Smoothing weights for historical values from the previous, same and next hour of the day.
_HOUR_WEIGHTS = {-1: 0.25, 0: 1.0, 1: 0.25}

# Weight of the series' overall historical mean, which is the fallback for hours of the day with no history.
_OVERALL_WEIGHT = 0.05


def imputed_index(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the index from the four main concentrations, for all station-hours outside the training set.

    The index is driven by the worst pollutant, which trees can capture and a linear model cannot. The model is
    trained on the hours before `cutoff` that have an index; if there are none, the estimate is null.
    """
    station_hours = pivot_variables(series, REQUIRED_VARIABLES).dropna(
        subset=list(MAIN_CONCENTRATIONS)
    )
    examples = materialize(station_hours.withColumnRenamed(INDEX, "reported_aqi"))
    is_training = (F.col("hour_ts") < timestamp_literal(cutoff)) & F.col(
        "reported_aqi"
    ).isNotNull()
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)
    if training.isEmpty():
        predictions = holdout.withColumn("estimated_aqi", F.lit(None).cast("double"))
    else:
        predictions = _index_model().fit(training).transform(holdout)
    return predictions.select("station_eoi", "hour_ts", "reported_aqi", "estimated_aqi")


def _index_model() -> Pipeline:
    forest = RandomForestRegressor(
        labelCol="reported_aqi",
        predictionCol="estimated_aqi",
        numTrees=8,
        maxDepth=7,
        maxBins=64,
        featureSubsetStrategy="all",
        seed=1,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(MAIN_CONCENTRATIONS), outputCol="features"),
            forest,
        ]
    )


def next_day_forecast(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast 24 hours from an hour-aligned `cutoff` for each series with a value in the preceding 24 hours.

    The forecast is the series' historical mean for that hour of the day, smoothed over adjacent hours. Values from
    `cutoff` onward are only passed through, as `actual_value`.
    """
    cutoff_hour = epoch_hour(timestamp_literal(cutoff))
    hour_offset = epoch_hour("hour_ts") - cutoff_hour
    past_value = F.when(hour_offset < 0, F.col("value"))
    by_slot = series.filter(hour_offset < 24).groupBy(
        *SERIES_KEY, F.pmod(hour_offset, F.lit(24)).cast("int").alias("slot")
    )
    slot_stats = by_slot.agg(
        F.sum(past_value).alias("total"),
        F.count(past_value).alias("n"),
        F.max(F.when(hour_offset >= 0, F.col("value"))).alias("actual"),
        F.bool_or(hour_offset.between(-24, -1)).alias("is_recent"),
    )
    daily_profiles = slot_stats.groupBy(*SERIES_KEY).agg(
        F.map_from_entries(
            F.collect_list(F.struct("slot", F.struct("total", "n", "actual")))
        ).alias("day"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("overall"),
        F.bool_or("is_recent").alias("is_recent"),
    )

    def weighted_sum(field: str) -> Column:
        nearby_slots = (
            (F.col("day")[F.pmod(F.col("slot") + shift, F.lit(24))], w)
            for shift, w in _HOUR_WEIGHTS.items()
        )
        return sum(weight * F.zeroifnull(slot[field]) for slot, weight in nearby_slots)

    forecast = (weighted_sum("total") + _OVERALL_WEIGHT * F.col("overall")) / (
        weighted_sum("n") + _OVERALL_WEIGHT
    )
    forecast_hours = daily_profiles.filter("is_recent").withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    return forecast_hours.select(
        *SERIES_KEY,
        from_epoch_hour(cutoff_hour + F.col("slot")).alias("hour_ts"),
        F.col("day")[F.col("slot")]["actual"].alias("actual_value"),
        forecast.alias("forecast_value"),
    )
