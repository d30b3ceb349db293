"""Train and apply the models on a data folder. Training uses the hours before `cutoff`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics.queries import station_series
from airledger.analytics.revisions import get_forecasts_per_run
from airledger.analytics.series import build_hourly_series, build_index_series
from airledger.domain import INDEX, REQUIRED_VARIABLES
from airledger.layers.snapshot import TRAINING_CUTOFF, read_current_values
from airledger.models import calibration, stand_ins
from airledger.sources.inputs import read_bronze


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Model how forecasts drift from their final value with lead time, and correct those from `cutoff` onward."""
    return calibration.corrected_forecasts(
        get_forecasts_per_run(read_bronze(spark, data_dir)), cutoff
    )


def exceedance_probability(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the probability that an early index forecast's final value reaches the poor air quality threshold."""
    return calibration.poor_air_probabilities(
        get_forecasts_per_run(read_bronze(spark, data_dir), [INDEX]), cutoff
    )


def forecast_uncertainty_bands(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate an 80 percent prediction interval for the final value of each early index forecast."""
    return calibration.uncertainty_bands(
        get_forecasts_per_run(read_bronze(spark, data_dir), [INDEX]), cutoff
    )


def aqi_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the index from the four main concentrations, to impute hours where only the index is missing."""
    return stand_ins.imputed_index(
        build_hourly_series(read_current_values(spark, data_dir), REQUIRED_VARIABLES),
        cutoff,
    )


def fallback_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast the next day from each series' history, as a fallback when the service cannot be polled."""
    return stand_ins.next_day_forecast(station_series(spark, data_dir), cutoff)
