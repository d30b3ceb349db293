"""Model tests: exact fits are compared with NumPy, and other models with simple baselines on held-out hours."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airledger.analytics import sql
from airledger.analytics.revisions import get_forecasts_per_run, with_final_value
from airledger.analytics.series import build_hourly_series
from airledger.domain import MAIN_CONCENTRATIONS
from airledger.layers.snapshot import TRAINING_CUTOFF, read_current_values
from airledger.models import calibration, queries, stand_ins
from airledger.operators.kmeans import k_means
from airledger.operators.two_way import with_two_way_fit
from airledger.sources.inputs import read_bronze
from airledger.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    query_expected_rows,
    collect_sorted_rows,
    to_pandas,
    utc,
)

CUTOFF = pd.Timestamp(TRAINING_CUTOFF).tz_localize(None)
DAY = pd.Timedelta(days=1)
BEFORE_ALL_DATA = utc("2000-01-01 00:00")


def table(data_dir: str, statement: str) -> pd.DataFrame:
    return query_expected_rows(data_dir, statement).to_pandas()


def predict_least_squares(
    train_features: list, target: pd.Series, test_features: list
) -> np.ndarray:
    x_train, x_test = (
        np.column_stack([np.ones(len(f[0])), *f])
        for f in (train_features, test_features)
    )
    return x_test @ np.linalg.lstsq(x_train, target, rcond=None)[0]


@pytest.fixture(scope="module")
def early_index(medium_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    examples = table(medium_dir, sql.FORECASTS_WITH_FINAL_VALUE).query(
        "variable == 'AQI' and not is_final"
    )
    return (
        examples[examples.target_hour_ts < CUTOFF],
        examples[examples.target_hour_ts >= CUTOFF],
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_bias_correction_matches_least_squares_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecasts = table(data_dir, sql.FORECASTS_WITH_FINAL_VALUE)
    corrected = to_pandas(queries.forecast_bias_correction(spark, data_dir))
    assert len(corrected) == (forecasts.target_hour_ts >= CUTOFF).sum()
    for variable, rows in corrected.groupby("variable"):
        train = forecasts[
            (forecasts.variable == variable)
            & ~forecasts.is_final
            & (forecasts.target_hour_ts < CUTOFF)
        ]
        features = [[f.value, f.value * f.lead_hours] for f in (train, rows)]
        assert rows.corrected_value.to_numpy() == pytest.approx(
            predict_least_squares(features[0], train.final_value, features[1])
        )


def test_fit_drift_skips_underdetermined_variables(spark):
    examples = [("one value", 0.1, lead, float(lead)) for lead in range(20)]
    examples += [("one lead", value / 7, 5, float(value)) for value in range(20)]
    examples += [("two rows", 1.0, 1, 2.0), ("two rows", 2.0, 7, 3.0)]
    examples += [
        ("enough", 1.0, 1, 2.0),
        ("enough", 2.0, 7, 3.0),
        ("enough", 3.0, 2, 3.0),
    ]
    fit = calibration.fit_drift(
        spark.createDataFrame(
            examples, ["variable", "value", "lead_hours", "final_value"]
        )
    )
    assert collect_sorted_rows(fit, "variable") == [("enough",)]


def test_exceedance_probability_beats_conditional_base_rate(
    spark, medium_dir, early_index
):
    train, holdout = early_index
    result = to_pandas(queries.exceedance_probability(spark, medium_dir))
    baseline = (result.value >= 3).map(
        (train.final_value >= 3).groupby(train.value >= 3).mean()
    )
    assert len(result) == len(holdout)
    assert result.probability.between(0, 1).all()
    assert ((result.probability - result.ended_high) ** 2).mean() < (
        (baseline - result.ended_high) ** 2
    ).mean()


def test_uncertainty_bands_beat_fixed_width_baseline(spark, medium_dir, early_index):
    train, holdout = early_index
    result = to_pandas(queries.forecast_uncertainty_bands(spark, medium_dir))

    def interval_score(low: pd.Series, high: pd.Series) -> float:
        return (
            high
            - low
            + 10 * (result.final_value - result.final_value.clip(low, high)).abs()
        ).mean()

    low_offset, high_offset = np.quantile(
        train.final_value - train.value, [0.1, 0.9], method="inverted_cdf"
    )
    assert len(result) == len(holdout)
    assert (result.low_value <= result.high_value).all()
    assert (
        0.7
        < result.final_value.between(result.low_value, result.high_value).mean()
        < 0.9
    )
    assert interval_score(result.low_value, result.high_value) < interval_score(
        result.value + low_offset, result.value + high_offset
    )


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_aqi_imputation_beats_linear_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = list(MAIN_CONCENTRATIONS)
    wide = (
        table(data_dir, sql.STATION_SERIES)
        .pivot(index=["station_eoi", "hour_ts"], columns="variable")
        .value
    )
    wide = wide.dropna(subset=features).reset_index()
    train = wide[(wide.hour_ts < CUTOFF) & wide.AQI.notna()]
    result = to_pandas(queries.aqi_imputation(spark, data_dir)).merge(wide)
    baseline = predict_least_squares([train[features]], train.AQI, [result[features]])
    assert len(result) == len(wide) - len(train)
    assert np.isfinite(result.estimated_aqi).all()
    assert (result.estimated_aqi - result.reported_aqi).abs().mean() < (
        baseline - result.reported_aqi
    ).abs().mean()


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_fallback_forecast_is_comparable_to_hour_of_day_mean(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key_cols = ["station_eoi", "variable"]
    series = table(data_dir, sql.STATION_SERIES).assign(
        hour=lambda df: df.hour_ts.dt.hour
    )
    train = series[series.hour_ts < CUTOFF]
    result = to_pandas(queries.fallback_forecast(spark, data_dir)).assign(
        hour=lambda df: df.hour_ts.dt.hour
    )
    hourly_mean, overall_mean = (
        result.join(train.groupby(cols).value.mean(), on=cols).value
        for cols in ([*key_cols, "hour"], key_cols)
    )

    def mae_by_variable(forecast: pd.Series) -> pd.Series:
        return (forecast - result.actual_value).abs().groupby(result.variable).mean()

    assert len(result) == 24 * len(
        train[train.hour_ts >= CUTOFF - DAY].drop_duplicates(key_cols)
    )
    assert result.actual_value.equals(result.merge(series, "left").value)
    assert np.isfinite(result.forecast_value).all()
    assert (
        mae_by_variable(result.forecast_value)
        <= 1.05 * mae_by_variable(hourly_mean.fillna(overall_mean))
    ).all()


def test_post_cutoff_outcomes_do_not_leak_into_predictions(spark, small_dir):
    forecasts = materialize(
        with_final_value(get_forecasts_per_run(read_bronze(spark, small_dir), ["AQI"]))
    )
    is_outcome = F.col("is_final") & (F.col("target_hour_ts") >= TRAINING_CUTOFF)
    altered = forecasts.withColumn(
        "value", F.when(is_outcome, 9.0).otherwise(F.col("value"))
    )
    for model in (calibration.poor_air_probabilities, calibration.uncertainty_bands):
        assert_same_rows(
            *(
                model(df, TRAINING_CUTOFF).drop("ended_high", "final_value")
                for df in (forecasts, altered)
            )
        )

    series = materialize(build_hourly_series(read_current_values(spark, small_dir)))
    altered = series.withColumn(
        "value",
        F.when(F.col("hour_ts") >= TRAINING_CUTOFF, 9.0).otherwise(F.col("value")),
    )
    assert_same_rows(
        *(
            stand_ins.next_day_forecast(df, TRAINING_CUTOFF).drop("actual_value")
            for df in (series, altered)
        )
    )


def test_models_return_neutral_defaults_without_training_data(spark, awkward_dir):
    def all_rows_satisfy(query, condition: str) -> bool:
        return collect_sorted_rows(
            query(spark, awkward_dir, BEFORE_ALL_DATA).selectExpr(condition).distinct()
        ) == [(True,)]

    assert all_rows_satisfy(queries.forecast_bias_correction, "corrected_value = value")
    assert all_rows_satisfy(queries.exceedance_probability, "probability = 0.5")
    assert all_rows_satisfy(
        queries.forecast_uncertainty_bands, "low_value = value AND high_value = value"
    )
    assert all_rows_satisfy(queries.aqi_imputation, "estimated_aqi IS NULL")


def test_two_way_fit_is_exact_on_staggered_and_disconnected_panels(spark):
    rng = np.random.default_rng(0)
    cells = [(unit, unit + step) for unit in range(8) for step in range(3)] + [
        (20, 20),
        (30, 30),
        (30, 31),
        (31, 30),
    ]
    df = spark.createDataFrame(
        [(*cell, rng.normal()) for cell in cells], "unit int, period int, value double"
    )
    fit = to_pandas(with_two_way_fit(materialize(df.coalesce(1)), "unit", "period"))
    dummies = [pd.get_dummies(fit.unit), pd.get_dummies(fit.period)]
    assert fit.expected_value.to_numpy() == pytest.approx(
        predict_least_squares(dummies, fit.value, dummies), abs=1e-8
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(40, 2)).tolist()))
    ordered_df, reversed_df = (
        spark.createDataFrame(v, ["id", "vector"]).coalesce(n)
        for v, n in ((vectors, 1), (vectors[::-1], 3))
    )
    assert_same_rows(
        k_means(materialize(ordered_df), 3), k_means(materialize(reversed_df), 3)
    )


def test_cluster_count_does_not_exceed_distinct_vector_count(spark):
    df = materialize(
        spark.createDataFrame(
            [(n, [n % 2 * 1.0, 0.1]) for n in range(9)], ["id", "vector"]
        )
    )
    assert {
        (cluster, round(distance, 9))
        for _, cluster, distance in collect_sorted_rows(k_means(df, 4))
    } == {(0, 0.0), (1, 0.0)}
