"""Predict an early forecast's final value from historical revisions.

All three models are trained on forecasts for hours before `cutoff` and applied to the rest. They take the output
of `analytics.revisions.get_forecasts_per_run` and use only a forecast's value and lead time as features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.analytics.revisions import TARGET_KEY, get_superseded_forecasts
from airledger.domain import POOR_AIR_THRESHOLD
from airledger.functions.instants import timestamp_literal
from airledger.functions.numbers import clamp
from airledger.sources.scratch import materialize

# Sample size at which a group's estimate and its parent group's estimate get equal weight.
_PRIOR_EXAMPLES = 20

# Relative tolerances below which a variance, or the residual variance under collinearity, is rounding error.
_VARIANCE_EPSILON = 1e-24
_COLLINEARITY_EPSILON = 1e-12


def _split_at_cutoff(
    forecasts: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(forecasts)
    is_training = F.col("target_hour_ts") < timestamp_literal(cutoff)
    return materialized.filter(is_training), materialized.filter(~is_training)


def fit_drift(examples: DataFrame) -> DataFrame:
    """Fit `final_value = a + b * value + c * value * lead_hours` per variable by least squares.

    A single aggregation computes the central moments for all variables, which give a closed-form solution.
    Variables without a unique solution for the three coefficients are omitted.
    """
    terms = {
        "x": F.col("value"),
        "z": F.col("value") * F.col("lead_hours"),
        "y": F.col("final_value"),
    }
    moments = examples.groupBy("variable").agg(
        *(F.avg(term).alias(name) for name, term in terms.items()),
        *(
            F.covar_pop(terms[pair[0]], terms[pair[1]]).alias(pair)
            for pair in ("xx", "zz", "xz", "xy", "zy")
        ),
    )
    x, z, y, xx, zz, xz, xy, zy = map(F.col, moments.columns[1:])
    determinant = xx * zz - xz * xz
    b = F.try_divide(zz * xy - xz * zy, determinant)
    c = F.try_divide(xx * zy - xz * xy, determinant)
    is_full_rank = (
        (xx > _VARIANCE_EPSILON * x * x)
        & (zz > _VARIANCE_EPSILON * z * z)
        & (determinant > _COLLINEARITY_EPSILON * xx * zz)
    )
    return moments.filter(is_full_rank).select(
        "variable", (y - b * x - c * z).alias("a"), b.alias("b"), c.alias("c")
    )


def corrected_forecasts(forecasts: DataFrame, cutoff: datetime) -> DataFrame:
    """Correct forecasts from `cutoff` onward for the drift fitted before it. Values without a fit are unchanged."""
    training, holdout = _split_at_cutoff(forecasts, cutoff)
    prediction = F.col("a") + F.col("value") * (
        F.col("b") + F.col("c") * F.col("lead_hours")
    )
    with_coefficients = holdout.join(
        materialize(fit_drift(get_superseded_forecasts(training))), "variable", "left"
    )
    corrected = F.coalesce(prediction, "value").alias("corrected_value")
    return with_coefficients.select(
        *TARGET_KEY, "run_ts", "lead_hours", "value", corrected
    )


def _bin(value: Column, width: float, max_abs_bin: int) -> Column:
    return F.floor(clamp(value / width, F.lit(-max_abs_bin), F.lit(max_abs_bin)))


def _with_shrunk_estimates(
    df: DataFrame,
    examples: DataFrame,
    groupings: Sequence[Sequence[str]],
    statistics: Mapping[str, Column],
) -> DataFrame:
    """Add a shrinkage estimate of each statistic, computed from `examples` over `groupings` (coarse to fine).

    The fewer examples a group has, the more its estimate shrinks toward the coarser one. The estimate is null
    if there are no examples at all.
    """
    df = df.withColumns({name: F.lit(None).cast("double") for name in statistics})
    stats_struct = F.struct(
        F.count("*").alias("n"),
        *(statistic.alias(name) for name, statistic in statistics.items()),
    )
    weight = F.col("own.n") / (F.col("own.n") + _PRIOR_EXAMPLES)
    shrunk_estimates = {
        name: F.coalesce(
            F.col(name) + weight * (F.col("own")[name] - F.col(name)),
            F.col("own")[name],
            name,
        )
        for name in statistics
    }
    for keys in groupings:
        # Safe to broadcast: the keys are clamped bins, so a grouping has at most a few hundred rows for any input.
        group_stats = F.broadcast(
            examples.groupBy(*keys).agg(stats_struct.alias("own"))
        )
        df = (
            df.join(group_stats, list(keys), "left")
            .withColumns(shrunk_estimates)
            .drop("own")
        )
    return df


def poor_air_probabilities(
    index_forecasts: DataFrame, cutoff: datetime, threshold: float = POOR_AIR_THRESHOLD
) -> DataFrame:
    """Estimate the probability that an early index forecast's final value is at or above `threshold`.

    The estimate is the exceedance rate of past forecasts with a similar value and lead time.
    """
    features = {
        "ended_high": F.col("final_value") >= threshold,
        "is_high": F.col("value") >= threshold,
        "value_bin": _bin(F.col("value") - threshold, 0.1, 10),
        "lead_bin": _bin(F.col("lead_hours"), 6, 8),
    }
    training, holdout = _split_at_cutoff(
        get_superseded_forecasts(index_forecasts).withColumns(features), cutoff
    )
    statistics = {"probability": F.avg(F.col("ended_high").cast("double"))}
    predictions = _with_shrunk_estimates(
        holdout,
        training,
        [["is_high"], ["value_bin"], ["value_bin", "lead_bin"]],
        statistics,
    )
    output_columns = [
        "station_eoi",
        "target_hour_ts",
        "run_ts",
        "value",
        "ended_high",
        "probability",
    ]
    return predictions.fillna({"probability": 0.5}).select(*output_columns)


def uncertainty_bands(
    index_forecasts: DataFrame, cutoff: datetime, coverage: float = 0.8
) -> DataFrame:
    """Estimate a prediction interval that contains an early index forecast's final value with probability `coverage`.

    The bounds come from quantiles of the revisions to past forecasts with a similar lead time and value.
    """
    features = {
        "is_ahead": F.col("lead_hours") > 0,
        "value_bin": _bin(F.col("value") - POOR_AIR_THRESHOLD, 0.5, 4),
        "lead_bin": _bin(F.col("lead_hours"), 6, 8),
    }
    training, holdout = _split_at_cutoff(
        get_superseded_forecasts(index_forecasts).withColumns(features), cutoff
    )
    revision = F.col("final_value") - F.col("value")
    tail_prob = (1 - coverage) / 2
    bounds = {
        "low": F.percentile_approx(revision, tail_prob),
        "high": F.percentile_approx(revision, 1 - tail_prob),
    }
    predictions = _with_shrunk_estimates(
        holdout,
        training,
        [["is_ahead"], ["lead_bin"], ["lead_bin", "value_bin"]],
        bounds,
    )
    return predictions.fillna(0.0, list(bounds)).select(
        *("station_eoi", "target_hour_ts", "run_ts", "value", "final_value"),
        (F.col("value") + F.least("low", "high")).alias("low_value"),
        (F.col("value") + F.greatest("low", "high")).alias("high_value"),
    )
