"""Approximate statistics from sketches: fixed-size summaries that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, READING_KEY
from airledger.functions.instants import utc_date
from airledger.layers.silver import DROP_RULES
from airledger.operators.rules import passing_rows

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def value_quantiles(series: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median and upper percentiles per variable and date. Rows with a null date cover all dates.

    Each percentile is an actual input value, with a relative rank error of at most `1 / accuracy`.
    """
    with_date = series.withColumn("date", utc_date("hour_ts"))
    aggregated = with_date.groupingSets(
        [["variable", "date"], ["variable"]], "variable", "date"
    ).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", list(_QUANTILES.values()), accuracy).alias(
            "found"
        ),
    )
    quantiles = (
        F.col("found")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return aggregated.select("variable", "date", "n_values", *quantiles)


def daily_key_sketches(bronze: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of each load date's keys and stations, with about 1% error by default."""
    # xxhash64 skips nulls, so include a null flag for each key column.
    key_hash = F.xxhash64(*READING_KEY, *(F.col(name).isNull() for name in READING_KEY))
    station_hash = F.when(F.col("station_eoi").isNotNull(), F.xxhash64("station_eoi"))
    by_load_date = passing_rows(bronze, DROP_RULES).groupBy(
        utc_date(LOAD_TIME).alias("load_date")
    )
    return by_load_date.agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(key_hash, log2_registers).alias("keys"),
        F.hll_sketch_agg(station_hash, log2_registers).alias("stations"),
    )


def key_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct keys by load date. The window reads only one small row per day."""
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "load_date",
        "n_rows",
        F.hll_sketch_estimate("keys").alias("approx_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(cumulative_window)).alias(
            "approx_keys_to_date"
        ),
        F.hll_sketch_estimate("stations").alias("approx_stations"),
    )


def heavy_hitter_stations(
    bronze: DataFrame, min_share: float = 0.05, max_error: float = 0.0025
) -> DataFrame:
    """Return the stations that account for at least `min_share` of a load's rows, without shuffling station counts.

    The count error is at most `max_error` times the load's row count, so a station just below `min_share` may
    also be included.
    """
    threshold = min_share - max_error
    # A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the rows.
    sketch_args = (
        F.lit(math.ceil(1 / (threshold - max_error))),
        F.lit(math.ceil(3.5 / max_error)),
    )
    top_stations = F.call_function("approx_top_k", F.col("station_eoi"), *sketch_args)
    loads = bronze.groupBy(LOAD_TIME).agg(
        F.count("*").alias("load_rows"), top_stations.alias("frequent")
    )
    counts = loads.select(
        LOAD_TIME, "load_rows", F.inline("frequent").alias("station_eoi", "approx_rows")
    )
    heavy_hitters = counts.filter(
        F.col("station_eoi").isNotNull()
        & (F.col("approx_rows") >= threshold * F.col("load_rows"))
    )
    return heavy_hitters.select(LOAD_TIME, "station_eoi", "load_rows", "approx_rows")
