"""Daily aggregates across stations: a hierarchical rollup and a ranking by peak value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.instants import utc_date
from airledger.functions.numbers import is_finite
from airledger.operators.ranking import top_per_group
from airledger.sources.scratch import materialize

_DAILY_KEY = ["date", "variable"]


def rollup_daily_stats(located_peaks: DataFrame) -> DataFrame:
    """Return daily statistics per variable at station, municipality and network grain, labelled by `level`.

    The data is pre-aggregated by station, so the grouping sets only expand the few daily rows per station.
    """
    station_stats = (
        located_peaks.filter(is_finite("value"))
        .groupBy(
            utc_date("hour_ts").alias("date"), "variable", "kommune", "station_eoi"
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )
    station_keys = [*_DAILY_KEY, "kommune", "station_eoi"]
    level = F.when(F.grouping("kommune") == 1, "network").when(
        F.grouping("station_eoi") == 1, "municipality"
    )
    rollup = station_stats.groupingSets(
        [station_keys, station_keys[:-1], _DAILY_KEY], *station_keys
    ).agg(
        level.otherwise("station").alias("level"),
        F.sum("n").alias("n_values"),
        F.count_distinct("station_eoi").alias("n_stations"),
        (F.sum("total") / F.sum("n")).alias("avg_value"),
        F.max("peak").alias("max_value"),
    )
    return rollup.select(
        *_DAILY_KEY,
        "level",
        "kommune",
        "station_eoi",
        "n_values",
        "n_stations",
        "avg_value",
        "max_value",
    )


def rank_stations_by_daily_peak(series: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` stations by peak value per day and variable, with their previous day's rank.

    A window over all stations of a day would move them into a single partition. Instead, the previous rank is
    computed by counting the stations that ranked at least as high, which allows partial aggregation.
    """
    by_station_day = series.groupBy(
        utc_date("hour_ts").alias("date"), "variable", "station_eoi"
    )
    peaks = materialize(by_station_day.agg(F.max("value").alias("peak_value")))
    prev_day = peaks.select(
        F.date_add("date", 1).alias("date"),
        "variable",
        "station_eoi",
        F.struct(-F.col("peak_value"), "station_eoi").alias("standing"),
    )
    top_k = top_per_group(peaks, _DAILY_KEY, [F.desc("peak_value"), "station_eoi"], k)
    top_with_prev = materialize(
        top_k.join(prev_day, [*_DAILY_KEY, "station_eoi"], "left")
    )

    prev_sort_keys = prev_day.select(
        *_DAILY_KEY, F.col("standing").alias("rival_standing")
    )
    ranked_at_or_above = prev_sort_keys.join(top_with_prev, _DAILY_KEY).filter(
        "rival_standing <= standing"
    )
    prev_ranks = ranked_at_or_above.groupBy(*_DAILY_KEY, "place").agg(
        F.count("*").cast("int").alias("prev_place")
    )
    ranked = top_with_prev.join(prev_ranks, [*_DAILY_KEY, "place"], "left")
    return ranked.select(
        *_DAILY_KEY, "place", "station_eoi", "peak_value", "prev_place"
    )
