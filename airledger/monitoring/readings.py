"""Data quality checks for readings: parse failures, interval lengths, duplicate keys and per-load merge metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, READING_KEY, SERIES_KEY, SORT_KEY
from airledger.functions.instants import HOUR_MICROS, parse_instant
from airledger.functions.numbers import parse_number
from airledger.layers import silver
from airledger.operators.rules import fails_any


def compute_merge_metrics(bronze: DataFrame) -> DataFrame:
    """Count each load's inserted keys, changed, unchanged and nulled values, and discarded duplicate rows."""
    version_window = Window.partitionBy(*SORT_KEY).orderBy(LOAD_TIME)
    flagged_versions = silver.get_value_versions(bronze).withColumns(
        {
            "is_first": F.lag(LOAD_TIME).over(version_window).isNull(),
            "is_same": F.col("value_double").eqNullSafe(
                F.lag("value_double").over(version_window)
            ),
        }
    )
    is_first = F.col("is_first")
    is_same = F.col("is_same")
    metrics = {
        "n_inserted": is_first,
        "n_changed": ~is_first & ~is_same,
        "n_unchanged": ~is_first & is_same,
        "n_erased": ~is_first & ~is_same & F.col("value_double").isNull(),
    }
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in metrics.items()
    )
    version_counts = flagged_versions.groupBy(LOAD_TIME).agg(
        F.count("*").alias("n_versions"), *count_exprs
    )
    load_counts = bronze.groupBy(LOAD_TIME).agg(
        F.count_if(~fails_any(silver.DROP_RULES)).alias("n_passing")
    )
    n_discarded = (F.col("n_passing") - F.col("n_versions")).alias("n_discarded")
    return (
        load_counts.join(version_counts, LOAD_TIME, "left")
        .fillna(0)
        .select(LOAD_TIME, *metrics, n_discarded)
    )


def parse_failures(bronze: DataFrame) -> DataFrame:
    """List the raw timestamps and values that parse to null, with counts of affected rows and stations."""
    parsers = {
        "time_from": parse_instant,
        "time_to": parse_instant,
        "value": parse_number,
    }
    parse_checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(parse(name).isNull(), F.col(name)).alias("raw_text"),
        )
        for name, parse in parsers.items()
    )
    failures = bronze.select(
        "station_eoi", LOAD_TIME, F.inline(F.array(*parse_checks))
    ).dropna(subset="raw_text")
    return failures.groupBy("column_name", "raw_text").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("station_eoi").alias("n_stations"),
        F.max(LOAD_TIME).alias("last_ingest_ts"),
    )


def interval_lengths(current: DataFrame) -> DataFrame:
    """Count current readings by variable and interval length. The length determines which gold tables include them."""
    duration_micros = silver.interval_micros()
    length_class = (
        F.when(duration_micros < 0, "negative")
        .when(duration_micros == 0, "zero")
        .when(duration_micros < HOUR_MICROS, "under_hour")
        .when(duration_micros == HOUR_MICROS, "one_hour")
        .when(duration_micros > HOUR_MICROS, "longer")
        .otherwise("unreadable")
    )
    class_counts = current.groupBy("variable", length_class.alias("length_class")).agg(
        F.count("*").alias("n_rows"), F.count("value_double").alias("n_values")
    )
    return class_counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("variable"))
    )


def find_time_format_duplicates(current: DataFrame) -> DataFrame:
    """Find forecasts duplicated in the current table because their timestamps are formatted differently."""
    parseable = current.filter(silver.interval_micros().isNotNull())
    forecasts = parseable.groupBy(*SERIES_KEY, "time_from_ts", "time_to_ts").agg(
        F.count("*").alias("n_spellings"),
        F.min("value_double").alias("min_value"),
        F.max("value_double").alias("max_value"),
        F.max(LOAD_TIME).alias("last_ingest_ts"),
    )
    return forecasts.filter("n_spellings > 1")


def find_stale_overwrites(versions: DataFrame) -> DataFrame:
    """Find the keys whose current value comes from an older polling run than one of their earlier versions.

    Merges are last-write-wins by load time, so a late-arriving file from an old run overwrites newer forecasts.
    Expects one row per key and load, as in the history table. Returns both the current value and the value from
    the latest run.
    """
    with_run_ts = versions.withColumn("run_ts", parse_instant("ingested_at_utc"))
    latest_per_key = with_run_ts.groupBy(*SORT_KEY).agg(
        F.max(F.struct(LOAD_TIME, "run_ts", "value_double")).alias("current"),
        F.max(F.struct("run_ts", LOAD_TIME, "value_double")).alias("newest"),
    )
    return latest_per_key.filter("current.run_ts < newest.run_ts").select(
        *READING_KEY,
        "current.*",
        F.col("newest.run_ts").alias("newest_run_ts"),
        F.col("newest.value_double").alias("newest_value"),
    )
