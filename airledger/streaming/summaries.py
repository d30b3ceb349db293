"""Streaming jobs that maintain summary tables: hourly peaks, latest trends and load volume."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME
from airledger.functions.instants import utc_date
from airledger.functions.numbers import parse_number
from airledger.layers import gold, silver
from airledger.operators.rules import fails_any
from airledger.operators.versions import latest_rows
from airledger.plans.latest import LatestRowSummaries
from airledger.plans.silver import merge_current
from airledger.sources.scratch import cached
from airledger.sources.store import TARGET_DATE, Store
from airledger.sources.table import Table
from airledger.streaming.runner import drain

# The bronze columns that the load-volume stream reads.
LOAD_VOLUME_COLUMNS = ("time_from", "variable", "value", "kommune", LOAD_TIME)


def maintain_hourly_kpis(store: Store, bronze: DataFrame) -> Table:
    """Incrementally update the wide table of hourly peaks and their completeness.

    A revision can lower a peak, which a running maximum would miss. The stream therefore stores the current values
    and recomputes the hourly aggregates for the dates affected by each micro-batch.
    """
    table = store.table("gold", "live_hourly_kpis")
    values_table = store.table("state", table.name)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        dates = merge_current(values_table, batch_df, silver.interval_columns())
        hourly_df = gold.with_completeness(gold.hourly_peaks(values_table.read(dates)))
        table.replace(hourly_df.withColumn(TARGET_DATE, utc_date("hour_ts")), dates)

    drain(
        silver.select_value_columns(bronze), store.checkpoint(table.name), process_batch
    )
    return table


def maintain_latest_trend(
    store: Store, bronze: DataFrame, as_of: datetime | None = None
) -> Table:
    """Update each series' latest value and trend at `as_of`, which defaults to each micro-batch's processing time."""
    table = store.table("gold", "live_latest_with_trend", partition_by=None)
    readings_table = store.table("state", f"{table.name}_readings")
    peaks_table = store.table("state", f"{table.name}_peaks")
    latest_summaries = LatestRowSummaries(store, peaks_table)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        dates = merge_current(readings_table, batch_df, silver.interval_columns())
        hourly_df = gold.located_hourly_peaks(readings_table.read(dates))
        peaks_table.replace(
            peaks_table.gathered(
                hourly_df.withColumn(TARGET_DATE, utc_date("hour_ts")), dates
            ),
            dates,
        )
        latest_summaries.follow(dates)
        table.replace(latest_summaries.latest(as_of))

    drain(bronze, store.checkpoint(table.name), process_batch)
    return table


def maintain_load_volume(
    store: Store,
    bronze: DataFrame,
    period: str = "24 hours",
    step: str = "6 hours",
    state_partitions: int | None = None,
) -> Table:
    """Count loaded, dropped and missing-value rows per municipality over sliding windows of load time.

    Adding counts is not idempotent, so Spark's state store accumulates them and emits updated totals.
    Totals increase monotonically, so the maximum per window is the latest.
    """
    table = store.table("gold", "load_volume", "window_date")
    flagged_df = bronze.select(
        LOAD_TIME,
        "kommune",
        fails_any(silver.DROP_RULES).alias("is_dropped"),
        parse_number("value").isNull().alias("has_no_value"),
    )
    counts_df = flagged_df.groupBy(F.window(LOAD_TIME, period, step), "kommune").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_dropped").alias("n_dropped"),
        F.count_if("has_no_value").alias("n_no_value"),
    )
    totals = counts_df.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(
            batch_df.withColumn("window_date", utc_date("window_start"))
        ) as updates_df:
            table.merge(updates_df, table.partitions_of(updates_df), _get_max_totals)

    drain(
        totals, store.checkpoint(table.name), process_batch, "update", state_partitions
    )
    return table


def _get_max_totals(totals: DataFrame) -> DataFrame:
    return latest_rows(totals, ["window_start", "kommune"], ["n_rows"])
