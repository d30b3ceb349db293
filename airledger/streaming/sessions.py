"""Polling sessions per station. State is kept in tables so that a micro-batch updates only the affected sessions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.instants import elapsed_micros, epoch_hour
from airledger.layers import silver
from airledger.sources.scratch import cached
from airledger.sources.store import Store
from airledger.sources.table import Table
from airledger.streaming.runner import drain

# The bronze columns that the stream reads.
SESSION_COLUMNS = ("station_eoi", "ingested_at_utc")

# Runs are partitioned by day and sessions by the week of their last run, both counted from the Unix epoch.
_RUN_DAY, _LAST_WEEK = "run_day", "last_week"
# The last micro-batch that updated a session.
LAST_BATCH_COLUMN = "last_portion"


def _with_last_week(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumn(
        _LAST_WEEK, F.floor(epoch_hour("last_run_ts") / (7 * 24))
    )


def _build_session_deltas(runs_df: DataFrame, portion: str) -> DataFrame:
    """Return one session delta per run in the micro-batch. Runs seen in earlier batches add only to `n_rows`."""
    n_rows = F.sum(F.when(F.col("portion") == portion, F.col("count"))).alias("n_rows")
    counts_df = runs_df.groupBy("station_eoi", "run_ts").agg(
        (F.count("*") == 1).cast("long").alias("n_runs"), n_rows
    )
    deltas_df = counts_df.dropna().withColumns(
        {"first_run_ts": F.col("run_ts"), "last_run_ts": F.col("run_ts")}
    )
    return _with_last_week(deltas_df.drop("run_ts")).withColumn(
        LAST_BATCH_COLUMN, F.lit(None).cast("string")
    )


def _merge_sessions(parts: DataFrame, portion: str, pause: timedelta) -> DataFrame:
    """Merge stored sessions and deltas that are separated by a gap shorter than `pause`.

    A session last updated by this micro-batch already includes everything it overlaps, so replays are idempotent.
    """
    station_window = Window.partitionBy("station_eoi").orderBy("first_run_ts")
    max_prev_end = F.max("last_run_ts").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = parts.withColumn(
        "follows_pause",
        elapsed_micros(max_prev_end, "first_run_ts") >= pause // timedelta.resolution,
    )
    sessionized_df = flagged_df.withColumn(
        "session", F.count_if("follows_pause").over(station_window)
    )

    last_batch = F.col(LAST_BATCH_COLUMN)
    totals = (
        F.coalesce(F.max(F.when(last_batch == portion, F.col(c))), F.sum(c)).alias(c)
        for c in ("n_runs", "n_rows")
    )
    sessions_df = sessionized_df.groupBy("station_eoi", "session").agg(
        F.min("first_run_ts").alias("first_run_ts"),
        F.max("last_run_ts").alias("last_run_ts"),
        *totals,
        F.when(F.bool_or(last_batch.isNull()), portion)
        .otherwise(F.max(last_batch))
        .alias(LAST_BATCH_COLUMN),
    )
    return _with_last_week(sessions_df.drop("session"))


def maintain_polling_sessions(
    store: Store, bronze: DataFrame, pause: timedelta = timedelta(hours=12)
) -> Table:
    """Incrementally sessionize each station's polling runs. A gap of `pause` or longer ends a session.

    Each micro-batch is aggregated to a count per station and run, then merged with the sessions that had not timed
    out before its earliest run. A late-arriving run can bridge two sessions; older weeks are neither read nor written.
    """
    table = store.table("gold", "polling_sessions", _LAST_WEEK)
    runs_table = store.table("state", f"{table.name}_runs", _RUN_DAY)

    def process_batch(batch_df: DataFrame, portion: str) -> None:
        counts_df = batch_df.groupBy("station_eoi", "run_ts").count()
        run_day = F.floor(epoch_hour("run_ts") / 24)
        with cached(
            counts_df.withColumns({"portion": F.lit(portion), _RUN_DAY: run_day})
        ) as batch_runs_df:
            days = runs_table.partitions_of(batch_runs_df)
            runs_table.append_missing(batch_runs_df, days)
        weeks = {str(int(day) // 7) for day in days}
        if days:
            first_week = (timedelta(days=min(map(int, days))) - pause) // timedelta(
                weeks=1
            )
            weeks.update(week for week in table.partitions() if int(week) >= first_week)
        table.merge(
            _build_session_deltas(runs_table.read(days), portion),
            weeks,
            partial(_merge_sessions, portion=portion, pause=pause),
        )

    drain(
        silver.with_run_time(bronze.select(*SESSION_COLUMNS).dropna()),
        store.checkpoint(runs_table.name),
        process_batch,
    )
    return table
