"""Entry points that run the streaming jobs on a data folder.

Each function streams a whole input table in several micro-batches into a new environment in scratch space, and
returns the job's output table once the stream ends.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, READING_KEY
from airledger.functions.columns import exact_column
from airledger.layers.bundles import bundle_readings
from airledger.layers.names import BUNDLE
from airledger.layers.silver import VALUE_COLUMNS, reorder_silver_columns
from airledger.layers.snapshot import SNAPSHOT_CLOCK
from airledger.sources.inputs import (
    BRONZE_READINGS,
    FORECAST_RESPONSES,
    STATIONS,
    read_input,
    stream_input,
)
from airledger.sources.store import Store
from airledger.sources.table import Table
from airledger.streaming import sessions, summaries
from airledger.streaming.drills import stop_between_silver_writes


def _run_streaming_job(
    job: Callable[..., Table], stream: DataFrame, *args: object
) -> DataFrame:
    table = job(Store.in_scratch(stream.sparkSession), stream, *args)
    return table.read().drop(table.partition_by) if table.partition_by else table.read()


def _stream_bronze(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    return stream_input(spark, data_dir, BRONZE_READINGS, columns)


def _create_interrupted_store(bronze: DataFrame) -> Store:
    """Return a store with silver tables left inconsistent by a failure in the second (or only) micro-batch."""
    for after_batches in (1, 0):
        store = Store.in_scratch(bronze.sparkSession)
        if stop_between_silver_writes(store, bronze, after_batches):
            return store
    raise ValueError("The stream has no portion to stop in.")


def stream_gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly peaks and their completeness."""
    return _run_streaming_job(
        summaries.maintain_hourly_kpis, _stream_bronze(spark, data_dir, VALUE_COLUMNS)
    )


def stream_latest_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Incrementally update the dashboard's latest values and trends."""
    return _run_streaming_job(
        summaries.maintain_latest_trend, _stream_bronze(spark, data_dir), as_of
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and invalid rows per municipality over sliding 24-hour windows."""
    return _run_streaming_job(
        summaries.maintain_load_volume,
        _stream_bronze(spark, data_dir, summaries.LOAD_VOLUME_COLUMNS),
    )


def stream_polling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's polling runs."""
    stream = _stream_bronze(spark, data_dir, sessions.SESSION_COLUMNS)
    return _run_streaming_job(sessions.maintain_polling_sessions, stream).drop(
        sessions.LAST_BATCH_COLUMN
    )
