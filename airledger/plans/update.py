"""Entry points for scheduled jobs. Each can be rerun after an interruption to complete its work."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from airledger.layers.bronze import PROCESSING_TIME, RUN_TIME
from airledger.plans.bronze import load_landed_files, stream_bronze
from airledger.plans.gold import refresh_gold_partitions, refresh_latest
from airledger.plans.ingest import ingest_forecasts, refresh_registry
from airledger.plans.silver import merge_silver, rebuild_silver, record_rule_failures
from airledger.session import run_concurrently
from airledger.sources.sizing import tune_partition_sizes
from airledger.sources.store import BATCH_COLUMN, Store
from airledger.streaming.runner import drain

log = logging.getLogger(__name__)

_SILVER_STREAM = "silver"


def update_store(
    store: Store,
    as_of: datetime | None = None,
    clock: str = PROCESSING_TIME,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally load newly landed files into bronze, both silver tables and all gold tables, then stop.

    `as_of` is the cutoff for the latest values and defaults to now. `clock` selects the source of the ingest
    timestamp. Gold is refreshed within each micro-batch, so the stream's checkpoint covers both silver and gold.
    """
    store.create_layers()
    load_landed_files(store, clock, files_per_batch)
    drain(
        stream_bronze(store, files_per_batch),
        store.checkpoint(_SILVER_STREAM),
        partial(_apply_batch, store),
    )
    if not store.history.exists():
        _rebuild_dated_tables(store)
    refresh_latest(store, as_of)


def _apply_batch(store: Store, bronze: DataFrame, portion: str) -> None:
    def merge_and_refresh() -> None:
        changed_dates = merge_silver(store, bronze, portion)
        refresh_gold_partitions(store, changed_dates)
        log.info("Portion %s changed %d target dates.", portion, len(changed_dates))

    run_concurrently(
        store.spark,
        merge_and_refresh,
        lambda: record_rule_failures(store, bronze, portion),
    )


def _rebuild_dated_tables(store: Store) -> None:
    tune_partition_sizes(store.spark, store.bronze.path)
    rebuild_silver(store, store.bronze.read().drop(BATCH_COLUMN))
    refresh_gold_partitions(store)


def rebuild_store(store: Store, as_of: datetime | None = None) -> None:
    """Fully refresh both silver tables and all gold tables from bronze, leaving bronze unchanged.

    The silver checkpoint is then advanced to the end of bronze, so the next update merges only newer rows.
    """
    store.create_layers()
    _rebuild_dated_tables(store)
    run_concurrently(
        store.spark,
        lambda: refresh_latest(store, as_of),
        lambda: drain(
            stream_bronze(store),
            store.checkpoint(_SILVER_STREAM),
            partial(record_rule_failures, store),
        ),
    )


def run_all_jobs(
    store: Store,
    station_responses: DataFrame,
    forecast_responses: DataFrame,
    as_of: datetime | None = None,
) -> None:
    """Refresh the registry, land the forecasts and update the store, using each run's start as its ingest time."""
    refresh_registry(store, station_responses)
    ingest_forecasts(store, forecast_responses)
    update_store(store, as_of, RUN_TIME)
