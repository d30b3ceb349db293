"""Ingest API responses into files: refresh the station registry and land polling runs."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.layers.responses import (
    validate_responses,
    build_landing_rows,
    rejected_responses,
)
from airledger.layers.stations import (
    flatten_stations,
    filter_by_municipality,
    validate_refreshes,
    plan_requests,
    extract_station_records,
    with_registration,
)
from airledger.session import run_concurrently
from airledger.sources.landing import land_runs, run_folder
from airledger.sources.registry import read_registry, write_registry_records
from airledger.sources.scratch import staged
from airledger.sources.service import Service, fetch_forecasts, fetch_station_list
from airledger.sources.store import Store
from airledger.sources.table import Table

log = logging.getLogger(__name__)


def refresh_registry(store: Store, responses: DataFrame) -> bool:
    """Overwrite the registry with the latest complete station list, and return whether one was found.

    A station list arrives in chunks. Applying one with an invalid chunk would silently drop that chunk's stations.
    """
    (latest_micros,) = (
        validate_refreshes(responses)
        .filter("is_sound")
        .agg(F.unix_micros(F.max("fetched_at")))
        .first()
    )
    if latest_micros is None:
        log.warning("No station list arrived in full; the registry stays as it is.")
        return False
    chunks = responses.filter(
        F.col("fetched_at") == F.timestamp_micros(F.lit(latest_micros))
    )
    write_registry_records(extract_station_records(chunks), store.registry)
    return True


def run_folders_of(responses: DataFrame) -> list[str]:
    """Return the folders of the polling runs that the responses belong to."""
    return sorted(
        folder
        for (folder,) in responses.select(run_folder("run_ts")).distinct().collect()
    )


def rejected_responses_table(store: Store) -> Table:
    """Return the quarantine table for rejected responses, partitioned by polling run."""
    return store.table("quality", "rejected_responses", "run")


def quarantine_responses(
    store: Store, rejected: DataFrame, run_folders: list[str]
) -> None:
    """Overwrite the quarantine partitions of the given runs with `rejected`."""
    rejected_by_run = rejected.withColumn(
        "run", F.translate(run_folder("run_ts"), "/", "-")
    )
    rejected_responses_table(store).replace(
        rejected_by_run, [folder.replace("/", "-") for folder in run_folders]
    )


def ingest_forecasts(
    store: Store, responses: DataFrame, municipality: str | None = None
) -> list[str]:
    """Land valid responses in one folder per run, quarantine rejected ones, and return the folders.

    For a quick run, pass `municipality` to land only stations whose municipality name contains that substring.
    Each response body is parsed once. A high-volume station's bodies are much larger than the rest and are stored
    together, so responses are rebalanced across tasks before parsing to avoid skew.
    """
    registry = read_registry(store.spark, store.registry)
    folders = run_folders_of(responses)
    rebalanced = with_registration(responses, registry).hint("rebalance", "response_id")
    with staged(validate_responses(rebalanced), store.staging) as validated:
        readings = build_landing_rows(
            validated, flatten_stations(filter_by_municipality(registry, municipality))
        )
        run_concurrently(
            store.spark,
            lambda: land_runs(store, readings, folders),
            lambda: quarantine_responses(store, rejected_responses(validated), folders),
        )
    log.info("Landed %d runs under %s.", len(folders), store.landing)
    return folders


def poll_station_list(store: Store, config: Service) -> bool:
    """Fetch the station list and refresh the registry with it. Return whether the list was complete."""
    with staged(
        fetch_station_list(store.spark, config, datetime.now(timezone.utc)),
        store.staging,
    ) as responses:
        return refresh_registry(store, responses)


def poll_forecasts(
    store: Store,
    config: Service,
    municipality: str | None = None,
    run_ts: datetime | None = None,
) -> list[str]:
    """Fetch forecasts for every registered station and variable, and land them as run `run_ts` (default: now)."""
    requests = plan_requests(
        filter_by_municipality(read_registry(store.spark, store.registry), municipality)
    )
    with staged(
        fetch_forecasts(requests, config, run_ts or datetime.now(timezone.utc)),
        store.staging,
    ) as responses:
        return ingest_forecasts(store, responses, municipality)
