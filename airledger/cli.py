"""Command-line interface: one subcommand per store job, plus `query` to run named queries on a data directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import queries as analytics_queries
from airledger.domain import INDEX
from airledger.layers import dashboard
from airledger.layers import queries as layer_queries
from airledger.layers.bronze import LOAD_CLOCKS, PROCESSING_TIME
from airledger.models import queries as model_queries
from airledger.monitoring import queries as monitoring_queries
from airledger.monitoring.integrity import find_inconsistent_keys
from airledger.plans import queries as job_queries
from airledger.plans.bronze import import_readings, stream_bronze
from airledger.plans.catalog import publish_tables
from airledger.plans.gold import latest_table
from airledger.plans.ingest import (
    ingest_forecasts,
    poll_forecasts,
    poll_station_list,
    refresh_registry,
)
from airledger.plans.silver import backfill_history_by_run
from airledger.plans.update import rebuild_store, run_all_jobs, update_store
from airledger.session import build_session
from airledger.sources.service import Service
from airledger.sources.store import Store
from airledger.streaming import alerts, readings, sessions, summaries
from airledger.streaming import queries as stream_queries

_QUERY_MODULES = (
    job_queries,
    layer_queries,
    stream_queries,
    monitoring_queries,
    analytics_queries,
    model_queries,
)

_WIDGETS = {
    "map": lambda df, *filters: dashboard.get_map_points(
        dashboard.select_points(df, *filters)
    ),
    "totals": lambda df, *filters: dashboard.compute_station_totals(
        dashboard.select_points(df, *filters)
    ),
    "top": lambda df, *filters: dashboard.get_top_stations(
        dashboard.select_points(df, *filters)
    ).sort("bar_rank"),
    "variables": lambda df, _, municipality: dashboard.compute_variable_facet(
        df, municipality
    ),
    "municipalities": lambda df, variable, _: dashboard.compute_municipality_facet(
        df, variable
    ),
}

_STREAMS = {
    "distinct-readings": readings.maintain_distinct_readings,
    "hourly-kpis": summaries.maintain_hourly_kpis,
    "latest-trend": summaries.maintain_latest_trend,
    "load-volume": summaries.maintain_load_volume,
    "polling-sessions": sessions.maintain_polling_sessions,
    "revision-alerts": alerts.maintain_revision_alerts,
    "air-warnings": alerts.maintain_air_warnings,
    "dust-check": alerts.maintain_dust_check,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_service(options: argparse.Namespace) -> Service:
    return Service(options.url, options.user_agent, options.rate, options.connections)


def _poll_stations(store: Store, options: argparse.Namespace) -> None:
    """Fetch the station list from the service and overwrite the registry with it."""
    if not poll_station_list(store, _create_service(options)):
        raise SystemExit("The station list did not arrive in full.")


def _poll(store: Store, options: argparse.Namespace) -> None:
    """Fetch forecasts for all registered stations and write them to the landing zone as one polling run."""
    poll_forecasts(store, _create_service(options), options.municipality)


def _refresh_stations(store: Store, options: argparse.Namespace) -> None:
    """Overwrite the registry with the latest complete station list."""
    if not refresh_registry(store, store.spark.read.parquet(options.stations)):
        raise SystemExit("No station list arrived in full.")


def _ingest(store: Store, options: argparse.Namespace) -> None:
    """Write forecast responses to the landing zone as JSON Lines and quarantine invalid ones."""
    ingest_forecasts(
        store, store.spark.read.parquet(options.forecasts), options.municipality
    )


def _import_readings(store: Store, options: argparse.Namespace) -> None:
    """Import externally loaded raw readings into bronze."""
    import_readings(store, store.spark.read.parquet(options.readings), options.label)


def _update(store: Store, options: argparse.Namespace) -> None:
    """Incrementally process new landing files through bronze, silver and gold."""
    update_store(store, options.as_of, options.load_clock, options.files_per_portion)


def _full_refresh(store: Store, options: argparse.Namespace) -> None:
    """Rebuild silver and gold from all bronze data."""
    rebuild_store(store, options.as_of)


def _run_all(store: Store, options: argparse.Namespace) -> None:
    """Refresh the registry, ingest the forecasts and update the store."""
    stations_df, forecasts_df = (
        store.spark.read.parquet(path) for path in (options.stations, options.forecasts)
    )
    run_all_jobs(store, stations_df, forecasts_df, options.as_of)


def _backfill_history(store: Store, _: argparse.Namespace) -> None:
    """Backfill the history table ordered by polling run, using all bronze data."""
    backfill_history_by_run(store, store.bronze.read())


def _stream(store: Store, options: argparse.Namespace) -> None:
    """Run an alerting or monitoring stream on the bronze rows added since its last run."""
    _STREAMS[options.stream](store, stream_bronze(store, options.files_per_portion))


def _publish(store: Store, options: argparse.Namespace) -> None:
    """Register the store's tables in the session catalog and print their names."""
    print(*publish_tables(store, options.environment), sep="\n")


def _check(store: Store, _: argparse.Namespace) -> None:
    """Fail if the silver current and history tables are inconsistent or a key's history is invalid."""
    if examples := find_inconsistent_keys(
        store.current.read(), store.history.read()
    ).take(10):
        raise SystemExit(
            "\n".join(
                [
                    "Silver is inconsistent and needs a full refresh. Examples:",
                    *map(str, examples),
                ]
            )
        )


def _dashboard(store: Store, options: argparse.Namespace) -> DataFrame:
    """Compute a dashboard widget from the stored latest values."""
    return _WIDGETS[options.widget](
        latest_table(store).read(), options.variable, options.municipality
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return get_named_queries()[options.name](spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--root": {"required": True, "help": "the environment's folder"},
        "--url": {"required": True, "help": "base address of the forecast service"},
        "--user-agent": {
            "required": True,
            "help": "how to introduce the poller to the service",
        },
        "--rate": {
            "type": float,
            "default": Service.requests_per_second,
            "help": "requests per second in all",
        },
        "--connections": {
            "type": int,
            "default": Service.connections,
            "help": "requests under way at once",
        },
        "--environment": {
            "required": True,
            "help": "prefix of the catalog's schemas, such as dev or prod",
        },
        "--stations": {
            "required": True,
            "help": "Parquet table of fetched station lists",
        },
        "--forecasts": {
            "required": True,
            "help": "Parquet table of forecast responses",
        },
        "--readings": {
            "required": True,
            "help": "Parquet table of raw readings with their load time",
        },
        "--label": {
            "required": True,
            "help": "name of this import; using a name again replaces that import",
        },
        "--municipality": {"help": "restrict the command to this municipality"},
        "--variable": {
            "default": INDEX,
            "help": "the variable to show (default: %(default)s)",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "how far the latest values reach (default: now)",
        },
        "--load-clock": {
            "choices": LOAD_CLOCKS,
            "default": PROCESSING_TIME,
            "help": "what counts as load time",
        },
        "--files-per-portion": {
            "type": int,
            "help": "work through a backlog in portions of this many files",
        },
        "--data": {
            "required": True,
            "help": "folder with the input tables, each as NAME.parquet",
        },
        "--output": {
            "help": "write the result to this new Parquet folder and do not print its first rows"
        },
        "stream": {"choices": list(_STREAMS)},
        "widget": {"choices": list(_WIDGETS)},
        "name": {
            "choices": list(get_named_queries()),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
    }
    service_flags = ["--url", "--user-agent", "--rate", "--connections"]
    commands = {
        "poll-stations": (_poll_stations, ["--root", *service_flags]),
        "poll": (_poll, ["--root", *service_flags, "--municipality"]),
        "refresh-stations": (_refresh_stations, ["--root", "--stations"]),
        "ingest": (_ingest, ["--root", "--forecasts", "--municipality"]),
        "import-readings": (_import_readings, ["--root", "--readings", "--label"]),
        "update": (
            _update,
            ["--root", "--as-of", "--load-clock", "--files-per-portion"],
        ),
        "full-refresh": (_full_refresh, ["--root", "--as-of"]),
        "run-all": (_run_all, ["--root", "--stations", "--forecasts", "--as-of"]),
        "backfill-history": (_backfill_history, ["--root"]),
        "stream": (_stream, ["stream", "--root", "--files-per-portion"]),
        "publish": (_publish, ["--root", "--environment"]),
        "check": (_check, ["--root"]),
        "dashboard": (
            _dashboard,
            ["widget", "--root", "--variable", "--municipality", "--output"],
        ),
        "query": (_query, ["name", "--data", "--output"]),
    }
    parser = argparse.ArgumentParser(
        prog="airledger", description="Keep and analyse air-quality forecasts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (handler, flags) in commands.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = options.run(
            Store(spark, options.root) if "root" in options else spark, options
        )
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(truncate=40)
