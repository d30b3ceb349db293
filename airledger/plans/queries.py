"""Entry points that run the pipeline jobs against a data directory.

Each function creates a temporary store, runs a job in it, and returns the job's output.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, READING_KEY, SORT_KEY
from airledger.functions.instants import utc_date
from airledger.functions.numbers import parse_number
from airledger.layers import bronze, dashboard, silver
from airledger.layers.bundles import bundle_readings, bundle_unless_skewed
from airledger.layers.gold import FLAT_TREND_TOLERANCE
from airledger.layers.names import BUNDLE
from airledger.layers.responses import validate_responses, rejected_responses
from airledger.layers.snapshot import (
    CLOCK_AFTER_LANDING,
    CLOCK_AFTER_POLLING,
    LATE_LOAD_DATE,
    MAIN_MUNICIPALITY,
    SNAPSHOT_CLOCK,
    read_current_values,
)
from airledger.layers.stations import flatten_stations, with_registration
from airledger.plans import gold
from airledger.plans.bronze import import_readings, load_landed_files
from airledger.plans.catalog import tables_by_layer
from airledger.plans.ingest import (
    ingest_forecasts,
    quarantine_responses,
    refresh_registry,
    run_folders_of,
)
from airledger.plans.silver import (
    backfill_history_by_run,
    merge_current,
    merge_silver,
    record_rule_failures,
    rule_counts_table,
)
from airledger.plans.update import rebuild_store, run_all_jobs, update_store
from airledger.sources import inputs, landing
from airledger.sources.inputs import read_bronze, read_input
from airledger.sources.registry import read_registry, write_registry
from airledger.sources.scratch import materialize
from airledger.sources.sizing import tune_partition_sizes
from airledger.sources.store import BATCH_COLUMN, Store


def _store_with_registry(spark: SparkSession, data_dir: str) -> Store:
    store = Store.in_scratch(spark)
    write_registry(read_input(spark, data_dir, inputs.STATIONS), store.registry)
    return store


def _archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.with_file_landing_time(
        read_input(spark, data_dir, inputs.LANDING_LINES)
    )


def _land_archive(store: Store, data_dir: str, compression: str | None = None) -> None:
    for delivery in landing.restore_deliveries(
        store, _archived_lines(store.spark, data_dir), compression
    ):
        delivery.land(store)


def _with_typed_value(df: DataFrame) -> DataFrame:
    return df.withColumn("value", parse_number("value")).withColumnRenamed(
        "value", "value_double"
    )


def _store_with_gold_table(
    definition: gold.DatePartitionedTable, source_df: DataFrame
) -> Store:
    store = Store.in_scratch(source_df.sparkSession)
    definition.rebuild(store, source_df)
    return store


def _store_with_located_peaks(spark: SparkSession, data_dir: str) -> Store:
    readings = bundle_unless_skewed(
        silver.accepted_readings(read_bronze(spark, data_dir))
    )
    current = silver.get_latest_readings(readings, [*SORT_KEY, BUNDLE]).drop(BUNDLE)
    return _store_with_gold_table(gold.GEO_HOURLY, silver.with_interval(current))


def station_registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fetched station lists to the registry, and return the updated registry."""
    store = _store_with_registry(spark, data_dir)
    refresh_registry(store, read_input(spark, data_dir, inputs.STATION_RESPONSES))
    return flatten_stations(read_registry(spark, store.registry))


def forecast_ingest_run(
    spark: SparkSession, data_dir: str, municipality: str | None = None
) -> DataFrame:
    """Land the forecast responses as JSON Lines, and return the landed rows."""
    store = _store_with_registry(spark, data_dir)
    ingest_forecasts(
        store, read_input(spark, data_dir, inputs.FORECAST_RESPONSES), municipality
    )
    landed = landing.read_landed(store, bronze.LANDING_SCHEMA)
    return _with_typed_value(landed.select("run_folder", *bronze.LANDING_SCHEMA.names))


def municipality_ingest_run(
    spark: SparkSession, data_dir: str, municipality: str = MAIN_MUNICIPALITY
) -> DataFrame:
    """Land forecasts for matching municipalities only, and return counts per run, station and variable."""
    landed = forecast_ingest_run(spark, data_dir, municipality)
    return landed.groupBy("run_folder", "station_eoi", "kommune", "variable").agg(
        F.count("*").alias("n_rows"), F.count("value_double").alias("n_values")
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every forecast response, and quarantine the failed and malformed ones."""
    validated = materialize(
        validate_responses(read_input(spark, data_dir, inputs.FORECAST_RESPONSES)).drop(
            "entries"
        )
    )
    quarantine_responses(
        Store.in_scratch(spark),
        rejected_responses(validated),
        run_folders_of(validated),
    )
    enriched = with_registration(
        validated, read_input(spark, data_dir, inputs.STATIONS)
    )
    return enriched.select("response_id", "outcome", "n_entries", "is_registered")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into an empty bronze table, and return that table."""
    store = Store.in_scratch(spark)
    _land_archive(store, data_dir)
    load_landed_files(store)
    return _with_typed_value(
        store.bronze.read().select(*bronze.LANDING_SCHEMA.names, LOAD_TIME)
    )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, updates: int = 3
) -> DataFrame:
    """Load the landed files over several updates, oldest first, and describe the columns added to bronze."""
    store = Store.in_scratch(spark)
    deliveries = landing.restore_deliveries(
        store, read_input(spark, data_dir, inputs.LANDING_LINES)
    )
    for start, end in pairwise(
        len(deliveries) * update // updates for update in range(updates + 1)
    ):
        for delivery in deliveries[start:end]:
            delivery.land(store)
        load_landed_files(store, bronze.LANDING_TIME)
    return bronze.describe_added_fields(store.bronze.read())


def drop_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures per load and drop rule, and quarantine the dropped rows."""
    store = Store.in_scratch(spark)
    record_rule_failures(store, read_bronze(spark, data_dir), "all")
    return rule_counts_table(store).read().drop(BATCH_COLUMN)


def silver_late_merge(
    spark: SparkSession, data_dir: str, late_date: date = LATE_LOAD_DATE
) -> DataFrame:
    """Merge one day's loads as a late-arriving batch, replay it, and return the history with `is_current`."""
    store = Store.in_scratch(spark)
    readings = read_bronze(spark, data_dir)
    is_late = utc_date(LOAD_TIME) == F.lit(late_date)
    for batch in (
        readings.filter(~is_late),
        readings.filter(is_late),
        readings.filter(is_late),
    ):
        merge_silver(store, batch)

    history = store.history.read().select(
        *READING_KEY, "valid_from", "valid_to", "value_double"
    )
    current = store.current.read().select(
        *READING_KEY, F.col(LOAD_TIME).alias("valid_from")
    )
    combined = bundle_readings(
        history.unionByName(
            current.withColumn("from_current", F.lit(True)), allowMissingColumns=True
        )
    )
    n_current = F.count("from_current").over(
        Window.partitionBy(*SORT_KEY, "valid_from", BUNDLE)
    )
    return (
        combined.withColumn("is_current", n_current > 0)
        .filter("from_current IS NULL")
        .drop("from_current", BUNDLE)
    )


def history_backfill_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table sequenced by polling run instead of load time."""
    history = backfill_history_by_run(
        Store.in_scratch(spark), read_bronze(spark, data_dir)
    )
    return history.read().select(
        *READING_KEY, "valid_from", "valid_to", "value_double", LOAD_TIME
    )


def gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each variable's network-wide peak per hour."""
    return gold.HOURLY.read(
        _store_with_gold_table(
            gold.HOURLY, read_current_values(spark, data_dir, in_bundles=True)
        )
    )


def gold_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each variable's network-wide mean per day."""
    current = read_current_values(spark, data_dir, in_bundles=True)
    return gold.DAILY_AVERAGES.read(
        _store_with_gold_table(gold.DAILY_AVERAGES, current)
    )


def gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly peaks along with each hour's missing required variables."""
    store = _store_with_gold_table(
        gold.HOURLY, read_current_values(spark, data_dir, in_bundles=True)
    )
    gold.KPIS.refresh(store, gold.HOURLY.table(store))
    return gold.KPIS.read(store)


def forecast_changes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the changes in the network-wide peak forecast between loads."""
    versions = silver.with_interval(
        silver.get_value_versions(read_bronze(spark, data_dir), in_bundles=True)
    )
    history = versions.withColumnRenamed(LOAD_TIME, "valid_from")
    return gold.FORECAST_CHANGES.read(
        _store_with_gold_table(gold.FORECAST_CHANGES, history)
    )


def geo_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly peak per station and variable, with coordinates."""
    return gold.GEO_HOURLY.read(_store_with_located_peaks(spark, data_dir))


def geo_latest_with_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_CLOCK,
    flat_within: float = FLAT_TREND_TOLERANCE,
) -> DataFrame:
    """Write and return the latest value and trend per station and variable."""
    store = _store_with_located_peaks(spark, data_dir)
    gold.refresh_latest(store, as_of, flat_within)
    return gold.latest_table(store).read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed records into the silver current table, and recompute only the affected daily averages."""
    store = Store.in_scratch(spark)
    merge_current(store.current, read_bronze(spark, data_dir))
    gold.DAILY_AVERAGES.refresh(store, store.current)

    lines = bronze.with_load_time(
        bronze.parse_lines(_archived_lines(spark, data_dir)), bronze.LANDING_TIME
    )
    import_readings(store, bronze.build_bronze_rows(lines))
    landed = store.bronze.read().drop(BATCH_COLUMN)
    tune_partition_sizes(spark, store.bronze.path, landed.count())
    affected_dates = merge_current(store.current, landed)
    gold.DAILY_AVERAGES.refresh(store, store.current, affected_dates)
    is_refreshed = (
        F.col("date").cast("string").isin([day for day in affected_dates if day])
    )
    return gold.DAILY_AVERAGES.read(store).withColumn("refreshed", is_refreshed)


def full_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Rebuild all silver and gold tables from bronze, and return their row counts."""
    store = Store.in_scratch(spark)
    import_readings(store, read_bronze(spark, data_dir))
    rebuild_store(store, as_of)
    row_counts = [
        table.read().select(F.lit(table.name), F.lit(layer), F.count("*"))
        for layer in ("silver", "gold")
        for table in tables_by_layer(store)[layer]
    ]
    return reduce(DataFrame.union, row_counts).toDF("table_name", "layer", "n_rows")


def triggered_update(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK_AFTER_LANDING
) -> DataFrame:
    """Build a store from the raw readings, update it with newly landed files, and return the latest values."""
    store = Store.in_scratch(spark)
    import_readings(store, read_bronze(spark, data_dir))
    rebuild_store(store, as_of)
    _land_archive(store, data_dir, compression="gzip")
    update_store(store, as_of, bronze.LANDING_TIME)
    return gold.latest_table(store).read()


def responses_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK_AFTER_POLLING
) -> DataFrame:
    """Run the pipeline end to end on the fetched responses, and return the dashboard's default view."""
    store = _store_with_registry(spark, data_dir)
    station_lists = read_input(spark, data_dir, inputs.STATION_RESPONSES)
    run_all_jobs(
        store,
        station_lists,
        read_input(spark, data_dir, inputs.FORECAST_RESPONSES),
        as_of,
    )
    output_cols = [
        "station_eoi",
        "station_name",
        "kommune",
        "latitude",
        "longitude",
        "hour_ts",
        "value",
        "delta",
        "trend",
    ]
    return dashboard.select_points(gold.latest_table(store).read()).select(*output_cols)
