"""Register a store's tables in the Spark catalog so that dashboards and users can query them by name in SQL."""

from __future__ import annotations

from pyspark.sql.types import StructType

from airledger.plans.gold import gold_tables
from airledger.sources import files
from airledger.sources.store import Store
from airledger.sources.table import Table

_DESCRIPTIONS = {
    "bronze_readings": "Every landed reading, raw, with its load time",
    "silver_current": "The latest cleaned forecast per station, interval and variable",
    "silver_history": "Every version of each forecast, with the period in which it was valid",
    "gold_hourly": "The network-wide peak of each variable per hour",
    "gold_daily_avg": "The network-wide mean per day and variable",
    "gold_kpis": "The hourly peaks with the required variables that each hour lacks",
    "forecast_changes_hourly": "How the peak forecast per hour and variable changed from load to load",
    "geo_hourly": "The peak per hour, station and variable, with coordinates",
    "geo_latest_with_trend": "The latest value per station and variable, and its trend",
}


def tables_by_layer(store: Store) -> dict[str, list[Table]]:
    """Return the store's nine main tables, grouped by medallion layer."""
    return {
        "bronze": [store.bronze],
        "silver": [store.current, store.history],
        "gold": gold_tables(store),
    }


def publish_tables(store: Store, environment: str) -> list[str]:
    """Register the existing tables under names like `ENVIRONMENT_gold.geo_hourly`, and return those names.

    They are external tables: the catalog only points to the store's files. Call this again after an update to
    register new columns and partitions.
    """
    if not (environment.isascii() and environment.isidentifier()):
        raise ValueError(
            f"An environment's name consists of letters, digits and underscores, unlike {environment!r}."
        )
    published = []
    for layer, tables in tables_by_layer(store).items():
        store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {environment}_{layer}")
        for table in filter(Table.exists, tables):
            published.append(f"{environment}_{layer}.{table.name}")
            _publish(table, published[-1])
    return published


def _publish(table: Table, name: str) -> None:
    spark, schema = table.spark, table.schema()
    partition_clause = (
        f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
    )
    location = (
        files.qualify_path(spark, table.data_folder)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION '{location}' COMMENT '{_DESCRIPTIONS[table.name]}'"
    )
    catalog_columns = spark.table(name).columns
    if new_fields := [field for field in schema if field.name not in catalog_columns]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    if table.partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
