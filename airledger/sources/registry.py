"""The station registry: one nested JSON record per station, fully overwritten on each refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import parse_number
from airledger.sources import files
from airledger.sources.partitions import overwrite_snapshot, snapshot_folder

# The fields that the jobs use. Coordinates are read as strings because they arrive as either numbers or strings.
_REGISTRY_SCHEMA = "eoi string, name string, latitude string, longitude string, kommune struct<name: string>"


def write_registry_records(records: DataFrame, folder: str) -> None:
    """Overwrite the registry with the JSON strings in the `record` column. A failed write leaves it unchanged."""
    overwrite_snapshot(records.select("record"), folder, "text")


def write_registry(stations: DataFrame, folder: str) -> None:
    """Overwrite the registry with the rows of a station table, preserving all fields."""
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    write_registry_records(stations.select(record.alias("record")), folder)


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the registry as one nested row per record. Fields that are missing or do not match the schema are null.

    Until the first refresh, this falls back to files placed in the folder manually.
    """
    snapshot_path = snapshot_folder(folder)
    records = spark.read.schema(_REGISTRY_SCHEMA).json(
        snapshot_path if files.exists(spark, snapshot_path) else folder
    )
    return records.withColumns(
        {name: parse_number(name) for name in ("latitude", "longitude")}
    )
