"""Overwrite or append to the partitions of a dataset. Nothing changes until the new files are fully written."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.sources import files

# Partition values as the strings in their folder names; None is the null partition.
Partitions = Collection[str | None]

# Unpartitioned data is stored as a single partition with this column and value.
SNAPSHOT, _CURRENT = "_snapshot", "current"

# On silver rows, Zstandard level 1 is as fast as Snappy and produces 40% smaller files.
# Record hashes have too high a cardinality to benefit from dictionary encoding.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#record_hash": "false",
}

# A row group is read by a single task. Capping rows per file keeps row groups small, however large the write task.
MAX_FILE_ROWS = 500_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def parse_partition_value(folder_name: str) -> str | None:
    """Return the value in a folder name like `target_date=2026-03-25`."""
    value = unquote(folder_name.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def list_partition_folders(
    spark: SparkSession, path: str, partitions: Partitions | None = None
) -> dict[str | None, str]:
    """Return the existing partition folders keyed by value, optionally restricted to `partitions`."""
    folders = {
        parse_partition_value(name): f"{path}/{name}"
        for name in files.list_names(spark, path)
        if "=" in name
    }
    return (
        folders
        if partitions is None
        else {value: folders[value] for value in partitions if value in folders}
    )


def sample_partition_files(
    spark: SparkSession, path: str, partitions: Partitions | None = None
) -> dict[str, str]:
    """Return one file per partition folder. File names are unique per write, so it identifies the last overwrite."""
    folders = list_partition_folders(spark, path, partitions).values()
    names = {
        folder: next(files.iterate_names(spark, folder), None) for folder in folders
    }
    return {folder: f"{folder}/{name}" for folder, name in names.items() if name}


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_column: str,
    partitions: Partitions | None,
    file_format: str = "parquet",
) -> None:
    """Overwrite the given partitions (all if None) with `df`, leaving the others unchanged.

    Dynamic overwrite replaces only partitions that receive rows, so any that still hold an old file are then emptied.
    """
    spark = df.sparkSession
    old_files = sample_partition_files(spark, path, partitions)
    options = (
        {**PARQUET_OPTIONS, "maxRecordsPerFile": MAX_FILE_ROWS}
        if file_format == "parquet"
        else {}
    )
    df.write.save(
        path,
        file_format,
        "overwrite",
        partition_column,
        partitionOverwriteMode="dynamic",
        **options,
    )
    for folder, old_file in old_files.items():
        if files.exists(spark, old_file):
            create_empty_df(spark, df.drop(partition_column).schema).write.save(
                folder, file_format, "overwrite"
            )


def append_to_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Append `df` as new Parquet files.

    The files are written to a dedicated staging folder and then moved. Plain appends share one temporary folder,
    so they would also commit any files left there by a killed job.
    """
    spark = df.sparkSession
    with files.OwnedFolder(spark, path, ".append-") as staging:
        df.write.options(**PARQUET_OPTIONS).parquet(
            staging, mode="append", partitionBy=partition_column
        )
        for folder in files.list_names(spark, staging):
            for name in files.list_names(spark, f"{staging}/{folder}"):
                files.move_path(
                    spark, f"{staging}/{folder}/{name}", f"{path}/{folder}/{name}"
                )


def snapshot_folder(path: str) -> str:
    """Return the partition folder that `overwrite_snapshot` writes to."""
    return f"{path}/{SNAPSHOT}={_CURRENT}"


def overwrite_snapshot(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Replace unpartitioned data. A plain overwrite would delete the old rows before the write has succeeded."""
    overwrite_partitions(
        df.withColumn(SNAPSHOT, F.lit(_CURRENT)), path, SNAPSHOT, None, file_format
    )
