"""Batch and streaming readers for the input tables in a data folder, each stored as `NAME.parquet`."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from airledger.sources import files, sizing
from airledger.sources.partitions import PARQUET_OPTIONS
from airledger.sources.scratch import scratch_path

STATIONS = "stations"
STATION_RESPONSES = "station_responses"
FORECAST_RESPONSES = "forecast_responses"
LANDING_LINES = "landing_lines"
BRONZE_READINGS = "bronze_readings"
DASHBOARD_SELECTIONS = "dashboard_selections"

# By default, a file stream skips files a week older than the newest one. Late files must never be skipped here.
_MAX_FILE_AGE = "3650000d"

# A restart replays the whole interrupted micro-batch, so a backlog is processed in batches of at most this size.
MAX_PORTION_BYTES = 256 << 30

# When splitting readings, write this many files per task so that the tasks are evenly balanced.
_FILES_PER_TASK = 4


def _prepare_sized_input(spark: SparkSession, path: str) -> str:
    """Tune partition sizes for the readings under `path` and return the path to read them from.

    No setting splits a Parquet row group, which may hold twenty million readings. If a partition is still too large
    after tuning, the readings are copied into small files in scratch space, which requires no sort or shuffle.
    """
    if sizing.fits_one_task(spark, path):
        return path
    readings = spark.read.parquet(path)
    n_rows = readings.count()
    sizing.tune_partition_sizes(spark, path, n_rows)
    if not sizing.has_oversized_partition(readings):
        return path
    split_path = scratch_path(spark, BRONZE_READINGS)
    _split_into_files(
        readings, split_path, math.ceil(_FILES_PER_TASK * n_rows / sizing.TASK_ROWS)
    )
    sizing.tune_partition_sizes(spark, split_path, n_rows)
    return split_path


def _resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    return _prepare_sized_input(spark, path) if name == BRONZE_READINGS else path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole input table. Bronze readings get partitions of bounded size, regardless of file layout."""
    return spark.read.parquet(_resolve_input_path(spark, data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze readings from a data folder."""
    return read_input(spark, data_dir, BRONZE_READINGS)


def create_file_stream_reader(
    spark: SparkSession, files_per_portion: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_portion:
        return reader.option("maxFilesPerTrigger", files_per_portion)
    return reader.option("maxBytesPerTrigger", MAX_PORTION_BYTES)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    portions: int = 3,
) -> DataFrame:
    """Stream a whole input table in about `portions` micro-batches, or more if they would exceed the size limit.

    A micro-batch consists of whole files. A table with enough files is streamed in place; otherwise, the
    selected `columns` are first split into smaller files in scratch space.
    """
    path = _resolve_input_path(spark, data_dir, name)
    df = spark.read.parquet(path).select(*columns)
    n_files = len(df.inputFiles())
    if n_files < max(portions, 2):
        path = scratch_path(spark, name)
        n_files = _split_into_files(
            df, path, portions * spark.sparkContext.defaultParallelism
        )
    exceeds_limit = files.total_bytes(spark, path) > portions * MAX_PORTION_BYTES
    return (
        create_file_stream_reader(
            spark, None if exceeds_limit else math.ceil(n_files / portions)
        )
        .schema(df.schema)
        .parquet(path)
    )


def _split_into_files(df: DataFrame, path: str, n_files: int) -> int:
    """Write `df` to about `n_files` files, timestamped so a stream reads them in order. Return the file count."""
    spark = df.sparkSession
    df.write.options(
        **PARQUET_OPTIONS, maxRecordsPerFile=math.ceil(df.count() / n_files)
    ).parquet(path)
    names = files.list_names(spark, path)
    start_seconds = int(time.time()) - len(names)
    for epoch_seconds, name in enumerate(names, start_seconds):
        files.set_modification_time(spark, f"{path}/{name}", epoch_seconds * 1000)
    return len(names)
