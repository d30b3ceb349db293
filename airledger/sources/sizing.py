"""Partition sizing for readings, which take about 30 times as much space during a sort as on disk."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources import files

# About a million readings on disk, or half as many in a shuffle.
TASK_BYTES = 8 << 20

# Sorting this many readings takes about 400 MB. Scan tasks are limited to twice this number.
TASK_ROWS = 1_500_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _get_conf_bytes(spark: SparkSession, name: str) -> float:
    """Return a size setting like `16m` in bytes, or infinity if it is not set."""
    size_match = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", (spark.conf.get(name, None) or "").strip().lower()
    )
    return (
        int(size_match[1]) * 1024 ** ("", *"kmgtp").index(size_match[2])
        if size_match
        else math.inf
    )


def _get_size_bytes(spark: SparkSession, path: str) -> int:
    return files.total_bytes(spark, path) if files.exists(spark, path) else 0


def fits_one_task(spark: SparkSession, path: str) -> bool:
    """Return whether the files under `path` fit within `TASK_BYTES`, so that partition sizing can be skipped."""
    return _get_size_bytes(spark, path) <= TASK_BYTES


def has_oversized_partition(readings: DataFrame) -> bool:
    """Return whether any scan partition has too many rows to sort. No columns are read."""
    partition_counts = readings.groupBy(F.spark_partition_id()).count()
    return not partition_counts.filter(F.col("count") > 2 * TASK_ROWS).isEmpty()


def tune_partition_sizes(spark: SparkSession, path: str, n_rows: int = 0) -> None:
    """Tune the session so that partition count, rather than partition size, scales with the data under `path`.

    Spark sizes partitions by compressed bytes, so one task could otherwise sort up to twenty million readings.
    The settings are not restored, because evaluation is lazy. Settings that already give smaller partitions are
    kept, and nothing changes for a small table.

    If the row count `n_rows` is given, highly compressed readings get a lower byte limit per partition.
    """
    n_bytes = _get_size_bytes(spark, path)
    n_tasks = max(n_bytes / TASK_BYTES, n_rows / TASK_ROWS)
    if n_tasks <= 1:
        return
    open_cost = TASK_BYTES // 64
    size_limits = {
        "spark.sql.files.maxPartitionBytes": max(round(n_bytes / n_tasks), open_cost),
        "spark.sql.files.openCostInBytes": open_cost,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }
    for name, max_bytes in size_limits.items():
        if _get_conf_bytes(spark, name) > max_bytes:
            spark.conf.set(name, max_bytes)
    n_partitions = math.ceil(2 * n_tasks)
    if int(spark.conf.get(_SHUFFLE_PARTITIONS)) < n_partitions:
        spark.conf.set(_SHUFFLE_PARTITIONS, n_partitions)
