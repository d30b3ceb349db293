"""The landing zone: JSON Lines files in one folder per polling run, named `YYYY/MM/DD/HHMMSS` in UTC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.columns import ColumnOrName
from airledger.functions.instants import format_instant, parse_instant
from airledger.sources import files
from airledger.sources.inputs import create_file_stream_reader
from airledger.sources.partitions import list_partition_folders, parse_partition_value
from airledger.sources.scratch import materialize
from airledger.sources.store import Store

_RUN_FOLDER_PATTERN = r"^(\d{4})/(\d\d)/(\d\d)/(\d\d)(\d\d)(\d\d)"


def run_folder(run_ts: ColumnOrName) -> Column:
    """Return the folder of the run that started at `run_ts`, like `2026/04/01/040517`."""
    return F.translate(format_instant(run_ts), "-T:Z", "//")


def _extract_run_folder(path: ColumnOrName) -> Column:
    return F.regexp_extract(path, _RUN_FOLDER_PATTERN + "(?=/)", 0)


def parse_run_time(path: ColumnOrName) -> Column:
    """Parse the run start time from a path relative to the landing zone; null if it has no run folder."""
    return parse_instant(
        F.regexp_replace(
            _extract_run_folder(path), _RUN_FOLDER_PATTERN, "$1-$2-$3T$4:$5:$6Z"
        )
    )


def _run_folder_from_metadata() -> Column:
    return F.regexp_extract("_metadata.file_path", r".*/(\d{4}/\d\d/\d\d/\d{6})/", 1)


def land_runs(store: Store, readings: DataFrame, run_folders: list[str]) -> None:
    """Replace the contents of the given run folders with `readings`, partitioned by its `run_folder` column.

    One Spark job writes all runs to staging, and each new run is moved into the landing zone with a single rename,
    so a load never sees a partial run. Other folders are left unchanged.
    """
    spark = store.spark
    with files.OwnedFolder(spark, store.staging) as staging:
        readings.write.partitionBy("run_folder").option("ignoreNullFields", False).json(
            f"{staging}/runs"
        )
        staged_runs = list_partition_folders(spark, f"{staging}/runs")
        reruns = {}
        for folder in run_folders:
            staged_path = staged_runs.get(folder, f"{staging}/without_rows/{folder}")
            files.make_folder(spark, staged_path)
            if files.exists(spark, f"{store.landing}/{folder}"):
                reruns[folder] = staged_path
            else:
                files.move_path(spark, staged_path, f"{store.landing}/{folder}")
        if reruns:
            _update_landed_runs(store, staging, reruns)


def _update_landed_runs(
    store: Store, staging: str, staged_runs: Mapping[str, str]
) -> None:
    """Update previously landed runs from their staged versions, using a single diff for all of them.

    A run with no removed lines keeps its files, so they are not reloaded, and any new lines go into a subfolder.
    Any other run is replaced by its complete staged version, and the old one is archived under `superseded`.
    """
    spark = store.spark
    staged_df = (
        spark.read.schema("value string, run_folder string")
        .text(f"{staging}/runs")
        .withColumn("surplus", F.lit(1))
    )
    landed_df = spark.read.text(
        [f"{store.landing}/{folder}" for folder in staged_runs],
        recursiveFileLookup=True,
    )
    combined_df = staged_df.union(
        landed_df.select("value", _run_folder_from_metadata(), F.lit(-1))
    )
    count_diffs = combined_df.groupBy("run_folder", "value").agg(
        F.sum("surplus").cast("int").alias("surplus")
    )
    change_type = (
        F.when(F.col("surplus") > 0, "added").otherwise("lost").alias("change")
    )
    changed_lines = count_diffs.select(
        change_type, "run_folder", F.explode(F.array_repeat("value", F.abs("surplus")))
    )
    changed_lines.write.partitionBy("change", "run_folder").text(f"{staging}/changes")

    added, removed = (
        list_partition_folders(spark, f"{staging}/changes/change={kind}")
        for kind in ("added", "lost")
    )
    version = uuid.uuid4().hex
    for folder in removed:
        files.move_path(
            spark, f"{store.landing}/{folder}", f"{store.superseded}/{folder}/{version}"
        )
        files.move_path(spark, staged_runs[folder], f"{store.landing}/{folder}")
    for folder in added.keys() - removed.keys():
        files.move_path(
            spark, added[folder], f"{store.landing}/{folder}/added-{version}"
        )


def read_landed(store: Store, schema: StructType | None = None) -> DataFrame:
    """Read all records in the landing zone with their `run_folder`. The schema is inferred if not given."""
    files.make_folder(store.spark, store.landing)
    records = store.spark.read.json(
        store.landing, schema=schema, recursiveFileLookup=True
    )
    return records.withColumn("run_folder", _run_folder_from_metadata())


def stream_landed_lines(store: Store, files_per_batch: int | None = None) -> DataFrame:
    """Stream the lines of the landed files as `line`, `source_file` and `landed_at`.

    `landed_at` is the file's modification time or, for a file restored from an archive, the timestamp in its path.
    """
    files.make_folder(store.spark, store.landing)
    lines = create_file_stream_reader(store.spark, files_per_batch).text(
        store.landing, lineSep="\n", recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path")
    archived_micros = F.substring_index(
        F.substring_index(path, "/landed_micros=", -1), "/", 1
    )
    archived_at = F.when(
        path.contains("/landed_micros="),
        F.timestamp_micros(archived_micros.try_cast("long")),
    )
    return lines.select(
        F.col("value").alias("line"),
        path.alias("source_file"),
        F.coalesce(archived_at, "_metadata.file_modification_time").alias("landed_at"),
    )


def with_file_landing_time(lines: DataFrame) -> DataFrame:
    """Set `landed_at` on each archived line to the earliest value for its file.

    The per-file timestamps are materialized first, so Spark knows their size and can broadcast them when they are
    small enough, which avoids shuffling the lines.
    """
    landing_times = materialize(
        lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    )
    return lines.drop("landed_at").join(landing_times, "file_path")


@dataclass(frozen=True, order=True)
class StagedDelivery:
    """Restored files in staging that share a run and a landing timestamp."""

    landed_micros: int
    run_folder: str
    staged_path: str

    def land(self, store: Store) -> None:
        """Move the files into the landing zone."""
        target = f"{store.landing}/{self.run_folder}/landed_micros={self.landed_micros}"
        files.move_path(store.spark, self.staged_path, target)


def restore_deliveries(
    store: Store, lines: DataFrame, compression: str | None = None
) -> list[StagedDelivery]:
    """Restore archived lines (`file_path`, `landed_at`, `line`) to staged files; return the deliveries oldest first.

    There is no shuffle: each original file becomes a folder with one part file per task that read any of its lines.
    If `compression` is set (e.g. gzip), the part files are compressed and are decompressed on load.
    """
    spark = store.spark
    staging = files.OwnedFolder(spark, store.staging).path
    output_df = lines.select(
        "line",
        F.coalesce(
            F.nullif(_extract_run_folder("file_path"), F.lit("")), F.lit("undated")
        ).alias("run"),
        F.unix_micros("landed_at").alias("landed_micros"),
        F.substring_index("file_path", "/", -1).alias("file"),
    )
    output_df.write.mode("append").partitionBy("run", "landed_micros", "file").text(
        staging, compression=compression
    )
    return sorted(
        StagedDelivery(
            int(parse_partition_value(ts_dir)),
            parse_partition_value(run_dir),
            f"{staging}/{run_dir}/{ts_dir}",
        )
        for run_dir in files.list_names(spark, staging)
        for ts_dir in files.list_names(spark, f"{staging}/{run_dir}")
    )
