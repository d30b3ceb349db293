"""Storage layout of an environment. All data lives under one root, so environments never share a file.

registry/       the station list, as JSON Lines
landing/        polled readings, as JSON Lines under YYYY/MM/DD/HHMMSS
superseded/     earlier versions of runs that were re-landed with different content
bronze/         every landed row, raw
silver/         cleaned readings: current records and full version history
gold/           serving tables for analysts and dashboards
quality/        rejected records with their rejection reason, and counts per rule
state/          state that streams and refreshes persist between runs
checkpoints/    streaming checkpoints
staging/        files that are still being written
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from airledger.sources import files
from airledger.sources.scratch import scratch_path
from airledger.sources.table import Table

LAYERS = ("bronze", "silver", "gold")

# Silver and gold are partitioned by the forecast's UTC target date. It is derived from a reading's key,
# so all versions of a key share a partition, and a load rewrites only the few dates that it forecasts.
TARGET_DATE = "target_date"

# Append-only tables are partitioned by micro-batch, so a replayed batch overwrites its own rows.
BATCH_COLUMN = "_portion"


class Store:
    """The folders and tables of one environment."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry = f"{self.root}/registry"
        self.landing = f"{self.root}/landing"
        self.superseded = f"{self.root}/superseded"
        self.staging = f"{self.root}/staging"
        self.bronze = self.table("bronze", "bronze_readings", BATCH_COLUMN)
        self.current = self.table("silver", "silver_current")
        self.history = self.table("silver", "silver_history")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Store:
        """Return a new, empty environment in the session's scratch space."""
        return cls(spark, scratch_path(spark, "store"))

    def create_layers(self) -> None:
        """Create the bronze, silver and gold folders if they do not exist."""
        for layer in LAYERS:
            files.make_folder(self.spark, f"{self.root}/{layer}")

    def table(
        self, layer: str, name: str, partition_by: str | None = TARGET_DATE
    ) -> Table:
        """Return a table in the given layer. The table and its layer are created on first write."""
        return Table(self.spark, f"{self.root}/{layer}", name, partition_by)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/checkpoints/{stream_name}"
