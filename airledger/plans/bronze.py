"""Load the bronze table from the landing directory, or import readings that were loaded elsewhere."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.domain import LOAD_TIME
from airledger.layers import bronze
from airledger.layers.names import DOWNSTREAM_COLUMNS, prefix_reserved_columns
from airledger.session import run_concurrently
from airledger.sources.inputs import create_file_stream_reader
from airledger.sources.landing import stream_landed_lines
from airledger.sources.scratch import staged
from airledger.sources.sizing import tune_partition_sizes
from airledger.sources.store import BATCH_COLUMN, Store
from airledger.sources.table import Table
from airledger.streaming.runner import drain

log = logging.getLogger(__name__)


def write_batch(table: Table, df: DataFrame, portion: str) -> None:
    """Write rows to an append-only table under the batch ID `portion`. Rewriting a batch overwrites its partition."""
    table.replace(df.withColumn(BATCH_COLUMN, F.lit(portion)), [portion])


def corrupt_lines_table(store: Store) -> Table:
    """Return the quarantine table for landed lines that are neither blank nor a single JSON object."""
    return store.table("quality", "corrupt_lines", BATCH_COLUMN)


def import_readings(
    store: Store, readings: DataFrame, batch_id: str = "import"
) -> None:
    """Write raw readings that already have a load time to bronze under `batch_id`."""
    if missing := [
        column
        for column in (*bronze.LANDING_SCHEMA.names, LOAD_TIME)
        if column not in readings.columns
    ]:
        raise ValueError(f"The readings lack the columns {missing}.")
    write_batch(
        store.bronze,
        prefix_reserved_columns(readings, {BATCH_COLUMN, *DOWNSTREAM_COLUMNS}),
        batch_id,
    )


def load_landed_files(
    store: Store,
    load_time_mode: str = bronze.PROCESSING_TIME,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally load new files from anywhere under the landing directory into bronze.

    The stream reads plain text lines, and each micro-batch is compared with the table's current schema. New
    fields therefore become columns immediately, without restarting the stream.
    """
    lines = bronze.with_load_time(
        bronze.parse_lines(stream_landed_lines(store, files_per_batch)), load_time_mode
    )
    store.bronze.add_columns(
        bronze.build_bronze_rows(lines).withColumn(BATCH_COLUMN, F.lit("")).schema
    )
    drain(lines, store.checkpoint("bronze"), partial(_load_batch, store))


def _write_batch_idempotent(table: Table, df: DataFrame, portion: str) -> None:
    """Write a batch unless it is already complete, since downstream streams would read rewritten files as new rows."""
    if portion not in table.partitions() or table.read([portion]).count() != df.count():
        write_batch(table, df, portion)


def _load_batch(store: Store, parsed: DataFrame, portion: str) -> None:
    is_corrupt = F.col("kind") == bronze.CORRUPT
    with staged(
        parsed.withColumn("line", F.when(is_corrupt, F.col("line"))), store.staging
    ) as lines:
        current_schema = store.bronze.schema()
        new_fields = bronze.discover_fields(lines, current_schema)
        if new_fields:
            log.info(
                "Bronze gains the columns %s.",
                [field.simpleString() for field in new_fields],
            )
        bronze_rows = bronze.build_bronze_rows(
            lines, StructType([*current_schema, *new_fields])
        )
        corrupt_lines = lines.filter(is_corrupt).select(
            "source_file", "landed_at", "line"
        )
        run_concurrently(
            store.spark,
            lambda: _write_batch_idempotent(store.bronze, bronze_rows, portion),
            lambda: write_batch(corrupt_lines_table(store), corrupt_lines, portion),
        )


def stream_bronze(store: Store, files_per_batch: int | None = None) -> DataFrame:
    """Read the bronze table as a stream with its current schema, and tune the session's partition sizes for it."""
    tune_partition_sizes(store.spark, store.bronze.path)
    schema = StructType(
        [field for field in store.bronze.schema() if field.name != BATCH_COLUMN]
    )
    reader = create_file_stream_reader(store.spark, files_per_batch).schema(schema)
    return reader.parquet(store.bronze.path, recursiveFileLookup=True)
