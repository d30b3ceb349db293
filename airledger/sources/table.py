"""Partitioned Parquet tables with idempotent writes that are safe to retry after a failure."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.columns import exact_column
from airledger.sources import files
from airledger.sources.partitions import (
    PARQUET_OPTIONS,
    SNAPSHOT,
    Partitions,
    append_to_partitions,
    create_empty_df,
    overwrite_partitions,
    overwrite_snapshot,
    list_partition_folders,
    sample_partition_files,
    snapshot_folder,
)

# After a shuffle, every task writes a file into every partition. Up to this many are cheaper than another shuffle.
_MAX_FILES_PER_TASK = 16

_UNDO_OPEN = "open"
_UNDO_CLOSED = "closed"


def _schema_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for field in incoming:
        if (
            field.name in existing.names
            and field.dataType.simpleString()
            != existing[field.name].dataType.simpleString()
        ):
            raise TypeError(
                f"Column {field.name} is stored as {existing[field.name].dataType}, not {field.dataType}."
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )


class Table:
    """A folder of Parquet files, optionally partitioned by one column. Assumes a single writer at a time.

    The schema is stored next to the folder, under `_state`. This gives empty tables a schema, allows adding
    columns without rewriting old files, and saves readers from opening every file to infer the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.path = f"{folder}/{name}"
        self.partition_by = partition_by
        self.data_folder = self.path if partition_by else snapshot_folder(self.path)
        self._schemas = f"{folder}/_state/{name}/schemas"
        self._undo = f"{folder}/_state/{name}/undo"
        self._receipts = f"{folder}/_state/{name}/receipts"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, f"{self._schemas}/{_schema_file_name(0)}")

    def schema(self) -> StructType:
        """Return the table's current schema."""
        n_versions, schema = self._recorded()
        if not n_versions:
            raise FileNotFoundError(f"The table {self.path} has not been created.")
        return schema

    def add_columns(self, schema: StructType) -> None:
        """Create the table if needed and append any missing columns. Existing columns cannot change type."""
        self._record(lambda current_schema: _merge_schemas(current_schema, schema))

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, only their files are listed and scanned."""
        schema = self.schema()
        folders = (
            [self.path]
            if partitions is None
            else list_partition_folders(self.spark, self.path, partitions).values()
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .drop(SNAPSHOT)
        )

    def partitions(self) -> list[str | None]:
        """Return the table's existing partition values."""
        return list(list_partition_folders(self.spark, self.path))

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in `df`."""
        values_df = (
            df.select(self.partition_by)
            .distinct()
            .select(F.col(self.partition_by).cast("string"))
        )
        return [value for (value,) in values_df.collect()]

    def gathered(
        self, df: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        """Rebalance by the partition column to avoid small files, unless `df` is known to span few `partitions`.

        Spark splits a large partition across as many tasks as its size requires.
        """
        has_few_partitions = (
            partitions is not None and len(partitions) <= _MAX_FILES_PER_TASK
        )
        return df if has_few_partitions else df.hint("rebalance", self.partition_by)

    def replace(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Overwrite the whole table, including its schema, or only the given partitions."""
        if partitions is None:
            self._replace_all(df)
            return
        self.add_columns(df.schema)
        if partitions:
            overwrite_partitions(df, self.path, self.partition_by, partitions)

    def append_missing(
        self,
        df: DataFrame,
        partitions: Partitions,
        shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append the distinct rows of `df` that are not already in the table. All must belong to `partitions`.

        Rows are deduplicated against the table itself, so the call is idempotent, even after a partially
        committed write. `shuffle` may co-locate duplicates by repartitioning on columns that it derives.
        """
        self.add_columns(df.schema)
        existing_df = self.read(partitions).withColumn("_is_new", F.lit(False))
        combined_df = shuffle(
            existing_df.unionByName(df.withColumn("_is_new", F.lit(True)))
        )
        dedup_columns = [
            exact_column(name) for name in combined_df.columns if name != "_is_new"
        ]
        distinct_df = combined_df.groupBy(*dedup_columns).agg(
            F.bool_and("_is_new").alias("_is_new")
        )
        new_df = self.gathered(
            distinct_df.filter("_is_new").select(*map(exact_column, df.columns)),
            partitions,
        )
        append_to_partitions(new_df, self.path, self.partition_by)

    def merge(
        self,
        updates_df: DataFrame,
        partitions: Partitions,
        merge_fn: Callable[[DataFrame], DataFrame],
        derived_columns: Sequence[str] = (),
        portion: str | None = None,
    ) -> None:
        """Upsert `updates_df`, whose rows must belong to `partitions`, rewriting only those partitions.

        `merge_fn` turns the union of existing and new rows into the merged result. It must ignore duplicates,
        which makes the merge idempotent, and add `derived_columns`, which are excluded from its input.

        Existing rows are read from a backup in the undo folder. If the process dies while Spark swaps the folders,
        the backup stays marked as open, and the next merge restores it first.

        If `portion` identifies a micro-batch, the merge writes a commit marker. A restarted stream then skips
        the write, provided the partitions have not changed since the merge.
        """
        self._restore(merge_fn)
        if portion and files.exists(self.spark, self._receipt(portion, partitions)):
            return
        self._rewrite(updates_df, partitions, merge_fn, derived_columns)
        if portion:
            files.make_folder(self.spark, self._receipt(portion, partitions))

    def _receipt(self, portion: str, partitions: Partitions) -> str:
        sample_files = sorted(
            sample_partition_files(self.spark, self.path, partitions).values()
        )
        return f"{self._receipts}/{portion}-{hashlib.sha256(json.dumps(sample_files).encode()).hexdigest()}"

    def _rewrite(
        self,
        updates_df: DataFrame,
        partitions: Partitions,
        merge_fn: Callable[[DataFrame], DataFrame],
        derived_columns: Sequence[str],
    ) -> None:
        if not list_partition_folders(self.spark, self.path, partitions):
            self._replace_gathered(merge_fn(updates_df), partitions)
            return
        existing_df = self.read(partitions).drop(*derived_columns)
        undo_folder = files.OwnedFolder(self.spark, self._undo)
        existing_df.write.options(**PARQUET_OPTIONS).parquet(f"{undo_folder.path}/rows")
        files.write_text_atomically(self.spark, undo_folder.path, _UNDO_OPEN, "")
        backup_df = self.spark.read.schema(existing_df.schema).parquet(
            f"{undo_folder.path}/rows"
        )
        self._replace_gathered(
            merge_fn(backup_df.unionByName(updates_df, allowMissingColumns=True)),
            partitions,
        )
        self._close(undo_folder.path)
        undo_folder.remove()

    def _replace_gathered(self, df: DataFrame, partitions: Partitions) -> None:
        self.replace(self.gathered(df, partitions), partitions)

    def _replace_all(self, df: DataFrame) -> None:
        if self.partition_by:
            overwrite_partitions(df, self.path, self.partition_by, None)
        else:
            overwrite_snapshot(df, self.path)
        self._record(lambda _: df.schema)
        for undo_path in self._open_undo_copies():
            self._close(undo_path)

    def _recorded(self) -> tuple[int, StructType]:
        versions = files.list_names(self.spark, self._schemas)
        if not versions:
            return 0, StructType()
        latest_schema_json = files.read_text(
            self.spark, f"{self._schemas}/{versions[-1]}"
        )
        return len(versions), StructType.fromJson(json.loads(latest_schema_json))

    def _record(self, update_schema: Callable[[StructType], StructType]) -> None:
        n_versions, current_schema = self._recorded()
        schema = update_schema(current_schema).toNullable()
        if schema != current_schema:
            files.make_folder(self.spark, self.path)
            files.write_text_atomically(
                self.spark, self._schemas, _schema_file_name(n_versions), schema.json()
            )

    def _open_undo_copies(self) -> list[str]:
        folders = (
            f"{self._undo}/{name}" for name in files.list_names(self.spark, self._undo)
        )
        return [
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{_UNDO_OPEN}")
        ]

    def _close(self, undo_path: str) -> None:
        files.move_path(
            self.spark, f"{undo_path}/{_UNDO_OPEN}", f"{undo_path}/{_UNDO_CLOSED}"
        )

    def _restore(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        for undo_path in self._open_undo_copies():
            backup_df = self.spark.read.parquet(f"{undo_path}/rows")
            self._replace_gathered(merge_fn(backup_df), self.partitions_of(backup_df))
            self._close(undo_path)
