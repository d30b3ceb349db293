"""Scratch space in the shared folder named by `spark.checkpoint.dir`, which outlives any executor."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from airledger.sources.files import OwnedFolder
from airledger.sources.partitions import PARQUET_OPTIONS

_scratch_folders: dict[str, OwnedFolder] = {}
_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return context.getCheckpointDir()


def _try_remove_folder(folder: OwnedFolder) -> None:
    with suppress(Py4JError, OSError):
        folder.remove()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the process exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_folders:
            _scratch_folders[app_id] = OwnedFolder(
                spark, get_checkpoint_folder(spark), "airledger-"
            )
            atexit.register(_try_remove_folder, _scratch_folders[app_id])
        return f"{_scratch_folders[app_id].path}/{label}-{uuid.uuid4().hex}"


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in scratch space and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`, it also lets downstream
    steps prune columns and choose join strategies based on the actual size.
    """
    return _stored(rows, scratch_path(rows.sparkSession, "step"))


@contextmanager
def staged(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary folder under `parent`, deleted on exit. Intended for long-running jobs."""
    with OwnedFolder(rows.sparkSession, parent) as folder:
        yield _stored(rows, f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folder early. DataFrames that read from it become invalid."""
    with _lock:
        folder = _scratch_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()
