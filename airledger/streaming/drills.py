"""Fault injection: fail the silver stream between its two writes to verify recovery on restart with real data."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from airledger.sources.partitions import Partitions
from airledger.sources.store import TARGET_DATE, Store
from airledger.sources.table import Table
from airledger.streaming.readings import maintain_silver


class _FailingTable(Table):
    """A table that raises an error after `writes_left` successful writes."""

    writes_left = 0

    def replace(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        self.writes_left -= 1
        if self.writes_left < 0:
            raise InterruptedError(
                "Recovery drill: stopping between the two silver writes."
            )
        super().replace(df, partitions)


def stop_between_silver_writes(
    store: Store, bronze: DataFrame, after_batches: int = 0
) -> bool:
    """Run the silver stream and fail it once a micro-batch is written to the history but not the current table.

    Returns whether the failure was triggered, which requires more than `after_batches` micro-batches.
    """
    failing_store = Store(store.spark, store.root)
    failing_store.current = _FailingTable(
        store.spark, f"{store.root}/silver", store.current.name, TARGET_DATE
    )
    failing_store.current.writes_left = after_batches
    try:
        maintain_silver(failing_store, bronze)
    except StreamingQueryException:
        if failing_store.current.writes_left >= 0:
            raise
    return failing_store.current.writes_left < 0
