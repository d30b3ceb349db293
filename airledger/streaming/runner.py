"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Takes a micro-batch and its name. Both are replayed after a failure, so the handler must be idempotent.
BatchHandler = Callable[[DataFrame, str], object]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Start streams one at a time: the first starts the Py4J callback server, and each copies the session config.
_start_lock = threading.Lock()


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count. A stream started in this block copies the config at startup."""
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_count)


def drain(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: BatchHandler,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass all data that arrived since the last run to `batch_handler` in micro-batches, then stop.

    Streaming aggregations use `output_mode` "update". Their first start permanently fixes `state_partitions`,
    which defaults to the session's shuffle partition count. Batch names include the query id because batch ids
    restart with a new checkpoint, which would otherwise make new batches overwrite old ones.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start = time.monotonic()
        batch_handler(batch_df, f"{batch_id:08d}-{query_id}")
        log.info(
            "Portion %d of %s took %.1f seconds.",
            batch_id,
            checkpoint,
            time.monotonic() - start,
        )

    with _start_lock, (
        _override_shuffle_partitions(stream.sparkSession, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        writer = (
            stream.writeStream.foreachBatch(handle_batch)
            .outputMode(output_mode)
            .trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
