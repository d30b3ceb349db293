"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.columns import quote_identifier
from airledger.llm.arrays import iter_bounded_slices, flat_bytes
from airledger.sources.scratch import materialize

ROW_KEY_TYPE = "struct<high: bigint, low: bigint>"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(docs_df: DataFrame) -> Column:
    """Return a non-null join key that distinguishes documents even when IDs are missing or duplicated.

    The type exactly matches that of a materialized key. Otherwise, joins would add a cast and downstream steps
    would reshuffle on the key.
    """
    doc_id = F.coalesce(docs_df["doc_id"].cast("long"), F.lit(-1))
    return F.struct(
        doc_id.alias("high"), F.xxhash64(docs_df["text"]).alias("low")
    ).cast(ROW_KEY_TYPE)


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to the narrow side of a join with the documents.

    This side grows with the corpus, so it is never broadcast. Each task builds a hash table from its partition
    and streams the documents without sorting them.
    """
    return df.hint("shuffle_hash")


def qualify_columns(df: DataFrame, **replacements: Column) -> list[Column]:
    """Return the columns of `df` with `replacements` applied, qualified to avoid ambiguous references in joins."""
    qualified_columns = {name: df[quote_identifier(name)] for name in df.columns}
    return [
        replacements.get(name, column).alias(name)
        for name, column in qualified_columns.items()
    ]


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory, enabling eager shuffle file cleanup unless already configured.

    Shuffle files otherwise remain until garbage collection, so a multi-step job would need disk space for all of them.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless already configured. Spark's default is suited to short rows."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def make_text_udf(
    spark: SparkSession,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies the function returned by `make_transform` to slices of whole texts.

    A Python worker retains a broadcast variable as long as its tasks use it. The transform is therefore initialized
    once per worker, and anything it caches is reused across the tasks of a stage.
    """
    limit_arrow_batch_size(spark)
    transform_cache = spark.sparkContext.broadcast([])

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if not transform_cache.value:
                transform_cache.value.append(make_transform())
            transform = transform_cache.value[0]
            slices = iter_bounded_slices(flat_bytes(texts)[1], slice_bytes)
            yield pa.concat_arrays(
                [transform(texts[row_slice]) for row_slice in slices]
            )
        # Workers are reused and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()
