"""Data skew detection and mitigation for shuffles and joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.sources.scratch import materialize

# A task is skewed if its row count exceeds both this multiple of the mean and `_MIN_SKEW_ROWS`.
_OVERLOAD_FACTOR = 1.5
_MIN_SKEW_ROWS = 50_000


class PartitionStats(NamedTuple):
    """The table partitions that contain the rows, and whether a shuffle by key would be balanced."""

    partitions: list[str | None]
    is_even: bool


def compute_partition_stats(
    df: DataFrame, partition_by: str, keys: Sequence[str]
) -> PartitionStats:
    """List the table partitions in `df` and check whether a shuffle by `keys` would be balanced.

    Reads only the key and partition columns, shuffles only counts, and collects one count per task and one per
    table partition.
    """
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(
        partition_by, F.pmod(F.hash(*keys), F.lit(n_tasks)).alias("task")
    ).count()
    labelled = counts.select(
        F.col(partition_by).cast("string").alias("partition"), "task", "count"
    )
    totals = (
        labelled.groupingSets([["partition"], ["task"]], "partition", "task")
        .agg(F.sum("count").alias("n"))
        .collect()
    )
    task_sizes = [row.n for row in totals if row.task is not None]
    is_even = max(task_sizes, default=0) <= max(
        _OVERLOAD_FACTOR * sum(task_sizes) / n_tasks, _MIN_SKEW_ROWS
    )
    return PartitionStats(
        [row.partition for row in totals if row.task is None], is_even
    )


def with_sort_merge_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Use this when `explode` has expanded one side, because Spark estimates that side at its pre-explode size.
    """
    return df.hint("merge")


def skew_safe_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table aggregated by the join keys.

    Spark splits a hot key across tasks only if both sides are shuffled for the join itself. The rebalance hint
    stops Spark from reusing the existing partitioning of the smaller, aggregated side.
    """
    return df.join(lookup.hint("rebalance"), list(join_keys), how)


def make_fan_out_join(
    links: DataFrame, key: str, links_per_shard: int = 200
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a DataFrame to the materialized `links`, salting any hot keys.

    Spark detects skew from a join's input size, so it misses keys whose few rows and many links produce a huge
    output. The links of each hot key are sharded once, and matching input rows are replicated for each shard.
    """
    n_shards = F.ceil(F.count("*") / links_per_shard).alias("_n_shards")
    hot_keys = links.groupBy(key).agg(n_shards).filter("_n_shards > 1")
    if hot_keys.isEmpty():
        return lambda df: df.join(links, key)

    hot_keys, n_shards = materialize(hot_keys), F.coalesce("_n_shards", F.lit(1))
    salted_links = links.join(hot_keys, key, "left").withColumn(
        "_shard", F.pmod(F.hash(*links.columns), n_shards)
    )

    def salted_join(df: DataFrame) -> DataFrame:
        replicated = df.join(hot_keys, key, "left").withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
        )
        return replicated.join(
            with_sort_merge_hint(salted_links), [key, "_shard"]
        ).drop("_shard", "_n_shards")

    return salted_join
