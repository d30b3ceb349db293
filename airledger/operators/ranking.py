"""Ranking operators that avoid shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.columns import ColumnOrName, array_literal
from airledger.sources.scratch import materialize

# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Spark limits every group to `k` rows in each task before the shuffle, so a large group costs no more than a
    small one.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], rank_col: str = "place"
) -> DataFrame:
    """Assign global row numbers from 1 in the given order, in parallel.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes are collected,
    to convert the local offsets into global row numbers.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_offset": F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
            }
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    start_ranks = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    start_rank = array_literal(list(start_ranks), "bigint")[F.col("_range")]
    return partitioned.withColumn(rank_col, start_rank + F.col("_offset")).drop(
        "_range", "_offset"
    )
