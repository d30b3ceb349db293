"""Projection helpers for columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once per row regardless of downstream filters.

    Predicate pushdown inlines a projected expression everywhere the filter references it, which would parse the
    same text several times. A generator's output cannot be inlined, while filters on the other columns are still
    pushed down to the scan.
    """
    struct_array = F.array(
        F.struct(*(expression.alias(name) for name, expression in columns.items()))
    )
    return (
        df.withColumn("_added", F.explode(struct_array))
        .drop(*columns)
        .select("*", "_added.*")
        .drop("_added")
    )
