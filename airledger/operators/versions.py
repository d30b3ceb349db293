"""Slowly changing dimensions: the latest row per key (SCD Type 1) and the full version history (SCD Type 2).

Key comparisons are null-safe. In every ordering, null sorts lowest and NaN highest. Columns that the caller
does not specify act as final tie-breakers, so results are deterministic: repartitioning, reordering or
duplicating the input rows does not change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from airledger.functions.columns import exact_column
from airledger.operators.ranking import top_per_group

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def _total_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Column]:
    other_fields = sorted(
        (field for field in rows.schema if field.name not in (*keys, *order)),
        key=lambda f: f.name,
    )
    return [F.col(name) for name in order] + [
        (
            F.to_json(exact_column(field.name))
            if isinstance(field.dataType, _NESTED_TYPES)
            else exact_column(field.name)
        )
        for field in other_fields
    ]


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order`. Duplicates are dropped before the shuffle."""
    descending_order = [column.desc() for column in _total_order(rows, keys, order)]
    return top_per_group(rows, keys, descending_order, 1, "_place").drop("_place")


def chain_versions(
    versions: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add `valid_from` (the version's sequence value) and `valid_to` (the key's next sequence value, or null).

    Rows with the same key and sequence value are deduplicated, keeping the highest by `tie_breakers`. All rows of a
    key are shuffled to one task, so reduce heavily duplicated input with `latest_rows` first.
    """
    window = Window.partitionBy(*keys).orderBy(
        *_total_order(versions, keys, [sequence_col, *tie_breakers])
    )
    history = versions.withColumns(
        {
            "valid_from": F.col(sequence_col),
            "valid_to": F.lead(sequence_col).over(window),
        }
    )
    return history.filter(~F.col("valid_from").eqNullSafe(F.col("valid_to")))


def versions_at(
    rows: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tie_breakers: Sequence[str],
    as_of: Column,
) -> DataFrame:
    """Return the version of each key that was valid at `as_of`, without building the full history.

    This is the latest row at or before `as_of`; the first row after it supplies `valid_to`. Packing the keys into a
    struct makes a plain equi-join null-safe, which lets the join reuse the shuffles of both sides.
    """
    keyed = rows.withColumn("_key", F.struct(*keys)).drop(*keys)
    latest = latest_rows(
        keyed.filter(F.col(sequence_col) <= as_of),
        ["_key"],
        [sequence_col, *tie_breakers],
    )
    end_times = (
        keyed.filter(F.col(sequence_col) > as_of)
        .groupBy("_key")
        .agg(F.min(sequence_col).alias("valid_to"))
    )
    return (
        latest.withColumn("valid_from", F.col(sequence_col))
        .join(end_times, "_key", "left")
        .select("_key.*", "*")
        .drop("_key")
    )


def collapse_unchanged(
    versions: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive versions with equal `tracked_cols` into a single row.

    Expects one row per key and sequence value. Each output row has the key, the tracked columns, `valid_from`,
    `valid_to`, `n_versions`, and the prior row's tracked columns as `previous`. Both windows share one shuffle and sort.
    """
    window = Window.partitionBy(*keys).orderBy(sequence_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct(*tracked_cols)
    change_points = versions.withColumns(
        {
            "_position": F.row_number().over(window),
            "_end": F.count("*").over(unbounded_window) + 1,
            "_is_start": ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window)),
        }
    ).filter("_is_start")
    return change_points.select(
        *keys,
        *tracked_cols,
        F.col(sequence_col).alias("valid_from"),
        F.lead(sequence_col).over(window).alias("valid_to"),
        (
            F.coalesce(F.lead("_position").over(window), "_end") - F.col("_position")
        ).alias("n_versions"),
        F.lag(tracked_values).over(window).alias("previous"),
    )


def valid_at(as_of: Column) -> Column:
    """Return a predicate for versions valid at `as_of`, with `valid_from` inclusive and `valid_to` exclusive."""
    return (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )
