"""Lenient numeric parsing, correlation and trend classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.columns import ColumnOrName, as_column, built_once_per_name

_NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*\z"
)

# Trend labels displayed on the dashboard.
NO_TREND = "No trend"
FLAT = "Flat"
INCREASING = "Increasing"
DECREASING = "Decreasing"


@built_once_per_name
def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, or null if non-numeric. Accepts surrounding whitespace, exponents, NaN and Infinity.

    A plain cast would also accept Java literals such as `12f` or `0x1p3`. Non-hexadecimal strings that end in a
    digit cannot be such literals, so they skip the regex check.
    """
    text = as_column(text).cast("string")
    can_skip_regex = (
        F.substring(text, -1, 1).between("0", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return F.when(can_skip_regex | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether `value` is neither NaN nor infinite, or null if `value` is null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), as_column(value))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp `value` to the range from `low` to `high`."""
    return F.least(F.greatest(value, low), high)


def pearson(a: Column, b: Column, min_pairs: int = 3) -> Column:
    """Compute the Pearson correlation of non-null pairs; null if fewer than `min_pairs` or a column is constant."""
    corr = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    is_defined = (
        (F.count(a) >= min_pairs)
        & (F.min(a) < F.max(a))
        & (F.min(b) < F.max(b))
        & corr.isNotNull()
    )
    return F.when(is_defined, clamp(corr, F.lit(-1.0), F.lit(1.0)))


def trend_label(
    value: Column,
    prev_value: Column,
    flat_tolerance: float,
    null_label: str = DECREASING,
) -> Column:
    """Classify the change from `prev_value` to `value`. Use `null_label` when a null follows a non-null value."""
    delta = value - prev_value
    direction = (
        F.when(F.abs(delta) <= flat_tolerance, FLAT)
        .when(delta < 0, DECREASING)
        .otherwise(INCREASING)
    )
    return (
        F.when(prev_value.isNull(), NO_TREND)
        .when(value.isNull(), null_label)
        .otherwise(direction)
    )
