"""Silver layer: typed readings, as a current table (latest per key) and a full version history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, READING_KEY, SORT_KEY, STATION_ATTRIBUTES
from airledger.functions.columns import exact_column
from airledger.functions.instants import (
    elapsed_micros,
    timestamp_literal,
    parse_instant,
)
from airledger.functions.numbers import parse_number
from airledger.layers.bundles import bundle_unless_skewed
from airledger.layers.names import DOWNSTREAM_COLUMNS, BUNDLE, prefix_reserved_columns
from airledger.operators.projection import with_columns_once
from airledger.operators.rules import passing_rows
from airledger.operators.versions import chain_versions, latest_rows, versions_at

# Rows that fail these rules are dropped. The rules check the raw strings, so an unparseable timestamp passes.
DROP_RULES = {
    "time_from_present": "time_from IS NOT NULL",
    "variable_present": "variable IS NOT NULL",
}

# Input columns and separator for `record_hash`. Nulls are skipped, so the hash is not a safe join key.
_HASHED_COLUMNS = ("time_from", "time_to", "variable", "station_eoi")
_HASH_SEPARATOR = "||"

# Sort orders for rows with the same key. The first column identifies the version, and the others break ties
# within a version, in descending order.
LOAD_ORDER = (LOAD_TIME, "ingested_at_utc", "value_double", *STATION_ATTRIBUTES)
RUN_ORDER = ("run_ts", LOAD_TIME, "value_double")

# The bronze columns needed to determine each key's value.
VALUE_COLUMNS = (*READING_KEY, "value", "ingested_at_utc", LOAD_TIME)


def interval_columns() -> dict[str, Column]:
    """Return the start and end of a reading's interval as timestamp columns."""
    return {f"{name}_ts": parse_instant(name) for name in ("time_from", "time_to")}


def key_columns() -> dict[str, Column]:
    """Return the columns derived from the raw key alone. They are added last to keep them out of shuffles."""
    return {
        **interval_columns(),
        "record_hash": F.sha2(F.concat_ws(_HASH_SEPARATOR, *_HASHED_COLUMNS), 256),
    }


def reorder_silver_columns(readings: DataFrame) -> DataFrame:
    """Move the four columns derived during cleaning to the end."""
    derived = ("time_from_ts", "time_to_ts", "value_double", "record_hash")
    return readings.select(
        *(exact_column(name) for name in readings.columns if name not in derived),
        *derived,
    )


def with_interval(df: DataFrame) -> DataFrame:
    """Add `time_from_ts` and `time_to_ts`, which are null if the raw string cannot be parsed."""
    return with_columns_once(df, interval_columns())


def _with_key_columns(df: DataFrame) -> DataFrame:
    return reorder_silver_columns(
        with_interval(df).withColumn("record_hash", key_columns()["record_hash"])
    )


def with_run_time(df: DataFrame) -> DataFrame:
    """Add `run_ts`, the start time of the polling run, and drop rows where it cannot be parsed."""
    return with_columns_once(df, {"run_ts": parse_instant("ingested_at_utc")}).filter(
        F.col("run_ts").isNotNull()
    )


def interval_micros() -> Column:
    """Return a reading's interval duration in microseconds; null if the start or end is unparseable."""
    return elapsed_micros("time_from_ts", "time_to_ts")


@dataclass(frozen=True)
class IntervalRule:
    """Upper bound on a reading's interval duration. Zero and negative durations always pass; null durations never do."""

    limit: timedelta
    inclusive: bool

    def holds(self) -> Column:
        """Return whether a cleaned reading satisfies the rule."""
        limit_micros = self.limit // timedelta(microseconds=1)
        return (
            interval_micros() <= limit_micros
            if self.inclusive
            else interval_micros() < limit_micros
        )


UNDER_AN_HOUR = IntervalRule(timedelta(hours=1), inclusive=False)
AT_MOST_AN_HOUR = IntervalRule(timedelta(hours=1), inclusive=True)


def select_value_columns(bronze: DataFrame) -> DataFrame:
    """Select the columns that determine each key's value, for queries that do not need station attributes.

    Spark cannot prune the attributes itself because they are tie-breakers. They only break ties between rows
    with equal values, so dropping them does not change any value.
    """
    return bronze.select(*VALUE_COLUMNS)


def accepted_readings(bronze: DataFrame) -> DataFrame:
    """Apply the drop rules and replace `value` with `value_double`, which is null for non-numeric strings."""
    valid = passing_rows(
        prefix_reserved_columns(bronze, DOWNSTREAM_COLUMNS), DROP_RULES
    )
    return valid.withColumn("value_double", parse_number("value")).drop("value")


def clean_readings(bronze: DataFrame) -> DataFrame:
    """Apply the drop rules, then add typed columns and a record hash. Supports batch and streaming input."""
    return _with_key_columns(accepted_readings(bronze))


def _existing_columns(names: Sequence[str], readings: DataFrame) -> list[str]:
    return [name for name in names if name in readings.columns]


def get_latest_readings(
    accepted: DataFrame, keys: Sequence[str] = SORT_KEY
) -> DataFrame:
    """Keep the most recently loaded row per key, even if its value is null."""
    return latest_rows(accepted, keys, _existing_columns(LOAD_ORDER, accepted))


def deduplicate_versions(
    accepted: DataFrame,
    order: Sequence[str] = LOAD_ORDER,
    keys: Sequence[str] = SORT_KEY,
) -> DataFrame:
    """Keep one row per key and load, or per key and run, depending on `order`."""
    return latest_rows(
        accepted, [*keys, order[0]], _existing_columns(order[1:], accepted)
    )


def with_validity_intervals(
    versions: DataFrame,
    keys: Sequence[str] = SORT_KEY,
    order: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Add each version's validity interval, from its load or run time until the key's next version."""
    return chain_versions(
        versions, keys, order[0], _existing_columns(order[1:], versions)
    )


def build_current_readings(bronze: DataFrame, in_bundles: bool = False) -> DataFrame:
    """Return the current table: the latest cleaned reading per key.

    `in_bundles` returns the same rows with a smaller shuffle and, unless duplicates skew a key, no pre-shuffle sort.
    It eagerly counts all keys, which is worthwhile when no downstream filter is pushed down to the scan.
    """
    accepted = accepted_readings(bronze)
    if in_bundles:
        return _with_key_columns(
            get_latest_readings(
                bundle_unless_skewed(accepted), [*SORT_KEY, BUNDLE]
            ).drop(BUNDLE)
        )
    return _with_key_columns(get_latest_readings(accepted))


def build_reading_history(bronze: DataFrame) -> DataFrame:
    """Return the history table: one cleaned version per key and load, with `valid_from` and `valid_to`."""
    return _with_key_columns(
        with_validity_intervals(deduplicate_versions(accepted_readings(bronze)))
    )


def get_readings_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of the history table that were valid at `as_of`."""
    accepted = accepted_readings(bronze)
    tie_breakers = _existing_columns(LOAD_ORDER[1:], accepted)
    return versions_at(
        accepted, SORT_KEY, LOAD_TIME, tie_breakers, timestamp_literal(as_of)
    ).withColumns(key_columns())


def get_value_versions(bronze: DataFrame, in_bundles: bool = False) -> DataFrame:
    """Return the raw key, run timestamp and value of each version, with one row per key and load."""
    accepted = accepted_readings(select_value_columns(bronze))
    if in_bundles:
        return deduplicate_versions(
            bundle_unless_skewed(accepted), keys=[*SORT_KEY, BUNDLE]
        ).drop(BUNDLE)
    return deduplicate_versions(accepted)
