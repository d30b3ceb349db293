"""Prevent name collisions between source fields and the store's derived or temporary columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from airledger.domain import LOAD_TIME
from airledger.sources.partitions import SNAPSHOT
from airledger.sources.store import BATCH_COLUMN, TARGET_DATE

# Rescued data column: a JSON string of the values that no column could store losslessly.
RESCUED = "_rescued"

# Bundle ID column, used as the shuffle key for readings.
BUNDLE = "_bundle"

# The columns that silver, the quarantine and their helpers add to a bronze row.
DOWNSTREAM_COLUMNS = frozenset(
    (
        "time_from_ts",
        "time_to_ts",
        "value_double",
        "record_hash",
        "valid_from",
        "valid_to",
        "failed_rules",
        "run_hour",
    )
    + (TARGET_DATE, SNAPSHOT, BUNDLE, "_added", "_is_new", "_key", "_place")
)

_RESERVED = DOWNSTREAM_COLUMNS | {"", LOAD_TIME, RESCUED, BATCH_COLUMN}
_PREFIX = "field_"


def _needs_prefix(name: str) -> bool:
    while name.startswith(_PREFIX):
        name = name.removeprefix(_PREFIX)
    return name in _RESERVED


def field_to_column(field: str) -> str:
    """Map a lowercase field name to its column name, prefixing reserved names and their already prefixed forms."""
    return _PREFIX + field if _needs_prefix(field) else field


def column_to_field(column: str) -> str:
    """Map a column name back to its lowercase source field name."""
    name = column.lower()
    return name.removeprefix(_PREFIX) if _needs_prefix(name) else name


def prefix_reserved_columns(df: DataFrame, reserved: Collection[str]) -> DataFrame:
    """Prefix reserved column names in data that was not ingested through the landing directory."""
    existing_names = {name.lower() for name in df.columns}

    def get_unique_name(name: str) -> str:
        return get_unique_name(_PREFIX + name) if name in existing_names else name

    renames = {
        name: get_unique_name(name.lower())
        for name in df.columns
        if name.lower() in reserved
    }
    return df.withColumnsRenamed(renames) if renames else df
