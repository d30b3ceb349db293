"""Build and incrementally update the silver tables.

A merge rewrites only the target date partitions affected by the new rows. The result depends on the rows' load
times rather than their arrival order, so late-arriving and duplicate rows need no special handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, SORT_KEY
from airledger.functions.instants import parse_instant, utc_date
from airledger.layers import silver
from airledger.layers.bundles import measure_bundle_distribution, bundle_readings
from airledger.layers.names import BUNDLE
from airledger.operators.rules import failing_rows, rule_counts
from airledger.operators.skew import PartitionStats
from airledger.plans.bronze import write_batch
from airledger.session import run_concurrently
from airledger.sources.partitions import Partitions
from airledger.sources.store import BATCH_COLUMN, TARGET_DATE, Store
from airledger.sources.table import Table

_VALIDITY = ("valid_from", "valid_to")

# The date is redundant in the key, but putting it first gives the sort order that the partitioned write needs.
_DATED_KEY = (TARGET_DATE, *SORT_KEY, BUNDLE)


def with_target_date(readings: DataFrame) -> DataFrame:
    """Add the partition column: the UTC date of the raw `time_from`, or null if it cannot be parsed."""
    return readings.withColumn(TARGET_DATE, utc_date(parse_instant("time_from")))


def merge_current(
    table: Table, bronze: DataFrame, derived_cols: Mapping[str, Column] | None = None
) -> Partitions:
    """Upsert bronze rows into a table of current readings, and return the affected target dates.

    `derived_cols` are added to the latest row for each key; they default to its parsed timestamps and its hash.
    """
    derived_cols = silver.key_columns() if derived_cols is None else derived_cols
    changes = with_target_date(silver.accepted_readings(bronze))
    dates, is_balanced = measure_bundle_distribution(changes, TARGET_DATE)

    def deduplicate(readings: DataFrame) -> DataFrame:
        return (
            silver.get_latest_readings(
                bundle_readings(readings, is_balanced), _DATED_KEY
            )
            .drop(BUNDLE)
            .withColumns(derived_cols)
        )

    table.merge(changes, dates, deduplicate, list(derived_cols))
    return dates


def _prepare_versions(
    valid_readings: DataFrame, order: Sequence[str] = silver.LOAD_ORDER
) -> tuple[DataFrame, PartitionStats]:
    """Add the target date, deduplicate if the data is skewed, and return the rows with their partition statistics.

    Building the history shuffles all rows of a key to one task and deduplicates them there. If that would overload
    a task, duplicates are first dropped map-side, at the cost of a second shuffle.
    """
    versions = with_target_date(valid_readings)
    stats = measure_bundle_distribution(versions, TARGET_DATE)
    return (
        versions if stats.is_even else silver.deduplicate_versions(versions, order)
    ), stats


def _build_history(
    versions: DataFrame, is_balanced: bool, order: Sequence[str] = silver.LOAD_ORDER
) -> DataFrame:
    return silver.with_validity_intervals(
        bundle_readings(versions, is_balanced), _DATED_KEY, order
    ).drop(BUNDLE)


def merge_history(
    table: Table,
    bronze: DataFrame,
    derived_cols: Mapping[str, Column] | None = None,
    portion: str | None = None,
) -> Partitions:
    """Merge bronze rows into an SCD Type 2 table, closing or splitting versions, and return the affected dates."""
    derived_cols = silver.key_columns() if derived_cols is None else derived_cols
    changes, (dates, is_balanced) = _prepare_versions(silver.accepted_readings(bronze))

    def recompute_history(versions: DataFrame) -> DataFrame:
        return _build_history(versions, is_balanced).withColumns(derived_cols)

    table.merge(changes, dates, recompute_history, [*derived_cols, *_VALIDITY], portion)
    return dates


def _publish_open_versions(store: Store, dates: Partitions | None) -> None:
    """Copy the open versions (null `valid_to`) from the history table to the current table, without a shuffle."""
    store.current.replace(
        store.history.read(dates).filter(F.col("valid_to").isNull()).drop(*_VALIDITY),
        dates,
    )


def merge_silver(
    store: Store, bronze: DataFrame, portion: str | None = None
) -> Partitions:
    """Merge bronze rows into both silver tables, and return the affected target dates."""
    dates = merge_history(store.history, bronze, portion=portion)
    _publish_open_versions(store, dates if store.current.exists() else None)
    return dates


def rebuild_silver(store: Store, bronze: DataFrame) -> None:
    """Rebuild both silver tables from the given bronze rows, overwriting any existing data."""
    versions, (dates, is_balanced) = _prepare_versions(silver.accepted_readings(bronze))
    history = store.history.gathered(_build_history(versions, is_balanced), dates)
    store.history.replace(history.withColumns(silver.key_columns()))
    _publish_open_versions(store, None)


def backfill_history_by_run(store: Store, bronze: DataFrame) -> Table:
    """Rebuild the value history sequenced by polling run, so runs loaded together or late remain separate versions."""
    table = store.table("silver", "history_by_run")
    readings = silver.with_run_time(
        silver.accepted_readings(silver.select_value_columns(bronze))
    ).drop("ingested_at_utc")
    versions, (dates, is_balanced) = _prepare_versions(readings, silver.RUN_ORDER)
    table.replace(
        table.gathered(
            _build_history(versions, is_balanced, silver.RUN_ORDER).drop("run_ts"),
            dates,
        )
    )
    return table


def rule_counts_table(store: Store) -> Table:
    """Return the table of pass and fail counts per batch, load and drop rule."""
    return store.table("quality", "rule_counts", BATCH_COLUMN)


def dropped_readings_table(store: Store) -> Table:
    """Return the quarantine table for bronze rows that fail a drop rule."""
    return store.table("quality", "dropped_readings", BATCH_COLUMN)


def record_rule_failures(store: Store, bronze: DataFrame, portion: str) -> None:
    """Write a bronze batch's pass and fail counts per drop rule, and quarantine its dropped rows for inspection."""
    counts = rule_counts(bronze, silver.DROP_RULES, [LOAD_TIME])
    dropped = failing_rows(bronze, silver.DROP_RULES)
    run_concurrently(
        store.spark,
        lambda: write_batch(rule_counts_table(store), counts, portion),
        lambda: write_batch(dropped_readings_table(store), dropped, portion),
    )
