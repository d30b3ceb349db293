"""Build and refresh the six gold tables.

Five of them aggregate each target date independently, so an update recomputes only the affected partitions.
The sixth, the latest values per station, depends on the as-of time and is always fully overwritten.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.instants import utc_date
from airledger.layers import gold
from airledger.plans.latest import LatestRowSummaries
from airledger.session import run_concurrently
from airledger.sources.partitions import Partitions
from airledger.sources.store import TARGET_DATE, Store
from airledger.sources.table import Table


@dataclass(frozen=True)
class DatePartitionedTable:
    """A gold table in which each target date partition depends only on the source rows for that date."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    target_date: Callable[[], Column]

    def table(self, store: Store) -> Table:
        """Return the stored table."""
        return store.table("gold", self.name)

    def read(self, store: Store) -> DataFrame:
        """Return the stored rows without the partition column."""
        return self.table(store).read().drop(TARGET_DATE)

    def rebuild(self, store: Store, source_df: DataFrame) -> None:
        """Recompute the whole table from `source_df` and overwrite it."""
        table = self.table(store)
        table.replace(table.gathered(self._dated_rows(source_df)))

    def refresh(
        self, store: Store, source: Table, dates: Partitions | None = None
    ) -> None:
        """Recompute the given date partitions (default: all) from `source`. A missing table is built in full."""
        table = self.table(store)
        dates = dates if table.exists() else None
        rows = self._dated_rows(source.read(dates).drop(TARGET_DATE))
        table.replace(
            table.gathered(rows, source.partitions() if dates is None else dates), dates
        )

    def _dated_rows(self, source_df: DataFrame) -> DataFrame:
        return self.build(source_df).withColumn(TARGET_DATE, self.target_date())


class PeakTable(DatePartitionedTable):
    """A date-partitioned table that serves latest-value lookups. Its summaries are refreshed after every write."""

    def rebuild(self, store: Store, source_df: DataFrame) -> None:
        super().rebuild(store, source_df)
        self.newest_rows(store).follow(None)

    def refresh(
        self, store: Store, source: Table, dates: Partitions | None = None
    ) -> None:
        super().refresh(store, source, dates)
        self.newest_rows(store).follow(dates)

    def newest_rows(self, store: Store) -> LatestRowSummaries:
        """Return the table's latest-row summaries."""
        return LatestRowSummaries(store, self.table(store))


HOURLY = DatePartitionedTable(
    "gold_hourly", gold.hourly_peaks, lambda: utc_date("hour_ts")
)
DAILY_AVERAGES = DatePartitionedTable(
    "gold_daily_avg", gold.daily_averages, lambda: F.col("date")
)
KPIS = DatePartitionedTable(
    "gold_kpis", gold.with_completeness, lambda: utc_date("hour_ts")
)
FORECAST_CHANGES = DatePartitionedTable(
    "forecast_changes_hourly", gold.forecast_changes, lambda: utc_date("target_hour_ts")
)
GEO_HOURLY = PeakTable(
    "geo_hourly", gold.located_hourly_peaks, lambda: utc_date("hour_ts")
)


def latest_table(store: Store) -> Table:
    """Return the table of each station's latest value and trend, which the dashboard reads."""
    return store.table("gold", "geo_latest_with_trend", partition_by=None)


def gold_tables(store: Store) -> list[Table]:
    """Return all six gold tables."""
    definitions = (HOURLY, DAILY_AVERAGES, KPIS, FORECAST_CHANGES, GEO_HOURLY)
    return [
        *(definition.table(store) for definition in definitions),
        latest_table(store),
    ]


def refresh_gold_partitions(store: Store, dates: Partitions | None = None) -> None:
    """Recompute the given target dates (default: all) of the five partitioned gold tables from silver."""

    def refresh_hourly_then_kpis() -> None:
        HOURLY.refresh(store, store.current, dates)
        KPIS.refresh(store, HOURLY.table(store), dates)

    run_concurrently(
        store.spark,
        refresh_hourly_then_kpis,
        lambda: DAILY_AVERAGES.refresh(store, store.current, dates),
        lambda: FORECAST_CHANGES.refresh(store, store.history, dates),
        lambda: GEO_HOURLY.refresh(store, store.current, dates),
    )


def refresh_latest(
    store: Store,
    as_of: datetime | None = None,
    flat_tolerance: float = gold.FLAT_TREND_TOLERANCE,
) -> None:
    """Overwrite the latest-values table from `geo_hourly`, as of the given time (default: now)."""
    latest_table(store).replace(
        GEO_HOURLY.newest_rows(store).latest(as_of, flat_tolerance)
    )
