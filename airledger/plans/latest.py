"""Look up the latest values in a date-partitioned table of hourly peaks without scanning its full history.

A latest value can be arbitrarily old, but only the two latest rows of each series are needed. These are stored per
past date and rolled up per past month. Full partitions are read only for the as-of date and for changed dates.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.instants import to_utc
from airledger.layers import gold
from airledger.sources.partitions import Partitions
from airledger.sources.store import TARGET_DATE, Store
from airledger.sources.table import Table

_MONTH = "month"


def _month_of(date: str) -> str:
    return date.rpartition("-")[0]


class LatestRowSummaries:
    """Daily and monthly latest-row summaries of a peaks table, built lazily and then kept in sync with it."""

    def __init__(self, store: Store, peaks: Table) -> None:
        self._peaks = peaks
        self._by_date = store.table("state", f"{peaks.name}_newest_by_date")
        self._by_month = store.table("state", f"{peaks.name}_newest_by_month", _MONTH)

    def _dates(self) -> set[str]:
        # ISO date strings sort chronologically, except for years beyond 9999, which have a leading plus sign.
        return {date for date in self._peaks.partitions() if date and date[0] != "+"}

    def _summarise_dates(self, dates: set[str]) -> None:
        if dates:
            summary = gold.get_latest_two_rows(
                self._peaks.read(dates), per=[TARGET_DATE]
            ).drop("recency")
            self._by_date.replace(self._by_date.gathered(summary, dates), dates)

    def _summarise_months(self, months: set[str]) -> None:
        if months:
            daily_rows = self._by_date.read(
                {date for date in self._dates() if _month_of(date) in months}
            )
            month = F.regexp_replace(F.col(TARGET_DATE).cast("string"), r"-\d\d$", "")
            summary = gold.get_latest_two_rows(
                daily_rows.withColumn(_MONTH, month), per=[_MONTH]
            ).drop("recency")
            self._by_month.replace(self._by_month.gathered(summary, months), months)

    def follow(self, changed_dates: Partitions | None) -> None:
        """Refresh the summaries covering `changed_dates` (all if None). Call after every write, including retries."""
        dates = set(self._by_date.partitions())
        months = set(self._by_month.partitions())
        changed_dates = (
            self._dates() if changed_dates is None else set(changed_dates) - {None}
        )
        self._summarise_dates(
            {
                date
                for date in changed_dates
                if date in dates or _month_of(date) in months
            }
        )
        self._summarise_months(months.intersection(map(_month_of, changed_dates)))

    def latest(
        self,
        as_of: datetime | None = None,
        flat_tolerance: float = gold.FLAT_TREND_TOLERANCE,
    ) -> DataFrame:
        """Return the latest values and trends as of the given time (default: now)."""
        as_of = to_utc(as_of) if as_of else datetime.now(timezone.utc)
        as_of_date = as_of.date().isoformat()
        past_dates = {date for date in self._dates() if date < as_of_date}
        past_months = set(map(_month_of, past_dates)) - {_month_of(as_of_date)}
        self._summarise_dates(past_dates.difference(self._by_date.partitions()))
        self._summarise_months(past_months.difference(self._by_month.partitions()))

        candidates = self._peaks.read([as_of_date])
        if current_month_dates := {
            date for date in past_dates if _month_of(date) not in past_months
        }:
            candidates = candidates.unionByName(self._by_date.read(current_month_dates))
        if past_months:
            candidates = candidates.unionByName(
                self._by_month.read(past_months).drop(_MONTH)
            )
        return gold.get_latest_with_trend(candidates, as_of, flat_tolerance)
