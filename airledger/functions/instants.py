"""Parse, truncate and format timestamps in UTC.

Hours and dates are computed from epoch seconds, so the session time zone has no effect.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.columns import ColumnOrName, as_column, built_once_per_name

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
SECOND_MICROS = 1_000_000
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS

_ISO_8601 = r"^ *(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?) *\z"

# Fill in the omitted parts of a valid ISO string: the time defaults to midnight, seconds to zero and the offset to UTC.
_ISO_NORMALIZATION_RULES = (
    (r"^(.{10})$", "$1T00:00"),
    (r"^(.{16})(?!:)", "$1:00"),
    (r"^(.{19}[.\d]*)$", "$1Z"),
)


def _byte_substring(text: Column, position: int, length: int = 1) -> Column:
    """Extract a substring of ASCII text by byte position, avoiding the cost of counting characters."""
    return text.cast("binary").substr(position, length).cast("string")


@built_once_per_name
def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a timestamp; return null if it is malformed or not a valid date and time.

    A plain cast would also accept year-only or time-only strings, and would interpret strings without an offset in
    the session time zone. The canonical format, `2026-03-25T05:00:00Z`, uses a fast path with no regular expressions
    or time zone lookups, which is several times faster.
    """
    text = as_column(text)
    is_canonical = (
        (F.octet_length(text) == 20)
        & (_byte_substring(text, 5) == "-")
        & (_byte_substring(text, 11) == "T")
        & (_byte_substring(text, 17) == ":")
        & _byte_substring(text, 19).between("0", "9")
        & text.endswith("Z")
    )
    fast_path_ts = F.timestamp_seconds(
        F.unix_timestamp(_byte_substring(text, 1, 19).try_cast("timestamp_ntz"))
    )
    normalized = F.regexp_extract(text, _ISO_8601, 1)
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.when(is_canonical, fast_path_ts).otherwise(
        normalized.try_cast("timestamp")
    )


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a UTC timestamp literal."""
    return F.lit(to_utc(dt))


def _epoch_seconds(ts: ColumnOrName) -> Column:
    return F.unix_seconds(as_column(ts).cast("timestamp"))


@built_once_per_name
def epoch_hour(ts: ColumnOrName) -> Column:
    """Return the number of whole hours from 1970-01-01 00:00 UTC to `ts`."""
    return F.floor(_epoch_seconds(ts) / HOUR_SECONDS)


def from_epoch_hour(hour: ColumnOrName) -> Column:
    """Return the start timestamp of the given epoch hour."""
    return F.timestamp_seconds(as_column(hour) * HOUR_SECONDS)


@built_once_per_name
def hour_start(ts: ColumnOrName) -> Column:
    """Truncate `ts` to the start of its UTC hour."""
    return from_epoch_hour(epoch_hour(ts))


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


@built_once_per_name
def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC calendar date of `ts`."""
    return F.date_from_unix_date(F.floor(_epoch_seconds(ts) / DAY_SECONDS).cast("int"))


def local_date(ts: ColumnOrName, tz: str) -> Column:
    """Return the calendar date of `ts` in time zone `tz`."""
    return utc_date(F.from_utc_timestamp(ts, tz))


def hours_in_local_day(date: ColumnOrName, tz: str) -> Column:
    """Return the number of hours in a calendar day in time zone `tz` (23 or 25 on DST transitions)."""
    epoch_day = F.unix_date(date).cast("long")
    start, end = (
        F.to_utc_timestamp(F.timestamp_seconds((epoch_day + n) * DAY_SECONDS), tz)
        for n in (0, 1)
    )
    return (elapsed_micros(start, end) / HOUR_MICROS).cast("int")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from `start` to `end`, unaffected by DST; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_units(start: ColumnOrName, end: ColumnOrName, unit_seconds: int) -> Column:
    """Return the elapsed time from `start` to `end` in whole units, rounded towards negative infinity."""
    micros = elapsed_micros(start, end)
    unit_micros = F.lit(unit_seconds * SECOND_MICROS)
    return F.call_function("div", micros - F.pmod(micros, unit_micros), unit_micros)


@built_once_per_name
def format_instant(ts: ColumnOrName) -> Column:
    """Format `ts` as an ISO 8601 UTC string with second precision, e.g. `2026-04-01T04:05:17Z`."""
    utc_ntz = F.timestamp_add(
        "SECOND", _epoch_seconds(ts), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
