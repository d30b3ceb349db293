"""DuckDB SQL equivalents of the streaming jobs' output tables, computed as one batch over all input."""

from airledger.layers.sql import (
    AT_MOST_AN_HOUR,
    BRONZE,
    CURRENT,
    HISTORY,
    KEY,
    LATEST,
    SILVER_CLEANED,
    parse_timestamp_sql,
    number,
)
from airledger.plans.sql import GOLD_KPIS, RESPONSE_ENTRIES

SILVER_CURRENT = CURRENT
SILVER_HISTORY = HISTORY
STREAM_GOLD_KPIS = GOLD_KPIS
STREAM_LATEST_TREND = LATEST
STREAM_DEDUP_READINGS = "SELECT DISTINCT * EXCLUDE (_ingest_ts) FROM bronze_readings"

SILVER_FANOUT_RESTART = f"""
SELECT {KEY}, max(valid_from) AS _ingest_ts, max(value_double) FILTER (valid_to IS NULL) AS value_double,
       count(*) AS n_versions, min(valid_from) AS first_valid_from, 1::BIGINT AS n_open
FROM ({HISTORY}) GROUP BY {KEY}
"""

STREAM_RESPONSE_INGEST = f"""
SELECT {KEY}, run_ts, value_double FROM ({RESPONSE_ENTRIES})
WHERE time_from IS NOT NULL AND station_eoi IN (SELECT eoi FROM stations)
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY run_ts DESC, value_double DESC NULLS LAST) = 1
"""

STREAM_LOAD_MONITOR = f"""
SELECT time_bucket(INTERVAL 6 HOUR, _ingest_ts) - to_hours(hours_back) AS window_start, kommune, count(*) AS n_rows,
       count(*) FILTER (time_from IS NULL OR variable IS NULL) AS n_dropped,
       count(*) FILTER ({number("value")} IS NULL) AS n_no_value
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM ({BRONZE})) GROUP BY ALL
"""

STREAM_POLLING_SESSIONS = f"""
WITH runs AS (
    SELECT station_eoi, {parse_timestamp_sql("ingested_at_utc")} AS run_ts, count(*) AS n FROM bronze_readings
    WHERE station_eoi IS NOT NULL AND run_ts IS NOT NULL GROUP BY ALL
),
breaks AS (
    SELECT *, run_ts >= lag(run_ts) OVER (PARTITION BY station_eoi ORDER BY run_ts) + INTERVAL 12 HOUR AS is_break
    FROM runs
),
sessions AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY station_eoi ORDER BY run_ts) AS session FROM breaks
)
SELECT station_eoi, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS n_runs,
       sum(n)::BIGINT AS n_rows
FROM sessions GROUP BY station_eoi, session
"""

STREAM_REVISION_ALERTS = f"""
WITH versions AS (SELECT * FROM ({HISTORY}) WHERE variable = 'AQI' AND isfinite(value_double))
SELECT later.station_eoi, later.time_from, later.time_to, later.valid_from, earlier.valid_from AS prev_valid_from,
       later.value_double, earlier.value_double AS prev_value, later.value_double - earlier.value_double AS delta
FROM versions AS later JOIN versions AS earlier
  ON later.station_eoi IS NOT DISTINCT FROM earlier.station_eoi AND later.time_from = earlier.time_from
 AND later.time_to IS NOT DISTINCT FROM earlier.time_to AND later.valid_from = earlier.valid_to
WHERE abs(delta) >= 0.5
"""

STREAM_AIR_WARNINGS = f"""
SELECT *, floor((epoch_us(hour_ts) - epoch_us(first_warned_ts)) / 60000000)::BIGINT AS notice_minutes
FROM (
    SELECT station_eoi, date_trunc('hour', time_from_ts) AS hour_ts, min(_ingest_ts) AS first_warned_ts,
           max(_ingest_ts) AS last_warned_ts, max(value_double) AS peak_value
    FROM ({SILVER_CLEANED})
    WHERE variable = 'AQI' AND station_eoi IS NOT NULL AND {AT_MOST_AN_HOUR}
      AND isfinite(value_double) AND value_double >= 3
    GROUP BY ALL
)
"""

STREAM_DUST_CHECK = f"""
WITH finite AS (SELECT * FROM ({SILVER_CLEANED}) WHERE isfinite(value_double))
SELECT DISTINCT station_eoi, time_from, time_to, ingested_at_utc,
       fine.value_double AS pm25_value, total.value_double AS pm10_value
FROM finite AS fine JOIN finite AS total USING (station_eoi, time_from, time_to, ingested_at_utc)
WHERE fine.variable = 'pm25_concentration' AND total.variable = 'pm10_concentration' AND pm25_value > pm10_value
"""
