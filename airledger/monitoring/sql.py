"""Straightforward DuckDB SQL implementations of the monitoring reports."""

from airledger.layers.sql import (
    BRONZE,
    CURRENT,
    HISTORY,
    KEY,
    LATEST,
    INTERVAL_MICROS,
    SIX_VARIABLES,
    parse_timestamp_sql,
    number,
)
from airledger.plans.sql import (
    CLASSIFIED_RESPONSES,
    FLAT_STATIONS,
    PARSED_LINES,
    STATION_REGISTRY_REFRESH,
)

_METADATA_ORDER_DESC = """
station_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, kommune DESC NULLS LAST
"""


def _deduplicate_stations(registry_sql: str) -> str:
    return f"""
    SELECT * FROM ({registry_sql}) WHERE station_eoi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_eoi ORDER BY {_METADATA_ORDER_DESC}) = 1
    """


REQUEST_RETRY_LIST = f"""
WITH attempts AS ({CLASSIFIED_RESPONSES}),
planned AS (
    SELECT run_ts, eoi AS station_eoi, unnest({SIX_VARIABLES}) AS variable
    FROM (SELECT DISTINCT eoi, unnest((SELECT list(DISTINCT run_ts) FROM attempts)) AS run_ts FROM stations)
    WHERE eoi IS NOT NULL
)
SELECT run_ts, station_eoi, variable, count(response_id) AS n_attempts,
       coalesce(arg_max(outcome, response_id), 'no_response') AS last_outcome
FROM planned LEFT JOIN attempts USING (run_ts, station_eoi, variable)
GROUP BY ALL HAVING count(*) FILTER (outcome = 'ok') = 0
"""

LANDING_FILE_AUDIT = f"""
SELECT file_path, run_ts, file_landed_at AS landed_at,
       floor((epoch_us(file_landed_at) - epoch_us(run_ts)) / 1000000)::BIGINT AS delay_seconds,
       count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank, count(record) AS n_records,
       count(*) FILTER (record IS NULL AND NOT is_blank) AS n_corrupt,
       count(record) FILTER (first_seen < file_landed_at) AS n_resent
FROM (
    SELECT *, try_strptime(file_path[1:18], '%Y/%m/%d/%H%M%S/') AS run_ts, regexp_full_match(line, '\\s*') AS is_blank,
           min(file_landed_at) OVER (PARTITION BY line) AS first_seen
    FROM ({PARSED_LINES})
) GROUP BY file_path, run_ts, file_landed_at
"""

SILVER_MERGE_METRICS = f"""
WITH versions AS (
    SELECT valid_from AS _ingest_ts, value_double, row_number() OVER in_order = 1 AS is_first,
           value_double IS NOT DISTINCT FROM lag(value_double) OVER in_order AS is_same
    FROM ({HISTORY}) WINDOW in_order AS (PARTITION BY {KEY} ORDER BY valid_from)
),
loads AS (
    SELECT _ingest_ts, count(*) FILTER (time_from IS NOT NULL AND variable IS NOT NULL) AS n_passing
    FROM ({BRONZE}) GROUP BY ALL
)
SELECT _ingest_ts, count(*) FILTER (is_first) AS n_inserted,
       count(*) FILTER (NOT is_first AND NOT is_same) AS n_changed,
       count(*) FILTER (NOT is_first AND is_same) AS n_unchanged,
       count(*) FILTER (NOT is_first AND NOT is_same AND value_double IS NULL) AS n_erased,
       n_passing - count(is_first) AS n_discarded
FROM loads LEFT JOIN versions USING (_ingest_ts) GROUP BY _ingest_ts, n_passing
"""

RUN_COVERAGE = f"""
WITH runs AS (
    SELECT ingested_at_utc, count(*) AS n_rows, count({number("value")}) AS n_values,
           count(DISTINCT station_eoi) AS n_stations, count(DISTINCT _ingest_ts) AS n_loads,
           min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts,
           list_distinct(list(station_eoi)) AS codes
    FROM ({BRONZE}) WHERE ingested_at_utc IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (codes, earlier), len(earlier) - len(list_intersect(codes, earlier)) AS n_lost,
       if(earlier IS NULL, NULL, len(codes) - len(list_intersect(codes, earlier))) AS n_gained
FROM (SELECT *, lag(codes) OVER (ORDER BY ingested_at_utc) AS earlier FROM runs)
"""

PARSE_FAILURE_REPORT = f"""
SELECT column_name, raw_text, count(*) AS n_rows, count(DISTINCT station_eoi) AS n_stations,
       max(_ingest_ts) AS last_ingest_ts
FROM (
    SELECT 'time_from' AS column_name, time_from AS raw_text, * FROM ({BRONZE}) WHERE {parse_timestamp_sql("time_from")} IS NULL
    UNION ALL SELECT 'time_to', time_to, * FROM ({BRONZE}) WHERE {parse_timestamp_sql("time_to")} IS NULL
    UNION ALL SELECT 'value', value, * FROM ({BRONZE}) WHERE {number("value")} IS NULL
) WHERE raw_text IS NOT NULL GROUP BY ALL
"""

INTERVAL_LENGTH_PROFILE = f"""
SELECT variable,
       CASE WHEN micros IS NULL THEN 'unreadable' WHEN micros < 0 THEN 'negative' WHEN micros = 0 THEN 'zero'
            WHEN micros < 3600000000 THEN 'under_hour' WHEN micros = 3600000000 THEN 'one_hour'
            ELSE 'longer' END AS length_class,
       count(*) AS n_rows, count(value_double) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY variable) AS share
FROM (SELECT *, {INTERVAL_MICROS} AS micros FROM ({CURRENT})) GROUP BY variable, length_class
"""

RESPELLED_KEY_AUDIT = f"""
SELECT station_eoi, variable, time_from_ts, time_to_ts, count(*) AS n_spellings, min(value_double) AS min_value,
       max(value_double) AS max_value, max(_ingest_ts) AS last_ingest_ts
FROM ({CURRENT}) WHERE time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

REGISTRY_CHANGES = f"""
SELECT * FROM (
    SELECT station_eoi,
           CASE WHEN a.station_eoi IS NULL THEN 'added' WHEN b.station_eoi IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           a.station_name AS old_name, b.station_name AS new_name,
           change = 'changed' AND a.station_name IS DISTINCT FROM b.station_name AS renamed,
           change = 'changed'
               AND (a.latitude IS DISTINCT FROM b.latitude OR a.longitude IS DISTINCT FROM b.longitude) AS moved,
           change = 'changed' AND a.kommune IS DISTINCT FROM b.kommune AS reassigned
    FROM ({_deduplicate_stations(FLAT_STATIONS)}) AS a
    FULL JOIN ({_deduplicate_stations(STATION_REGISTRY_REFRESH)}) AS b USING (station_eoi)
) WHERE change <> 'changed' OR renamed OR moved OR reassigned
"""

REGISTRY_RECONCILIATION = f"""
SELECT station_eoi, coalesce(listed, 0) AS n_listed, coalesce(readings, 0) AS n_readings, last_ingest_ts,
       CASE WHEN readings IS NULL THEN 'registry_only' WHEN listed IS NULL THEN 'readings_only'
            ELSE 'both' END AS status
FROM (SELECT eoi AS station_eoi, count(*) AS listed FROM stations GROUP BY ALL)
FULL JOIN (
    SELECT station_eoi, count(*) AS readings, max(_ingest_ts) AS last_ingest_ts FROM ({BRONZE}) GROUP BY ALL
) USING (station_eoi)
WHERE station_eoi IS NOT NULL
"""

STATION_METADATA_HISTORY = f"""
WITH runs AS (
    SELECT station_eoi, {parse_timestamp_sql("ingested_at_utc")} AS run_ts, station_name, latitude, longitude, kommune
    FROM bronze_readings WHERE station_eoi IS NOT NULL AND run_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_eoi, run_ts ORDER BY {_METADATA_ORDER_DESC}) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_eoi ORDER BY run_ts) - row_number() OVER (
        PARTITION BY station_eoi, station_name, latitude, longitude, kommune ORDER BY run_ts
    ) AS stretch
    FROM runs
)
SELECT station_eoi, min(run_ts) AS valid_from,
       lead(min(run_ts)) OVER (PARTITION BY station_eoi ORDER BY min(run_ts)) AS valid_to,
       station_name, latitude, longitude, kommune, count(*) AS n_runs
FROM numbered GROUP BY station_eoi, station_name, latitude, longitude, kommune, stretch
"""

STALE_SERIES = f"""
SELECT station_eoi, variable, hour_ts, date_diff('hour', hour_ts, TIMESTAMP '2026-03-31 05:00:00') AS age_hours,
       if(age_hours > 3, 'old', 'no_value') AS reason, EXISTS (FROM stations WHERE eoi = station_eoi) AS is_registered
FROM ({LATEST}) WHERE age_hours > 3 OR value IS NULL
"""

LATE_OVERWRITE_AUDIT = f"""
SELECT {KEY}, valid_from AS _ingest_ts, run_ts, value_double, first_value(run_ts) OVER newest_first AS newest_run_ts,
       first_value(value_double) OVER newest_first AS newest_value
FROM (SELECT *, {parse_timestamp_sql("ingested_at_utc")} AS run_ts FROM ({HISTORY}))
WINDOW newest_first AS (PARTITION BY {KEY} ORDER BY run_ts DESC NULLS LAST, valid_from DESC)
QUALIFY valid_to IS NULL AND run_ts < newest_run_ts
"""
