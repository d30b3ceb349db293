"""DuckDB reference queries for the expected output of the store's jobs, without files, micro-batches or merges."""

from airledger.layers import sql as layers
from airledger.layers.sql import (
    BRONZE,
    CURRENT,
    HISTORY,
    KEY,
    SILVER_CLEANED,
    UNDER_AN_HOUR,
    parse_timestamp_sql,
    number,
    utc_timestamp_sql,
)


def _parse_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def _is_object_array(document: str, path: str) -> str:
    return f"json_type({document}, '{path}') = 'ARRAY' AND list_has_all(['OBJECT'], json_type({document}, '{path}[*]'))"


def _landed_rows_sql(registry: str) -> str:
    return f"""
    SELECT strftime(run_ts, '%Y/%m/%d/%H%M%S') AS run_folder, time_from, time_to, variable, value_double,
           station_name, station_eoi, latitude, longitude, kommune,
           strftime(run_ts, '%Y-%m-%dT%H:%M:%SZ') AS ingested_at_utc
    FROM ({RESPONSE_ENTRIES}) JOIN ({registry}) USING (station_eoi)
    """


FLAT_STATIONS = """
SELECT eoi AS station_eoi, name AS station_name, latitude, longitude, kommune.name AS kommune FROM stations
"""

STATION_REGISTRY_REFRESH = f"""
WITH chunks AS (SELECT fetched_at, http_status, {_parse_json("body")} AS document FROM station_responses),
sound AS (
    SELECT fetched_at FROM chunks GROUP BY ALL
    HAVING bool_and(coalesce(http_status < 400 AND {_is_object_array("document", "$")}, false))
),
records AS (
    SELECT unnest(json_extract(document, '$[*]')) AS record FROM chunks
    WHERE fetched_at = (SELECT max(fetched_at) FROM sound)
)
SELECT record ->> 'eoi' AS station_eoi, record ->> 'name' AS station_name,
       {number("(record ->> 'latitude')")} AS latitude, {number("(record ->> 'longitude')")} AS longitude,
       record ->> '$.kommune.name' AS kommune
FROM records
UNION ALL
{FLAT_STATIONS} WHERE NOT EXISTS (FROM sound)
"""

CLASSIFIED_RESPONSES = f"""
SELECT response_id, {utc_timestamp_sql("run_ts")} AS run_ts, station_eoi, variable, document,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document) <> 'OBJECT' OR json_type(document, '$.data') <> 'OBJECT' THEN 'bad_shape'
            WHEN NOT json_exists(document, '$.data.time') THEN 'empty'
            WHEN NOT ({_is_object_array("document", "$.data.time")}) THEN 'bad_shape'
            WHEN json_array_length(document, '$.data.time') = 0 THEN 'empty'
            ELSE 'ok' END AS outcome
FROM (SELECT *, {_parse_json("body")} AS document FROM forecast_responses)
"""

RESPONSE_ENTRIES = f"""
SELECT run_ts, station_eoi, variable, entry ->> 'from' AS time_from, entry ->> 'to' AS time_to,
       {number("(entry -> 'variables' -> variable ->> 'value')")} AS value_double
FROM (
    SELECT run_ts, station_eoi, variable, unnest(json_extract(document, '$.data.time[*]')) AS entry
    FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'ok'
)
"""

RESPONSE_VALIDATION = f"""
SELECT response_id, outcome, if(outcome = 'ok', json_array_length(document, '$.data.time'), 0)::BIGINT AS n_entries,
       EXISTS (FROM stations WHERE eoi = station_eoi) AS is_registered
FROM ({CLASSIFIED_RESPONSES})
"""

FORECAST_INGEST_RUN = _landed_rows_sql(FLAT_STATIONS)

MUNICIPALITY_INGEST_RUN = f"""
SELECT run_folder, station_eoi, kommune, variable, count(*) AS n_rows, count(value_double) AS n_values
FROM ({FORECAST_INGEST_RUN}) WHERE contains(kommune, 'Vørnhavn') GROUP BY ALL
"""

PARSED_LINES = f"""
SELECT file_path, line, {utc_timestamp_sql("min(landed_at) OVER (PARTITION BY file_path)")} AS file_landed_at,
       CASE WHEN json_type({_parse_json("line")}) = 'OBJECT' THEN line::JSON END AS record
FROM landing_lines
"""

LANDED_BRONZE = f"""
SELECT record ->> 'time_from' AS time_from, record ->> 'time_to' AS time_to, record ->> 'variable' AS variable,
       record ->> 'value' AS value, record ->> 'station_name' AS station_name, record ->> 'station_eoi' AS station_eoi,
       {number("(record ->> 'latitude')")} AS latitude, {number("(record ->> 'longitude')")} AS longitude,
       record ->> 'kommune' AS kommune, record ->> 'ingested_at_utc' AS ingested_at_utc, file_landed_at AS _ingest_ts
FROM ({PARSED_LINES}) WHERE record IS NOT NULL
"""

# Excludes the ingest timestamp, which depends on the wall clock.
LOADED_RECORDS = f"SELECT * EXCLUDE (value, _ingest_ts), {number('value')} AS value_double FROM ({LANDED_BRONZE})"

# Excludes the stored data type. Non-numeric strings from later updates cannot populate a column first seen as numeric.
ADDED_FIELDS = f"""
WITH records AS (SELECT * FROM landing_lines WHERE json_type({_parse_json("line")}) = 'OBJECT'),
filled AS (
    SELECT DISTINCT line_id, landed_at, lower(entry.key) AS field
    FROM records, json_each({_parse_json("line")}) AS entry WHERE entry.type <> 'NULL'
    QUALIFY arg_min(entry.type, landed_at) OVER (PARTITION BY field) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         OR try_cast(entry.value ->> '$' AS DOUBLE) IS NOT NULL
)
SELECT field, {utc_timestamp_sql("min(landed_at)")} AS first_landed_at, count(*) AS n_filled,
       (SELECT count(*) FROM records) - count(*) AS n_null
FROM filled
WHERE field NOT IN ('time_from', 'time_to', 'variable', 'value', 'station_name', 'station_eoi', 'latitude',
                    'longitude', 'kommune', 'ingested_at_utc')
GROUP BY field
"""

_OLD_AND_LANDED = f"({BRONZE}) UNION ALL BY NAME ({LANDED_BRONZE})"

DROP_RULE_METRICS = f"""
SELECT _ingest_ts, rule_name, count(*) FILTER (NOT failed) AS n_passed, count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (time_from IS NULL OR variable IS NULL) AS n_dropped
FROM (
    SELECT *, unnest(['time_from_present', 'variable_present']) AS rule_name,
           unnest([time_from IS NULL, variable IS NULL]) AS failed
    FROM ({BRONZE})
) GROUP BY ALL
"""

SILVER_LATE_MERGE = f"SELECT {KEY}, valid_from, valid_to, value_double, valid_to IS NULL AS is_current FROM ({HISTORY})"

HISTORY_BACKFILL_BY_RUN = f"""
SELECT {KEY}, valid_from, lead(valid_from) OVER (PARTITION BY {KEY} ORDER BY valid_from) AS valid_to,
       value_double, _ingest_ts
FROM (
    SELECT *, {parse_timestamp_sql("ingested_at_utc")} AS valid_from FROM ({SILVER_CLEANED}) WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {KEY}, valid_from ORDER BY _ingest_ts DESC, value_double DESC NULLS LAST
    ) = 1
)
"""

GOLD_HOURLY = layers.hourly_pivot_sql(CURRENT)
GOLD_KPIS = layers.completeness_sql(GOLD_HOURLY)
GOLD_DAILY_AVG = layers.daily_averages_sql(BRONZE)
GEO_HOURLY = layers.located_peaks_sql(BRONZE)
GEO_LATEST_WITH_TREND = layers.LATEST
TRIGGERED_UPDATE = layers.latest_with_trend_sql(_OLD_AND_LANDED, "2026-03-31 23:30:00")

FORECAST_CHANGES_HOURLY = f"""
WITH peaks AS (
    SELECT valid_from AS forecast_run_ts, valid_from::DATE AS forecast_run_date,
           date_trunc('hour', time_from_ts) AS target_hour_ts, variable, max(value_double) AS value_double
    FROM ({HISTORY}) WHERE {UNDER_AN_HOUR} GROUP BY ALL
)
SELECT *, lag(forecast_run_ts) OVER loads AS prev_forecast_run_ts, lag(value_double) OVER loads AS prev_value,
       value_double - prev_value AS delta, abs(delta) AS abs_delta,
       delta / nullif(prev_value, 0) AS pct_change, abs(pct_change) AS abs_pct_change
FROM peaks WINDOW loads AS (PARTITION BY target_hour_ts, variable ORDER BY forecast_run_ts)
"""

GOLD_INCREMENTAL_REFRESH = f"""
SELECT *, EXISTS (FROM ({layers.clean_readings_sql(LANDED_BRONZE)}) WHERE time_from_ts::DATE = days.date) AS refreshed
FROM ({layers.daily_averages_sql(_OLD_AND_LANDED)}) AS days
"""

FULL_REFRESH = f"""
SELECT 'silver_current' AS table_name, 'silver' AS layer, count(*) AS n_rows FROM ({CURRENT})
UNION ALL SELECT 'silver_history', 'silver', count(*) FROM ({HISTORY})
UNION ALL SELECT 'gold_hourly', 'gold', count(*) FROM ({GOLD_HOURLY})
UNION ALL SELECT 'gold_daily_avg', 'gold', count(*) FROM ({GOLD_DAILY_AVG})
UNION ALL SELECT 'gold_kpis', 'gold', count(*) FROM ({GOLD_KPIS})
UNION ALL SELECT 'forecast_changes_hourly', 'gold', count(*) FROM ({FORECAST_CHANGES_HOURLY})
UNION ALL SELECT 'geo_hourly', 'gold', count(*) FROM ({GEO_HOURLY})
UNION ALL SELECT 'geo_latest_with_trend', 'gold', count(*) FROM ({GEO_LATEST_WITH_TREND})
"""

_POLLED_BRONZE = f"""
SELECT * EXCLUDE (value_double), value_double::VARCHAR AS value, {parse_timestamp_sql("ingested_at_utc")} AS _ingest_ts
FROM ({_landed_rows_sql(STATION_REGISTRY_REFRESH)})
"""

RESPONSES_TO_DASHBOARD = f"""
SELECT station_eoi, station_name, kommune, latitude, longitude, hour_ts, value, delta, trend
FROM ({layers.latest_with_trend_sql(_POLLED_BRONZE, "2026-04-01 12:30:00")}) WHERE variable = 'AQI'
"""
