"""Straightforward DuckDB SQL versions of the analytics queries. Distances are computed for all pairs of sites."""

from airledger.layers.sql import (
    AT_MOST_AN_HOUR,
    CURRENT,
    HISTORY,
    KEY,
    LATEST,
    SILVER_CLEANED,
    SIX_VARIABLES,
    completeness_sql,
    parse_timestamp_sql,
    utc_timestamp_sql,
    hourly_pivot_sql,
)
from airledger.plans.sql import GEO_HOURLY

COORDINATES_IN_RANGE = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
VALID_COORDINATES = f"{COORDINATES_IN_RANGE} AND NOT (latitude = 0 AND longitude = 0)"

_USABLE = f"station_eoi IS NOT NULL AND variable IN {SIX_VARIABLES} AND {AT_MOST_AN_HOUR} AND isfinite(value_double)"

_DISTANCE_A_TO_B = """
2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
"""

STATION_SERIES = f"""
SELECT station_eoi, variable, date_trunc('hour', time_from_ts) AS hour_ts, max(value_double) AS value,
       count(*) AS n_readings
FROM ({CURRENT}) WHERE {_USABLE} GROUP BY ALL
"""

INDEX_SERIES = (
    f"SELECT station_eoi, hour_ts, value FROM ({STATION_SERIES}) WHERE variable = 'AQI'"
)

STATION_HOURLY_KPIS = completeness_sql(
    hourly_pivot_sql(f"FROM ({CURRENT}) WHERE time_from_ts IS NOT NULL", "station_eoi,")
)

STATION_LOCAL_DAILY = f"""
SELECT station_eoi, variable, local_date, avg(value) AS avg_value, max(value) AS max_value,
       first(hour_ts ORDER BY value DESC, hour_ts) AS peak_hour_ts, count(*) AS n_hours,
       ((epoch(timezone('Europe/Oslo', (local_date + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Oslo', local_date::TIMESTAMP))) / 3600)::INT AS hours_in_day
FROM (SELECT *, timezone('Europe/Oslo', timezone('UTC', hour_ts))::DATE AS local_date FROM ({STATION_SERIES}))
GROUP BY station_eoi, variable, local_date
"""

ROLLING_MEANS = f"""
SELECT station_eoi, variable, hour_ts, value, avg(value) OVER eight AS mean_8h, count(*) OVER eight AS n_8h,
       avg(value) OVER whole_day AS mean_24h, count(*) OVER whole_day AS n_24h
FROM ({STATION_SERIES})
WINDOW eight AS (PARTITION BY station_eoi, variable ORDER BY hour_ts RANGE INTERVAL 7 HOUR PRECEDING),
       whole_day AS (PARTITION BY station_eoi, variable ORDER BY hour_ts RANGE INTERVAL 23 HOUR PRECEDING)
"""

_SERIES_WITH_NEXT_ROW = f"""
SELECT *, date_diff('hour', hour_ts, lead(hour_ts) OVER in_time) AS step, lead(value) OVER in_time AS next_value
FROM ({STATION_SERIES}) WINDOW in_time AS (PARTITION BY station_eoi, variable ORDER BY hour_ts)
"""

SERIES_GAPS = f"""
SELECT station_eoi, variable, hour_ts + to_hours(1) AS first_missing_ts,
       hour_ts + to_hours(step - 1) AS last_missing_ts, step - 1 AS n_hours
FROM ({_SERIES_WITH_NEXT_ROW}) WHERE step > 1
"""

SERIES_GAP_FILL = f"""
SELECT station_eoi, variable, hour_ts, value, false AS is_filled FROM ({STATION_SERIES})
UNION ALL
SELECT station_eoi, variable, hour_ts + to_hours(ahead), value + (next_value - value) * ahead / step, true
FROM (SELECT *, unnest(range(1, step)) AS ahead FROM ({_SERIES_WITH_NEXT_ROW}) WHERE step BETWEEN 2 AND 7)
"""

SERIES_SPIKES = f"""
WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY station_eoi, variable) AS median_value FROM ({STATION_SERIES})
),
scaled AS (SELECT *, median(abs(value - median_value)) OVER (PARTITION BY station_eoi, variable) AS mad FROM centred)
SELECT station_eoi, variable, hour_ts, value, median_value, mad, (value - median_value) / mad AS score
FROM scaled WHERE mad > 0 AND abs(value - median_value) > 8 * mad
"""

EXCEEDANCE_EPISODES = f"""
SELECT station_eoi, min(hour_ts) AS first_hour_ts, max(hour_ts) AS last_hour_ts, count(*) AS n_hours,
       max(value) AS peak_value, first(hour_ts ORDER BY value DESC, hour_ts) AS peak_hour_ts
FROM (
    SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY station_eoi ORDER BY hour_ts)) AS episode
    FROM ({INDEX_SERIES}) WHERE value >= 3
) GROUP BY station_eoi, episode
"""

DIURNAL_PROFILE = f"""
SELECT station_eoi, variable, hour(hour_ts)::INT AS hour_of_day, count(*) AS n_days, avg(value) AS mean_value,
       median(value) AS median_value, max(value) AS max_value
FROM ({STATION_SERIES}) GROUP BY ALL
"""

VARIABLE_CORRELATION = f"""
WITH series AS ({STATION_SERIES})
SELECT station_eoi, a.variable AS variable_a, b.variable AS variable_b, count(*) AS n_hours,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM series AS a JOIN series AS b USING (station_eoi, hour_ts) WHERE a.variable < b.variable GROUP BY 1, 2, 3
"""

MUNICIPALITY_ROLLUP = f"""
SELECT hour_ts::DATE AS date, variable,
       CASE grouping(kommune, station_eoi) WHEN 0 THEN 'station' WHEN 1 THEN 'municipality' ELSE 'network' END AS level,
       kommune, station_eoi, count(*) AS n_values, count(DISTINCT station_eoi) AS n_stations,
       avg(value) AS avg_value, max(value) AS max_value
FROM ({GEO_HOURLY}) WHERE isfinite(value) GROUP BY date, variable, ROLLUP (kommune, station_eoi)
"""

DAILY_STATION_RANKING = f"""
WITH peaks AS (
    SELECT hour_ts::DATE AS date, variable, station_eoi, max(value) AS peak_value FROM ({STATION_SERIES}) GROUP BY ALL
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY date, variable ORDER BY peak_value DESC, station_eoi)::INT AS place
    FROM peaks
)
SELECT a.date, a.variable, a.place, a.station_eoi, a.peak_value, b.place AS prev_place
FROM places AS a
LEFT JOIN places AS b ON b.date = a.date - 1 AND b.variable = a.variable AND b.station_eoi = a.station_eoi
WHERE a.place <= 10
"""

HISTORY_VALUE_CHANGES = f"""
WITH marked AS (
    SELECT *, value_double IS DISTINCT FROM lag(value_double) OVER (PARTITION BY {KEY} ORDER BY valid_from) AS differs
    FROM ({HISTORY})
),
numbered AS (SELECT *, count(*) FILTER (differs) OVER (PARTITION BY {KEY} ORDER BY valid_from) AS stretch FROM marked),
stretches AS (
    SELECT {KEY}, min(valid_from) AS valid_from, last(valid_to ORDER BY numbered.valid_from) AS valid_to,
           max(value_double) AS value_double, count(*) AS n_versions
    FROM numbered GROUP BY {KEY}, stretch
)
SELECT * EXCLUDE (n_versions), lag(value_double) OVER (PARTITION BY {KEY} ORDER BY valid_from) AS prev_value, n_versions
FROM stretches
"""

STATION_FORECAST_CHANGES = f"""
WITH runs AS (
    SELECT station_eoi, variable, date_trunc('hour', time_from_ts) AS target_hour_ts,
           {parse_timestamp_sql("ingested_at_utc")} AS run_ts, max(value_double) AS value
    FROM ({SILVER_CLEANED}) WHERE {_USABLE} AND run_ts IS NOT NULL GROUP BY ALL
)
SELECT station_eoi, variable, target_hour_ts, run_ts,
       date_diff('hour', date_trunc('hour', run_ts), target_hour_ts) AS lead_hours, value,
       lag(run_ts) OVER target AS prev_run_ts, lag(value) OVER target AS prev_value,
       value - prev_value AS delta, delta / nullif(prev_value, 0) AS pct_change
FROM runs WINDOW target AS (PARTITION BY station_eoi, variable, target_hour_ts ORDER BY run_ts)
"""

LARGEST_REVISIONS = f"""
SELECT run_ts, variable,
       row_number() OVER (
           PARTITION BY run_ts, variable ORDER BY abs(delta) DESC, station_eoi, target_hour_ts
       )::INT AS place,
       station_eoi, target_hour_ts, value, prev_value, delta
FROM ({STATION_FORECAST_CHANGES}) WHERE delta <> 0 QUALIFY place <= 10
"""

FORECAST_STABILITY = f"""
SELECT station_eoi, variable, target_hour_ts, count(*) AS n_runs, arg_min(value, run_ts) AS first_value,
       arg_max(value, run_ts) AS final_value, max(value) - min(value) AS spread,
       coalesce(sum(abs(delta)), 0) AS total_change, count(*) FILTER (sign(delta) * sign(before) < 0) AS n_reversals
FROM (
    SELECT *, lag(nullif(delta, 0) IGNORE NULLS) OVER (
        PARTITION BY station_eoi, variable, target_hour_ts ORDER BY run_ts
    ) AS before
    FROM ({STATION_FORECAST_CHANGES})
) GROUP BY ALL
"""

FORECASTS_WITH_FINAL_VALUE = f"""
SELECT *, arg_max(value, run_ts) OVER target AS final_value, run_ts = max(run_ts) OVER target AS is_final
FROM ({STATION_FORECAST_CHANGES}) WINDOW target AS (PARTITION BY station_eoi, variable, target_hour_ts)
"""

LEAD_TIME_ERROR = f"""
SELECT variable, lead_hours, count(*) AS n_errors, avg(value - final_value) AS bias,
       avg(abs(value - final_value)) AS mae, sqrt(avg(pow(value - final_value, 2))) AS rmse
FROM ({FORECASTS_WITH_FINAL_VALUE}) WHERE NOT is_final GROUP BY ALL
"""

EXCEEDANCE_SKILL = f"""
SELECT *, n_hits / nullif(n_hits + n_misses, 0) AS detection_rate,
       n_false_alarms / nullif(n_hits + n_false_alarms, 0) AS false_alarm_ratio
FROM (
    SELECT lead_hours, count(*) FILTER (value >= 3 AND final_value >= 3) AS n_hits,
           count(*) FILTER (value < 3 AND final_value >= 3) AS n_misses,
           count(*) FILTER (value >= 3 AND final_value < 3) AS n_false_alarms,
           count(*) FILTER (value < 3 AND final_value < 3) AS n_quiet
    FROM ({FORECASTS_WITH_FINAL_VALUE}) WHERE NOT is_final AND variable = 'AQI' GROUP BY ALL
)
"""

DASHBOARD_SELECTION_ANSWERS = f"""
WITH chosen AS (
    SELECT selection_id, points.* FROM dashboard_selections AS choice JOIN ({LATEST}) AS points
      ON points.variable = coalesce(choice.variable, 'AQI')
     AND (choice.kommune IS NULL OR points.kommune = choice.kommune)
),
counts AS (
    SELECT selection_id, count(trend) AS n_points, count(*) FILTER (trend = 'Increasing') AS n_increasing,
           count(*) FILTER (trend = 'Decreasing') AS n_decreasing
    FROM dashboard_selections LEFT JOIN chosen USING (selection_id) GROUP BY ALL
),
tallest AS (
    SELECT selection_id, station_name AS top_station_name, sum(value) AS top_total
    FROM chosen WHERE isfinite(value) AND station_name IS NOT NULL GROUP BY selection_id, station_name
    QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY top_total DESC, station_name) = 1
)
SELECT * FROM counts LEFT JOIN tallest USING (selection_id)
"""

SELECTION_POINT_IN_TIME = f"""
WITH visits AS (SELECT *, {utc_timestamp_sql("selected_at")} AS moment FROM dashboard_selections),
matches AS (
    SELECT selection_id, station_eoi, value_double, valid_from
    FROM visits JOIN ({HISTORY}) AS versions
      ON versions.variable = coalesce(visits.variable, 'AQI')
     AND date_trunc('hour', time_from_ts) = date_trunc('hour', moment)
    WHERE valid_from <= moment AND (valid_to IS NULL OR valid_to > moment) AND {AT_MOST_AN_HOUR}
      AND (visits.kommune IS NULL OR versions.kommune = visits.kommune) AND isfinite(value_double)
)
SELECT selection_id, count(value_double) AS n_readings, count(DISTINCT station_eoi) AS n_stations,
       max(value_double) AS max_value, max(valid_from) AS known_since
FROM visits LEFT JOIN matches USING (selection_id) GROUP BY ALL
"""

SITES = f"""
SELECT eoi AS station_eoi, latitude, longitude FROM stations WHERE eoi IS NOT NULL AND {VALID_COORDINATES}
QUALIFY row_number() OVER (PARTITION BY eoi ORDER BY latitude DESC, longitude DESC) = 1
"""

_SITE_PAIRS = f"""
SELECT a.station_eoi, b.station_eoi AS neighbour_eoi, {_DISTANCE_A_TO_B} AS distance_km
FROM ({SITES}) AS a JOIN ({SITES}) AS b ON a.station_eoi <> b.station_eoi
"""

NEAREST_STATIONS = f"""
SELECT station_eoi, row_number() OVER (PARTITION BY station_eoi ORDER BY distance_km, neighbour_eoi)::INT AS place,
       neighbour_eoi, distance_km
FROM ({_SITE_PAIRS}) WHERE distance_km <= 25 QUALIFY place <= 3
"""

NEIGHBOUR_CONTRAST = f"""
WITH series AS ({INDEX_SERIES})
SELECT own.station_eoi, own.hour_ts, own.value, count(*) AS n_neighbours, avg(other.value) AS neighbour_mean,
       own.value - max(other.value) > 0.5 AS is_hotspot
FROM series AS own JOIN ({NEAREST_STATIONS}) USING (station_eoi)
JOIN series AS other ON other.station_eoi = neighbour_eoi AND other.hour_ts = own.hour_ts
GROUP BY 1, 2, 3
"""

MAP_CELL_SUMMARY = f"""
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS lat_index,
       floor(longitude * cells_per_degree)::INT AS lon_index, variable, count(*) AS n_points,
       count(*) FILTER (trend = 'Increasing') AS n_increasing,
       avg(value) FILTER (isfinite(value)) AS avg_value, max(value) FILTER (isfinite(value)) AS max_value
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM ({LATEST}) WHERE {COORDINATES_IN_RANGE}) GROUP BY ALL
"""

MAP_SURFACE = f"""
WITH grid AS (
    SELECT *, lat_index / 10 AS latitude, lon_index / 10 AS longitude
    FROM (
        SELECT *, unnest(range(-1800, 1800))::INT AS lon_index
        FROM (SELECT station_eoi, ((latitude * 10)::INT + unnest(range(-3, 4)))::INT AS lat_index FROM ({SITES}))
        WHERE lat_index BETWEEN -900 AND 900
    )
),
reach AS (
    SELECT station_eoi, lat_index, lon_index, {_DISTANCE_A_TO_B} AS km
    FROM ({SITES}) AS a JOIN grid AS b USING (station_eoi) WHERE km <= 25
),
peaks AS (SELECT station_eoi, hour_ts::DATE AS date, max(value) AS peak FROM ({INDEX_SERIES}) GROUP BY ALL)
SELECT date, lat_index, lon_index, count(*) AS n_sites,
       sum(peak / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS value
FROM reach JOIN peaks USING (station_eoi) GROUP BY ALL
"""

GUIDELINE_EXCEEDANCES = f"""
WITH guidelines(variable, guideline) AS (
    VALUES ('pm25_concentration', 15e0), ('pm10_concentration', 45e0), ('no2_concentration', 25e0),
           ('o3_concentration', 100e0), ('so2_concentration', 40e0)
),
days AS (
    SELECT station_eoi, variable, timezone('Europe/Oslo', timezone('UTC', hour_ts))::DATE AS date,
           if(variable = 'o3_concentration', max(mean_8h) FILTER (n_8h >= 6), avg(value)) AS level
    FROM ({ROLLING_MEANS}) GROUP BY station_eoi, variable, date HAVING count(*) >= 18
)
SELECT station_eoi, variable, guideline, count(*) AS n_days, count(*) FILTER (level > guideline) AS n_days_above,
       max(date) FILTER (level > guideline) AS last_date_above, max(level) AS highest_level
FROM days JOIN guidelines USING (variable) WHERE level IS NOT NULL GROUP BY ALL
"""

MUNICIPALITY_OUTLOOK = f"""
WITH hours AS (
    SELECT kommune, date_trunc('hour', time_from_ts) AS hour_ts, max(value_double) AS peak,
           count(DISTINCT [station_eoi]) FILTER (value_double >= 3) AS n_poor
    FROM ({CURRENT})
    WHERE variable = 'AQI' AND isfinite(value_double) AND {AT_MOST_AN_HOUR}
      AND hour_ts BETWEEN TIMESTAMP '2026-03-31 06:00:00' AND TIMESTAMP '2026-04-01 05:00:00'
    GROUP BY ALL
)
SELECT kommune, count(*) AS n_hours, max(peak) AS peak_value,
       first(hour_ts ORDER BY peak DESC, hour_ts) AS peak_hour_ts, count(*) FILTER (peak >= 3) AS n_poor_hours,
       min(hour_ts) FILTER (peak >= 3) AS first_poor_hour_ts, max(n_poor) AS most_poor_stations
FROM hours GROUP BY kommune
"""
