"""Reference implementation of the layers in DuckDB SQL, used by the tests to verify the Spark results.

The queries read the input tables through views of the same names. Timestamps are timezone-naive and in UTC.
"""

SIX_VARIABLES = """
    ['AQI', 'pm25_concentration', 'pm10_concentration', 'no2_concentration', 'o3_concentration', 'so2_concentration']
"""
KEY = "station_eoi, time_from, time_to, variable"
INTERVAL_MICROS = "epoch_us(time_to_ts) - epoch_us(time_from_ts)"
UNDER_AN_HOUR = f"{INTERVAL_MICROS} < 3600000000"
AT_MOST_AN_HOUR = f"{INTERVAL_MICROS} <= 3600000000"


def utc_timestamp_sql(column: str) -> str:
    """Return SQL that converts a stored timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp."""
    pattern = r" *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)"
    pattern += r"(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)? *"
    date_part, time_part, sign, hours, minutes = (
        f"regexp_extract({expr}, '^{pattern}$', {n})" for n in range(1, 6)
    )
    offset = f"({sign} || '0' || {hours})::INT * 60 + ({sign} || '0' || {minutes})::INT"
    return f"(TRY_CAST(trim({date_part} || ' ' || {time_part}) AS TIMESTAMP) - to_minutes({offset}))"


def number(expr: str) -> str:
    """Return SQL that parses a string as a double."""
    return f"CASE WHEN NOT contains({expr}, '_') THEN TRY_CAST({expr} AS DOUBLE) END"


def clean_readings_sql(bronze_sql: str) -> str:
    """Return SQL that cleans the rows of a bronze query."""
    return f"""
    SELECT {KEY}, station_name, latitude, longitude, kommune, ingested_at_utc, _ingest_ts,
           {parse_timestamp_sql("time_from")} AS time_from_ts, {parse_timestamp_sql("time_to")} AS time_to_ts,
           {number("value")} AS value_double,
           sha256(concat_ws('||', time_from, time_to, variable, station_eoi)) AS record_hash
    FROM ({bronze_sql}) WHERE time_from IS NOT NULL AND variable IS NOT NULL
    """


def _deduplicate_sql(bronze_sql: str, keys: str) -> str:
    order = (
        "_ingest_ts",
        "ingested_at_utc",
        "value_double",
        "station_name",
        "latitude",
        "longitude",
        "kommune",
    )
    return f"""
    SELECT * FROM ({clean_readings_sql(bronze_sql)})
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in order)}) = 1
    """


def current(bronze_sql: str) -> str:
    """Return SQL that selects the latest cleaned reading per key from a bronze query."""
    return _deduplicate_sql(bronze_sql, KEY)


def hourly_pivot_sql(current_sql: str, by: str = "") -> str:
    """Return SQL for the wide hourly table. `by` is an optional extra grouping column, with a trailing comma."""
    return f"""
    SELECT *, hour_ts > _ingest_ts AS is_prediction
    FROM (
        SELECT {by} date_trunc('hour', time_from_ts) AS hour_ts,
               max(value_double) FILTER (variable = 'AQI') AS AQI,
               max(value_double) FILTER (variable = 'pm25_concentration') AS pm25_concentration,
               max(value_double) FILTER (variable = 'pm10_concentration') AS pm10_concentration,
               max(value_double) FILTER (variable = 'no2_concentration') AS no2_concentration,
               max(value_double) FILTER (variable = 'o3_concentration') AS o3_concentration,
               max(value_double) FILTER (variable = 'so2_concentration') AS so2_concentration,
               max(_ingest_ts) AS _ingest_ts
        FROM ({current_sql}) GROUP BY ALL
    )
    """


def completeness_sql(hourly_sql: str) -> str:
    """Return SQL that adds the completeness columns to the wide hourly table."""
    return f"""
    SELECT *, len(missing_metrics) = 0 AS is_complete
    FROM (
        SELECT *, list_where(({SIX_VARIABLES})[1:5], [
            AQI IS NULL, pm25_concentration IS NULL, pm10_concentration IS NULL,
            no2_concentration IS NULL, o3_concentration IS NULL
        ]) AS missing_metrics
        FROM ({hourly_sql})
    )
    """


def daily_averages_sql(bronze_sql: str) -> str:
    """Return SQL that computes daily averages from a bronze query."""
    return f"""
    SELECT time_from_ts::DATE AS date, variable, avg(value_double) AS avg_value, count(value_double) AS n_values
    FROM ({current(bronze_sql)}) WHERE {UNDER_AN_HOUR} GROUP BY ALL
    """


def located_peaks_sql(bronze_sql: str) -> str:
    """Return SQL that computes the hourly map table from a bronze query."""
    return f"""
    SELECT date_trunc('hour', time_from_ts) AS hour_ts, station_eoi, station_name, latitude, longitude, variable,
           kommune, max(value_double) AS value
    FROM ({current(bronze_sql)}) WHERE {AT_MOST_AN_HOUR} AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
    """


def latest_with_trend_sql(bronze_sql: str, as_of: str) -> str:
    """Return SQL that computes the latest value and trend per series from a bronze query."""
    order = ("hour_ts", "value", "station_name", "latitude", "longitude", "kommune")
    return f"""
    SELECT hour_ts, station_eoi, station_name, latitude, longitude, variable, value,
           value - earlier AS delta, abs(value - earlier) AS abs_delta,
           CASE WHEN earlier IS NULL THEN 'No trend' WHEN abs(value - earlier) <= 1e-3 THEN 'Flat'
                WHEN value - earlier > 0 THEN 'Increasing' ELSE 'Decreasing' END AS trend,
           kommune
    FROM (
        SELECT *, lead(value) OVER newest_first AS earlier
        FROM ({located_peaks_sql(bronze_sql)}) WHERE hour_ts <= TIMESTAMP '{as_of}'
        WINDOW newest_first AS (
            PARTITION BY station_eoi, variable ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in order)}
        )
        QUALIFY row_number() OVER newest_first = 1
    )
    """


BRONZE = f"SELECT * REPLACE ({utc_timestamp_sql('_ingest_ts')} AS _ingest_ts) FROM bronze_readings"
CURRENT = current(BRONZE)
LATEST = latest_with_trend_sql(BRONZE, "2026-03-31 05:30:00")

HISTORY = f"""
SELECT {KEY}, _ingest_ts AS valid_from, lead(_ingest_ts) OVER (PARTITION BY {KEY} ORDER BY _ingest_ts) AS valid_to,
       station_name, latitude, longitude, kommune, ingested_at_utc, time_from_ts, time_to_ts, value_double, record_hash
FROM ({_deduplicate_sql(BRONZE, KEY + ", _ingest_ts")})
"""

SILVER_CLEANED = clean_readings_sql(BRONZE)

REQUEST_MANIFEST = f"""
SELECT eoi AS station_eoi, latitude AS lat, longitude AS lon, unnest({SIX_VARIABLES}) AS filter_vars FROM stations
"""

FORECAST_AS_OF = f"""
SELECT {KEY}, valid_from, valid_to, value_double, ingested_at_utc FROM ({HISTORY})
WHERE valid_from <= TIMESTAMP '2026-03-29 12:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-03-29 12:00:00')
"""

DASHBOARD_MAP_POINTS = f"""
SELECT trend, latitude, longitude, kommune, station_name, hour_ts, value FROM ({LATEST}) WHERE variable = 'AQI'
"""

DASHBOARD_STATION_TOTALS = f"""
SELECT kommune, hour_ts, station_name, sum(value) AS sum_value FROM ({DASHBOARD_MAP_POINTS}) GROUP BY ALL
"""

DASHBOARD_TOP_STATIONS = f"""
WITH segments AS ({DASHBOARD_STATION_TOTALS}),
bars AS (
    SELECT station_name AS bar, sum(sum_value) AS total_value,
           row_number() OVER (ORDER BY sum(sum_value) DESC NULLS LAST, station_name NULLS LAST)::INT AS bar_rank
    FROM segments GROUP BY station_name
)
SELECT bar_rank, station_name, kommune, hour_ts, sum_value, total_value
FROM segments JOIN bars ON station_name IS NOT DISTINCT FROM bar WHERE bar_rank <= 10
"""

DASHBOARD_VARIABLE_FACET = f"""
SELECT variable, count(*) FILTER (kommune = 'Vørnhavn') AS n_matching FROM ({LATEST}) GROUP BY ALL
"""

DASHBOARD_MUNICIPALITY_FACET = f"""
SELECT kommune, count(*) FILTER (variable = 'AQI') AS n_matching FROM ({LATEST}) GROUP BY ALL
"""
