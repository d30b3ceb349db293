"""Domain constants shared by all layers."""

# Variables requested from the forecast service. AQI is the air-quality index, with a minimum of 1.
VARIABLES = (
    "AQI",
    "pm25_concentration",
    "pm10_concentration",
    "no2_concentration",
    "o3_concentration",
    "so2_concentration",
)
INDEX, FINE_DUST, TOTAL_DUST, NITROGEN_DIOXIDE, OZONE, SULPHUR_DIOXIDE = VARIABLES

# Concentrations the AQI is derived from. An hour is complete when it has all of these plus the AQI.
MAIN_CONCENTRATIONS = (FINE_DUST, TOTAL_DUST, NITROGEN_DIOXIDE, OZONE)
REQUIRED_VARIABLES = (INDEX, *MAIN_CONCENTRATIONS)

# Air quality is classified as poor at or above this AQI value.
POOR_AIR_THRESHOLD = 3.0

# Natural key of a forecast. The times are raw strings, so the same timestamp in two formats yields two keys.
READING_KEY = ("station_eoi", "time_from", "time_to", "variable")

# Key columns of a forecast time series.
SERIES_KEY = ("station_eoi", "variable")

# Reading key columns, arranged to match the row order of a polling run, which minimises sort cost.
SORT_KEY = (*SERIES_KEY, "time_from", "time_to")

# Station metadata columns on each reading. `kommune` is the municipality.
STATION_ATTRIBUTES = ("station_name", "latitude", "longitude", "kommune")

# Bronze ingestion timestamp column.
LOAD_TIME = "_ingest_ts"
