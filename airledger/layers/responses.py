"""Validate forecast API responses and flatten them into readings.

A valid body looks like `{"data": {"time": [{"from": ..., "to": ..., "variables": {"AQI": {"value": 2.1}}}]}}`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.instants import format_instant
from airledger.functions.strict_json import is_object_at, parse_document, value_at
from airledger.operators.projection import with_columns_once
from airledger.sources.landing import run_folder

OK = "ok"
EMPTY = "empty"
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
BAD_SHAPE = "bad_shape"
UNREGISTERED = "unregistered"
REJECTED_OUTCOMES = (HTTP_ERROR, INVALID_JSON, BAD_SHAPE)

_MIN_ERROR_STATUS = 400
_ENTRIES_SCHEMA = "array<struct<from: string, to: string, variables: map<string, struct<value: variant>>>>"

# Casting to this type only checks whether each element is an object; non-object elements become null.
_OBJECT_ARRAY_SCHEMA = "array<struct<unused: boolean>>"


def with_document(responses: DataFrame) -> DataFrame:
    """Parse `body` into `document`, which is null if the request failed or the body is not a single JSON value."""
    document = parse_document(responses.sparkSession, F.col("body"))
    return with_columns_once(
        responses,
        {"document": F.when(F.col("http_status") < _MIN_ERROR_STATUS, document)},
    )


def is_array_of_objects(document: Column, path: str) -> Column:
    """Return whether all elements of the array at `path` are objects; null if there is no array."""
    return F.forall(
        value_at(document, path, _OBJECT_ARRAY_SCHEMA),
        lambda element: element.isNotNull(),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `document`, `outcome` and `n_entries`, so that invalid responses are reported without failing the run."""
    document = F.col("document")
    n_entries = F.when(
        is_array_of_objects(document, ".data.time"),
        F.size(value_at(document, ".data.time", _OBJECT_ARRAY_SCHEMA)),
    )
    parsed = with_columns_once(with_document(responses), {"n_entries": n_entries})

    is_data_missing = is_object_at(document, "") & value_at(document, ".data").isNull()
    is_time_missing = (
        is_object_at(document, ".data") & value_at(document, ".data.time").isNull()
    )
    outcome = (
        F.when(F.col("n_entries") > 0, OK)
        .when(
            F.col("http_status").isNull() | (F.col("http_status") >= _MIN_ERROR_STATUS),
            HTTP_ERROR,
        )
        .when(document.isNull(), INVALID_JSON)
        .when((F.col("n_entries") == 0) | is_data_missing | is_time_missing, EMPTY)
        .otherwise(BAD_SHAPE)
    )
    return parsed.withColumn("outcome", outcome).withColumn(
        "n_entries", F.zeroifnull("n_entries").cast("long")
    )


def _rejection_reason(classified: DataFrame) -> Column:
    reason = F.when(F.col("outcome").isin(*REJECTED_OUTCOMES), F.col("outcome"))
    return (
        reason.when(~F.col("is_registered"), UNREGISTERED)
        if "is_registered" in classified.columns
        else reason
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Classify responses into a compact table that downstream steps can use without reparsing the bodies.

    Rejected responses keep their `body`. Valid ones have `entries` with raw `time_from`, `time_to` and `value`. The value
    is a variant, which preserves its JSON type, and is null if the entry is missing the requested variable.
    """

    def extract_reading(entry: Column) -> Column:
        value = F.try_element_at(entry["variables"], "variable")["value"]
        return F.struct(
            entry["from"].alias("time_from"),
            entry["to"].alias("time_to"),
            value.alias("value"),
        )

    entries = F.when(
        F.col("n_entries") > 0,
        F.transform(
            value_at(F.col("document"), ".data.time", _ENTRIES_SCHEMA), extract_reading
        ),
    )
    body = F.when(_rejection_reason(responses).isNotNull(), F.col("body"))
    return (
        classify_responses(responses)
        .withColumns({"body": body, "entries": entries})
        .drop("document")
    )


def rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their body and a `reason`.

    If they were validated with an `is_registered` column, this includes otherwise valid responses for unregistered stations.
    """
    columns = [
        "response_id",
        "run_ts",
        "station_eoi",
        "variable",
        "http_status",
        "body",
    ]
    return validated.select(
        *columns, _rejection_reason(validated).alias("reason")
    ).filter(F.col("reason").isNotNull())


def flatten_responses(validated: DataFrame) -> DataFrame:
    """Explode valid responses into one row per entry."""
    return validated.select("*", F.inline("entries")).drop("entries", "body")


def build_landing_rows(validated: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one landing row per entry, with its station attributes, run timestamp and `run_folder`.

    `stations` holds flattened registry records, which are joined before the responses are exploded into entries.
    """
    timestamped = validated.withColumns(
        {
            "ingested_at_utc": format_instant("run_ts"),
            "run_folder": run_folder("run_ts"),
        }
    )
    return flatten_responses(timestamped.join(stations, "station_eoi")).select(
        "time_from",
        "time_to",
        "variable",
        "value",
        "station_name",
        "station_eoi",
        "latitude",
        "longitude",
        "kommune",
        "ingested_at_utc",
        "run_folder",
    )
