"""Station transforms: parse fetched station lists, flatten registry records and plan polling requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.domain import VARIABLES
from airledger.functions.strict_json import value_at
from airledger.layers.responses import is_array_of_objects, with_document
from airledger.operators.skew import skew_safe_lookup


def validate_refreshes(responses_df: DataFrame) -> DataFrame:
    """Return `fetched_at` and `is_sound` per refresh. `is_sound` is true if every chunk is a JSON array of objects."""
    is_valid_chunk = is_array_of_objects(F.col("document"), "").eqNullSafe(True)
    return (
        with_document(responses_df)
        .groupBy("fetched_at")
        .agg(F.bool_and(is_valid_chunk).alias("is_sound"))
    )


def extract_station_records(responses_df: DataFrame) -> DataFrame:
    """Explode the fetched arrays into a `record` column of single-line JSON, preserving all fields."""
    records_df = with_document(responses_df).select(
        F.explode(value_at(F.col("document"), "", "array<variant>"))
    )
    return records_df.select(F.to_json("col").alias("record"))


def filter_by_municipality(registry_df: DataFrame, substring: str | None) -> DataFrame:
    """Return records whose municipality name contains `substring` (case-sensitive), or all records if it is None."""
    return (
        registry_df
        if substring is None
        else registry_df.filter(F.col("kommune.name").contains(substring))
    )


def flatten_stations(registry_df: DataFrame) -> DataFrame:
    """Flatten registry records and rename their columns to match the readings schema."""
    return registry_df.select(
        F.col("eoi").alias("station_eoi"),
        F.col("name").alias("station_name"),
        "latitude",
        "longitude",
        F.col("kommune.name").alias("kommune"),
    )


def get_registered_codes(registry_df: DataFrame) -> DataFrame:
    """Return the registry's distinct non-null station codes as `station_eoi`."""
    return registry_df.select(F.col("eoi").alias("station_eoi")).dropna().distinct()


def with_registration(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add an `is_registered` flag for whether `station_eoi` is in the registry, without adding or dropping rows."""
    registered_df = get_registered_codes(registry_df).withColumn(
        "is_registered", F.lit(True)
    )
    return skew_safe_lookup(df, registered_df, ["station_eoi"], "left").fillna(
        {"is_registered": False}
    )


def plan_requests(
    registry_df: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return one row of API request parameters per registry record and variable."""
    return registry_df.select(
        F.col("eoi").alias("station_eoi"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.explode(F.lit(list(variables))).alias("filter_vars"),
    )
