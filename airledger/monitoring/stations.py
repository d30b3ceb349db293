"""Station change tracking and reconciliation between the registry and the readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, SERIES_KEY, STATION_ATTRIBUTES
from airledger.functions.instants import epoch_hour, timestamp_literal
from airledger.layers.silver import with_run_time
from airledger.layers.stations import with_registration
from airledger.operators.versions import collapse_unchanged


def _max_station_metadata() -> Column:
    return F.max(F.struct(*STATION_ATTRIBUTES))


def compare_registries(old_registry: DataFrame, new_registry: DataFrame) -> DataFrame:
    """Return the stations added, removed or changed between two flattened registry snapshots."""
    before, after = (
        stations.dropna(subset="station_eoi")
        .groupBy("station_eoi")
        .agg(_max_station_metadata().alias(side))
        for side, stations in (("old", old_registry), ("new", new_registry))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )

    def has_changed(field: str) -> Column:
        return (change_type == "changed") & ~F.col("old")[field].eqNullSafe(
            F.col("new")[field]
        )

    changes = before.join(after, "station_eoi", "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changes.select(
        "station_eoi",
        change_type.alias("change"),
        F.col("old.station_name").alias("old_name"),
        F.col("new.station_name").alias("new_name"),
        has_changed("station_name").alias("renamed"),
        (has_changed("latitude") | has_changed("longitude")).alias("moved"),
        has_changed("kommune").alias("reassigned"),
    )


def reconcile_registry(registry: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each station code's registry and reading counts, and whether it appears in one source or both."""
    registered = registry.groupBy(F.col("eoi").alias("station_eoi")).agg(
        F.count("*").alias("n_listed")
    )
    reporting = bronze.groupBy("station_eoi").agg(
        F.count("*").alias("n_readings"), F.max(LOAD_TIME).alias("last_ingest_ts")
    )
    status = F.when(F.col("n_readings") == 0, "registry_only").when(
        F.col("n_listed") == 0, "readings_only"
    )
    station_counts = (
        registered.join(reporting, "station_eoi", "full")
        .dropna(subset="station_eoi")
        .fillna(0)
    )
    return station_counts.withColumn("status", status.otherwise("both"))


def build_metadata_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, location and municipality from the readings."""
    metadata = bronze.dropna(subset="station_eoi").select(
        "station_eoi", "ingested_at_utc", *STATION_ATTRIBUTES
    )
    runs = (
        with_run_time(metadata.distinct())
        .groupBy("station_eoi", "run_ts")
        .agg(_max_station_metadata().alias("said"))
    )
    versions = runs.select("station_eoi", "run_ts", "said.*")
    history = collapse_unchanged(
        versions, ["station_eoi"], "run_ts", STATION_ATTRIBUTES
    )
    n_runs = F.col("n_versions").alias("n_runs")
    return history.select(
        "station_eoi", "valid_from", "valid_to", *STATION_ATTRIBUTES, n_runs
    )


def stale_points(
    latest: DataFrame, registry: DataFrame, as_of: datetime, max_age_hours: int = 3
) -> DataFrame:
    """Return the map points whose value is null or older than `max_age_hours`."""
    with_age = latest.withColumn(
        "age_hours", epoch_hour(timestamp_literal(as_of)) - epoch_hour("hour_ts")
    )
    reason = F.when(F.col("age_hours") > max_age_hours, "old").when(
        F.col("value").isNull(), "no_value"
    )
    stale = with_age.select(
        *SERIES_KEY, "hour_ts", "age_hours", reason.alias("reason")
    ).dropna(subset="reason")
    return with_registration(stale, registry)
