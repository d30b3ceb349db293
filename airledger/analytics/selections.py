"""Batch evaluation of dashboard selections.

Results are aggregated once per distinct filter combination and then joined to the selections. This avoids join
fan-out between a frequent selection and the rows it matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.series import is_usable
from airledger.domain import INDEX, LOAD_TIME, SORT_KEY
from airledger.functions.instants import epoch_hour, from_epoch_hour, hour_start
from airledger.functions.numbers import DECREASING, INCREASING, finite_or_null
from airledger.layers import silver
from airledger.layers.bundles import bundle_unless_skewed
from airledger.layers.names import BUNDLE
from airledger.operators.skew import skew_safe_lookup
from airledger.operators.versions import valid_at
from airledger.sources.scratch import materialize


def _explode_municipality_scopes(df: DataFrame) -> DataFrame:
    """Explode each row to the filter scopes it matches: its own municipality, and null for all municipalities."""
    scoped = df.withColumn(
        "kommune", F.explode(F.array_distinct(F.array("kommune", F.lit(None))))
    )
    return _with_scope_key(scoped)


def _with_scope_key(df: DataFrame) -> DataFrame:
    """Wrap the municipality in a struct to make a null-safe join key."""
    return df.withColumn("scope", F.struct("kommune")).drop("kommune")


def _normalize_selections(selections: DataFrame) -> DataFrame:
    return _with_scope_key(selections.fillna({"variable": INDEX}))


def summarize_selections(selections: DataFrame, latest: DataFrame) -> DataFrame:
    """Return each selection's map point counts (all, increasing, decreasing) and the station with the highest total."""
    count_exprs = {
        "n_points": F.count("*"),
        "n_increasing": F.count_if(F.col("trend") == INCREASING),
        "n_decreasing": F.count_if(F.col("trend") == DECREASING),
    }
    by_station = _explode_municipality_scopes(latest).groupBy(
        "variable", "scope", "station_name"
    )
    station_totals = by_station.agg(
        F.sum(finite_or_null("value")).alias("total"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )

    has_name_and_total = F.col("station_name").isNotNull() & F.col("total").isNotNull()
    top_station = F.min(
        F.when(has_name_and_total, F.struct(-F.col("total"), "station_name", "total"))
    )
    scope_stats = station_totals.groupBy("variable", "scope").agg(
        top_station.alias("top"), *(F.sum(name).alias(name) for name in count_exprs)
    )
    joined = skew_safe_lookup(
        _normalize_selections(selections), scope_stats, ["variable", "scope"], "left"
    ).fillna(0, list(count_exprs))
    top = F.col("top")
    return joined.select(
        "selection_id",
        *count_exprs,
        top["station_name"].alias("top_station_name"),
        top["total"].alias("top_total"),
    )


def build_selection_history(bronze: DataFrame) -> DataFrame:
    """Build the subset of the history that `get_values_as_of_selection` needs, for callers with no stored history.

    Of the loads before a reading's target hour, only the latest is visible during that hour, and loads after the
    hour never are. Versions that cannot be visible are dropped before the validity intervals are computed.
    """
    readings = silver.with_interval(
        bundle_unless_skewed(silver.accepted_readings(bronze))
    )
    candidates = readings.filter(
        silver.AT_MOST_AN_HOUR.holds()
        & (epoch_hour(LOAD_TIME) <= epoch_hour("time_from_ts"))
    )
    with_seen_from = candidates.withColumn(
        "seen_from", F.greatest(LOAD_TIME, hour_start("time_from_ts"))
    )
    key_cols = [*SORT_KEY, BUNDLE]
    versions = silver.get_latest_readings(
        with_seen_from, [*key_cols, "seen_from"]
    ).drop("seen_from")
    return silver.with_validity_intervals(versions, key_cols).drop(BUNDLE)


def _filter_versions_valid_in_target_hour(history: DataFrame) -> DataFrame:
    """Keep the usable versions whose validity overlaps their target hour, pre-aggregated to a count and peak."""
    usable = history.filter(is_usable()).withColumns(
        {
            "hour_ts": hour_start("time_from_ts"),
            "hour_end": from_epoch_hour(epoch_hour("time_from_ts") + 1),
        }
    )
    clipped = usable.withColumn("valid_to", F.least("valid_to", "hour_end"))
    overlapping = clipped.filter(
        F.greatest("valid_from", "hour_ts") < F.col("valid_to")
    )
    return overlapping.groupBy(
        "variable", "hour_ts", "kommune", "station_eoi", "valid_from", "valid_to"
    ).agg(F.count("*").alias("n"), F.max("value_double").alias("peak"))


def get_values_as_of_selection(selections: DataFrame, history: DataFrame) -> DataFrame:
    """Return each selection's statistics as of `selected_at`, for the hour containing that timestamp.

    The stored data only changes on a load, so each hour splits into a few intervals between loads. Statistics are
    computed once per interval and range-joined to the selections.
    """
    hour_keys = ["variable", "hour_ts"]
    versions = materialize(_filter_versions_valid_in_target_hour(history))
    boundaries = F.explode(
        F.array(F.greatest("valid_from", "hour_ts"), "valid_to")
    ).alias("since")
    interval_end = F.lead("since").over(Window.partitionBy(*hour_keys).orderBy("since"))
    intervals = (
        versions.select(*hour_keys, boundaries)
        .distinct()
        .withColumn("until", interval_end)
        .dropna()
    )

    valid_versions = _explode_municipality_scopes(
        skew_safe_lookup(versions, intervals, hour_keys).filter(
            valid_at(F.col("since"))
        )
    )
    interval_stats = valid_versions.groupBy(*hour_keys, "scope", "since", "until").agg(
        F.sum("n").alias("n_readings"),
        F.count_distinct("station_eoi").alias("n_stations"),
        F.max("peak").alias("max_value"),
        F.max("valid_from").alias("known_since"),
    )
    normalized = _normalize_selections(selections).withColumn(
        "hour_ts", hour_start("selected_at")
    )
    key_conditions = [
        normalized[name] == interval_stats[name] for name in (*hour_keys, "scope")
    ]
    range_conditions = [
        normalized["selected_at"] >= interval_stats["since"],
        normalized["selected_at"] < interval_stats["until"],
    ]
    joined = normalized.join(
        interval_stats, key_conditions + range_conditions, "left"
    ).fillna(0, ["n_readings", "n_stations"])
    return joined.select(
        "selection_id", "n_readings", "n_stations", "max_value", "known_since"
    )
