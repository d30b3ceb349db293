"""Dashboard datasets, computed from the table of latest values and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.domain import INDEX


def _in_municipality(kommune: str | None) -> Column:
    return F.lit(True) if kommune is None else F.col("kommune") == kommune


def select_points(
    latest: DataFrame, variable: str = INDEX, kommune: str | None = None
) -> DataFrame:
    """Apply the dashboard filters: a variable and, optionally, a municipality."""
    return latest.filter((F.col("variable") == variable) & _in_municipality(kommune))


def get_map_points(points: DataFrame) -> DataFrame:
    """Select the map columns, with one point per input row."""
    return points.select(
        "trend", "latitude", "longitude", "kommune", "station_name", "hour_ts", "value"
    )


def compute_station_totals(points: DataFrame) -> DataFrame:
    """Return the bar chart segments. Bars are keyed by station name, so stations sharing a name are summed."""
    return points.groupBy("kommune", "hour_ts", "station_name").agg(
        F.sum("value").alias("sum_value")
    )


def get_top_stations(points: DataFrame, k: int = 10) -> DataFrame:
    """Return the segments of the top `k` bars by total, with each bar's rank and total. Ties are broken by name."""
    segments = compute_station_totals(points)
    rank_order = [F.desc_nulls_last("total_value"), F.asc_nulls_last("bar")]
    top_bars = (
        segments.groupBy(F.col("station_name").alias("bar"))
        .agg(F.sum("sum_value").alias("total_value"))
        .orderBy(*rank_order)
        .limit(k)
        .withColumn("bar_rank", F.row_number().over(Window.orderBy(*rank_order)))
    )
    top_segments = segments.join(
        top_bars, F.col("station_name").eqNullSafe(F.col("bar"))
    )
    return top_segments.select(
        "bar_rank", "station_name", "kommune", "hour_ts", "sum_value", "total_value"
    )


def _compute_facet(latest: DataFrame, column: str, other_filter: Column) -> DataFrame:
    return latest.groupBy(column).agg(F.count_if(other_filter).alias("n_matching"))


def compute_variable_facet(latest: DataFrame, kommune: str | None = None) -> DataFrame:
    """Count points per variable in the selected municipality, including zero counts."""
    return _compute_facet(latest, "variable", _in_municipality(kommune))


def compute_municipality_facet(latest: DataFrame, variable: str = INDEX) -> DataFrame:
    """Count points per municipality for the selected variable, including zero counts."""
    return _compute_facet(latest, "kommune", F.col("variable") == variable)
