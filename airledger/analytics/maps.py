"""Grid aggregation and spatial interpolation for networks too large to plot point by point."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.analytics.sites import NEIGHBOURHOOD_KM
from airledger.functions.instants import utc_date
from airledger.functions.numbers import INCREASING, clamp, finite_or_null
from airledger.functions.sphere import EARTH_RADIUS_KM, great_circle_km, is_on_earth


def summarize_grid_cells(
    latest: DataFrame, zoom_levels: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate map points by variable and grid cell at each zoom level, given in cells per degree."""
    points = latest.filter(is_on_earth("latitude", "longitude"))
    points_per_zoom = points.withColumn(
        "cells_per_degree", F.explode(F.lit(list(zoom_levels)))
    )
    by_cell = points_per_zoom.groupBy(
        "cells_per_degree",
        F.floor(F.col("latitude") * F.col("cells_per_degree"))
        .cast("int")
        .alias("lat_index"),
        F.floor(F.col("longitude") * F.col("cells_per_degree"))
        .cast("int")
        .alias("lon_index"),
        "variable",
    )
    return by_cell.agg(
        F.count("*").alias("n_points"),
        F.count_if(F.col("trend") == INCREASING).alias("n_increasing"),
        F.avg(finite_or_null("value")).alias("avg_value"),
        F.max(finite_or_null("value")).alias("max_value"),
    )


def _explode_to_grid_points(
    df: DataFrame, max_km: float, points_per_degree: int
) -> DataFrame:
    """Explode each row to the grid points within `max_km` of its coordinates, adding grid indices and `distance_km`."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    antimeridian_index = 180 * points_per_degree
    angular_radius = max_km / EARTH_RADIUS_KM
    south, north = (
        (latitude + offset) * points_per_degree
        for offset in (-math.degrees(angular_radius), math.degrees(angular_radius))
    )
    lat_indices = F.sequence(F.floor(south), F.ceil(north))

    # A circle that contains a pole covers every longitude. Any other spans less than 180 degrees.
    sin_lon_offset = math.sin(angular_radius) / F.cos(F.radians(latitude))
    west, east = (
        (longitude + sign * F.degrees(F.asin(sin_lon_offset))) * points_per_degree
        for sign in (-1, 1)
    )
    all_lon_indices = F.sequence(
        F.lit(-antimeridian_index), F.lit(antimeridian_index - 1)
    )
    lon_indices = F.when(
        sin_lon_offset < 1, F.sequence(F.floor(west), F.ceil(east))
    ).otherwise(all_lon_indices)

    distance = great_circle_km(
        latitude,
        longitude,
        F.col("lat_index") / points_per_degree,
        F.col("lon_index") / points_per_degree,
    )
    return (
        df.withColumn("lon_index", F.explode(lon_indices.cast("array<int>")))
        .withColumn(
            "lon_index",
            F.pmod(
                F.col("lon_index") + antimeridian_index, F.lit(2 * antimeridian_index)
            )
            - antimeridian_index,
        )
        .withColumn("lat_index", F.explode(lat_indices.cast("array<int>")))
        .withColumn("distance_km", distance)
        .filter(
            (F.abs("lat_index") <= 90 * points_per_degree)
            & (F.col("distance_km") <= max_km)
        )
    )


def interpolate_daily_surface(
    index_series: DataFrame,
    sites: DataFrame,
    max_km: float = NEIGHBOURHOOD_KM,
    points_per_degree: int = 10,
) -> DataFrame:
    """Interpolate the daily peak index onto a grid using inverse distance weighting (power 2, distance floored at 1 km).

    Each site is exploded to its nearby grid points, so points with many sites are partially aggregated before the shuffle.
    """
    peaks = index_series.groupBy("station_eoi", utc_date("hour_ts").alias("date")).agg(
        F.max("value").alias("peak")
    )
    contributions = _explode_to_grid_points(
        peaks.join(sites, "station_eoi"), max_km, points_per_degree
    )
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(1.0)), 2)
    weighted_mean = F.sum(weight * F.col("peak")) / F.sum(weight)
    return contributions.groupBy("date", "lat_index", "lon_index").agg(
        F.count("*").alias("n_sites"),
        clamp(weighted_mean, F.min("peak"), F.max("peak")).alias("value"),
    )
