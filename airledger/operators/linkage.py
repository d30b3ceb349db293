"""Exact single-linkage clustering on the sphere, without enumerating all pairs of nearby points.

Space is divided into grid cells small enough that all points in a cell are linked. Two neighbouring cells are
linked if at least one pair of their points is within the distance threshold. A small sample from each cell is
usually enough to find such a pair. Dense cell pairs with no match in the sample are subdivided, and only the
subcells that are still within range are compared again.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.columns import array_literal
from airledger.functions.sphere import AXES, EARTH_RADIUS_KM, cartesian_km, chord_km
from airledger.operators.components import with_component_id
from airledger.operators.ranking import top_per_group
from airledger.operators.skew import with_sort_merge_hint
from airledger.sources.scratch import materialize

# Below this distance in km, double precision cannot distinguish positions on the Earth.
_RESOLUTION_KM = 1e-12

# Linked points are at most two cells apart on each axis. Links are symmetric, so only half the offsets are needed.
_NEIGHBOUR_OFFSETS = [
    dict(zip(AXES, offset))
    for offset in product(range(-2, 3), repeat=3)
    if offset > (0, 0, 0)
]


def _cube(cell_km: float, level: int) -> Column:
    return F.struct(
        *(F.floor(F.col(axis) / cell_km * 2.0**level).alias(axis) for axis in AXES)
    )


def _occupied_cubes(
    positions: DataFrame, cell_km: float, level: int, sample_size: int
) -> DataFrame:
    """Return each non-empty `cube` at `level` with its `parent` and up to `sample_size + 1` of its `points`."""
    with_cubes = positions.withColumns(
        {"cube": _cube(cell_km, level), "parent": _cube(cell_km, max(level - 1, 0))}
    )
    sampled = top_per_group(with_cubes, ["cube"], [F.xxhash64(*AXES)], sample_size + 1)
    return sampled.groupBy("parent", "cube").agg(
        F.collect_list(F.struct(*AXES)).alias("points")
    )


def _nearby_cells(positions: DataFrame, cell_km: float) -> DataFrame:
    offset = F.explode(
        array_literal(_NEIGHBOUR_OFFSETS, "struct<x: bigint, y: bigint, z: bigint>")
    )
    with_offsets = (
        positions.select(_cube(cell_km, 0).alias("cube_a"))
        .distinct()
        .withColumn("step", offset)
    )
    neighbour = F.struct(
        *((F.col("cube_a")[axis] + F.col("step")[axis]).alias(axis) for axis in AXES)
    )
    altitude_km = (
        F.sqrt(sum(F.pow(F.col("cube_b")[axis] + 0.5, 2) for axis in AXES)) * cell_km
        - EARTH_RADIUS_KM
    )
    # A cell whose centre is more than one side length above or below the Earth's surface contains no points.
    pairs = with_offsets.select("cube_a", neighbour.alias("cube_b")).filter(
        F.abs(altitude_km) <= cell_km
    )
    return pairs.withColumns({side: _cell_name(F.col(f"cube_{side}")) for side in "ab"})


def _cell_name(cube: Column) -> Column:
    return F.concat_ws(",", *(cube[axis] for axis in AXES))


def _refine_candidate_pairs(
    pairs: DataFrame,
    cubes: DataFrame,
    side_km: float,
    limit_km: float,
    sample_size: int,
) -> DataFrame:
    """Expand parent pairs into the pairs of child cubes within range, and compare their sampled points."""
    # Most neighbours of an occupied cell are empty, so join side b first to prune those pairs early.
    for side in "ba":
        children = cubes.toDF("parent", f"cube_{side}", f"points_{side}")
        pairs = (
            pairs.withColumnRenamed(f"cube_{side}", "parent")
            .join(with_sort_merge_hint(children), "parent")
            .drop("parent")
        )

    def are_close(p: Column, q: Column) -> Column:
        return sum(F.pow(p[axis] - q[axis], 2) for axis in AXES) <= limit_km**2

    gaps = (
        F.greatest(F.abs(F.col("cube_a")[axis] - F.col("cube_b")[axis]) - 1, F.lit(0))
        for axis in AXES
    )
    candidates = pairs.filter(
        F.sqrt(sum(F.pow(gap, 2) for gap in gaps)) * side_km
        <= limit_km + 10 * _RESOLUTION_KM
    )
    return candidates.select(
        *("a", "b", "cube_a", "cube_b"),
        F.exists(
            "points_a", lambda p: F.exists("points_b", lambda q: are_close(p, q))
        ).alias("is_linked"),
        (F.greatest(F.size("points_a"), F.size("points_b")) > sample_size).alias(
            "has_untried"
        ),
    )


def with_linkage_cluster(
    points: DataFrame, max_km: float, sample_size: int = 16
) -> DataFrame:
    """Add a `component` ID shared by all points connected through hops of at most `max_km`.

    Requires a valid `latitude` and `longitude`. `sample_size` controls how many points per cube are compared
    before the cube is subdivided; it affects performance but never the result.
    """
    limit_km = chord_km(max_km)
    cell_km = 0.999 * limit_km / math.sqrt(3)
    cartesian_points = points.withColumns(cartesian_km("latitude", "longitude"))
    positions = cartesian_points.select(*AXES).distinct()

    edges = []
    candidates = _nearby_cells(positions, cell_km)
    for level in range(math.ceil(math.log2(cell_km / _RESOLUTION_KM))):
        cubes = _occupied_cubes(positions, cell_km, level, sample_size)
        compared = materialize(
            _refine_candidate_pairs(
                candidates, cubes, cell_km / 2**level, limit_km, sample_size
            )
        )
        edges.append(compared.filter("is_linked").select("a", "b"))
        unresolved = compared.filter("has_untried AND NOT is_linked").select(
            "a", "b", "cube_a", "cube_b"
        )
        candidates = unresolved.join(edges[-1], ["a", "b"], "left_anti")
        if candidates.isEmpty():
            break

    with_cell = cartesian_points.withColumn(
        "_cell", _cell_name(_cube(cell_km, 0))
    ).drop(*AXES)
    return with_component_id(with_cell, "_cell", reduce(DataFrame.union, edges)).drop(
        "_cell"
    )
