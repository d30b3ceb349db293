"""Deterministic k-means clustering that is independent of partitioning.

MLlib's initial centres depend on how the rows are partitioned, so its clusters can change between two runs
on the same data. This module uses k-means++ initialisation, with hashes of the row IDs in place of random
numbers. Each iteration is one aggregation, and only the centres are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.columns import array_literal

Centres = list[list[float]]

# Vectors whose squared distance is below this tolerance differ only by rounding error.
_SAME_VECTOR = 1e-18


def _squared_distances(centres: Centres) -> Column:
    def squared_distance_to(centre: Column) -> Column:
        squared_diffs = F.zip_with("vector", centre, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(array_literal(centres, "array<double>"), squared_distance_to)


def _assign_clusters(df: DataFrame, centres: Centres, output_col: str) -> DataFrame:
    nearest = (F.array_position("_distances", F.array_min("_distances")) - 1).cast(
        "int"
    )
    return (
        df.withColumn("_distances", _squared_distances(centres))
        .withColumn(output_col, nearest)
        .drop("_distances")
    )


def _add_missing_centres(df: DataFrame, centres: Centres, k: int) -> Centres:
    """Sample centres until there are `k` or no distinct vectors remain.

    Each vector is weighted by its squared distance to the nearest existing centre.
    """
    centres = list(centres)
    while len(centres) < k:
        weight = F.array_min(_squared_distances(centres)) if centres else F.lit(1.0)
        uniform = (
            F.pmod(F.xxhash64("id", F.lit(len(centres))), F.lit(2**31)) + 0.5
        ) / 2**31
        candidates = df.withColumn("weight", weight).filter(
            F.col("weight") > _SAME_VECTOR
        )
        sampled_row = candidates.orderBy(
            -F.log(uniform) / F.col("weight"), "id"
        ).first()
        if sampled_row is None:
            break
        centres.append(sampled_row["vector"])
    return centres


def k_means(
    df: DataFrame, k: int, tolerance: float = 0.002, max_iterations: int = 500
) -> DataFrame:
    """Group rows of `id` and `vector` into `k` non-empty clusters, capped at the number of distinct vectors.

    Returns `id`, `cluster_id` and the `distance` to the mean of the row's cluster. Converges when the fraction
    of rows closer to another cluster's mean is at most `tolerance`. Materialize `df` first, because every
    iteration reads it.
    """
    prev_centres = centres = _add_missing_centres(df, [], k)
    means = F.array(
        *(
            F.avg(F.col("vector")[axis])
            for axis in range(len(centres[0]) if centres else 0)
        )
    )
    centres_are_means = False
    for _ in range(max_iterations):
        assigned = _assign_clusters(
            _assign_clusters(df, prev_centres, "before"), centres, "cluster_id"
        )
        n_moved = F.count_if(F.col("before") != F.col("cluster_id"))
        stats = assigned.groupBy("cluster_id").agg(
            means.alias("mean"), F.count("*").alias("n"), n_moved.alias("n_moved")
        )
        clusters = sorted(stats.collect())
        if centres_are_means and sum(c.n_moved for c in clusters) <= tolerance * sum(
            c.n for c in clusters
        ):
            distance = F.sqrt(_squared_distances(centres)[F.col("cluster_id")])
            return _assign_clusters(df, prev_centres, "cluster_id").select(
                "id", "cluster_id", distance.alias("distance")
            )
        centres_are_means = len(clusters) == len(centres)
        prev_centres, centres = centres, _add_missing_centres(
            df, [cluster.mean for cluster in clusters], k
        )
    raise ArithmeticError(f"The clusters did not settle in {max_iterations} steps.")
