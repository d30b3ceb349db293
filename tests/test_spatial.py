"""Tests that compare spatial operations with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from airledger.analytics import queries, sql
from airledger.operators.components import connected_components
from airledger.operators.linkage import with_linkage_cluster
from tests import brute_force
from tests.awkward_data import write_table
from tests.support import connect_duckdb, collect_sorted_rows, utc


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def positions() -> list[tuple[float, float]]:
    """Return sparse points, clusters just under and over 5 km apart, duplicates, and points near a pole and the antimeridian."""
    rng = random.Random(3)

    def sample_points(
        latitude: float, longitude: float, spread: float, n: int
    ) -> list[tuple[float, float]]:
        jittered = (
            (latitude + spread * rng.random(), longitude + spread * rng.random())
            for _ in range(n)
        )
        return [(lat, (lon + 180) % 360 - 180) for lat, lon in jittered]

    clustered_points = (
        sample_points(10.0, 20.0, 0.002, 120)
        + sample_points(10.0468, 20.0, 0.002, 120)
        + sample_points(10.0938, 20.0, 0.002, 120)
    )
    polar_points = [
        (90 - 0.2 * rng.random(), rng.uniform(-180, 180)) for _ in range(40)
    ]
    return (
        sample_points(59, 5, 1.5, 300)
        + clustered_points
        + [(59.5, 5.5)] * 50
        + polar_points
        + sample_points(-0.2, 179.8, 0.4, 60)
        + [(-40.0, 0.0)]
    )


def make_points_df(spark, positions):
    rows = [(n, *position) for n, position in enumerate(positions)]
    return spark.createDataFrame(rows, "id int, latitude double, longitude double")


@pytest.mark.parametrize("chunk_edges", [1, 1_000_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, chunk_edges):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 1001 + n) for n in range(100)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ] * 2
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    actual = collect_sorted_rows(
        connected_components(
            session.createDataFrame(edges, "a long, b long"), chunk_edges
        )
    )
    assert len(actual) == len(dict(actual))
    assert brute_force.components_from_labels(actual) == brute_force.groups(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("tried", [2, 16])
def test_linkage_clusters_match_brute_force(spark, positions, tried):
    expected = brute_force.groups(
        range(len(positions)),
        np.argwhere(brute_force.pairwise_distances_km(positions) <= 5).tolist(),
    )
    actual = with_linkage_cluster(make_points_df(spark, positions), 5.0, tried)
    assert {120, 240} <= set(map(len, expected))
    assert (
        brute_force.components_from_labels(
            collect_sorted_rows(actual, "id", "component")
        )
        == expected
    )


def expected_components(nodes, edges) -> list[tuple]:
    return sorted(
        (node, min(component), len(component))
        for component in brute_force.groups(nodes, edges)
        for node in component
    )


def neighbours_by_station(data_dir) -> dict[str, list[str]]:
    neighbours = defaultdict(list)
    for station, _, neighbour, _ in (
        connect_duckdb(data_dir).sql(sql.NEAREST_STATIONS).fetchall()
    ):
        neighbours[station].append(neighbour)
    return neighbours
