"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components using breadth-first search."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    components, unvisited = set(), set(nodes)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
            component = component | frontier
        unvisited -= component
        components.add(frozenset(component))
    return components


def components_from_labels(node_labels: Iterable[tuple]) -> set[frozenset]:
    """Group (node, label) pairs into one set of nodes per label."""
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def pairwise_distances_km(coordinates: Iterable[tuple[float, float]]) -> np.ndarray:
    """Return pairwise great-circle distances between (latitude, longitude) points, computed from chord lengths."""
    lat, lon = np.radians(list(coordinates)).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    chords = np.linalg.norm(points[:, None] - points[None], axis=2)
    return 2 * 6371 * np.arcsin(np.minimum(chords / 2, 1))


def spread(
    values: dict[str, float], neighbours: dict[str, list[str]]
) -> dict[str, tuple[float, int, int]]:
    """Iteratively impute from neighbour means, returning (value, step, source count) per imputed station."""
    known, imputed = dict(values), {}
    for step in range(1, len(neighbours) + 1):
        sources = {
            s: [known[n] for n in adjacent if n in known]
            for s, adjacent in neighbours.items()
            if s not in known
        }
        imputed |= {
            s: (sum(vals) / len(vals), step, len(vals))
            for s, vals in sources.items()
            if vals
        }
        known |= {station: value for station, (value, _, _) in imputed.items()}
    return imputed
