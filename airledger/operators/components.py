"""Connected components by randomised contraction.

Each iteration assigns random priorities and merges every node into the minimum-priority node in its
neighbourhood. These representatives form the contracted graph. The graph shrinks by a constant factor on average,
so even a long chain needs only a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis").

Each task follows all paths within a bounded chunk of edges rather than a single hop, which eliminates most
iterations. The final iteration runs once the remaining edges fit in a single chunk.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.skew import skew_safe_lookup
from airledger.sources.scratch import materialize

# Pickle the two task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _chunk_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum-priority node reachable from it within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["a_priority"], edges["b_priority"]]
    )
    priority_order = np.argsort(priority)
    a, b = np.split(np.argsort(priority_order)[endpoints.indices.to_numpy()], 2)

    root = np.arange(len(priority))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _task_roots(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= chunk_size:
            yield _chunk_roots(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _chunk_roots(pa.Table.from_batches(chunk))


def _roots(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return each `node` with its `root` in every chunk that contains it."""
    node_type = edges.schema["a"].dataType.simpleString()
    prioritised = edges.withColumns(
        {f"{end}_priority": F.xxhash64(F.lit(seed), end) for end in ("a", "b")}
    )
    return materialize(
        prioritised.mapInArrow(
            lambda batches: _task_roots(batches, chunk_size),
            f"node {node_type}, root {node_type}",
        )
    )


def _contract(
    edges: DataFrame, seed: int, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return each node's intermediate `component` and the edges between components."""
    roots = _roots(edges, seed, chunk_size)
    labels = roots.groupBy("node").agg(
        F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("component")
    )
    root_edges = (
        roots.join(labels, "node")
        .select(F.col("component").alias("a"), F.col("root").alias("node"))
        .distinct()
    )
    contracted_edges = skew_safe_lookup(root_edges, labels, ["node"]).select(
        "a", F.col("component").alias("b")
    )
    return labels, contracted_edges.filter("a != b").distinct()


def connected_components(edges: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Return `node` and `component` for every node in the undirected edges `a`, `b`, which must not be null.

    The component ID is the ID of an arbitrary node in that component.
    """
    label_history = []
    remaining = materialize(edges.select("a", "b").distinct())
    while (n_edges := remaining.count()) > chunk_size:
        labels, remaining = _contract(
            remaining.coalesce(-(-n_edges // chunk_size)),
            len(label_history),
            chunk_size,
        )
        label_history.append(labels)
        remaining = materialize(remaining)

    components = _roots(remaining.coalesce(1), len(label_history), chunk_size)
    for prior_labels in reversed(label_history):
        final_labels = components.toDF("component", "final")
        components = skew_safe_lookup(
            prior_labels, final_labels, ["component"], "left"
        ).select("node", F.coalesce("final", "component"))
    return components.toDF("node", "component")


def with_component_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of the node in `node_col`. An isolated node forms its own component."""
    labelled = skew_safe_lookup(
        df,
        connected_components(edges).withColumnRenamed("node", node_col),
        [node_col],
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))
