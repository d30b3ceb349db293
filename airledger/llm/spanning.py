"""Spanning forests of similar group members, built without materializing all pairs or collecting a large group.

Each group is partitioned into blocks of bounded size, and its most central member, the hub, is replicated to every
block. A task computes the spanning forest of one block. Members connected to the hub need not be compared with each
other, so a cluster of near-duplicates takes linear work. The remaining members are then replicated to every block,
which keeps the result exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import flatten_lists, offsets_to_parent_indices
from airledger.llm.frames import settle
from airledger.operators.skew import skew_safe_lookup, with_sort_merge_hint

# Takes a payload index and candidate indices, and returns a mask of the candidates similar to that payload.
SimilarityTest = Callable[[int, np.ndarray], np.ndarray]
TestMaker = Callable[[pa.Array], SimilarityTest]


def _build_spanning_forest(
    rows: np.ndarray, labels: np.ndarray, roots: np.ndarray, is_similar: SimilarityTest
) -> None:
    """Set each row's root to the first label in its connected component. Rows sharing a label are already connected."""
    while len(rows):
        root = labels[rows[0]]
        is_connected = labels[rows] == root
        component = rows[is_connected].tolist()
        rows = rows[~is_connected]
        for row in component:
            if not len(rows):
                break
            is_connected = is_similar(row, rows)
            if is_connected.any():
                is_connected = np.isin(
                    labels[rows], labels[rows[is_connected]], kind="sort"
                )
                component.extend(rows[is_connected].tolist())
                rows = rows[~is_connected]
        roots[component] = root


def _connect_within_tiles(
    batches: Iterator[pa.RecordBatch], make_test: TestMaker
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = flatten_lists(batch["members"])
        labels = members.field("label").to_numpy()
        is_similar = make_test(members.field("payload"))
        roots = labels.copy()
        for start, end, hub in zip(offsets, offsets[1:], batch["hub"].to_numpy()):
            _build_spanning_forest(
                start + np.argsort(labels[start:end] != hub), labels, roots, is_similar
            )
        linked_idx = np.flatnonzero(roots != labels)
        groups = batch["group"].take(offsets_to_parent_indices(offsets)[linked_idx])
        yield pa.record_batch(
            {"group": groups, "node": labels[linked_idx], "root": roots[linked_idx]}
        )


def _find_label_roots(
    assignments: DataFrame,
    tile_keys: list[str],
    payloads: DataFrame,
    make_test: TestMaker,
) -> DataFrame:
    """Return the `root` of each label (as `node`) that is connected to another label in some tile."""
    by_tile = (
        with_sort_merge_hint(assignments)
        .join(payloads, "node")
        .groupBy("group", "hub", *tile_keys)
    )
    tiles = by_tile.agg(F.collect_list(F.struct("label", "payload")).alias("members"))
    return tiles.mapInArrow(
        partial(_connect_within_tiles, make_test=make_test),
        "group long, node long, root long",
    )


def _hash_bucket(n_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_buckets_col))


def _all_buckets(n_buckets_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_buckets_col) - 1)


def span_groups(
    members: DataFrame, payloads: DataFrame, make_test: TestMaker, block_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all similar pairs within the groups.

    `members` has columns `group`, `node`, `centrality` and `weight`; a block's total weight is about `block_size`.
    `payloads` has one `payload` per `node`. `make_test` builds the similarity predicate from an array of payloads.
    """
    n_blocks = F.ceil(F.sum("weight") / block_size)
    hub = F.max_by("node", F.struct("centrality", "node"))
    groups = members.groupBy("group").agg(hub.alias("hub"), n_blocks.alias("n_blocks"))
    members_with_hub = settle(
        skew_safe_lookup(members.drop("centrality"), groups, ["group"])
    )

    blocks = F.when(F.col("node") == F.col("hub"), _all_buckets("n_blocks")).otherwise(
        F.array(_hash_bucket("n_blocks"))
    )
    assignments = members_with_hub.select(
        "*", F.col("node").alias("label"), F.explode(blocks).alias("block")
    )
    forest = settle(_find_label_roots(assignments, ["block"], payloads, make_test))

    multi_block_members = members_with_hub.filter("n_blocks > 1").join(
        forest, ["group", "node"], "left"
    )
    multi_block_members = multi_block_members.withColumn(
        "label", F.coalesce("root", "node")
    )
    unresolved_groups = (
        multi_block_members.filter("label != hub")
        .groupBy("group")
        .agg(n_blocks.alias("n_parties"))
    )
    if not unresolved_groups.isEmpty():
        candidates = settle(
            skew_safe_lookup(multi_block_members, unresolved_groups, ["group"])
        )
        block_members = candidates.withColumn(
            "block", _hash_bucket("n_blocks")
        ).withColumn("party", F.explode(_all_buckets("n_parties")))
        disconnected_members = candidates.filter("label != hub").withColumn(
            "party", _hash_bucket("n_parties")
        )
        assignments = block_members.unionByName(
            disconnected_members.withColumn(
                "block", F.explode(_all_buckets("n_blocks"))
            )
        )
        forest = forest.union(
            _find_label_roots(assignments, ["block", "party"], payloads, make_test)
        )
    return forest.selectExpr("node AS a", "root AS b")
