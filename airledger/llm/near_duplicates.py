"""Near-duplicate detection with HyperMinHash LSH, verified by exact Jaccard similarity of shingle sets.

1. Sketch every text and collapse texts with identical shingle sets into one node.
2. Bucket nodes that match on a band of registers. Prune nodes that provably have no match from hot buckets.
3. Within each bucket, link likely duplicates into candidate clusters using the collision-corrected estimate.
4. Within each candidate cluster, link true duplicates into connected components using exact intersections.

Steps 3 and 4 return spanning forests and split large groups; see `spanning`. There are no false positive edges. The
false negative rate is about 1 in 100,000 at the threshold, and far lower for more similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    to_binary_array,
    flat_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from airledger.llm.frames import (
    qualify_columns,
    with_shuffle_hash_hint,
    row_key,
    settle,
    make_text_udf,
)
from airledger.llm.hyperminhash import (
    SKETCH_DTYPE,
    compute_band_keys,
    estimate_jaccard,
    choose_band_width,
    compute_shingle_sets,
    sketch_sets,
)
from airledger.llm.spanning import SimilarityTest, span_groups
from airledger.operators.components import connected_components
from airledger.operators.skew import skew_safe_lookup, with_sort_merge_hint

# When sizing comparison blocks, this many shingles count as one additional text.
_SHINGLES_PER_MEMBERSHIP = 1000
_SLICE_BYTES = 1 << 19


class SimilarityConfig(NamedTuple):
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts match if their shingles of `shingle_words` words have a Jaccard similarity of at least `percent` percent.
    Banding and estimation each have a false negative rate of about `miss_rate` at the threshold. A task compares
    `block_size` texts at a time.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 6e-6
    block_size: int = 500


def _sketch_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    sketches = to_binary_array(
        sketch_sets(hashes, offsets).view(np.uint8),
        np.arange(len(offsets)) * SKETCH_DTYPE.itemsize,
    )
    fields = {
        "n_shingles": np.diff(offsets),
        "digest": pa.array(digests, pa.binary()),
        "sketch": sketches,
    }
    return pa.record_batch(fields).to_struct_array()


def _band_rows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = compute_band_keys(
            flat_bytes(batch["sketch"])[0].view(SKETCH_DTYPE), width
        )
        yield pa.record_batch(
            {
                "bucket": keys.ravel(),
                "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
            }
        )


def _approx_similarity_test(
    payloads: pa.Array, likeness: SimilarityConfig
) -> SimilarityTest:
    sketches = flat_bytes(payloads)[0].view(SKETCH_DTYPE)
    threshold = likeness.percent / 100
    margin = (
        NormalDist().inv_cdf(1 - likeness.miss_rate)
        * (threshold * (1 - threshold)) ** 0.5
    )

    def may_be_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        estimates, n_buckets = estimate_jaccard(sketches[row], sketches[candidates])
        return estimates >= threshold - margin / np.sqrt(n_buckets)

    return may_be_similar


def _exact_similarity_test(
    texts: pa.Array, likeness: SimilarityConfig
) -> SimilarityTest:
    hashes, offsets = compute_shingle_sets(texts, likeness.shingle_words)
    shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    in_query = np.zeros(len(hashes), dtype=bool)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        query_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_query[query_shingles] = True
        is_shared = in_query[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_query[query_shingles] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1]
        )
        return 100 * n_shared >= likeness.percent * (
            sizes[row] + sizes[candidates] - n_shared
        )

    return is_similar


def _bucket_members(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return `group`, `size`, `node` and `encounters` for multi-node buckets, merging those with identical members."""
    # A set of n shingles has a Jaccard similarity of at most n / (n + 1) with any different set.
    eligible = nodes.filter(
        100 * F.col("n_shingles") >= likeness.percent * (F.col("n_shingles") + 1)
    )
    band_rows = partial(
        _band_rows, width=choose_band_width(likeness.percent / 100, likeness.miss_rate)
    )
    banded = eligible.select("node", "sketch").mapInArrow(
        band_rows, "bucket long, node long"
    )
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    collisions = skew_safe_lookup(
        with_sort_merge_hint(banded), buckets.filter("size > 1"), ["bucket"]
    )
    return collisions.groupBy("group", "size", "node").agg(
        F.sum("size").alias("encounters")
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `node` with its text as `payload`. Expects `nodes` to be materialized."""
    joined = docs.select(row_key(docs).alias("key"), "text").join(
        with_shuffle_hash_hint(nodes.select("key", "node")), "key"
    )
    return settle(
        joined.groupBy("key", "node").agg(F.first("text").alias("payload")).drop("key")
    )


def _shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, shingle_words)
    return to_list_array(hashes.view(np.int64), offsets)


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Remove nodes from hot buckets if they have too many unique shingles to match any other member.

    A passage shared by many documents fills buckets with dissimilar texts, and comparing them pairwise would take
    quadratic time. Counting shingles takes linear time and introduces no false negatives.
    """
    is_hot = F.col("size") > likeness.block_size
    hot_members = members.filter(is_hot)
    if hot_members.isEmpty():
        return members
    shingle_lists = partial(_shingle_lists, shingle_words=likeness.shingle_words)
    shingle_udf = make_text_udf(
        texts.sparkSession, lambda: shingle_lists, "array<long>", _SLICE_BYTES
    )
    hot_texts = texts.join(
        with_shuffle_hash_hint(hot_members.select("node")), "node", "left_semi"
    )
    node_shingles = hot_texts.select(
        "node", F.explode(shingle_udf("payload")).alias("shingle")
    )
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter("n_holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_own"))
    )

    with_counts = settle(
        hot_members.join(unique_counts, "node", "left").fillna({"n_own": 0})
    )
    with_group_min = skew_safe_lookup(
        with_counts,
        with_counts.groupBy("group").agg(F.min("n_own").alias("least_own")),
        ["group"],
    )
    may_match = 100 * F.expr("n_shingles - n_own") >= likeness.percent * F.expr(
        "n_shingles + least_own"
    )
    return members.filter(~is_hot).union(
        with_group_min.filter(may_match).select(members.columns)
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return `node` and `component` for the nodes that have a near duplicate."""
    bucketed = _bucket_members(nodes, likeness).groupBy("node")
    buckets = F.collect_list(F.struct("group", "size")).alias("buckets")
    candidates = settle(
        nodes.join(
            bucketed.agg(buckets, F.sum("encounters").alias("centrality")), "node"
        )
    )
    texts = _get_node_texts(docs, candidates)

    members = candidates.select(F.inline("buckets"), "node", "n_shingles", "centrality")
    members = _prune_hot_buckets(members, texts, likeness).select(
        "group", "node", "centrality", F.lit(1).alias("weight")
    )
    sketches = candidates.select("node", F.col("sketch").alias("payload"))
    candidate_edges = span_groups(
        members,
        sketches,
        partial(_approx_similarity_test, likeness=likeness),
        likeness.block_size,
    )

    weight = (1 + F.col("n_shingles") / _SHINGLES_PER_MEMBERSHIP).alias("weight")
    candidate_clusters = connected_components(candidate_edges).join(candidates, "node")
    members = candidate_clusters.select(
        F.col("component").alias("group"), "node", "centrality", weight
    )
    verified_edges = span_groups(
        members,
        texts,
        partial(_exact_similarity_test, likeness=likeness),
        likeness.block_size,
    )
    return connected_components(verified_edges)


def _with_representatives(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, `doc_id`, `n_shingles` and representative (`leader`), the first row of its component."""
    sketch_udf = make_text_udf(
        docs.sparkSession,
        lambda: partial(_sketch_texts, shingle_words=likeness.shingle_words),
        "n_shingles long, digest binary, sketch binary",
        _SLICE_BYTES,
    )
    sketched = docs.select(
        row_key(docs).alias("key"), "doc_id", sketch_udf("text").alias("sketched")
    )
    rows = settle(sketched.select("key", "doc_id", "sketched.*"))
    rows = rows.withColumn(
        "rank", F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
    )
    nonempty_docs = rows.filter("n_shingles > 0")

    by_digest = nonempty_docs.groupBy("digest", "n_shingles")
    distinct_sets = by_digest.agg(
        F.min("rank").alias("rank"), F.first("sketch").alias("sketch")
    )
    nodes = settle(
        distinct_sets.select(
            "*", "rank.key", F.monotonically_increasing_id().alias("node")
        )
    )
    components = settle(
        _find_duplicate_components(docs, nodes, likeness)
        .join(nodes, "node")
        .select("component", "digest", "rank")
    )
    representatives = components.groupBy("component").agg(F.min("rank").alias("leader"))
    members = skew_safe_lookup(components, representatives, ["component"]).select(
        "digest", "leader"
    )
    digest_lookup = nodes.join(members, "digest", "left").select(
        "digest", F.coalesce("leader", "rank").alias("leader")
    )

    empty_docs = rows.filter("n_shingles = 0").withColumn("leader", F.col("rank"))
    return (
        skew_safe_lookup(nonempty_docs, digest_lookup, ["digest"])
        .unionByName(empty_docs)
        .select("key", "doc_id", "n_shingles", "leader")
    )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Text is split on ASCII whitespace, with only A-Z lowercased, and shingles are compared by 64-bit hash. Null or
    blank text has no shingles and matches nothing. Rows that share an id are evaluated separately by their text, and
    null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    component_id = F.col("leader.doc_id")
    is_representative = F.col("doc_id").eqNullSafe(component_id)
    rows = _with_representatives(docs, likeness)
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving all columns.

    Rows with the same id and text are deduplicated to one.
    """
    representatives = _with_representatives(docs, likeness).filter(
        F.col("key") == F.col("leader.key")
    )
    packed = docs.select(
        row_key(docs).alias("key"), F.struct(*qualify_columns(docs)).alias("row")
    )
    retained = packed.join(
        with_shuffle_hash_hint(settle(representatives.select("key").distinct())), "key"
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        retained.withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )
