"""Detect benchmark contamination in documents using sliding-window SimHash fingerprints.

An edited quote may have no unchanged run longer than a shingle, so windows are one shingle long and start at every
word. Any shingle shared by a document and an item then has the same fingerprint in both, so no quote is missed
regardless of where it was edited. All candidates within the Hamming radius are retrieved, then verified by weighted
shingle containment.

The search does not shuffle documents. The benchmark is broadcast in partitions of bounded size, with one document
scan per partition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import concat_ranges, mark_run_starts
from airledger.llm.frames import row_key, settle, make_text_udf
from airledger.llm.simhash import HammingIndex, WindowHasher, entries_per_fingerprint
from airledger.llm.words import Words, shingle_hashes, split_words
from airledger.operators.skew import skew_safe_lookup, with_sort_merge_hint
from airledger.sources.scratch import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORDS_PER_BATCH = 1 << 14
# Scale weights to integers so that running sums are exact.
_WEIGHT_SCALE = 2.0**100
_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
)


class QuoteSearchConfig(NamedTuple):
    """Match criteria and index settings for finding quotes of benchmark items.

    A quote must contain at least `threshold` of the item's total shingle weight, using shingles of `shingle_words`
    words. To allow for insertions, it may exceed the item's word count by a fraction of 1 - `threshold` at each end.
    Each scan's index has about `index_entries` entries: roughly 460 items of 40 words at a `radius` of 8 bits, or
    ten times as many at 5 bits. Neither `index_entries` nor `radius` affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    radius: int = 8
    index_entries: int = 12_000_000


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


class _QuoteFinder:
    """Matches texts against one benchmark partition."""

    def __init__(self, broadcast_items: Broadcast, search: QuoteSearchConfig) -> None:
        self._search = search
        self._items = broadcast_items.value.to_pylist()
        words = _words(broadcast_items.value["text"].combine_chunks())
        shingle_size = search.shingle_words
        shingles = shingle_hashes(words.hashes, shingle_size).view(np.int64)
        starts = []
        self._weights = []
        for item, (item_start, item_end) in zip(self._items, pairwise(words.offsets)):
            unique_hashes, positions = np.unique(
                shingles[item_start : item_end - shingle_size + 1], return_index=True
            )
            weights = {
                shingle: int(weight * _WEIGHT_SCALE)
                for shingle, weight in item.pop("shingles")
            }
            item["weight"] = float(sum(weights.values()))
            starts += (item_start + positions).tolist()
            self._weights += map(weights.get, unique_hashes.tolist())
        starts = np.array(starts, dtype=np.int64)
        self._shingles = shingles[starts]
        self._owners = words.offsets.searchsorted(starts, "right") - 1
        fingerprints = WindowHasher(
            words.hashes, words.lengths, shingle_size
        ).fingerprints(starts, shingle_size)
        self._index = HammingIndex(fingerprints, search.radius)

    def _shared_shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and indexed window ID of each shingle shared with an item, sorted by offset."""
        shingle_size = self._search.shingle_words
        pairs = [np.zeros(0, dtype=np.int64)]
        all_starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - shingle_size + 1, 0)
        )
        for offset in range(0, len(words.hashes), _WORDS_PER_BATCH):
            batch = slice(offset, offset + _WORDS_PER_BATCH + shingle_size)
            hasher = WindowHasher(
                words.hashes[batch], words.lengths[batch], shingle_size
            )
            starts = (
                all_starts[
                    slice(*all_starts.searchsorted([offset, offset + _WORDS_PER_BATCH]))
                ]
                - offset
            )
            query_indices, window_ids = self._index.search(
                hasher.fingerprints(starts, shingle_size)
            )
            shingles = shingle_hashes(words.hashes[batch], shingle_size).view(np.int64)
            is_match = shingles[starts[query_indices]] == self._shingles[window_ids]
            pairs.append(
                np.unique(
                    (offset + starts[query_indices[is_match]]) << 32
                    | window_ids[is_match]
                )
            )
        return np.divmod(np.concatenate(pairs), 1 << 32)

    def _verify(
        self, item: dict, starts: list[int], window_ids: list[int]
    ) -> tuple[float, int]:
        """Return the item's highest weighted containment in any quote-length span, and the first such span's start."""
        slack = math.ceil((1 - self._search.threshold) * item["n_words"])
        max_distance = item["n_words"] + 2 * slack - self._search.shingle_words
        window_counts = Counter()
        weight = 0
        left = 0
        best_weight = 0
        first_word = 0
        for start, window_id in zip(starts, window_ids):
            weight += 0 if window_counts[window_id] else self._weights[window_id]
            window_counts[window_id] += 1
            while (
                starts[left] < start - max_distance
                or window_counts[window_ids[left]] > 1
            ):
                window_counts[window_ids[left]] -= 1
                weight -= (
                    0
                    if window_counts[window_ids[left]]
                    else self._weights[window_ids[left]]
                )
                left += 1
            if weight > best_weight:
                best_weight, first_word = weight, starts[left]
        return best_weight / item["weight"], first_word

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        matches = [[] for _ in range(len(texts))]
        starts, window_ids = self._shared_shingles(words)
        pair_keys = (
            words.offsets.searchsorted(starts, "right") - 1
        ) << 32 | self._owners[window_ids]
        order = np.argsort(pair_keys, kind="stable")
        for group_indices in np.split(
            order, np.flatnonzero(mark_run_starts(pair_keys[order]))
        )[1:]:
            text_index, item_index = divmod(int(pair_keys[group_indices[0]]), 1 << 32)
            item = self._items[item_index]
            positions = starts[group_indices] - words.offsets[text_index]
            similarity, first_word = self._verify(
                item, positions.tolist(), window_ids[group_indices].tolist()
            )
            if similarity >= self._search.threshold:
                matches[text_index].append((item["item_id"], similarity, first_word))
        return pa.array(matches, pa.list_(_MATCH_TYPE))


def _extract_item_features(texts: pa.Array, search: QuoteSearchConfig) -> pa.Array:
    words = _words(texts)
    shingles = (
        shingle_hashes(words.hashes[start:end], search.shingle_words)
        for start, end in pairwise(words.offsets)
    )
    hashes = [np.unique(item_shingles).view(np.int64) for item_shingles in shingles]
    return pa.record_batch(
        {"n_words": np.diff(words.offsets), "hashes": hashes}
    ).to_struct_array()


def _compute_item_weights(
    benchmark_df: DataFrame, search: QuoteSearchConfig
) -> DataFrame:
    """Return the distinct items that have shingles, weighting each shingle by 1 / the number of items containing it."""
    return_type = "n_words long, hashes array<long>"
    extract_features = partial(_extract_item_features, search=search)
    features_udf = make_text_udf(
        benchmark_df.sparkSession,
        lambda: extract_features,
        return_type,
        slice_bytes=1 << 20,
    )
    distinct_df = benchmark_df.select(F.col("item_id").cast("long"), "text").distinct()
    features_df = distinct_df.select(
        "*",
        F.monotonically_increasing_id().alias("item"),
        features_udf("text").alias("about"),
    )
    items_df = materialize(features_df.select("item", "item_id", "text", "about.*"))
    hashes_df = with_sort_merge_hint(
        items_df.select("item", F.explode("hashes").alias("hash"))
    )
    weighted_df = skew_safe_lookup(
        hashes_df,
        hashes_df.groupBy("hash").agg((1 / F.count("*")).alias("weight")),
        ["hash"],
    )
    weight_map = F.map_from_entries(F.collect_list(F.struct("hash", "weight")))
    shingles_df = weighted_df.groupBy("item").agg(weight_map.alias("shingles"))
    return materialize(items_df.drop("hashes").join(shingles_df, "item"))


def _iter_quote_finders(
    benchmark_df: DataFrame, search: QuoteSearchConfig
) -> Iterator[Callable[[str], Column]]:
    """Yield one UDF per benchmark partition that returns a text's matches. Always yields at least one."""
    spark = benchmark_df.sparkSession
    items_df = _compute_item_weights(benchmark_df, search)
    n_windows = items_df.agg(F.sum(F.size("shingles"))).first()[0] or 1
    n_partitions = math.ceil(
        n_windows * entries_per_fingerprint(search.radius) / search.index_entries
    )
    for i in range(n_partitions):
        broadcast_items = spark.sparkContext.broadcast(
            items_df.filter(
                F.pmod(F.xxhash64("item"), F.lit(n_partitions)) == i
            ).toArrow()
        )
        return_type = (
            "array<struct<item_id: long, similarity: double, first_word: long>>"
        )
        yield make_text_udf(
            spark,
            partial(_QuoteFinder, broadcast_items, search),
            return_type,
            slice_bytes=1 << 20,
        )


def find_quotes(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: QuoteSearchConfig = QuoteSearchConfig(),
) -> DataFrame:
    """Return `doc_id`, `item_id`, `similarity` and `first_word` for the best match of each item in each document.

    Matching is case-insensitive and treats ASCII punctuation as a word separator. Texts and items that are null or
    shorter than a shingle never match. Each row of `docs_df` is evaluated independently, regardless of its ID, and
    `benchmark_df` is deduplicated. Extra columns are ignored. The result is empty if either input is empty.
    """
    scan_dfs = (
        docs_df.select("doc_id", udf("text").alias("matches"))
        for udf in _iter_quote_finders(benchmark_df, search)
    )
    return reduce(DataFrame.union, scan_dfs).select("doc_id", F.inline("matches"))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: QuoteSearchConfig = QuoteSearchConfig(),
) -> DataFrame:
    """Drop documents in which `find_quotes` finds a match, preserving all columns."""
    first_condition, *other_conditions = (
        F.size(udf("text")) > 0 for udf in _iter_quote_finders(benchmark_df, search)
    )
    if other_conditions:
        # Run a separate scan for each additional benchmark partition so that no task holds more than one index.
        matched_df = settle(
            reduce(
                DataFrame.union,
                (
                    docs_df.filter(cond).select(row_key(docs_df).alias("key"))
                    for cond in other_conditions
                ),
            )
        )
        docs_df = docs_df.join(
            matched_df, row_key(docs_df) == matched_df["key"], "left_anti"
        )
    return docs_df.filter(~first_condition)
