"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is `min_bytes` consecutive bytes of one text. Equal windows must be co-located in one shard:

1. A window's *anchor* is the minimum hash of its long substrings (a minimizer), so equal windows have equal anchors
   and adjacent windows usually share one. A window whose anchor occurs only once cannot be a duplicate.
2. All windows with the same anchor are assigned to one group. Anchors that first occur in the same part of a text
   share a group, so a copied text is shuffled as one passage instead of many overlapping ones.
3. Identical passages are counted and deduplicated. The groups are partitioned into shards, whose suffixes are sorted
   by external-memory induced sorting. A window is a duplicate if its suffix has a common prefix of `min_bytes` bytes
   with that of another window.
4. A group too large for a shard is processed recursively with anchors that cover more of the window. At the last
   level an anchor covers the whole window, so every group is eventually split.

Repeats of `min_words` words that are shorter than a window are counted directly, as identical passages.

Hashes are only used to partition the data and to identify identical passages (128 bits).

Repeated words are counted by the same four steps, with words as the symbols instead of bytes. This count does not
affect what is removed, and a shard compares word windows by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    chain_hashes,
    flat_bytes,
    flatten_lists,
    reduce_sliding_windows,
    read_unaligned_ints,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    splitmix64_mix,
)
from airledger.llm.frames import (
    ROW_KEY_TYPE,
    qualify_columns,
    with_shuffle_hash_hint,
    row_key,
    settle,
    limit_arrow_batch_size,
)
from airledger.llm.induced_sort import MAX_LCP, Workspace, sort_suffixes
from airledger.llm.words import WHITE_SPACE, shingle_hashes, split_words
from airledger.operators.skew import skew_safe_lookup, with_sort_merge_hint
from airledger.sources import files
from airledger.sources.scratch import scratch_path

# An anchor with more occurrences than this gets its own group, in which most passages are identical.
_COMMON_ANCHOR = 64
# Less frequent anchors are grouped by the part of a text (2 ** _PART_BITS symbols) in which they first occur.
_PART_BITS = 14
_HASH_BLOCK = 1 << 14


class RepeatSearchConfig(NamedTuple):
    """Search settings: minimum repeat length, target shard size, and the sort's spill directory and threshold.

    `spill_dir` must be mounted on the executors. It defaults to the session's shared scratch directory if that is on
    a mounted file system; otherwise the shards, whose size is bounded, are sorted in memory.

    If `min_words` is set, a repeat of that many words (split on ASCII whitespace) also counts, whatever its byte length.
    """

    min_bytes: int = 400
    shard_bytes: int = 4 << 20
    spill_dir: str | None = None
    memory_bytes: int = 8 << 20
    min_words: int | None = None


class _WindowConfig(NamedTuple):
    """Window size in symbols, symbol dtype, and callbacks to `split` texts into symbols and `mark` duplicate windows."""

    size: int
    dtype: np.dtype
    split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    mark: Callable[[np.ndarray, np.ndarray, np.ndarray, int, Workspace], None]


def _word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes, words.offsets


def _stored_symbols(
    passages: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(passages)
    return data.view(dtype), offsets // dtype.itemsize


def _anchor_changes(
    data: np.ndarray, window: int, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes, the new anchors, and a per-window mask of anchor recurrences."""
    n_windows = len(data) - window + 1
    width = window - reach + 1
    source, symbols_per_value = (
        (read_unaligned_ints(data, "<u8"), 8)
        if width >= 8 and data.itemsize == 1
        else (data, 1)
    )
    changes = []
    anchors = []
    is_recurrence = np.zeros(len(data) + 1, dtype=bool)
    for block_start in range(0, n_windows, _HASH_BLOCK):
        start = max(block_start - 1, 0)
        stop = min(block_start + _HASH_BLOCK, n_windows)
        values = source[start : stop + window - symbols_per_value].astype(np.uint64)
        hashes = splitmix64_mix(
            reduce_sliding_windows(values, width, chain_hashes, symbols_per_value)
        )
        min_hashes = reduce_sliding_windows(hashes, reach, np.minimum)
        is_recurrence[start + 1 : stop] = hashes[reach:] == min_hashes[:-1]
        run_starts = np.flatnonzero(mark_run_starts(min_hashes))[block_start - start :]
        changes.append(start + run_starts)
        anchors.append(min_hashes[run_starts])
    return (
        np.concatenate(changes),
        np.concatenate(anchors).view(np.int64),
        is_recurrence,
    )


def _find_anchor_segments(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig, reach: int
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows, if any, into segments of at most `reach` windows that share an anchor.

    A segment that contains its anchor more than once may repeat within itself, so it counts as two occurrences.
    """
    window = windows.size
    for batch in batches:
        data, offsets = windows.split(batch["content"])
        if len(data) < window:
            continue
        changes, anchors, is_recurrence = _anchor_changes(data, window, reach)
        limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        bounds = np.unique(np.concatenate([changes, offsets[:-1], limits]))
        bounds = np.append(
            concat_ranges(bounds[:-1], -(-np.diff(bounds) // reach), reach), bounds[-1]
        )
        text_idx = np.searchsorted(offsets, bounds, "right") - 1
        valid_idx = np.flatnonzero(bounds < limits.take(text_idx, mode="clip"))
        is_periodic = np.logical_or.reduceat(is_recurrence, bounds)[valid_idx]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx[valid_idx]),
                "anchor": anchors[
                    np.searchsorted(changes, bounds[valid_idx], "right") - 1
                ],
                "start": (bounds[valid_idx] - offsets[text_idx[valid_idx]]).astype(
                    np.int32
                ),
                "n_windows": (bounds[valid_idx + 1] - bounds[valid_idx]).astype(
                    np.int32
                ),
                "n_occurrences": 1 + is_periodic.astype(np.int32),
            }
        )


def _shared_anchor_segments(
    texts: DataFrame, windows: _WindowConfig, reach: int
) -> DataFrame:
    """Return each text's sorted segments whose anchor occurs more than once, along with their groups."""
    schema = (
        f"key {ROW_KEY_TYPE}, anchor long, start int, n_windows int, n_occurrences int"
    )
    segments = settle(
        texts.mapInArrow(
            partial(_find_anchor_segments, windows=windows, reach=reach), schema
        )
    )
    part_hash = F.xxhash64("key", F.shiftright("start", _PART_BITS))
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("n_occurrences").alias("n"), F.min(part_hash).alias("part")
    )
    is_common = F.col("n") > _COMMON_ANCHOR
    group = F.when(is_common, F.col("anchor")).otherwise(F.col("part"))
    segment = F.struct(
        "start", "n_windows", group.alias("group"), is_common.alias("is_common")
    )
    shared_segments = skew_safe_lookup(
        segments, anchor_stats.filter("n > 1"), ["anchor"]
    )
    return shared_segments.groupBy("key").agg(
        F.sort_array(F.collect_set(segment)).alias("stretches")
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent segments of the same group into passages and extract their content."""
    for batch in batches:
        data, offsets = windows.split(batch["content"])
        segments, segment_offsets = flatten_lists(batch["stretches"])
        starts, counts, groups, is_common = (
            field.to_numpy(zero_copy_only=False) for field in segments.flatten()
        )
        text_idx = offsets_to_parent_indices(segment_offsets)
        ends = starts + counts
        run_starts = np.flatnonzero(
            mark_run_starts(text_idx)
            | mark_run_starts(groups)
            | is_common
            | (starts != np.roll(ends, 1))
        )
        lengths = np.add.reduceat(counts, run_starts) + windows.size - 1
        passage_starts = offsets[text_idx[run_starts]] + starts[run_starts]
        for rows in np.array_split(
            np.arange(len(run_starts)), 1 + len(run_starts) // 10_000
        ):
            contents = [
                data[start : start + n].tobytes()
                for start, n in zip(passage_starts[rows], lengths[rows])
            ]
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, contents)), np.int64
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx[run_starts[rows]]),
                    "offset": starts[run_starts[rows]],
                    "group": groups[run_starts[rows]],
                    "digest": pa.StructArray.from_arrays(
                        [digests[::2], digests[1::2]], ["high", "low"]
                    ),
                    "n_bytes": lengths[rows] * data.itemsize,
                    "content": pa.array(contents, pa.binary()),
                }
            )


def _mark_repeats(
    text: np.ndarray,
    is_window: np.ndarray,
    marks: np.ndarray,
    window: int,
    space: Workspace,
) -> None:
    """Mark duplicate windows. Equal windows fall in one run of sorted suffixes with an LCP of at least `window`."""
    n_runs, last_run_id, last_position = 0, -1, 0
    for positions, lcp in sort_suffixes(text, window, space):
        run_ids = n_runs + np.cumsum(lcp < window)
        n_runs = run_ids[-1]
        window_mask = is_window[positions]
        run_ids = np.append(last_run_id, run_ids[window_mask])
        positions = np.append(last_position, positions[window_mask])
        pairs = np.flatnonzero(run_ids[1:] == run_ids[:-1])
        marks[positions[pairs]] = marks[positions[pairs + 1]] = True
        last_run_id = run_ids[-1]
        last_position = positions[-1]


def _mark_equal_hashes(
    words: np.ndarray,
    is_window: np.ndarray,
    marks: np.ndarray,
    window: int,
    _: Workspace,
) -> None:
    """Mark word windows whose hash occurs more than once."""
    positions = np.flatnonzero(is_window)
    _, inverse, counts = np.unique(
        shingle_hashes(words, window)[positions],
        return_inverse=True,
        return_counts=True,
    )
    marks[positions[counts[inverse] > 1]] = True


def _search_shard(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig, space: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's passages that are covered by duplicate windows."""
    window, metadata_batches = windows.size, []

    def iter_contents() -> Iterator[np.ndarray]:
        for batch in batches:
            metadata_batches.append(
                batch.drop_columns("content").take(np.arange(batch.num_rows))
            )
            yield flat_bytes(batch["content"])[0]

    text = space.joined(iter_contents(), np.uint8)
    if not metadata_batches:
        return
    passages = pa.concat_batches(metadata_batches)
    text = text.view(windows.dtype)
    offsets = (
        lengths_to_offsets(passages["n_bytes"].to_numpy()) // windows.dtype.itemsize
    )
    is_window = space.filled(len(text), False, bool)
    marks = space.filled(len(text) + 1, False, bool)
    for start, end, n_copies in zip(
        offsets, offsets[1:] - window + 1, passages["n_copies"].to_numpy()
    ):
        is_window[start:end] = True
        marks[start:end] = n_copies > 1
    windows.mark(text, is_window, marks, window, space)

    transitions = [
        block.start
        + np.flatnonzero(np.diff(marks[block], prepend=marks[block.start - 1]))
        for block in space.blocks(len(marks))
    ]
    starts, ends = np.concatenate(transitions).reshape(-1, 2).T
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    spans = {
        "start": starts - offsets[passage_idx],
        "end": ends - offsets[passage_idx] + window - 1,
    }
    yield pa.record_batch({"key": passages["key"].take(passage_idx), **spans})


def _covered_spans(
    texts: DataFrame,
    search: RepeatSearchConfig,
    windows: _WindowConfig,
    reach: int | None = None,
) -> DataFrame:
    """Return `key`, `start` and `end` of possibly overlapping spans that cover the duplicate windows in `texts`."""
    reach = reach or min(256, windows.size * 2 // 3)
    schema = f"key {ROW_KEY_TYPE}, offset int, group long, digest {ROW_KEY_TYPE}, n_bytes long, content binary"
    candidates = texts.join(
        with_shuffle_hash_hint(settle(_shared_anchor_segments(texts, windows, reach))),
        "key",
    )
    passages = settle(
        candidates.mapInArrow(partial(_extract_passages, windows=windows), schema)
    )

    by_digest = passages.groupBy("group", F.col("digest").alias("key"), "n_bytes")
    unique_passages = by_digest.agg(
        F.count("*").alias("n_copies"), F.first("content").alias("content")
    )
    group_sizes = settle(
        unique_passages.groupBy("group").agg(F.sum("n_bytes").alias("size"))
    )
    total_bytes, max_group_bytes = (
        size or 0 for size in group_sizes.agg(F.sum("size"), F.max("size")).first()
    )
    oversized_groups = group_sizes.filter(F.col("size") > search.shard_bytes)
    must_split = reach > 1 and max_group_bytes > search.shard_bytes

    shard_passages = (
        unique_passages.join(oversized_groups, "group", "left_anti")
        if must_split
        else unique_passages
    )
    n_shards = max(
        -(-total_bytes // search.shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    search_shard = partial(
        _search_shard,
        windows=windows,
        space=Workspace(search.spill_dir, search.memory_bytes),
    )
    spans = shard_passages.repartition(n_shards, "group").mapInArrow(
        search_shard, f"key {ROW_KEY_TYPE}, start long, end long"
    )
    if must_split:
        capped_copies = F.explode(
            F.array_repeat("content", F.least("n_copies", F.lit(2)).cast("int"))
        )
        overflow_passages = unique_passages.join(
            oversized_groups, "group", "left_semi"
        ).select("key", capped_copies.alias("content"))
        passage_windows = windows._replace(
            split=partial(_stored_symbols, dtype=windows.dtype)
        )
        spans = spans.unionByName(
            _covered_spans(
                settle(overflow_passages.repartition("key")),
                search,
                passage_windows,
                -(-reach // 16),
            )
        )

    passage_spans = passages.join(
        settle(spans.withColumnRenamed("key", "digest")), "digest"
    )
    return passage_spans.selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


def _find_phrases(
    batches: Iterator[pa.RecordBatch], n_words: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield phrases shorter than a window, with the context bytes `before` and `after` up to the adjacent words.

    A phrase spans `n_words` words but includes only one byte of the first and last word, so every substring of that
    many words contains a phrase.
    """
    word_byte_table = bytes(byte not in WHITE_SPACE for byte in range(256))
    for batch in batches:
        data, offsets = flat_bytes(batch["content"])
        content = data.tobytes()
        in_word = np.frombuffer(content.translate(word_byte_table), bool)
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
        continues_word[offsets] = False
        first_byte_idx = np.flatnonzero(in_word & ~continues_word[:-1])
        last_byte_idx = np.flatnonzero(in_word & ~continues_word[1:])
        phrase_ends = first_byte_idx[n_words - 1 :] + 1
        short_idx = np.flatnonzero(
            phrase_ends - last_byte_idx[: len(phrase_ends)] < window
        )
        short_idx = short_idx[
            phrase_ends[short_idx]
            <= offsets[offsets.searchsorted(last_byte_idx[short_idx], "right")]
        ]
        gap_starts = np.append(0, last_byte_idx + 1)
        gap_ends = np.append(first_byte_idx, len(data))
        for word_idx in np.array_split(short_idx, 1 + len(short_idx) // 10_000):
            starts, ends = last_byte_idx[word_idx], phrase_ends[word_idx]
            text_idx = offsets.searchsorted(starts, "right") - 1
            context_starts = np.maximum.reduce(
                [gap_starts[word_idx], offsets[text_idx], ends - window]
            )
            context_ends = np.minimum.reduce(
                [gap_ends[word_idx + n_words], offsets[text_idx + 1], starts + window]
            )
            before, phrases, after = (
                [
                    content[start:end]
                    for start, end in zip(left.tolist(), right.tolist())
                ]
                for left, right in pairwise(
                    (context_starts, starts, ends, context_ends)
                )
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx),
                    "start": starts - offsets[text_idx],
                    "end": ends - offsets[text_idx],
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, phrases), pa.binary()
                    ),
                    "before": pa.array(before, pa.binary()),
                    "after": pa.array(after, pa.binary()),
                }
            )


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return skew_safe_lookup(
        with_sort_merge_hint(df),
        df.groupBy(*keys).count().filter("count > 1").drop("count"),
        keys,
    )


def _phrase_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return `key`, `start` and `end` of spans that cover repeated phrases and their matching context on each side."""
    find_phrases = partial(
        _find_phrases, n_words=search.min_words, window=search.min_bytes
    )
    schema = f"key {ROW_KEY_TYPE}, start long, end long, digest binary, before binary, after binary"
    phrases = settle(
        _filter_duplicate_keys(
            settle(texts.mapInArrow(find_phrases, schema)), ["digest"]
        )
    )
    step = F.col("step")
    context = F.when(step < 0, F.substring("before", step, -step)).otherwise(
        F.substring("after", 1, step)
    )
    extensions = phrases.withColumn(
        "step", F.explode(F.sequence(-F.length("before"), F.length("after")))
    )
    start = F.col("start") + F.least(step, F.lit(0))
    end = F.col("end") + F.greatest(step, F.lit(0))
    duplicates = _filter_duplicate_keys(
        extensions.withColumn("margin", context), ["digest", "step", "margin"]
    )
    # Phrases that start in the same bucket always overlap, so they can be merged into one span.
    by_bucket = duplicates.groupBy("key", F.floor(F.col("start") / search.min_words))
    return settle(
        by_bucket.agg(F.min(start).alias("start"), F.max(end).alias("end")).select(
            "key", "start", "end"
        )
    )


def _normalize_nested_spans(spans: Column) -> Column:
    """Reassign the ends of sorted spans in ascending order, which removes nesting but covers the same bytes."""
    return F.zip_with(
        spans, F.sort_array(spans["end"]), lambda span, end: span.withField("end", end)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They must be sorted and not nested, so that their ends are sorted too."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    closing = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _default_spill_dir(spark: SparkSession) -> str | None:
    location = urlparse(files.qualify_path(spark, scratch_path(spark, "queues")))
    if location.scheme != "file":
        return None
    files.make_folder(spark, location.geturl())
    return location.path


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key(docs).alias("key"), docs["text"].cast("binary").alias("content")
    )


def _count_repeated_words(
    docs: DataFrame, search: RepeatSearchConfig, run_words: int
) -> DataFrame:
    """Return `key` and `n_words`, the number of words in repeated `run_words`-grams, for documents that have any."""
    windows = _WindowConfig(
        run_words, np.dtype(np.uint64), _word_symbols, _mark_equal_hashes
    )
    spans = _covered_spans(_keyed_texts(docs), search, windows)
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    n_words = F.aggregate(
        _merge_spans(F.col("spans")),
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return settle(spans_by_doc.select("key", n_words.alias("n_words")))


def _with_spans(
    docs: DataFrame, search: RepeatSearchConfig
) -> tuple[DataFrame, Column]:
    """Return the documents left-joined to their maximal repeated spans, and the spans column (null if no repeats)."""
    if not 2 <= search.min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must lie between 2 and {MAX_LCP}.")
    if search.min_words is not None and search.min_words < 2:
        raise ValueError("min_words must be at least 2.")
    limit_arrow_batch_size(docs.sparkSession)
    search = search._replace(
        spill_dir=search.spill_dir or _default_spill_dir(docs.sparkSession)
    )
    texts = _keyed_texts(docs)
    eligible_texts = texts.filter(F.length("content") >= search.min_bytes)
    windows = _WindowConfig(
        search.min_bytes, np.dtype(np.uint8), flat_bytes, _mark_repeats
    )
    spans = _covered_spans(eligible_texts, search, windows)
    if search.min_words:
        spans = spans.unionByName(_phrase_spans(texts, search))
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    if search.min_words:
        spans_by_doc = spans_by_doc.withColumn(
            "spans", _normalize_nested_spans(F.col("spans"))
        )
    merged_spans = with_shuffle_hash_hint(
        settle(spans_by_doc).select("key", _merge_spans(F.col("spans")).alias("spans"))
    )
    return (
        docs.join(merged_spans, row_key(docs) == merged_spans["key"], "left"),
        merged_spans["spans"],
    )


def _remove_spans(content: Column, spans: Column, as_text: bool) -> Column:
    """Return `content` with the spans removed. Only texts that have spans are sent to the Python UDF."""

    def strip_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [None] * len(contents)
        for row, row_spans in enumerate(span_lists.to_pylist()):
            if row_spans:
                data = contents[row].as_py()
                starts, ends = [0, *(span["end"] for span in row_spans)], [
                    *(span["start"] for span in row_spans),
                    len(data),
                ]
                parts = [data[start:end] for start, end in zip(starts, ends)]
                results[row] = (
                    "".join(part.decode(errors="ignore") for part in parts)
                    if as_text
                    else b"".join(parts)
                )
        return pa.array(results, pa.string() if as_text else pa.binary())

    udf_input = F.when(spans.isNotNull(), content.cast("binary"))
    return F.coalesce(
        F.arrow_udf(strip_spans, "string" if as_text else "binary")(udf_input, spans),
        content,
    )


def find_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    run_words: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, repeated UTF-8 byte `spans`, and the `kept_bytes` outside those spans.

    A byte is repeated if it is part of a substring of `min_bytes` bytes, or of `min_words` words, that also occurs at
    another position in any text, including its own. Every occurrence counts, including the first. Spans are maximal
    and sorted, and `end` is exclusive.

    If `run_words` is set, a final column `n_repeated_words` counts the words in repeated n-grams of that length,
    whether or not they are removed. Words are split on ASCII whitespace and compared after lowercasing A to Z.

    Null text is treated as empty. Rows with null or duplicate ids are separate documents, so a duplicate row is
    repeated in full. Columns other than `doc_id` and `text` are ignored, and empty input returns no rows.
    """
    if run_words is not None and run_words < 2:
        raise ValueError("run_words must be at least 2.")
    joined, spans = _with_spans(docs, search)
    content = F.coalesce(docs["text"], F.lit("")).cast("binary")
    columns = [
        docs["doc_id"],
        F.length(content).cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        _remove_spans(content, spans, as_text=False).alias("kept_bytes"),
    ]
    if run_words:
        counts = with_shuffle_hash_hint(_count_repeated_words(docs, search, run_words))
        joined = joined.join(counts, row_key(docs) == counts["key"], "left")
        columns.append(
            F.coalesce(counts["n_words"], F.lit(0)).alias("n_repeated_words")
        )
    return joined.select(*columns)


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans reported by `find_repeats`, and drop documents that are left with only whitespace.

    A character split by a span boundary is removed entirely. `n_chars`, if present, is recomputed from the new text.
    All other columns, and all documents without repeats, are unchanged.
    """
    joined, spans = _with_spans(docs, search)
    deduplicated = joined.select(
        F.struct(*qualify_columns(docs)).alias("row"),
        spans.isNotNull().alias("is_cut"),
        _remove_spans(docs["text"], spans, as_text=True).alias("rest"),
    )
    row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        length = F.length("rest").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(F.col("is_cut"), length).otherwise(F.col("row.n_chars"))
        )
    # Filter with explode: a plain filter would be pushed below the projection and evaluate the UDF twice.
    retained_rows = F.when(~F.col("is_cut") | F.col("rest").rlike(r"\S"), F.array(row))
    return deduplicated.select(F.explode(retained_rows).alias("row")).select("row.*")
