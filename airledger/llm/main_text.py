"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

The tags and words of a host's pages are concatenated, and a suffix array finds long n-grams shared by multiple distinct
pages. Blocks covered by these n-grams are removed as site boilerplate. Unique blocks are also removed if the markup
places them outside the article, which catches content that frequency alone cannot, such as reader comments.

Large hosts are sharded for sorting, but thresholds apply to host-wide counts. An n-gram that is frequent on the host
is frequent in at least one shard, so the first pass collects each shard's frequent n-grams as candidates. The second
pass counts them in every shard, even where they occur on only one page, and sums the counts per host.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    reduce_sliding_windows,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from airledger.llm.frames import settle, limit_arrow_batch_size
from airledger.llm.html_blocks import ARTICLE, UNDECLARED, Block, read_blocks
from airledger.llm.words import shingle_hashes, split_words
from airledger.sources.scratch import materialize

_HOST_PATTERN = r"^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:]*)"
_RESULT_FIELDS = "text string, n_repeated_blocks long, n_declared_blocks long"


class TemplateSearchConfig(NamedTuple):
    """Thresholds for detecting a host's boilerplate.

    A block's page count is the number of pages sharing n-grams of `min_tokens` tokens over `coverage` of its words.
    It is boilerplate if that count is at least two and at least `page_share` of the pages compared. Articles quote each
    other, so blocks inside article markup must reach both `article_pages` and `article_share` instead.

    A host with more than `shard_bytes` of HTML is split evenly into shards, which does not affect the result.
    """

    min_tokens: int = 8
    coverage: float = 0.8
    page_share: float = 0.05
    article_pages: int = 8
    article_share: float = 0.9
    shard_bytes: int = 2 << 20

    @property
    def least_share(self) -> float:
        """Minimum support: an n-gram on a smaller fraction of a host's pages is treated as unique to one page."""
        return min(self.page_share, self.article_share)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array over token ids by prefix doubling, ordered by the first `depth` tokens, then by position.

    Also return a mask of the suffixes that differ from their predecessor within that depth.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        pairs = ranks << 32
        pairs[:-step] |= ranks[step:]
        order = np.argsort(pairs)
        ranks[order] = np.cumsum(mark_run_starts(pairs[order]))
        prefix_length += step
    sorted_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
    return sorted_keys & 0xFFFFFFFF, mark_run_starts(sorted_keys >> 32)


def _count_runs(
    hashes: np.ndarray, page_offsets: np.ndarray, min_tokens: int
) -> pa.Table:
    """Return the hash (`run`) and page count (`n_pages`) of each distinct n-gram of `min_tokens` tokens."""
    suffixes, is_new = build_suffix_array(
        pa.array(hashes).dictionary_encode().indices.to_numpy(), min_tokens
    )
    pages = offsets_to_parent_indices(page_offsets)[suffixes]
    is_within_page = suffixes + min_tokens <= page_offsets[1:][pages]
    ngrams = np.cumsum(is_new)[is_within_page]
    pages = pages[is_within_page]
    is_first = mark_run_starts(ngrams)
    ngram_hashes = shingle_hashes(hashes, min_tokens).view(np.int64)[
        suffixes[is_within_page][is_first]
    ]
    return pa.table(
        {
            "run": ngram_hashes,
            "n_pages": np.bincount(ngrams[is_first | mark_run_starts(pages)])[
                ngrams[is_first]
            ],
        }
    )


def _count_pages_per_token(
    hashes: np.ndarray, page_offsets: np.ndarray, counts: pa.Table, min_tokens: int
) -> np.ndarray:
    """For each token, return the maximum page count among the n-grams of `min_tokens` tokens that contain it."""
    starts = concat_ranges(
        page_offsets[:-1], np.maximum(np.diff(page_offsets) - min_tokens + 1, 0)
    )
    shared = counts.filter(pc.greater(counts["n_pages"], 1))
    indices = pc.index_in(
        shingle_hashes(hashes, min_tokens).view(np.int64)[starts],
        shared["run"].combine_chunks(),
    )
    n_pages = np.ones(len(hashes) + min_tokens - 1, dtype=np.int32)
    n_pages[starts + min_tokens - 1] = (
        shared["n_pages"].combine_chunks().take(indices).fill_null(1).to_numpy()
    )
    return reduce_sliding_windows(n_pages, min_tokens, np.maximum)


def _block_page_counts(
    pages: Sequence[Sequence[Block]],
    counts: pa.Table | None,
    search: TemplateSearchConfig,
) -> list[np.ndarray]:
    """Return each block's page count, grouped by page. Use host-wide `counts` if given, or else count within `pages`."""
    tokens = split_words(
        pa.array(
            [field for page in pages for block in page for field in block[:2]],
            pa.string(),
        )
    )
    block_offsets = lengths_to_offsets(np.array([len(page) for page in pages]))
    page_offsets = tokens.offsets[2 * block_offsets]
    counts = (
        _count_runs(tokens.hashes, page_offsets, search.min_tokens)
        if counts is None
        else counts
    )
    n_pages = _count_pages_per_token(
        tokens.hashes, page_offsets, counts, search.min_tokens
    )
    sorted_counts = (
        np.sort(offsets_to_parent_indices(tokens.offsets) << 32 | n_pages) & 0xFFFFFFFF
    )
    n_covered = np.ceil(search.coverage * np.diff(tokens.offsets)[1::2]).astype(
        np.int64
    )
    return np.split(
        sorted_counts[tokens.offsets[2::2] - n_covered], block_offsets[1:-1]
    )


def _extract_page_text(
    blocks: Sequence[Block],
    page_counts: Sequence[int],
    n_compared: int,
    search: TemplateSearchConfig,
) -> tuple:
    """Return a page's main text, the number of blocks removed as repeated, and the number then removed by markup."""
    content_zone = max([UNDECLARED, *(block.zone for block in blocks)])
    is_content = [
        block.zone == content_zone and (content_zone == ARTICLE or not block.is_links)
        for block in blocks
    ]
    base_cutoff = max(2, search.page_share * n_compared)
    content_cutoff = (
        max(search.article_pages, search.article_share * n_compared)
        if content_zone == ARTICLE
        else base_cutoff
    )
    # If all content blocks are repeated, the page is a copy of an article, so keep the least frequent ones.
    content_cutoff = max(
        content_cutoff, min(compress(page_counts, is_content), default=0) + 1
    )

    is_unique = [
        n_pages < (content_cutoff if content else base_cutoff)
        for n_pages, content in zip(page_counts, is_content)
    ]
    main_texts = [
        block.text
        for block, unique, content in zip(blocks, is_unique, is_content)
        if unique and content
    ]
    return (
        "\n\n".join(main_texts),
        len(blocks) - sum(is_unique),
        sum(is_unique) - len(main_texts),
    )


def _tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the tags and words of each distinct page in a partition. Identical content maps to the same shard."""
    seen = set()
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            blocks = read_blocks(page["html"] or "")
            digest = xxhash.xxh3_128_digest(repr((page["host"], blocks)).encode())
            if digest not in seen:
                seen.add(digest)
                tokens = " ".join(field for block in blocks for field in block[:2])
                shard_id = int.from_bytes(digest) % page["n_parts"]
                rows.append(
                    {
                        "host": page["host"],
                        "part": shard_id,
                        "digest": digest,
                        "tokens": tokens,
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _count_shard_ngrams(
    shard: pa.Table, search: TemplateSearchConfig
) -> tuple[pa.Table, int]:
    """Deduplicate a shard's pages and return their n-gram counts and the number of distinct pages."""
    tokens = split_words(
        shard["tokens"]
        .take(pc.index_in(shard["digest"].unique(), shard["digest"]))
        .combine_chunks()
    )
    return (
        _count_runs(tokens.hashes, tokens.offsets, search.min_tokens),
        len(tokens.offsets) - 1,
    )


def _find_frequent_ngrams(shard: pa.Table, search: TemplateSearchConfig) -> pa.Table:
    """Return a shard's frequent n-grams, plus a summary row with a null `run`.

    The summary holds the shard's page total and an upper bound on the page count of any omitted n-gram (`n_unnamed`).
    """
    counts, n_pages = _count_shard_ngrams(shard, search)
    cutoff = int(search.least_share / 2 * n_pages)
    summary = pa.table({"n_pages": [n_pages], "n_unnamed": [cutoff]})
    return pa.concat_tables(
        [counts.filter(pc.greater(counts["n_pages"], cutoff)), summary],
        promote_options="default",
    )


def _count_candidate_ngrams(
    shard: pa.Table, candidates: pa.Table, search: TemplateSearchConfig
) -> pa.Table:
    counts, _ = _count_shard_ngrams(shard, search)
    return counts.filter(
        pc.is_in(counts["run"], candidates["runs"].combine_chunks().flatten())
    )


def _replicate_per_shard(per_host: DataFrame, sharded_hosts: DataFrame) -> GroupedData:
    """Replicate each host's row to all of its shards. Alias `host` to `site` to avoid an ambiguous column reference."""
    shard_id = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    value_cols = per_host.drop("host").columns
    return (
        per_host.join(sharded_hosts, "host")
        .select(F.col("host").alias("site"), shard_id, *value_cols)
        .groupBy("site", "part")
    )


def _count_ngrams_per_host(
    pages: DataFrame, sharded_hosts: DataFrame, search: TemplateSearchConfig
) -> DataFrame:
    """Return each sharded host's distinct page count (`n_compared`) and the exact `counts` of its candidate n-grams.

    Candidates must be able to reach `least_share` of the pages, so their number is bounded by page size, not host size.
    """
    large_host_pages = pages.join(sharded_hosts, "host").select(
        "host", "html", "n_parts"
    )
    shards = large_host_pages.mapInArrow(
        _tokenize_pages, "host string, part long, digest binary, tokens string"
    )
    shards = shards.groupBy("host", "part")

    def with_host(key: tuple, counts: pa.Table) -> pa.Table:
        return counts.add_column(0, "host", pa.repeat(key[0], len(counts)))

    schema = "host string, run long, n_pages long"
    frequent = shards.applyInArrow(
        lambda key, shard: with_host(key, _find_frequent_ngrams(shard, search)),
        f"{schema}, n_unnamed long",
    )
    n_pages = F.sum("n_pages").alias("n_pages")
    # Both passes run in one query with identical branches up to this aggregation, so tokens are shuffled only once.
    sums = (
        frequent.filter("host IS NOT NULL")
        .groupBy("host", "run")
        .agg(n_pages, F.sum("n_unnamed").alias("n_unnamed"))
    )
    totals = sums.filter("n_unnamed IS NOT NULL").selectExpr(
        "host", "n_pages AS n_compared", "n_unnamed"
    )
    is_candidate = F.col("n_pages") + F.col("n_unnamed") >= F.greatest(
        search.least_share * F.col("n_compared"), F.lit(2)
    )
    candidates = (
        sums.filter("n_unnamed IS NULL")
        .drop("n_unnamed")
        .join(totals, "host")
        .filter(is_candidate)
    )
    host_candidates = candidates.groupBy("host").agg(
        F.collect_list("run").alias("runs")
    )

    shard_counts = shards.cogroup(
        _replicate_per_shard(host_candidates, sharded_hosts)
    ).applyInArrow(
        lambda key, shard, ngrams: with_host(
            key, _count_candidate_ngrams(shard, ngrams, search)
        ),
        schema,
    )
    exact_counts = shard_counts.groupBy("host", "run").agg(n_pages)
    per_host = exact_counts.groupBy("host").agg(
        F.collect_list(F.struct("run", "n_pages")).alias("counts")
    )
    return settle(totals.drop("n_unnamed").join(per_host, "host", "left"))


def _extract_shard(
    shard: pa.Table, host_stats: pa.Table, search: TemplateSearchConfig
) -> pa.Table:
    """Extract the main text of a shard's pages. `host_stats` has one row of host-wide counts, or none if unsharded."""
    if not len(shard):
        return pa.table({})
    page_to_index: dict[tuple[Block, ...], int] = {}
    indices = [
        page_to_index.setdefault(read_blocks(html or ""), len(page_to_index))
        for html in shard["html"].to_pylist()
    ]
    n_compared = (
        host_stats["n_compared"][0].as_py() if len(host_stats) else len(page_to_index)
    )
    ngram_counts = (
        pa.Table.from_struct_array(host_stats["counts"].combine_chunks().flatten())
        if len(host_stats)
        else None
    )
    page_counts = _block_page_counts(list(page_to_index), ngram_counts, search)
    results = [
        _extract_page_text(blocks, counts.tolist(), n_compared, search)
        for blocks, counts in zip(page_to_index, page_counts)
    ]
    texts, n_repeated, n_declared = (
        pa.array(column).take(indices) for column in zip(*results)
    )
    removal_counts = {"n_repeated_blocks": n_repeated, "n_declared_blocks": n_declared}
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": texts,
            **removal_counts,
        }
    )


def extract_main_text(
    pages: DataFrame, search: TemplateSearchConfig = TemplateSearchConfig()
) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, `n_chars` and removed block counts by reason for each input row.

    Retained blocks are joined in page order, separated by a blank line. Null or empty HTML produces empty text.
    Pages without a parsable URL are grouped as one host. Duplicate rows and pages with identical content each get
    an output row, but count as one page. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    pages_with_host = pages.select("page_id", "url", "html", host.alias("host"))
    row_bytes = F.octet_length(F.concat_ws("", "url", "html")) + 100
    shards_per_host = pages_with_host.groupBy("host").agg(
        F.ceil(F.sum(row_bytes) / search.shard_bytes).alias("n_parts")
    )
    shard_id = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("n_parts", F.lit(1))
    )
    sharded_hosts = materialize(shards_per_host.filter("n_parts > 1"))
    shards = (
        pages_with_host.join(sharded_hosts, "host", "left")
        .withColumn("part", shard_id)
        .groupBy("host", "part")
    )
    host_stats = _replicate_per_shard(
        _count_ngrams_per_host(pages_with_host, sharded_hosts, search), sharded_hosts
    )

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, {_RESULT_FIELDS}"
    extracted = shards.cogroup(host_stats).applyInArrow(
        lambda shard, stats: _extract_shard(shard, stats, search), schema
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_repeated_blocks", "n_declared_blocks"
    )
