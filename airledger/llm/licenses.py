"""Detect license statements anywhere in a document with MinHash LSH, using only native Spark expressions.

Documents and templates are split into small overlapping windows of shingles. A band collision between a document
window and a template window yields a candidate template and its estimated start position. Candidates are verified by
computing exact shingle containment around that position. The corpus is read once and only verified matches are shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.frames import row_key
from airledger.llm.license_templates import TEMPLATES, Template
from airledger.operators.projection import with_columns_once

# Limits the template text whose bands are broadcast in one scan. A template over the limit gets its own scan.
_TEMPLATE_CHARS_PER_SCAN = 100_000
# One collision is enough to verify a whole template, so a long template is indexed by only this many times `n_bands`
# hashes, sampled across its text. Its false negative rate is still far below that of a short notice.
_HASHES_PER_BAND = 12


class LshConfig(NamedTuple):
    """Shingling and LSH parameters. Notices can be as short as three words, so shingles and windows are small.

    Each window has `window` shingles of `shingle_words` words. Document windows start `stride` shingles apart.
    """

    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    rows_per_band: int = 1
    miss_rate: float = 1e-3

    @property
    def n_bands(self) -> int:
        """Number of bands needed to keep the false negative rate at or below `miss_rate`.

        The worst case is a single-shingle template, whose Jaccard similarity with a window containing it is at least
        1 / `window`. Each additional shared shingle increases the collision probability.
        """
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((1 / self.window) ** self.rows_per_band))
        )


def _with_shingles(df: DataFrame, banding: LshConfig) -> DataFrame:
    """Replace `text` with `shingles`, an ordered array of shingle hashes that ignores case and punctuation."""
    text = F.lower(F.coalesce("text", F.lit("")))
    shingle_size = banding.shingle_words
    tokenized = with_columns_once(
        df, {"words": F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)}
    )

    def hash_shingle(word: Column, position: Column) -> Column:
        return F.xxhash64(
            word,
            *(F.get("words", position + offset) for offset in range(1, shingle_size)),
        )

    start_words = F.slice(
        "words", 1, F.greatest(F.size("words") - (shingle_size - 1), F.lit(0))
    )
    return with_columns_once(
        tokenized, {"shingles": F.transform(start_words, hash_shingle)}
    ).drop("text", "words")


def _with_bands(df: DataFrame, banding: LshConfig, stride: int) -> DataFrame:
    """Explode to one row per window position (`place`) and `band` hash. The last window may be partial."""
    n_shingles = F.size("shingles")
    max_start = F.greatest(n_shingles - banding.window + stride - 1, F.lit(0))
    window_starts = F.when(
        n_shingles > 0, F.sequence(F.lit(0), max_start, F.lit(stride))
    )
    shingle_cols = {
        f"member_{offset}": F.get(
            "shingles", F.least(F.col("place") + offset, n_shingles - 1)
        )
        for offset in range(banding.window)
    }
    windows = df.withColumn("place", F.explode(window_starts)).withColumns(shingle_cols)

    def min_hash(band_row: int) -> Column:
        seed = F.col("seed").bitwiseXOR(band_row)
        return F.least(
            *(F.xxhash64(F.col(col_name).bitwiseXOR(seed)) for col_name in shingle_cols)
        )

    seeded = windows.withColumn(
        "seed",
        F.explode(F.array(*(F.xxhash64(F.lit(n)) for n in range(banding.n_bands)))),
    )
    band = reduce(
        lambda a, b: a.bitwiseXOR(b), map(min_hash, range(banding.rows_per_band))
    )
    return seeded.withColumn("band", band).drop("seed", *shingle_cols)


def _scan(
    docs: DataFrame, templates: DataFrame, banding: LshConfig, threshold: float
) -> DataFrame:
    """Return a row with a `match` struct for each band collision that meets the containment threshold."""
    first_position = F.min("place").alias("template_place")
    index = (
        _with_bands(templates, banding, stride=1)
        .groupBy("band", "template")
        .agg(first_position)
    )
    rank = F.row_number().over(
        Window.partitionBy("template").orderBy(F.xxhash64("band"))
    )
    index = (
        index.withColumn("rank", rank)
        .filter(F.col("rank") <= _HASHES_PER_BAND * banding.n_bands)
        .drop("rank")
    )
    template_lookup = templates.select(
        *("template", "license", "category", "mentions"),
        F.size("shingles").alias("length"),
        F.array_distinct("shingles").alias("wanted"),
    )
    collisions = _with_bands(docs, banding, banding.stride).join(
        F.broadcast(index), "band"
    )
    candidates = collisions.join(F.broadcast(template_lookup), "template")

    # Pad the range to allow for inserted words and for the colliding shingle's offset within its window.
    padding = (banding.window + F.ceil((1 - threshold) * F.col("length"))).cast("int")
    range_start = F.greatest(
        F.col("place") - F.col("template_place") - padding, F.lit(0)
    )
    range_end = (
        F.least(range_start + F.col("length") + 2 * padding, F.size("shingles")) - 1
    )
    nearby_shingles = F.transform(
        F.sequence(range_start, range_end), lambda position: F.get("shingles", position)
    )
    compared = with_columns_once(candidates, {"nearby": nearby_shingles})
    compared = with_columns_once(
        compared, {"found": F.array_intersect("nearby", "wanted")}
    )

    containment = (F.size("found") / F.size("wanted")).alias("containment")
    first_word = (
        range_start + F.array_position("nearby", F.get("found", 0)) - 1
    ).alias("first_word")
    # Scale the span by containment so that a partial match does not overlap the next license statement.
    end = (first_word + F.round(containment * F.col("length"))).alias("end")
    metadata_cols = ("license", "category", "mentions")
    match = F.struct(
        containment,
        "length",
        (-first_word).alias("earliness"),
        first_word,
        end,
        *metadata_cols,
    )
    return compared.filter(containment >= threshold).select(
        "key", "doc_id", "license", match.alias("match")
    )


def _find_mentioned_licenses(templates: Sequence[Template]) -> Iterator[list[str]]:
    """For each template, yield the other licenses that have a template contained in its text."""
    normalized = [
        " ".join(["", *re.findall(r"[^\W_]+", template.text.lower()), ""])
        for template in templates
    ]
    for template, text in zip(templates, normalized):
        yield sorted(
            {
                other.license
                for other, phrase in zip(templates, normalized)
                if phrase in text
            }
            - {template.license}
        )


def _iter_template_tables(
    spark: SparkSession, templates: Sequence[Template]
) -> Iterator[DataFrame]:
    batches, batch_chars = [[]], 0
    for template_id, (template, mentions) in enumerate(
        zip(templates, _find_mentioned_licenses(templates))
    ):
        if batches[-1] and batch_chars + len(template.text) > _TEMPLATE_CHARS_PER_SCAN:
            batches, batch_chars = [*batches, []], 0
        batches[-1].append(F.struct(*map(F.lit, (template_id, *template, mentions))))
        batch_chars += len(template.text)
    rows_type = "array<struct<template: int, license: string, category: string, text: string, mentions: array<string>>>"
    for batch in batches:
        yield spark.range(1, numPartitions=1).select(
            F.inline(F.array(*batch).cast(rows_type))
        )


def _is_superseded(match: Column, other: Column) -> Column:
    """Return whether `other` is a better overlapping match for a different license, such as the correct version.

    A full license text also supersedes the licenses it mentions. A notice supersedes a full text only if it is that
    text's heading and names a license in the same category.
    """
    overlaps = (other["first_word"] < match["end"]) & (
        match["first_word"] < other["end"]
    )
    is_heading = (other["first_word"] <= match["first_word"]) & (
        other["category"] == match["category"]
    )
    margin = other["containment"] - match["containment"]
    is_better = F.when(4 * other["length"] > match["length"], margin > 0).otherwise(
        is_heading & (margin >= 0)
    )
    is_mention = F.array_contains(other["mentions"], match["license"]) & (
        other["first_word"] < match["first_word"]
    )
    return (other["license"] != match["license"]) & overlaps & (is_better | is_mention)


def _is_duplicate_match(match: Column, other: Column) -> Column:
    return (other["license"] == match["license"]) & (other > match)


def _drop_dominated_matches(
    doc_matches: DataFrame, is_dominated: Callable[[Column, Column], Column]
) -> DataFrame:
    retained = F.filter(
        "matches",
        lambda match: ~F.exists("matches", lambda other: is_dominated(match, other)),
    )
    return with_columns_once(doc_matches, {"standing": retained}).select(
        "doc_id", F.col("standing").alias("matches")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Return `doc_id`, `license`, `category`, `containment` and `first_word` for each license found in a document.

    `containment` is the fraction of a template's shingles found in one region of the text, and is at least `threshold`.
    Matches of the same license are deduplicated by highest containment, then longest template, then earliest position.
    Matches that overlap a better one are dropped, as are licenses only mentioned within another license's text.

    Texts and templates that are null or shorter than a shingle match nothing. Rows with the same id and text are
    deduplicated; other rows with a duplicate or null id are processed separately. Other columns are ignored, and
    empty input returns no rows.
    """
    shingled_docs = _with_shingles(
        docs.select(row_key(docs).alias("key"), "doc_id", "text"), banding
    )
    template_tables = _iter_template_tables(docs.sparkSession, templates)
    scans = (
        _scan(shingled_docs, _with_shingles(table, banding), banding, threshold)
        for table in template_tables
    )
    matches = reduce(DataFrame.union, scans)
    # Keep a text that mentions other licenses so it can supersede them, even if a notice of its own license ranks higher.
    best_matches = matches.groupBy("key", "doc_id", "license", "match.mentions").agg(
        F.max("match").alias("match")
    )
    doc_matches = best_matches.groupBy("key", "doc_id").agg(
        F.collect_list("match").alias("matches")
    )
    detected = _drop_dominated_matches(
        _drop_dominated_matches(doc_matches, _is_superseded), _is_duplicate_match
    ).select("doc_id", F.inline("matches"))
    return detected.select("doc_id", "license", "category", "containment", "first_word")
