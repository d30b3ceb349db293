"""Quality rules with thresholds derived from the corpus, per language and source. Only Spark expressions are used.

Typical word lengths and symbol ratios vary by language and source, so each group has its own thresholds.
Each ratio's distribution is stored in a quantile sketch with logarithmic buckets (Masson et al., "DDSketch"), and a
document fails if it is an outlier relative to its group's quartiles. A sketch is a table of counts, so sketches of
different batches or groups merge by addition, and results do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.frames import qualify_columns
from airledger.operators.projection import with_columns_once
from airledger.sources.scratch import materialize

GROUP = ("lang", "source")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
RELATIVE_ERROR = 0.01

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_NEARLY_ZERO = 1e-6
_TAIL_LEVEL = 0.99
# Name of the sketch of 1 / n_words, the amount a single occurrence adds to a ratio.
_UNIT = "unit"


class QualityRule(NamedTuple):
    """An outlier rule that allows a per-word ratio to lie up to `tolerance` times the spread outside its quartiles.

    The spread is the largest of the interquartile range (IQR), `least_spread`, and the ratio that one occurrence
    (a count of `step`) produces in the group's shorter documents. If the lower quartile is zero, the IQR is
    uninformative, so the spread is also at least the distance from the upper quartile to the 99th percentile. That
    percentile uses only documents within the initial threshold, so that outliers cannot inflate the threshold.
    """

    count: str
    least_spread: float = 0.0
    has_lower_limit: bool = False
    tolerance: float = 4.0
    step: int = 1


RULES = {
    "word_length": QualityRule("word_chars", 0.4, has_lower_limit=True),
    "symbols": QualityRule("n_symbols"),
    "repeated_lines": QualityRule("n_dup_lines"),
    "repeated_words": QualityRule("n_repeat_words", step=2 * _WINDOW_WORDS),
}


def _filter_duplicate_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def is_duplicate(element: Column, pos: Column) -> Column:
        return key(element).isin(
            key(F.get(sorted_array, pos - 1)), key(F.get(sorted_array, pos + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. Sort n-grams by a packed (hash, position) key and compare text only when hashes match."""
    words = F.col("words")
    n_ngrams = F.greatest(F.size("words") - (_WINDOW_WORDS - 1), F.lit(0))

    def pack_ngram_key(word: Column, pos: Column) -> Column:
        next_words = (F.get(words, pos + offset) for offset in range(1, _WINDOW_WORDS))
        return F.shiftleft(F.xxhash64(word, *next_words), 32).bitwiseOR(
            pos.cast("long")
        )

    def resolve_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = F.concat_ws(
            " ", *(words[pos + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram.alias("window"), pos.alias("place"))

    df = with_columns_once(
        df,
        {
            "tags": F.sort_array(
                F.transform(F.slice(words, 1, n_ngrams), pack_ngram_key)
            )
        },
    )
    candidates = _filter_duplicate_elements(
        F.col("tags"), lambda key: F.shiftright(key, 32)
    )
    df = with_columns_once(
        df, {"suspects": F.sort_array(F.transform(candidates, resolve_ngram))}
    )
    positions = _filter_duplicate_elements(
        F.col("suspects"), lambda candidate: candidate["window"]
    )["place"]
    covered = F.flatten(
        F.transform(positions, lambda pos: F.sequence(pos, pos + (_WINDOW_WORDS - 1)))
    )
    return df.withColumn("n_repeat_words", F.size(F.array_distinct(covered)))


def _compute_metrics(docs: DataFrame, passthrough: Column) -> DataFrame:
    text = F.col("text")
    df = docs.select(
        passthrough.alias("carried"), *GROUP, F.coalesce(text, F.lit("")).alias("text")
    )
    split_cols = {
        "words": F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0),
        "lines": F.filter(
            F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
        ),
    }
    count_cols = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    metrics = with_columns_once(
        _with_repeat_words(with_columns_once(df, split_cols)), count_cols
    )
    n_words = F.col("n_words").cast("long")
    n_repeat_words = F.col("n_repeat_words").cast("long")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    long_counts = (F.col(name).cast("long").alias(name) for name in COUNTS)
    return metrics.select(
        "carried", *GROUP, *long_counts, base_failed.alias("base_failed")
    )


def measure_quality(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the `COUNTS` columns and `base_failed` for each row.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts the words in trigrams that occur more than once. Documents with fewer than `MIN_WORDS`
    words or mostly repeated words fail the base checks and are excluded when computing thresholds.
    """
    return _compute_metrics(docs, docs["doc_id"]).withColumnRenamed("carried", "doc_id")


def _ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.count, "n_words")


def sketch_quality(metrics: DataFrame) -> DataFrame:
    """Build quantile sketches from document metrics: a count `n` per `lang`, `source`, `rule` and `bucket`."""

    def to_bucket(ratio: Column) -> Column:
        return F.ceil(
            F.log(F.greatest(ratio, F.lit(_NEARLY_ZERO))) / math.log(_BUCKET_RATIO)
        )

    ratios = {name: _ratio(rule) for name, rule in RULES.items()} | {
        _UNIT: F.try_divide(F.lit(1), "n_words")
    }
    buckets = (
        F.struct(F.lit(name).alias("rule"), to_bucket(ratio).alias("bucket"))
        for name, ratio in ratios.items()
    )
    exploded = metrics.filter("NOT base_failed").select(
        *GROUP, F.inline(F.array(*buckets)), F.lit(1).alias("n")
    )
    return merge_sketches(exploded)


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Merge sketches with the same `keys` by summing bucket counts, e.g. after a union of stored and new sketches."""
    return sketches.groupBy(*keys, "rule", "bucket").agg(F.sum("n").alias("n"))


def _quantile(probability: float, total_col: str) -> Column:
    return F.min(
        F.when(F.col("n_so_far") >= probability * F.col(total_col), F.col("value"))
    )


def _with_quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the merged buckets with their `value` and cumulative count, plus each sketch's total and quartiles."""
    window = Window.partitionBy(*keys, "rule")
    bucket_stats = {
        "value": 2 * F.pow(F.lit(_BUCKET_RATIO), "bucket") / (_BUCKET_RATIO + 1),
        "n_so_far": F.sum("n").over(window.orderBy("bucket")),
        "n_docs": F.sum("n").over(window),
    }
    quartiles = {
        "low": _quantile(0.25, "n_docs").over(window),
        "high": _quantile(0.75, "n_docs").over(window),
    }
    return (
        merge_sketches(sketches, keys).withColumns(bucket_stats).withColumns(quartiles)
    )


def sketch_quartiles(sketches: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Return `n_docs` and the quartiles `low` and `high` per `keys` and rule, accurate to within `RELATIVE_ERROR`."""
    return (
        _with_quartiles(sketches, keys)
        .select(*keys, "rule", "n_docs", "low", "high")
        .distinct()
    )


def _group_join_key(keys: Sequence[str]) -> Column:
    """Build a non-null join key from the grouping columns."""
    return F.to_json(F.array(*(F.col(key).cast("string") for key in keys)))


def _rule_setting(field: str) -> Column:
    """Return the value of `field` for each sketch row's rule."""
    return F.coalesce(
        *(
            F.when(F.col("rule") == name, getattr(rule, field))
            for name, rule in RULES.items()
        )
    )


def _quartile_table(
    sketches: DataFrame, keys: Sequence[str], min_docs: int
) -> DataFrame:
    """Return a `quartiles` struct of per-rule quartiles and spread for each group of at least `min_docs` documents."""
    low = F.col("low")
    high = F.col("high")
    spread = F.col("spread")
    unit_ratio = F.max(F.when(F.col("rule") == _UNIT, high)).over(
        Window.partitionBy(*keys)
    )
    eligible = _with_quartiles(sketches, keys).filter(F.col("n_docs") >= min_docs)
    eligible = eligible.withColumn(
        "spread",
        F.greatest(
            high - low,
            _rule_setting("least_spread"),
            _rule_setting("step") * unit_ratio,
        ),
    )
    is_inlier = F.col("value") <= high + _rule_setting("tolerance") * spread
    n_inliers = F.sum(F.when(is_inlier, F.col("n"))).over(
        Window.partitionBy(*keys, "rule")
    )
    per_sketch = eligible.withColumn("n_usual", n_inliers).groupBy(
        *keys, "rule", low, high, spread
    )
    quantiles = per_sketch.agg(_quantile(_TAIL_LEVEL, "n_usual").alias("tail"))
    adjusted_spread = F.greatest(
        spread, F.when(low < _NEARLY_ZERO * _BUCKET_RATIO, F.col("tail") - high)
    ).alias("spread")
    per_rule = (
        F.max(
            F.when(F.col("rule") == name, F.struct(low, high, adjusted_spread))
        ).alias(name)
        for name in RULES
    )
    return quantiles.groupBy(*keys).agg(F.struct(*per_rule).alias("quartiles"))


def _violates_rule(rule: QualityRule, quartiles: Column) -> Column:
    margin = rule.tolerance * quartiles["spread"]
    is_high = _ratio(rule) > quartiles["high"] + margin
    return (
        is_high | (_ratio(rule) < quartiles["low"] - margin)
        if rule.has_lower_limit
        else is_high
    )


def _apply_quality_rules(
    metrics: DataFrame, sketches: DataFrame, min_docs: int
) -> DataFrame:
    """Evaluate each document against its group's quartiles, falling back to language-level and then global ones."""
    sketches = materialize(sketches)
    joined = metrics
    quartile_cols = []
    for keys in (GROUP, GROUP[:1]):
        lookup = materialize(
            _quartile_table(sketches, keys, min_docs).select(
                _group_join_key(keys).alias("scope"), "quartiles"
            )
        )
        joined = joined.join(lookup, _group_join_key(keys) == lookup["scope"], "left")
        quartile_cols.append(lookup["quartiles"])
    quartiles = F.coalesce(
        *quartile_cols, materialize(_quartile_table(sketches, (), 1)).scalar()
    )
    with_quartiles = joined.select(*metrics.columns, quartiles.alias("quartiles"))

    violations = (
        F.when(_violates_rule(rule, F.col("quartiles")[name]), name)
        for name, rule in RULES.items()
    )
    evaluated = with_quartiles.withColumn(
        "failed_rules", F.array_compact(F.array(*violations))
    )
    is_valid = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.select(*metrics.columns, is_valid.alias("kept"), "failed_rules")


def evaluate_quality(docs: DataFrame, min_docs: int = 100) -> DataFrame:
    """Return the columns of `measure_quality`, followed by `kept` and `failed_rules`.

    A group with fewer than `min_docs` documents falls back to its language's thresholds, or to global ones if the
    language is also too small. A null language or source forms its own group, and a null text has no words. Duplicate
    rows and rows with null ids are all counted. Other columns are ignored, and empty input produces no rows.
    """
    metrics = materialize(measure_quality(docs))
    return _apply_quality_rules(metrics, sketch_quality(metrics), min_docs)


def filter_by_quality(
    docs: DataFrame, sketches: DataFrame | None = None, min_docs: int = 100
) -> DataFrame:
    """Return the passing rows with all their columns. With precomputed `sketches`, `docs` is scanned only once."""
    sketches = sketch_quality(measure_quality(docs)) if sketches is None else sketches
    return (
        _apply_quality_rules(
            _compute_metrics(docs, F.struct(*qualify_columns(docs))), sketches, min_docs
        )
        .filter("kept")
        .select("carried.*")
    )
