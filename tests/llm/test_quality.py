"""Tests for quality counts against brute force, and for adaptive per-group thresholds."""

from __future__ import annotations

import random

import numpy as np
import pytest

from airledger.llm import quality, queries, sql
from airledger.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.samples import documents, random_text, collect_filtered_docs
from tests.support import assert_same_rows, query_expected_rows, collect_sorted_rows


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    return random_text(seed, 60).replace(" ", " #", n_symbols)


def test_quality_counts_and_base_rule_handle_boundary_cases(spark):
    rng = random.Random(0)
    repeated_phrase = random_text("half", 15)
    fragments = ["a ", "b ", "A ", "\n", "\r", "\x0b", " ", "\U0001f9ff", "<|"]
    texts = [
        random_text(1, 49),
        random_text(1, 50),
        f"{repeated_phrase} {random_text(2, 30)} {repeated_phrase}",
        f"{repeated_phrase} {random_text(2, 29)} {repeated_phrase}",
    ]
    texts += [
        None,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx ",
        random_text(3, 100_000),
        "la " * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(80)]
    metrics_df = quality.measure_quality(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(metrics_df, "doc_id", *quality.COUNTS, "base_failed")
    assert [row[1:-1] for row in actual] == list(map(brute_force.quality_counts, texts))
    assert [row[-1] for row in actual[:5]] == [True, False, False, True, True]


def test_merged_sketches_match_single_sketch_and_stay_within_error_bound(spark):
    rows = [
        (n, make_text_with_symbols(n, 1 + n * n % 53), "en", None) for n in range(200)
    ]
    metrics_df = materialize(quality.measure_quality(documents(spark, rows)))
    first_sketch_df, second_sketch_df = (
        quality.sketch_quality(metrics_df.filter(predicate))
        for predicate in ("doc_id < 70", "doc_id >= 70")
    )
    merged_df = quality.merge_sketches(first_sketch_df.union(second_sketch_df))
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quality.sketch_quality(metrics_df)
    )
    exact_quartiles = np.quantile(
        [text.count("#") / 60 for _, text, *_ in rows],
        [0.25, 0.75],
        method="inverted_cdf",
    )
    (approx_quartiles,) = collect_sorted_rows(
        quality.sketch_quartiles(merged_df).filter("rule = 'symbols'"), "low", "high"
    )
    assert approx_quartiles == pytest.approx(
        tuple(exact_quartiles), rel=quality.RELATIVE_ERROR
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    baseline_rows = [
        (n, make_text_with_symbols(n, 0), "en", "news") for n in range(200)
    ]
    for group in [("en", "code"), (None, None)]:
        baseline_rows += [
            (len(baseline_rows) + n, make_text_with_symbols(n, 28 + n % 4), *group)
            for n in range(20)
        ]
    probe_groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "rare"),
    ]
    rows = (
        baseline_rows
        + [
            (1000 + n, make_text_with_symbols(0, 30), *group)
            for n, group in enumerate(probe_groups)
        ]
        + [(None, None)]
    )
    evaluated_df = quality.evaluate_quality(documents(spark, rows), min_docs=20)
    assert collect_sorted_rows(
        evaluated_df.filter("NOT kept"), "doc_id", "failed_rules"
    ) == [
        (None, []),
        *((doc_id, ["symbols"]) for doc_id in (1000, 1002, 1004)),
    ]
    passed_rows = collect_filtered_docs(
        quality.filter_by_quality(documents(spark, rows), min_docs=20), "doc_id"
    )
    assert passed_rows == [(doc_id,) for doc_id, *_ in baseline_rows] + [
        (1001,),
        (1003,),
    ]


def test_thresholds_for_mostly_zero_ratios_adapt_to_group_tail_but_not_outliers(spark):
    def make_repetitive_text(seed: int, percent: int) -> str:
        repeated_phrase = random_text("refrain", percent)
        return f"{repeated_phrase} {random_text(seed, 200 - 2 * percent)} {repeated_phrase}"

    tail_percents = {"news": 0, "songs": 10, "spam": 45}
    rows = [
        (n, make_repetitive_text(n, percent * (n < 10)), "en", source)
        for source, percent in tail_percents.items()
        for n in range(100)
    ]
    rows += [
        (100 + percent, make_repetitive_text(0, percent), "en", source)
        for source in tail_percents
        for percent in (3, 30, 35)
    ]
    failed_rows = collect_sorted_rows(
        quality.evaluate_quality(documents(spark, rows)).filter("NOT kept"),
        "source",
        "doc_id",
    )
    assert failed_rows == [
        ("news", 130),
        ("news", 135),
        *(("spam", doc_id) for doc_id in (*range(10), 130, 135)),
    ]


def test_quality_verdicts_query_matches_reference_sql_and_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    assert_same_rows(
        verdicts_df.drop("kept", "failed_rules"),
        query_expected_rows(medium_dir, sql.QUALITY_COUNTS),
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    assert (
        np.mean(
            [
                prediction == label
                for prediction, label in collect_sorted_rows(
                    labelled_df, "kept", "quality"
                )
            ]
        )
        > 0.98
    )
