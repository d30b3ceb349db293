"""Tests for near-duplicate detection against brute force, and for the statistical properties of the sketches."""

from __future__ import annotations

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import hyperminhash, near_duplicates, queries, sql
from airledger.llm.arrays import lengths_to_offsets
from airledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.samples import documents, edited, random_text, collect_filtered_docs
from tests.support import assert_same_rows, query_expected_rows, collect_sorted_rows


def compute_sketches(hash_sets: np.ndarray) -> np.ndarray:
    return hyperminhash.sketch_sets(
        np.sort(hash_sets).ravel(),
        lengths_to_offsets(np.full(len(hash_sets), hash_sets.shape[1])),
    )


def random_hashes(n_sets: int, size: int) -> np.ndarray:
    return np.random.default_rng(size).integers(
        0, 2**64, (n_sets, size), dtype=np.uint64
    )


def test_shingle_set_sizes_match_brute_force():
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one ONE",
        "É é a b c d",
        "a b c d e f",
        "a b " * 9,
        "x" * 30 + " y",
    ]
    _, offsets = hyperminhash.compute_shingle_sets(pa.array(texts), 5)
    assert np.diff(offsets).tolist() == [
        len(brute_force.shingle_set(text)) for text in texts
    ]


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_sets_at_threshold_share_lsh_band_and_jaccard_estimate_is_unbiased(size):
    hashes = random_hashes(500, size)
    full_sketches = compute_sketches(hashes)
    subset_sketches = compute_sketches(hashes[:, : size * 3 // 4])
    band_width = hyperminhash.choose_band_width(0.75, SimilarityConfig().miss_rate)
    collisions = hyperminhash.compute_band_keys(
        full_sketches, band_width
    ) == hyperminhash.compute_band_keys(subset_sketches, band_width)
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.75**band_width, abs=0.02)
    estimates = [
        hyperminhash.estimate_jaccard(full_sketches[n], subset_sketches[n : n + 1])[0]
        for n in range(500)
    ]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_random_register_collisions_match_expected_count():
    sketches = compute_sketches(random_hashes(400, 3000))
    mean_collisions = (
        (sketches["registers"][:200, None] == sketches["registers"][200:])
        .sum(axis=2)
        .mean()
    )
    assert hyperminhash.expected_collisions(np.array(3000), np.array([3000]))[
        0
    ] == pytest.approx(mean_collisions, rel=0.1)


def test_splitting_large_buckets_into_blocks_preserves_connected_components(spark):
    rng = random.Random(1)
    base_text = random_text("base", 120)
    shared_prefix = random_text("shared", 70)
    long_text = random_text("long", 200_000)
    cluster = [
        edited(base_text, rng.sample(range(120), rng.randint(0, 5)), n % 3)
        for n in range(150)
    ]
    edit_chain = [
        edited(random_text("chain", 100), range(2, 8 * n, 8)) for n in range(12)
    ]
    below_threshold = [f"{shared_prefix} {random_text(n, 15)}" for n in range(40)]
    borderline = [random_text(n // 3, (16, 13, 21)[n % 3]) for n in range(30)]
    edge_cases = [
        None,
        "",
        " ",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        long_text,
        edited(long_text, [7]),
    ]
    texts = cluster + edit_chain + below_threshold + borderline + edge_cases
    texts_by_id = dict(zip(rng.sample(range(-5, 500), len(texts)), texts))

    actual = collect_sorted_rows(
        find_near_duplicates(
            documents(spark, texts_by_id.items()), SimilarityConfig(block_size=12)
        )
    )
    assert actual == brute_force.near_duplicates(texts_by_id)


def test_passage_shared_by_all_texts_does_not_create_large_buckets(spark):
    shared_prefix = random_text("shared", 300)
    texts = dict(
        enumerate(
            f"{shared_prefix} {random_text(n // 2 if n < 2 else n, 110 + n % 2)}"
            for n in range(400)
        )
    )
    with patch.object(
        near_duplicates, "span_groups", wraps=near_duplicates.span_groups
    ) as span_groups_spy:
        duplicates = collect_sorted_rows(
            find_near_duplicates(
                documents(spark, texts.items()), SimilarityConfig(block_size=2)
            ).filter("NOT kept")
        )
    assert duplicates == [(1, 407, 0, False)]
    bucket_sizes_df = span_groups_spy.call_args_list[0].args[0].groupBy("group").count()
    assert max(collect_sorted_rows(bucket_sizes_df, "count")) == (2,)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a = random_text(1, 60)
    text_b = random_text(2, 60)
    text_c = random_text(3, 60)
    rows = [
        (None, text_a),
        (7, edited(text_a, [0])),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (8, None), (9, None), (10, "")])
    )
    expected = [
        *sorted([(5, text_a), (5, text_b)]),
        (8, None),
        (9, None),
        (10, ""),
        (None, text_c),
    ]
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )
    assert collect_filtered_docs(deduplicated_df, "doc_id", "text") == expected


def test_near_duplicate_groups_query_matches_reference_sql(spark, small_dir):
    expected = query_expected_rows(small_dir, sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, small_dir), expected)
