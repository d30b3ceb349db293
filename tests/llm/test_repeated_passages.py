"""Tests for suffix sorting and repeated passage removal against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import queries
from airledger.llm.induced_sort import Workspace, sort_suffixes
from airledger.llm.repeated_passages import (
    RepeatSearchConfig,
    find_repeats,
    remove_repeats,
)
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    edited,
    read_input_texts,
    random_text,
    collect_filtered_docs,
)
from tests.support import collect_sorted_rows


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=50),
    st.integers(1, 4),
    st.sampled_from([1, 4, 400]),
    st.integers(2, 99),
)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, n_copies, max_lcp, block_size):
    text = bytes(symbols) * n_copies
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        min(len(os.path.commonprefix([text[a:], text[b:]])), max_lcp)
        for a, b in pairwise([len(text), *suffix_array])
    ]
    blocks = sort_suffixes(
        np.frombuffer(text, np.uint8), max_lcp, Workspace(block=block_size)
    )
    assert [entry for suffixes in blocks for entry in zip(*suffixes)] == list(
        zip(suffix_array, lcp)
    )


def test_external_sort_uses_less_memory_than_input_and_removes_temp_files(tmp_path):
    text = np.random.default_rng(0).integers(0, 4, 1_000_000, dtype=np.uint8)
    content = text.tobytes()
    workspace = Workspace(str(tmp_path), memory_bytes=4096, block=1024)
    n_sorted = 0
    tracemalloc.start()
    for positions, lcp in sort_suffixes(text, 100, workspace):
        first, second = (content[start : start + 100] for start in positions[:2])
        assert first < second and len(os.path.commonprefix([first, second])) == lcp[1]
        n_sorted += len(positions)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_sorted == len(text)
    assert peak_bytes < len(text) / 2
    assert not list(tmp_path.iterdir())


def test_repeats_match_brute_force_with_oversized_groups_and_disk_spill(spark):
    rng = random.Random(0)
    passage = random_text("passage", 75)
    long_text = random_text("long", 30_000)
    overlapping_texts = [
        f"{random_text(n, 40)} {passage[rng.randrange(60) :]} {random_text(-n, 30)}"
        for n in range(1, 120)
    ]
    at_threshold = random_text("enough", 99)[:400]
    below_threshold = random_text("short", 99)[:399]
    boundary_cases = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        passage[:200],
        passage[200:],
    ]
    periodic_texts = [
        "a" * 400,
        "b" * 401,
        "xy" * 201,
        "z" * 30_000,
        random_text("loop", 9) * 20,
        "é" * 199 + "!",
        "語" * 500,
    ]
    texts = [
        None,
        "",
        *overlapping_texts,
        *boundary_cases,
        *periodic_texts,
        long_text,
        edited(long_text, range(0, 30_000, 90)),
    ]

    config = RepeatSearchConfig(shard_bytes=20_000, memory_bytes=1024)
    actual = collect_sorted_rows(
        find_repeats(documents(spark, enumerate(texts)), config),
        "doc_id",
        "spans",
        "kept_bytes",
    )
    assert [row[1:] for row in actual] == brute_force.find_repeated_spans(texts, 400)


def test_repeats_meeting_word_or_byte_threshold_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "c\n", "ab", "é ", "  ", "lengthy "]
    phrases = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(100)]
    texts = [
        None,
        "",
        "x " * 40,
        *("".join(rng.choices(phrases, k=n % 8)) for n in range(70)),
    ]
    repeats_df = find_repeats(
        documents(spark, enumerate(texts)),
        RepeatSearchConfig(min_bytes=22, min_words=6),
    )
    expected = brute_force.find_repeated_spans(texts, 22, n_words=6)
    assert expected != brute_force.find_repeated_spans(texts, 22)
    assert [
        row[1:]
        for row in collect_sorted_rows(repeats_df, "doc_id", "spans", "kept_bytes")
    ] == expected


@pytest.mark.parametrize("size", [2, 51])
def test_repeated_word_counts_match_brute_force_with_oversized_groups(spark, size):
    rng = random.Random(2)
    passage = random_text("passage", 75)
    long_text = random_text("long", 20_000)
    overlapping_texts = [
        f"{random_text(n, 40)} {passage[rng.randrange(200) :]} {random_text(-n, 30)}"
        for n in range(1, 60)
    ]
    format_variants = [
        random_text("respelt", 51),
        random_text("respelt", 51).upper().replace(" ", "\r\n"),
    ]
    periodic_texts = [
        "a " * 51,
        "b " * 52,
        "x y " * 27,
        "語 " * 9_000,
        random_text("loop", 9) * 20,
    ]
    short_texts = [None, "", " " * 500, "w" * 500, passage[:200], passage[200:]]
    texts = [
        *short_texts,
        *overlapping_texts,
        *format_variants,
        *periodic_texts,
        long_text,
        edited(long_text, range(0, 20_000, 52)),
        *short_texts,
    ]

    config = RepeatSearchConfig(shard_bytes=20_000, memory_bytes=1024)
    repeats_df = find_repeats(
        documents(spark, enumerate(texts)), config, run_words=size
    )
    assert collect_sorted_rows(repeats_df, "doc_id", "n_repeated_words") == list(
        enumerate(brute_force.repeated_words(texts, size))
    )


def test_report_flags_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold} four",
        f"five {below_threshold} six",
        f"seven {below_threshold} eight",
        "z" * 401,
    ]
    rows = [*enumerate(texts), (5, None), (6, "c " * 51), (6, "c " * 51)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.repeated_passage_report(spark, str(tmp_path))
    assert collect_sorted_rows(
        report_df, "doc_id", "n_removed", "n_repeated_words", "has_repeats"
    ) == [
        (0, 0, 51, True),
        (1, 0, 51, True),
        (2, 0, 0, False),
        (3, 0, 0, False),
        (4, 401, 0, True),
        (5, 0, 0, False),
        (6, 0, 51, True),
        (6, 0, 51, True),
    ]


def test_remove_repeats_preserves_multibyte_characters_and_unaffected_rows(spark):
    passage = random_text(1, 90)
    duplicate_text = random_text(2, 90)
    rows = [(1, f"a é{passage}é b"), (None, f"c è{passage}è d"), (1, "same id")]
    rows += [(2, duplicate_text), (2, duplicate_text), (3, None), (4, "")]
    assert collect_filtered_docs(
        remove_repeats(documents(spark, rows)), "doc_id", "text", "n_chars"
    ) == [
        (1, "a é b", 5),
        (1, "same id", 7),
        (3, None, None),
        (4, "", 0),
        (None, "c è d", 5),
    ]


def test_report_matches_brute_force(spark, small_dir):
    texts = read_input_texts(small_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force.find_repeated_spans(list(texts.values()), 400)
        )
    ]
    repeated_word_counts = brute_force.repeated_words(list(texts.values()), 51)
    expected = [
        (*row, n, row[2] > 0 or n > 0) for row, n in zip(expected, repeated_word_counts)
    ]
    assert (
        collect_sorted_rows(queries.repeated_passage_report(spark, small_dir))
        == expected
    )
