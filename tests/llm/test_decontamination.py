"""Tests for detecting injected benchmark quotes, and for Hamming search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from airledger.llm import queries
from airledger.llm.decontamination import (
    QuoteSearchConfig,
    drop_contaminated,
    find_quotes,
)
from airledger.llm.simhash import HammingIndex, WindowHasher
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    edited,
    read_input_texts,
    random_text,
    collect_filtered_docs,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)
    )


@pytest.mark.parametrize("radius", [0, 5, 8])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 12, replace=False))
        for n in range(3000)
    ]
    query_hashes = np.tile(indexed_hashes, 10) ^ np.array(flip_masks, dtype=np.uint64)
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert set(zip(*HammingIndex(indexed_hashes, radius).search(query_hashes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("size", [1, 85, 86, 500])
def test_window_fingerprints_match_weighted_majority_vote(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, 2000, dtype=np.uint64) | np.uint64(5)
    lengths = rng.integers(1, 30, 2000)
    votes = (np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) - 0.5) * np.clip(
        lengths // 2, 1, 3
    )[:, None]
    starts = np.arange(0, 1500, 7)
    expected = np.packbits(
        [votes[start : start + size].sum(axis=0) > 0 for start in starts]
    ).view(np.uint64)
    assert (
        WindowHasher(hashes, lengths, size).fingerprints(starts, size) == expected
    ).all()


def test_detects_full_truncated_and_edited_quotes_but_not_fragments(spark):
    items = {n: random_text(f"item{n}", n) for n in range(30, 90)}
    variants = {
        "whole": lambda n: f'("{items[n].upper().replace(" ", ", ")}")',
        "shortened": lambda n: " ".join(items[n].split()[(n - 4) // 4 :]),
        "edited": lambda n: edited(items[n], [n // 2]),
        "half": lambda n: " ".join(items[n].split()[n // 2 :]),
        "shuffled": lambda n: " ".join(sorted(items[n].split())),
    }
    cases = [(kind, n) for kind in variants for n in items]
    texts = [
        f"{random_text(n, n % 17)} {variants[kind](n)} {random_text(kind, n % 5)}"
        for kind, n in cases
    ]
    config = QuoteSearchConfig(index_entries=700_000)
    matches = collect_sorted_rows(
        find_quotes(
            documents(spark, enumerate(texts)), benchmark(spark, items.items()), config
        )
    )

    assert all(cases[doc_id][1] == item_id for doc_id, item_id, *_ in matches)
    matches_by_kind = {
        kind: [row[1:] for row in matches if cases[row[0]][0] == kind]
        for kind in variants
    }
    assert matches_by_kind["whole"] == [(n, 1.0, n % 17) for n in items]
    assert len(matches_by_kind["shortened"]) == len(items)
    assert len(matches_by_kind["edited"]) >= 0.9 * len(items)
    assert all(
        similarity == (n - 9) / (n - 4)
        for n, similarity, _ in matches_by_kind["edited"]
    )
    assert matches_by_kind["half"] == matches_by_kind["shuffled"] == []


def test_detects_all_quotes_meeting_threshold_regardless_of_edit_position(spark):
    items, quotes = {n: random_text(f"item{n}", n) for n in range(24, 84)}, []
    for n, item in items.items():
        words, middle = item.split(), n // 2
        for width in (1, 2, 3, 5):
            quotes.append(edited(item, range(middle, middle + width)))
            quotes.append(" ".join(words[:middle] + words[middle + width :]))
            quotes.append(
                " ".join(
                    [
                        *words[:middle],
                        random_text(width, width * n // 10),
                        *words[middle:],
                    ]
                )
            )
        quotes += [edited(item, range(step, n - 5, step)) for step in (12, 16, 20)]
        quotes.append(
            " ".join(
                word for start in range(0, n, 9) for word in words[start : start + 12]
            )
        )
    for n in range(100, 160):
        items[n] = f"{random_text('preamble', 40)} {random_text(n, 6)}"
        quotes.append(" ".join(items[n].split()[-10:]))
    texts = {
        doc_id: f"{random_text(doc_id + 1000, doc_id % 17)} {quote} {random_text(-doc_id, doc_id % 5)}"
        for doc_id, quote in enumerate(quotes)
    }

    actual = find_quotes(
        documents(spark, texts.items()), benchmark(spark, items.items())
    )
    actual = collect_sorted_rows(actual, "doc_id", "item_id", "similarity")
    expected = brute_force.quotes(texts, items)
    assert len(texts) / 2 < len(expected) < len(texts)
    assert len(actual) == len(expected)
    assert actual == expected


def test_drop_contaminated_handles_edge_cases_and_ignores_shared_preamble(spark):
    preamble = random_text("preamble", 40)
    items = [(n, f"{preamble} {random_text(n, 8)}") for n in range(10)] + [
        (None, "é b c d e"),
        (20, None),
        (21, "yes"),
    ]
    contaminated_rows = [
        (1, f"{random_text('long', 100_000)} {items[3][1]}"),
        (None, "É b c d e"),
        (2, items[0][1]),
        (2, items[0][1]),
    ]
    clean_rows = [
        (1, preamble),
        (3, "yes"),
        (3, "yes"),
        (4, ""),
        (5, "é b c"),
        (6, "d e"),
        (None, None),
    ]
    filtered_df = drop_contaminated(
        documents(spark, contaminated_rows + clean_rows),
        benchmark(spark, items + items),
    )
    assert collect_filtered_docs(filtered_df, "doc_id", "text") == clean_rows


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, random_text(1, 50))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_benchmark_quotes_query_finds_verbatim_items(spark, medium_dir):
    texts = read_input_texts(medium_dir)
    items = read_input_texts(medium_dir, "benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, passage in items.items()
        if passage in text
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_quotes(spark, medium_dir), "doc_id", "item_id"
        )
        == expected
        != []
    )
