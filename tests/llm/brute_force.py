"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingle_set(text: str | None) -> frozenset:
    words = split_words((text or "").translate(_ASCII_LOWER))
    return frozenset(word_ngrams(words, min(5, len(words))) if words else ())


def near_duplicates(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return (doc ID, shingle count, component ID, kept) rows by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if components[a] is not components[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in texts
    )


def quotes(texts: Mapping[int, str], items: Mapping[int, str]) -> list[tuple]:
    """Return (doc ID, item ID, similarity) matches using weighted shingle containment in every quote-sized window."""
    shingles_by_item = {
        item_id: set(word_ngrams(split_words(text), 5))
        for item_id, text in items.items()
    }
    shingle_counts = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )
    matches = []
    for doc_id, text in texts.items():
        shingles = word_ngrams(split_words(text), 5)
        for item_id, item_shingles in shingles_by_item.items():
            if not item_shingles.isdisjoint(shingles):
                n_words = len(split_words(items[item_id]))
                window_size = n_words + 2 * math.ceil(n_words / 4) - 4
                overlaps = (
                    item_shingles.intersection(shingles[start : start + window_size])
                    for start in range(len(shingles))
                )
                total_weight, *weights = (
                    math.fsum(1 / shingle_counts[shingle] for shingle in subset)
                    for subset in (item_shingles, *overlaps)
                )
                matches.append((doc_id, item_id, max(weights) / total_weight))
    return sorted(row for row in matches if row[2] >= 0.75)


def find_repeated_spans(
    texts: Sequence[str | None], size: int, n_words: int = 0
) -> list[tuple[list[dict], bytes]]:
    """Return each text's repeated spans and remaining bytes by counting every window and phrase."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + size]
        for data in contents
        for start in range(len(data) - size + 1)
    )
    lengths = range(size if n_words else 0)
    phrase_counts = Counter(
        data[start : start + n]
        for data in contents
        for n in lengths
        for start in range(len(data) - n + 1)
    )
    repeated_phrases = [
        phrase
        for phrase, count in phrase_counts.items()
        if count > 1 and len(phrase.split()) >= n_words
    ]
    results = []
    for data in contents:
        mask = bytearray(len(data))
        for phrase in repeated_phrases:
            for start in range(len(data)):
                if data.startswith(phrase, start):
                    mask[start : start + len(phrase)] = b"x" * len(phrase)
        for start in range(len(data) - size + 1):
            if window_counts[data[start : start + size]] > 1:
                mask[start : start + size] = b"x" * size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        results.append(
            (
                spans,
                bytes(byte for byte, is_repeated in zip(data, mask) if not is_repeated),
            )
        )
    return results


def repeated_words(texts: Sequence[str | None], size: int) -> list[int]:
    """Count the words in each text covered by an n-gram of length `size` that occurs more than once in the corpus."""
    ngrams_by_doc = [
        word_ngrams(split_words((text or "").translate(_ASCII_LOWER)), size)
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(size)
            }
        )
        for ngrams in ngrams_by_doc
    ]


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
