"""Split batches of texts into words without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import (
    to_binary_array,
    chain_hashes,
    flat_bytes,
    flatten_lists,
    reduce_sliding_windows,
    hash_spans,
    to_list_array,
    splitmix64_mix,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACE = ord(" ")


class Words(NamedTuple):
    """The 64-bit hashes and byte lengths of the words in a batch of texts, and each text's offsets into them."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on `separators`, lowercasing ASCII letters. A null text has no words."""
    data, offsets = flat_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != SPACE
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return Words(
        hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each shingle of `size` consecutive words."""
    return splitmix64_mix(reduce_sliding_windows(word_hashes, size, chain_hashes))


class WordCache:
    """Encodes texts word by word, caching each distinct word's ids. The cache resets when it exceeds `max_bytes`."""

    def __init__(self, max_bytes: int = 24 << 20) -> None:
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(
        self,
        texts: pa.Array,
        borders: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the token ids of each text. `borders` marks the bytes that are guaranteed to start a new token."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        data, offsets = flat_bytes(texts)
        is_boundary = np.append(borders(data), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        dict_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        new_words = words.dictionary.filter(is_cache_miss)
        new_ids = encode_words(new_words)
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])

        ids, id_offsets = flatten_lists(
            self._ids.take(cache_indices).take(words.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])
