"""64-bit SimHash fingerprints of word windows, with exact search by Hamming distance."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np

from airledger.llm.arrays import lengths_to_offsets, concat_ranges

# Bit offset and width of each fingerprint block.
_BLOCKS = ((0, 22), (22, 21), (43, 21))
_MAX_WEIGHT = 3


class WindowHasher:
    """Fingerprints windows of up to `max_words` words in O(1) each, using prefix sums of weighted per-bit votes.

    Short words are frequent, so they are down-weighted to keep unrelated windows from appearing similar. The counters
    are packed into narrow lanes of 64-bit integers. The prefix sums overflow, but the difference over a window does not.
    """

    def __init__(
        self, word_hashes: np.ndarray, word_lengths: np.ndarray, max_words: int
    ) -> None:
        weights = np.clip(word_lengths // 2, 1, _MAX_WEIGHT)
        self._lane = np.min_scalar_type(_MAX_WEIGHT * max_words)
        self._totals = lengths_to_offsets(weights)
        bits = np.unpackbits(
            np.append(np.uint64(0), word_hashes).view(np.uint8)
        ).astype(self._lane, copy=False)
        self._votes = bits.reshape(-1, 64).view(np.uint64)
        self._votes[1:] *= weights.astype(np.uint64)[:, None]
        np.cumsum(self._votes, axis=0, out=self._votes)

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return each window's fingerprint, with every bit set by weighted majority vote."""
        votes = (
            self._votes.take(starts + size, axis=0) - self._votes.take(starts, axis=0)
        ).view(self._lane)
        thresholds = ((self._totals[starts + size] - self._totals[starts]) >> 1).astype(
            self._lane
        )
        return np.packbits(votes > thresholds[:, None]).view(np.uint64)


def entries_per_fingerprint(radius: int) -> int:
    """Return the number of table entries a `HammingIndex` stores per fingerprint."""
    return sum(
        comb(width, n)
        for _, width in _BLOCKS
        for n in range(radius // len(_BLOCKS) + 1)
    )


def _block_values(fingerprints: np.ndarray, bit_offset: int, width: int) -> np.ndarray:
    return fingerprints.view(np.int64) >> bit_offset & (1 << width) - 1


class HammingIndex:
    """Finds all stored fingerprints within `radius` bits of a query (Norouzi et al., "Multi-index hashing").

    A matching pair differs by at most `radius // 3` bits in at least one of the three blocks. Each block's table
    indexes a fingerprint under every value within that distance of its own, so a query needs only three lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for bit_offset, width in _BLOCKS:
            bits = [1 << bit for bit in range(width)]
            flip_masks = [
                sum(subset)
                for n in range(radius // len(_BLOCKS) + 1)
                for subset in combinations(bits, n)
            ]
            values = _block_values(fingerprints, bit_offset, width)[:, None] ^ np.array(
                flip_masks
            )
            entries = np.sort(
                (values << 32 | np.arange(len(fingerprints))[:, None]).ravel()
            )
            offsets = np.bincount(
                values.ravel() + 1, minlength=(1 << width) + 1
            ).cumsum(dtype=np.int32)
            self._tables.append((offsets, entries.astype(np.int32)))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all matches. A pair may appear up to three times."""
        matches = []
        for (bit_offset, width), (offsets, entries) in zip(_BLOCKS, self._tables):
            values = _block_values(queries, bit_offset, width)
            starts = offsets.take(values)
            counts = offsets[1:].take(values) - starts
            query_idx = np.flatnonzero(counts > 0)
            stored_idx = entries.take(
                concat_ranges(starts[query_idx], counts[query_idx])
            )
            query_idx = query_idx.repeat(counts[query_idx])
            is_match = (
                np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints.take(stored_idx)
                )
                <= self._radius
            )
            matches.append((query_idx[is_match], stored_idx[is_match]))
        return tuple(np.concatenate(indices) for indices in zip(*matches))
