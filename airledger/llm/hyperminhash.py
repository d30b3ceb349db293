"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The high bits of a shingle's hash select a bucket. A 16-bit register encodes each bucket's minimum hash as its
leading-zero count and the ten bits after the first set bit. A zero register denotes an empty bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from airledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    splitmix64_mix,
)
from airledger.llm.words import shingle_hashes, split_words

_BUCKET_BITS = 7
_MANTISSA_BITS = 10
_FRACTION_BITS = 53
N_BUCKETS = 1 << _BUCKET_BITS

SKETCH_DTYPE = np.dtype([("size", "<u4"), ("registers", "<u2", N_BUCKETS)])

# Fixed pseudo-random probe order for each bucket, used to fill empty buckets from non-empty ones.
_DENSIFICATION_ORDER = np.argsort(
    splitmix64_mix(np.arange(N_BUCKETS**2, dtype=np.uint64)).reshape(N_BUCKETS, -1),
    axis=0,
).astype(np.uint8)

# Upper bounds of the hash ranges with 0, 1, 2, ... leading zeros.
_LEVELS = 0.5 ** np.arange(32)


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, with offsets.

    A non-empty text with fewer than `size` words is padded to a single shingle.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(size - n_words, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    n_shingles = np.maximum(n_words + padding - size + 1, 0)
    hashes = shingle_hashes(padded, size)[
        concat_ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles)
    ]

    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = mark_run_starts(hashes)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def sketch_sets(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one `SKETCH_DTYPE` record per sorted set of hashes."""
    bucket_ids = offsets_to_parent_indices(offsets) * N_BUCKETS + (
        hashes >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(mark_run_starts(bucket_ids))
    fractions = (
        hashes[min_indices] << np.uint64(_BUCKET_BITS) >> np.uint64(64 - _FRACTION_BITS)
    ) | np.uint64(1)
    mantissas, exponents = np.frexp(fractions.astype(np.float64))
    leading_zeros = _FRACTION_BITS - exponents
    mantissa_bits = ((2 * mantissas - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1) * N_BUCKETS, dtype=np.uint16)
    registers[bucket_ids[min_indices]] = (
        leading_zeros + 1
    ) << _MANTISSA_BITS | mantissa_bits

    sketches = np.zeros(len(offsets) - 1, dtype=SKETCH_DTYPE)
    sketches["size"], sketches["registers"] = np.diff(offsets), registers.reshape(
        -1, N_BUCKETS
    )
    return sketches


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at `threshold` is at most `max_miss_rate`."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (n for n in widths if (1 - threshold**n) ** (N_BUCKETS // n) <= max_miss_rate),
        default=1,
    )


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Return a row of LSH band hashes per sketch. Each sketch must represent a non-empty set.

    Empty buckets are filled by densification so that short texts neither all collide nor lose bands (Shrivastava,
    "Optimal densification for fast and accurate minwise hashing").
    """
    registers = sketches["registers"]
    tagged_registers = registers | np.arange(N_BUCKETS, dtype=np.uint64) << np.uint64(
        16
    )
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in _DENSIFICATION_ORDER:
        tagged_registers[rows, buckets] = tagged_registers[
            rows, source_buckets[buckets]
        ]
        is_empty = registers[rows, source_buckets[buckets]] == 0
        rows, buckets = rows[is_empty], buckets[is_empty]
    bucket_hashes = splitmix64_mix(
        tagged_registers | np.arange(N_BUCKETS, dtype=np.uint64) << np.uint64(32)
    )
    n_bands = N_BUCKETS // width
    return (
        bucket_hashes[:, : n_bands * width]
        .reshape(-1, n_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def expected_collisions(
    query_size: np.ndarray, candidate_sizes: np.ndarray
) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. The mantissa divides each level into equal
    intervals, and two minimum hashes collide if they fall in the same interval.
    """
    query_rate = query_size / N_BUCKETS
    candidate_rates = candidate_sizes / N_BUCKETS
    rates = query_rate + candidate_rates
    level_probs = np.diff(np.exp(-rates[:, None] * _LEVELS), axis=1)
    return (
        N_BUCKETS
        * query_rate
        * candidate_rates
        / rates
        * (level_probs * _LEVELS[1:]).sum(axis=1)
        / (1 << _MANTISSA_BITS)
    )


def estimate_jaccard(
    query: np.void, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's collision-corrected Jaccard similarity to `query`, and the number of buckets used."""
    n_used = np.count_nonzero(candidates["registers"] | query["registers"], axis=1)
    n_equal = np.count_nonzero(
        candidates["registers"] == query["registers"], axis=1
    ) - (N_BUCKETS - n_used)
    return (
        n_equal - expected_collisions(query["size"], candidates["size"])
    ) / n_used, n_used
