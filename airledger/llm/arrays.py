"""NumPy views of Arrow data and hashing utilities shared by the text operators.

Variable-length sequences are stored as a flat array with `offsets`: sequence i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges `start, start + step, ...` with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def iter_bounded_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield consecutive slices of sequences with at most `max_values` values. A longer sequence gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of a list array. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def read_unaligned_ints(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, dtype=np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    mixed = values + _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine_fn: Callable, current_width: int = 1
) -> np.ndarray:
    """Reduce sliding windows of `width` positions by doubling. Each value already covers `current_width` positions."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine_fn(values[:-step], values[step:])
        current_width += step
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of bytes."""
    chunks = read_unaligned_ints(data, "<u8")
    hashes = splitmix64_mix(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    positions = concat_ranges(starts[long_spans] + 8, n_tail_chunks, 8)
    bytes_left = (
        np.repeat(starts[long_spans] + lengths[long_spans], n_tail_chunks) - positions
    )
    tail_hashes = splitmix64_mix(
        (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
        + bytes_left.astype(np.uint64) * _HASH_MULTIPLIER
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
