"""Variable-byte encoding of unsigned 32-bit values, with lengths stored separately (Lemire et al., "Stream VByte").

A value takes one to four little-endian bytes of the data stream. One control byte holds the lengths of four values,
two bits each, least significant bits first. Every sequence is zero-padded to a multiple of four values, so encoded
sequences can be concatenated and split without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from airledger.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    flat_bytes,
    read_unaligned_ints,
    lengths_to_offsets,
    concat_ranges,
)

CODED_FIELDS = "n_tokens long, control binary, data binary"

# Lookup tables by control byte: the four lengths, start offsets, total length, and bit masks for 4-byte loads.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_TOTALS = _LENGTHS.sum(axis=1)
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_IS_STORED = _MASKS.view(np.uint8) > 0

_VALUES_PER_BATCH = 1 << 17


def _layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's offset in the control stream, and a mask of the non-padding positions."""
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    is_value = np.ones(4 * control_offsets[-1], dtype=bool)
    is_value[concat_ranges(4 * control_offsets[:-1] + counts, -counts % 4)] = False
    return control_offsets, is_value


def encode(values: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """Encode concatenated sequences, with lengths given by `counts`, into the `CODED_FIELDS` columns."""
    control_offsets, is_value = _layout(counts)
    padded = np.zeros(len(is_value), dtype="<u4")
    padded[is_value] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    data = padded.view(np.uint8).compress(_IS_STORED.take(control, axis=0).ravel())
    return {
        "n_tokens": pa.array(counts, pa.int64()),
        "control": to_binary_array(control, control_offsets),
        "data": to_binary_array(
            data, lengths_to_offsets(_TOTALS.take(control))[control_offsets]
        ),
    }


def decode(encoded: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Decode a batch with the `CODED_FIELDS` columns in slices, yielding each slice and its decoded values."""
    counts = encoded["n_tokens"].to_numpy()
    for row_slice in iter_bounded_slices(lengths_to_offsets(counts), _VALUES_PER_BATCH):
        control = flat_bytes(encoded["control"][row_slice])[0]
        data = flat_bytes(encoded["data"][row_slice])[0]
        starts = (
            lengths_to_offsets(_TOTALS.take(control))[:-1].repeat(4)
            + _STARTS.take(control, axis=0).ravel()
        )
        padded = (
            read_unaligned_ints(data, "<u4").take(starts)
            & _MASKS.take(control, axis=0).ravel()
        )
        yield encoded[row_slice], padded[_layout(counts[row_slice])[1]]
