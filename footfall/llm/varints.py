"""Varint (unsigned LEB128) encoding for rows of non-negative integers: 7 data bits and a continuation bit per byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import to_binary_array, lengths_to_bounds, flatten_binary_array


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each row into a single binary value."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = lengths_to_bounds(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        remaining = np.flatnonzero(values > 0x7F)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[byte_offsets[1:] - 1] &= 0x7F
    return to_binary_array(data, byte_offsets[bounds])


def unpack(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint-encoded rows into a flat array of values and the row offsets."""
    data, byte_bounds = flatten_binary_array(rows.combine_chunks())
    last_positions = np.flatnonzero(data < 0x80)
    sizes = np.diff(last_positions, prepend=-1)
    values = data[last_positions].astype(np.int64)
    for offset in range(1, sizes.max(initial=0)):
        remaining = np.flatnonzero(sizes > offset)
        values[remaining] = (values[remaining] << 7) | (
            data[last_positions[remaining] - offset] & 0x7F
        )
    return values, np.searchsorted(last_positions, byte_bounds)
