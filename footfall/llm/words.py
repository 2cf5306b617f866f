"""Vectorized tokenization and word hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    lengths_to_bounds,
    flatten_binary_array,
    splitmix64,
    concat_ranges,
    row_sums,
)

_BLANK, _LETTER, _SYMBOL, _IDEOGRAPH = range(4)

# Masks that select the first 0 to 8 bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _char_class(character: str) -> int:
    if character.isspace():
        return _BLANK
    if unicodedata.category(character)[0] not in "LMN":
        return _SYMBOL
    return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER


_ASCII_CHAR_CLASSES = bytes(
    _char_class(chr(code)) if code < 128 else _LETTER for code in range(256)
)
_WHITESPACE_CHAR_CLASSES = bytes(
    _BLANK if bytes([code]).isspace() else _LETTER for code in range(256)
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text ``i`` starts at word ``bounds[i]`` and at byte ``offsets[i]`` of ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def run_hashes(
        self, start_idx: np.ndarray, end_idx: np.ndarray, base: int = 0x9E3779B97F4A7C15
    ) -> np.ndarray:
        """Return a polynomial hash of each word span ``[start_idx, end_idx)``. ``base`` must be odd."""
        powers = np.cumprod(np.full(len(self.hashes), base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.hashes), pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        return splitmix64(
            (prefix_sums[end_idx] - prefix_sums[start_idx]) * inverse_powers[start_idx]
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, without normalizing the text."""
    data, offsets = flatten_binary_array(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_WHITESPACE_CHAR_CLASSES), np.uint8
    )
    return _split_by_char_class(data, offsets, char_classes, also_at=offsets)


def split_terms(texts: pa.Array, keep_symbols: bool = False) -> Words:
    """Tokenize into lowercase alphanumeric runs, plus runs of symbols if ``keep_symbols`` is set.

    In scripts written without spaces, each wide character is a separate token.
    """
    data, offsets = flatten_binary_array(pc.utf8_lower(texts))
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    class_lookup = np.bincount(code_points)
    class_lookup[np.flatnonzero(class_lookup)] = [
        _char_class(chr(code)) for code in np.flatnonzero(class_lookup)
    ]
    is_lead_byte = data[non_ascii_idx] >= 0xC0
    char_classes[non_ascii_idx] = class_lookup[code_points][np.cumsum(is_lead_byte) - 1]
    if not keep_symbols:
        char_classes *= char_classes != _SYMBOL
    ideograph_starts = non_ascii_idx[
        is_lead_byte & (char_classes[non_ascii_idx] == _IDEOGRAPH)
    ]
    return _split_by_char_class(
        data, offsets, char_classes, also_at=np.concatenate([offsets, ideograph_starts])
    )


def _split_by_char_class(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray, also_at: np.ndarray
) -> Words:
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
    is_boundary[also_at] = True
    boundaries = np.flatnonzero(is_boundary)
    non_blank_idx = np.flatnonzero(char_classes[boundaries[:-1]] != _BLANK)
    starts = boundaries[non_blank_idx]
    ends = boundaries[non_blank_idx + 1]
    return Words(
        data,
        offsets,
        starts,
        ends,
        _hash_bytes(data, starts, ends),
        np.searchsorted(starts, offsets),
    )


def _hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, processed in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])

    long_word_idx = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_block_counts)
    offset = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = splitmix64(
        blocks[starts[word_idx] + offset]
        & _BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    )
    hashes[long_word_idx] += row_sums(
        splitmix64(tail_hashes + offset.view(np.uint64)),
        lengths_to_bounds(tail_block_counts),
    )
    return hashes + lengths.view(np.uint64)
