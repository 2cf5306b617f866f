"""Hashed character n-gram features for the toxicity and language models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import lengths_to_bounds, run_bounds

# Long texts are processed in windows of this many characters.
_WINDOW = 1 << 20


@dataclass(frozen=True)
class SparseMatrix:
    """A CSR matrix in which row ``i`` is the ``bounds[i]:bounds[i + 1]`` slice of ``buckets`` and ``values``."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @staticmethod
    def stacked(matrices: Sequence[SparseMatrix]) -> SparseMatrix:
        return SparseMatrix(
            lengths_to_bounds(
                np.concatenate([np.diff(matrix.bounds) for matrix in matrices])
            ),
            np.concatenate([matrix.buckets for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per bucket."""
        product = np.zeros((len(self.bounds) - 1, matrix.shape[1]), matrix.dtype)
        for row, start, end in zip(
            product, self.bounds[:-1].tolist(), self.bounds[1:].tolist()
        ):
            row[:] = self.values[start:end] @ matrix.take(
                self.buckets[start:end], axis=0
            )
        return product


def count_subwords(
    texts: pa.Array,
    ngram_sizes: range,
    hash_bits: int,
    is_word_char: Callable[[str], bool],
) -> SparseMatrix:
    """Count the character n-grams of each text's lowercased words, hashed into ``2 ** hash_bits`` buckets.

    A word is a sequence of characters that satisfy ``is_word_char``, padded at each end with a boundary marker
    that counts as one character. A text without words produces an empty row.
    """
    lowered = [f" {text.lower()}" for text in texts.to_pylist()]
    characters = "".join(lowered)
    key_type = np.uint32 if (len(lowered) + 1) << hash_bits < 1 << 32 else np.uint64
    base_keys = np.arange(len(lowered) + 1, dtype=key_type) << hash_bits
    text_bounds = lengths_to_bounds([len(text) for text in lowered])

    keys, counts = [], []
    for start in range(0, len(characters), _WINDOW):
        end = min(start + _WINDOW, len(characters))
        window = characters[start : end + ngram_sizes[-1]].ljust(
            end - start + ngram_sizes[-1]
        )
        text_keys = np.repeat(base_keys[:-1], np.diff(np.clip(text_bounds, start, end)))
        ngram_keys = (
            _ngram_buckets(window, ngram_sizes, hash_bits, is_word_char) | text_keys
        ).ravel()
        ngram_keys.sort()
        runs = run_bounds(ngram_keys)
        keys.append(ngram_keys[runs[:-1]])
        counts.append(np.diff(runs))
    is_single_window = len(keys) == 1
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    if not is_single_window:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)

    buckets = (keys & ((1 << hash_bits) - 1)).astype(np.int32)
    is_valid = buckets > 0
    return SparseMatrix(
        np.searchsorted(keys[is_valid], base_keys),
        buckets[is_valid],
        counts[is_valid].astype(np.float32),
    )


def _ngram_buckets(
    window: str, ngram_sizes: range, hash_bits: int, is_word_char: Callable[[str], bool]
) -> np.ndarray:
    """Return the hash bucket for each n-gram size and position, or 0 where no n-gram starts.

    The last ``ngram_sizes[-1]`` characters of the window are lookahead only; no n-grams start there.
    """
    codepoints = np.frombuffer(window.encode("utf-32-le"), np.uint32)
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup = np.zeros(unique_codepoints[-1] + 1, np.uint32)
    lookup[unique_codepoints] = [
        codepoint if is_word_char(chr(codepoint)) else 0
        for codepoint in unique_codepoints
    ]
    codepoints = lookup.take(codepoints)
    is_letter = codepoints > 0
    n_positions = len(codepoints) - ngram_sizes[-1]

    buckets = np.empty((len(ngram_sizes), n_positions), np.uint32)
    hashes = np.full(n_positions, 0x811C9DC5, np.uint32)
    is_valid = is_letter[:n_positions]
    for size in range(1, ngram_sizes[-1] + 1):
        hashes ^= hashes >> 15
        hashes += codepoints[size - 1 :][:n_positions]
        hashes *= 0x9E3779B1
        # Only the first and last characters may be boundary markers, and a bigram may contain at most one.
        if size == 2:
            is_valid = is_valid | is_letter[1:][:n_positions]
        elif size > 2:
            is_valid = is_valid & is_letter[size - 2 :][:n_positions]
        if size in ngram_sizes:
            np.multiply(
                np.maximum(hashes >> (32 - hash_bits), 1),
                is_valid,
                out=buckets[ngram_sizes.index(size)],
            )
    return buckets
