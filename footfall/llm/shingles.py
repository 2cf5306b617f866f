"""Near-duplicate matching based on the Jaccard similarity of word shingle sets."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import lengths_to_bounds, concat_ranges
from footfall.llm.words import split_on_whitespace


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size and minimum Jaccard similarity (``percent``) for two texts to be near duplicates.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A shingle is ``words`` consecutive words, or
    the whole text if it is shorter. A text without words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 75

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's exact shingle set, without hashing."""
        words = text.lower().split()
        return set(
            zip(*[words[offset:] for offset in range(min(self.words, len(words)))])
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, and the row offsets."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - self.words, 0) + 1, 0
        )
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        bounds = lengths_to_bounds(shingle_counts)
        hashes = words.run_hashes(
            starts,
            starts + np.repeat(np.minimum(word_counts, self.words), shingle_counts),
        )
        for start, end in itertools.pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:-1])
        is_first[bounds] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)
