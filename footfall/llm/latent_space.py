"""A latent semantic space spanned by the leading right singular vectors of a passage TF-IDF matrix.

The matrix ``A`` has one row per corpus passage and is never materialized. It is decomposed by randomised SVD (Halko,
Martinsson and Tropp, 2011): tasks sum their passages' contributions to ``A'A`` times a thin random matrix, and the
resulting small sketch is factorised with the Nystroem method, which needs no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    lengths_to_bounds,
    element_row_indices,
    concat_ranges,
    run_bounds,
)
from footfall.llm.batches import aggregate_texts
from footfall.llm.words import Words, split_terms

# Number of hash buckets for words. Bucket 0 is reserved for padding.
_BUCKETS = 1 << 19
_OVERSAMPLING = 16
_ROWS_PER_BATCH = 2048
_GROUP_SIZE = 16


@dataclass(frozen=True)
class LatentSpaceSettings:
    """Size settings for the latent space.

    The vocabulary consists of all query words plus the ``corpus_terms`` most frequent corpus words, which let
    paraphrases map to nearby vectors. Terms beyond ``max_terms`` share columns, so anything broadcast or collected is
    at most ``max_terms`` by ``dimensions``. Each power iteration improves accuracy at the cost of one more pass.
    """

    dimensions: int = 128
    passage_words: int = 48
    corpus_terms: int = 1_000
    max_terms: int = 30_000
    power_iterations: int = 0


@dataclass(frozen=True)
class Passages:
    """Word windows, each with its ``text`` index, ``first`` word offset, and a row of ``buckets`` and ``counts``."""

    text: np.ndarray
    first: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """A fitted space with an ``idf`` and ``term`` id per bucket and a ``basis`` row per term. Term 0 is ignored."""

    idf: np.ndarray
    term: np.ndarray
    basis: np.ndarray

    def weights(self, passages: Passages) -> np.ndarray:
        """Return TF-IDF weights, using square-root term frequencies."""
        return np.sqrt(passages.counts) * self.idf.take(passages.buckets)

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's TF-IDF vector into the latent space."""
        return _weighted_sums(
            self.basis, self.term.take(passages.buckets), self.weights(passages)
        )


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes & (_BUCKETS - 1), 1).astype(np.int32)


def split_passages(words: Words, size: int, stride: int) -> Passages:
    """Split each text into passages of ``size`` words every ``stride`` words, aligning the last one with its end."""
    lengths = np.diff(words.bounds)
    max_offsets = np.maximum(lengths - size, 0)
    passages_per_text = np.where(lengths > 0, -(-max_offsets // stride) + 1, 0)
    text_idx = element_row_indices(lengths_to_bounds(passages_per_text))
    starts = words.bounds[text_idx] + np.minimum(
        stride * concat_ranges(0, passages_per_text), max_offsets[text_idx]
    )

    buckets = sliding_window_view(np.pad(word_buckets(words.hashes), (0, size)), size)[
        starts
    ]
    short_rows = np.flatnonzero(lengths[text_idx] < size)
    buckets[short_rows] *= np.arange(size) < lengths[text_idx[short_rows], None]
    buckets.sort(axis=1)
    # Store a repeated word's total count at its first position in the row.
    is_first = np.ones(buckets.shape, bool)
    np.not_equal(buckets[:, 1:], buckets[:, :-1], out=is_first[:, 1:])
    positions = np.flatnonzero(is_first)
    counts = np.zeros(buckets.shape, np.float32)
    counts.ravel()[positions] = np.diff(positions, append=buckets.size)
    return Passages(text_idx, starts, buckets, counts)


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    settings: LatentSpaceSettings = LatentSpaceSettings(),
) -> LatentSpace:
    """Fit a latent space to all passages of ``corpus(text)`` and ``queries(text)``, scanning the corpus twice.

    The queries get the same total weight as the corpus, since a small query set would otherwise have no influence.
    """
    datasets = corpus, queries
    frequencies = [
        _passage_frequencies(texts, settings.passage_words) for texts in datasets
    ]
    idf = np.log((2 + sum(frequencies)[0]) / (1 + sum(frequencies))).astype(np.float32)
    idf[0] = 0
    term_ids = _assign_term_ids(*frequencies, settings)

    random_matrix = np.random.default_rng(0).standard_normal(
        (term_ids.max() + 1, settings.dimensions + _OVERSAMPLING)
    )
    sketch = random_matrix
    for _ in range(1 + settings.power_iterations):
        probe = LatentSpace(
            idf, term_ids, _prepend_padding_term(np.linalg.qr(sketch[1:])[0])
        )
        sketch = sum(
            _gram_times_basis(texts, probe, settings.passage_words).astype(np.float64)
            / max(1, counts[0])
            for texts, counts in zip(datasets, frequencies)
        )
    eigenvectors = _nystroem_vectors(probe.basis[1:], sketch[1:])
    return replace(
        probe, basis=_prepend_padding_term(eigenvectors[:, : settings.dimensions])
    )


def _passage_frequencies(texts: DataFrame, passage_size: int) -> np.ndarray:
    """Count the passages that contain each bucket. Index 0 holds the total passage count."""

    def accumulate(acc: np.ndarray, chunk: pa.Array) -> None:
        passages = split_passages(split_terms(chunk), passage_size, passage_size)
        np.add.at(
            acc, passages.buckets[(passages.counts > 0) & (passages.buckets > 0)], 1
        )
        acc[0] += len(passages.text)

    return aggregate_texts(texts, [_BUCKETS], np.int64, accumulate)


def _assign_term_ids(
    corpus_counts: np.ndarray, query_counts: np.ndarray, settings: LatentSpaceSettings
) -> np.ndarray:
    most_frequent_first = 1 + np.argsort(-corpus_counts[1:], kind="stable")
    in_vocabulary = query_counts[most_frequent_first] > 0
    in_vocabulary[
        : min(settings.corpus_terms, np.count_nonzero(corpus_counts[1:])) or 1
    ] = True
    term_ids = np.zeros(_BUCKETS, np.min_scalar_type(settings.max_terms))
    term_ids[most_frequent_first[in_vocabulary]] = (
        1 + np.arange(in_vocabulary.sum()) % settings.max_terms
    )
    return term_ids


def _gram_times_basis(
    texts: DataFrame, space: LatentSpace, passage_size: int
) -> np.ndarray:
    """Compute ``A'A`` times the basis, where the rows of ``A`` are the passages' L2-normalised TF-IDF vectors."""
    space_bc = texts.sparkSession.sparkContext.broadcast(vars(space))

    def accumulate(acc: np.ndarray, chunk: pa.Array) -> None:
        probe = LatentSpace(**space_bc.value)
        passages = split_passages(split_terms(chunk), passage_size, passage_size)
        terms = probe.term.take(passages.buckets)
        weights = probe.weights(passages)
        weights /= np.linalg.norm(weights, axis=1, keepdims=True)
        _add_to_terms(acc, terms, weights, _weighted_sums(probe.basis, terms, weights))

    return aggregate_texts(
        texts, space.basis.shape, np.float32, accumulate, chunk_bytes=1 << 20
    )


def _add_to_terms(
    acc: np.ndarray, terms: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> None:
    """Accumulate ``A' @ vectors`` into ``acc`` by adding each passage's weighted vector to the rows of its terms."""
    entries = np.flatnonzero((terms > 0) & (weights > 0))
    entries = entries[np.argsort(terms.ravel()[entries], kind="stable")]
    term_bounds = run_bounds(terms.ravel()[entries])
    # Pack each term's entries into rows of a padded matrix, so they can be summed the same way as passages.
    group_bounds = lengths_to_bounds(-(-np.diff(term_bounds) // _GROUP_SIZE))
    positions = concat_ranges(_GROUP_SIZE * group_bounds[:-1], np.diff(term_bounds))
    passage_idx = np.zeros((group_bounds[-1], _GROUP_SIZE), np.int64)
    padded_weights = np.zeros((group_bounds[-1], _GROUP_SIZE), np.float32)
    passage_idx.ravel()[positions], padded_weights.ravel()[positions] = (
        entries // terms.shape[1],
        weights.ravel()[entries],
    )
    sums = _weighted_sums(vectors, passage_idx, padded_weights)
    for run in np.flatnonzero(np.diff(group_bounds) > 1).tolist():
        sums[group_bounds[run]] = sums[group_bounds[run] : group_bounds[run + 1]].sum(
            axis=0
        )
    acc[terms.ravel()[entries[term_bounds[:-1]]]] += sums[group_bounds[:-1]]


def _weighted_sums(
    matrix: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the ``matrix`` rows selected by each row of ``indices``, in cache-sized batches."""
    sums = np.empty((len(indices), 1, matrix.shape[1]), np.float32)
    batch_size = max(1, _ROWS_PER_BATCH // indices.shape[1])
    for start in range(0, len(indices), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            weights[batch, None, :],
            matrix.take(indices[batch], axis=0),
            out=sums[batch],
        )
    return sums[:, 0]


def _nystroem_vectors(probe: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Approximate the leading eigenvectors of a Gram matrix ``G`` from ``sketch = G @ probe``."""
    eigenvalues, eigenvectors = np.linalg.eigh(probe.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    return np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )[0]


def _prepend_padding_term(rows: Sequence) -> np.ndarray:
    return np.ascontiguousarray(np.pad(rows, [(1, 0), (0, 0)]), np.float32)
