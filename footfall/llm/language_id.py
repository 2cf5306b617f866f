"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector over its character n-grams. Each language has several centroids,
fitted by spherical k-means, so that prose, lists and all-caps text need not share one. A text is assigned the
language of the most similar centroid by cosine, unless it is further away than that language's training texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.llm.arrays import row_sums
from footfall.llm.batches import (
    Columns,
    Layout,
    annotate_texts,
    aggregate_texts,
    iter_text_chunks,
)
from footfall.llm.columns import sanitize_text
from footfall.llm.sampling import sample_per_class, limit_bytes_per_class
from footfall.llm.subwords import SparseMatrix, count_subwords

UNDETERMINED = "und"

_SIZES, _BITS = range(1, 4), 16
_KMEANS_STEPS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one ``centroids`` column and one maximum cosine distance per entry of ``languages``.

    Each centroid takes 256 KB, and the number of languages is bounded by ``sampling.MAX_CLASSES``.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    radius_quantile: float = 0.995,
    max_rows_per_language: int = 2_000,
    max_bytes_per_language: int = 8 << 20,
) -> LanguageModel:
    """Train on the rows of ``docs(text, lang)`` that have a language label and at least one letter.

    Document frequencies are computed over all those rows. Each language's centroids are fitted in a separate task,
    on a deduplicated sample capped by the row and byte limits. Its radius is the ``radius_quantile`` quantile of
    that sample's distances to the nearest centroid.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).select(
        "lang", "text"
    )

    def count_documents(frequencies: np.ndarray, texts: pa.Array) -> None:
        frequencies += np.bincount(
            _count_ngrams(texts).buckets, minlength=len(frequencies)
        )
        # No n-gram hashes to bucket 0, so it holds the total document count.
        frequencies[0] += len(texts)

    frequencies = aggregate_texts(labelled, [1 << _BITS], np.int64, count_documents)
    idf = (1 + np.log((1 + frequencies[0]) / (1 + frequencies))).astype(np.float32)
    schema = Layout("lang string, centroid binary, radius double")

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"].combine_chunks()
        vectors = SparseMatrix.stacked(
            [_tfidf_vectors(texts[chunk], idf) for chunk in iter_text_chunks(texts)]
        )
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        radius = np.quantile(
            1 - vectors.times(centroids).max(axis=1), radius_quantile, method="higher"
        )
        rows = [
            (sample["lang"][0].as_py(), centroid.tobytes(), float(radius))
            for centroid in centroids.T
        ]
        return schema.table(list(zip(*rows)))

    sample = sample_per_class(labelled, "lang", col("text"), max_rows_per_language)
    sample = limit_bytes_per_class(sample, "lang", max_bytes_per_language).withColumn(
        "text", sanitize_text()
    )
    centroid_rows = sorted(
        sample.groupBy("lang").applyInArrow(fit_centroids, schema.spark).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, 1 << _BITS)
    radii = np.array([row.radius for row in centroid_rows])
    return LanguageModel(
        idf,
        [row.lang for row in centroid_rows],
        np.ascontiguousarray(centroids.T),
        radii,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, its cosine ``score`` and ``accepted_lang``, based only on each row's full ``text``.

    ``accepted_lang`` is the nearest language, or ``und`` if the text is outside that language's radius, as
    happens for languages not seen in training. No shuffle is required.

    Null texts and texts without letters get ``und`` in both columns and a score of 0, as does every text if the
    training set was empty. Ties go to the language that sorts first. Rows are classified independently, so null ids
    and duplicate rows get no special treatment, and empty input returns no rows. Other columns pass through, unless
    they have the same name as a result column.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = "nearest_lang string, score double, accepted_lang string"
    return annotate_texts(
        docs, schema, lambda texts: _classify(texts, LanguageModel(**model_bc.value))
    )


def _classify(texts: pa.Array, model: LanguageModel) -> Columns:
    vectors = _tfidf_vectors(texts, model.idf)
    # Append a sentinel centroid with cosine 0 to represent an undetermined language.
    cosines = np.pad(vectors.times(model.centroids), [(0, 0), (0, 1)])
    nearest = np.where(np.diff(vectors.bounds) > 0, cosines.argmax(axis=1), -1)
    scores = cosines.max(axis=1)
    within_radius = 1 - scores <= np.append(model.radii, 0)[nearest]
    labels = np.array([*model.languages, UNDETERMINED], object)
    return (
        labels[nearest],
        scores.clip(0, 1).astype(np.float64),
        labels[np.where(within_radius, nearest, -1)],
    )


def _count_ngrams(texts: pa.Array) -> SparseMatrix:
    return count_subwords(texts, _SIZES, _BITS, str.isalpha)


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> SparseMatrix:
    """Return L2-normalised TF-IDF vectors, using square-root term frequencies."""
    counts = _count_ngrams(texts)
    weights = np.sqrt(counts.values) * idf.take(counts.buckets)
    return replace(
        counts,
        values=weights / counts.per_entry(np.sqrt(row_sums(weights**2, counts.bounds))),
    )


def _spherical_kmeans(vectors: SparseMatrix, k: int) -> np.ndarray:
    """Return up to ``k`` unit centroids as columns. The vectors are in random order, so the first ``k`` are the seeds."""
    row_idx = np.arange(len(vectors.bounds) - 1)
    assignments = np.minimum(row_idx, k - 1)
    weights = vectors.values * vectors.per_entry(row_idx < k)
    for _ in range(_KMEANS_STEPS):
        flat_idx = vectors.buckets * k + vectors.per_entry(assignments)
        sums = np.bincount(flat_idx, weights, minlength=k << _BITS).reshape(-1, k)[
            :, np.unique(assignments)
        ]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0).clip(1e-12), np.float32
        )
        assignments = vectors.times(centroids).argmax(axis=1)
        weights = vectors.values
    return centroids
