"""Toxicity classification with a bag of subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2016).

Each character n-gram has an embedding. A text is represented by the mean of its n-gram embeddings and classified
by a linear softmax layer. Both are trained jointly in NumPy. The model generalizes to unseen misspellings of an
insult because they share most of their n-grams with the correct spelling.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length

from footfall.llm.arrays import element_row_indices, row_sums
from footfall.llm.batches import Columns, annotate_texts, iter_text_chunks
from footfall.llm.columns import unique_column_name, sanitize_text
from footfall.llm.sampling import sample_per_class, limit_bytes_per_class
from footfall.llm.subwords import SparseMatrix, count_subwords

_SIZES, _BITS = range(3, 6), 19
_CONTRAST = np.array([-1.0, 1.0])
_MIN_LEARNING_RATE_SCALE = 1e-4
_EPSILON = 1e-12


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits and hyperparameters.

    Only a few words make a text toxic and the rest are noise, so an embedding gets the full learning rate
    ``vector_rate`` only if its n-gram is specific to toxic texts, with a log-likelihood ratio of ``sure_evidence``.
    Below that, the rate decays with exponent ``caution``, which prevents overfitting to individual texts.
    """

    max_rows_per_class: int = 1_500
    max_bytes_per_class: int = 4 << 20
    dimensions: int = 8
    steps: int = 300
    vector_rate: float = 1.0
    softmax_rate: float = 0.05
    sure_evidence: float = 12.0
    caution: float = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding per n-gram bucket and a clean/toxic softmax layer. 16 MB with the default settings."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _softmax(
            _l1_normalize(_count_ngrams(texts)).times(self.embeddings) @ self.weights
            + self.bias
        )[:, 1]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on a size-limited sample of ``labels(doc_id, toxic)`` joined to ``docs(doc_id, text)``.

    Null labels, labels without a text, texts over the byte limit and duplicates are dropped. If either class
    has no examples, the model classifies every text as clean.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    sampled_labels = sample_per_class(
        labels, "toxic", col("doc_id"), settings.max_rows_per_class
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.where(
        octet_length("text").between(1, settings.max_bytes_per_class)
    ).distinct()
    sample = (
        limit_bytes_per_class(texts, "toxic", settings.max_bytes_per_class)
        .select("text", "toxic")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([("text", "ascending"), ("toxic", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add ``output_col`` with the probability that the full ``text`` is toxic, without a shuffle.

    Texts that are null, empty or have no words are scored from the softmax bias alone. Rows are processed
    independently, so null ids and duplicate rows need no special handling. Empty input returns no rows. Other
    columns are preserved unless their name collides with ``output_col``.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> Columns:
        return [ToxicityModel(**broadcast_params.value).scores(texts)]

    return annotate_texts(docs, f"`{output_col}` double", score_batch)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, leaving their columns unchanged."""
    score_col = unique_column_name(docs, "_toxicity")
    return (
        score_toxicity(docs, model, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )


def fit(
    texts: pa.Array, labels: np.ndarray, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit all parameters jointly with Adam, minimizing class-balanced cross-entropy."""
    embeddings = np.zeros((1 << _BITS, settings.dimensions), np.float32)
    if len(set(labels)) < 2:
        return ToxicityModel(
            embeddings, np.zeros((settings.dimensions, 2)), np.array([1.0, -1.0])
        )
    chunks = [
        (chunk.start, _count_ngrams(texts[chunk])) for chunk in iter_text_chunks(texts)
    ]
    lr_scale = (
        _toxicity_evidence(chunks, labels, settings.sure_evidence) ** settings.caution
    )
    trainable_buckets = np.flatnonzero(lr_scale > _MIN_LEARNING_RATE_SCALE)
    rows, buckets, frequencies = map(
        np.concatenate, zip(*[_trainable_entries(*chunk, lr_scale) for chunk in chunks])
    )
    columns = np.searchsorted(trainable_buckets, buckets)
    sample_weights = 0.5 / np.bincount(labels)[labels]

    rng = np.random.default_rng(0)
    vectors = (
        0.1
        * lr_scale[trainable_buckets, None]
        * rng.standard_normal((len(trainable_buckets), settings.dimensions))
    )
    weights = rng.standard_normal((settings.dimensions, 2))
    bias = np.zeros(2)
    vector_optimizer = _Adam(
        vectors, settings.vector_rate * lr_scale[trainable_buckets, None]
    )
    weight_optimizer = _Adam(weights, settings.softmax_rate)
    bias_optimizer = _Adam(bias, settings.softmax_rate)
    for _ in range(settings.steps):
        # With two classes only the logit difference matters, which avoids one pass per dimension.
        weight_diff = weights @ _CONTRAST
        margins = (
            np.bincount(
                rows, frequencies * (vectors @ weight_diff)[columns], len(labels)
            )
            + bias @ _CONTRAST
        )
        errors = sample_weights * (_softmax(np.outer(margins, [0, 1]))[:, 1] - labels)
        ngram_gradients = np.bincount(
            columns, frequencies * errors[rows], len(trainable_buckets)
        )
        weight_optimizer.step(np.outer(ngram_gradients @ vectors, _CONTRAST))
        vector_optimizer.step(np.outer(ngram_gradients, weight_diff))
        bias_optimizer.step(errors.sum() * _CONTRAST)
    embeddings[trainable_buckets] = vectors
    return ToxicityModel(embeddings, weights, bias)


def _trainable_entries(
    row_offset: int, counts: SparseMatrix, lr_scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, bucket and normalized frequency of each n-gram with a trainable embedding."""
    entries = np.flatnonzero(lr_scale.take(counts.buckets) > _MIN_LEARNING_RATE_SCALE)
    return (
        row_offset + element_row_indices(counts.bounds)[entries],
        counts.buckets[entries],
        _l1_normalize(counts).values[entries],
    )


def _toxicity_evidence(
    chunks: list[tuple[int, SparseMatrix]], labels: np.ndarray, llr_cap: float
) -> np.ndarray:
    """Score each bucket from 0 to 1 by the significance and strength of its association with toxic texts."""
    observed = np.full((2, 1 << _BITS), _EPSILON)
    doc_freq = np.zeros((2, 1 << _BITS), np.int64)
    for row_offset, counts in chunks:
        flat_indices = (
            labels[row_offset + element_row_indices(counts.bounds)] << _BITS
        ) + counts.buckets
        np.add.at(
            observed.ravel(), flat_indices, 1 + np.log(counts.values, dtype=np.float64)
        )
        np.add.at(doc_freq.ravel(), flat_indices, 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    clean_rate, toxic_rate = observed / observed.sum(axis=1, keepdims=True)
    association = (toxic_rate - clean_rate) / (toxic_rate + clean_rate)
    has_min_support = doc_freq[1] >= min(2, labels.sum())
    llr = (observed * np.log(observed / expected)).sum(axis=0) * (
        has_min_support & (association > 0)
    )
    return (
        (llr / np.clip(llr.max(), _EPSILON, llr_cap)).clip(0, 1) * association**2
    ).astype(np.float32)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single array in place."""

    def __init__(self, values: np.ndarray, learning_rate: np.ndarray | float):
        self.values, self.rate = values, learning_rate
        self.mean = self.square = self.steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        first_moment = self.mean / (1 - 0.9**self.steps)
        second_moment = self.square / (1 - 0.99**self.steps)
        self.values -= self.rate * first_moment / (np.sqrt(second_moment) + _EPSILON)


def _count_ngrams(texts: pa.Array) -> SparseMatrix:
    """Count each text's n-grams. Digits and ``@$*`` are word characters because they often substitute for letters."""
    return count_subwords(
        texts,
        _SIZES,
        _BITS,
        lambda character: character.isalnum() or character in "@$*",
    )


def _l1_normalize(counts: SparseMatrix) -> SparseMatrix:
    """Scale each row's values to sum to 1."""
    return replace(
        counts,
        values=counts.values / counts.per_entry(row_sums(counts.values, counts.bounds)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
