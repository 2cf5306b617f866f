import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from footfall.llm import queries
from footfall.llm.lm_scoring import ModelSettings, cross_entropy_difference
from footfall.llm.tables import is_held_out, read_table
from tests.llm.samples import collect_by_id, make_documents, make_edge_case_documents


def brute_force_scores(texts, is_target, settings, limit=None):
    """Compute leave-one-out scores for all texts, or the first ``limit``, recounting n-grams each time."""
    tokenized = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
    target_counts = collections.Counter(
        word
        for words, in_target in zip(tokenized, is_target)
        if in_target
        for word in words
    )
    vocabulary = {
        word for word, count in target_counts.items() if count >= settings.min_count
    }
    padded = [
        ["$"] * (settings.order - 1)
        + [word if word in vocabulary else "?" for word in words]
        + ["$"]
        for words in tokenized
    ]
    ngrams = [
        list(zip(*[words[offset:] for offset in range(settings.order)]))
        for words in padded
    ]

    def cross_entropy(doc_id, corpus_ids, scale):
        train_ngrams = [
            ngram
            for other_id in corpus_ids
            if other_id != doc_id
            for ngram in ngrams[other_id]
        ]
        ngram_counts = collections.Counter(
            ngram[offset:] for ngram in train_ngrams for offset in range(settings.order)
        )
        context_counts = collections.Counter(
            ngram[offset:-1]
            for ngram in train_ngrams
            for offset in range(settings.order)
        )
        loss = 0
        for ngram in ngrams[doc_id]:
            probability = (scale * ngram_counts[ngram[-1:]] + 1) / (
                scale * len(train_ngrams) + len(vocabulary) + 2
            )
            for size in range(2, settings.order + 1):
                probability = (
                    scale * ngram_counts[ngram[-size:]] + settings.prior * probability
                )
                probability /= scale * context_counts[ngram[-size:-1]] + settings.prior
            loss -= math.log2(probability)
        return loss / len(ngrams[doc_id])

    target_ids = [i for i in range(len(texts)) if is_target[i]]
    scale = sum(len(ngrams[i]) for i in target_ids) / sum(map(len, ngrams))
    return [
        (
            len(doc_ngrams),
            cross_entropy(n, target_ids, 1),
            cross_entropy(n, range(len(texts)), scale),
        )
        for n, doc_ngrams in enumerate(ngrams[:limit])
    ]


@pytest.mark.parametrize(("order", "chunks_per_group"), [(2, 1000), (3, 1000), (3, 4)])
def test_losses_match_brute_force(spark, monkeypatch, order, chunks_per_group):
    monkeypatch.setattr("footfall.llm.lm_scoring._CHUNKS_PER_GROUP", chunks_per_group)
    monkeypatch.setattr("footfall.llm.lm_scoring.BATCH_BYTES", 300)
    rng = random.Random(order)
    settings = ModelSettings(order=order, prior=3.0)
    words = ["The", "the", "é", "b,", "!!", *[f"w{i}" for i in range(300)]]
    texts = [
        " ".join(rng.choices(words, [40] * 5 + [1] * 300, k=rng.randint(0, 30)))
        for _ in range(90)
    ]
    result = cross_entropy_difference(
        make_documents(spark, texts), col("doc_id") % 3 == 0, settings
    )
    actual = collect_by_id(
        result, "n_tokens", "target_bits", "background_bits", "score"
    )
    expected = brute_force_scores(texts, [i % 3 == 0 for i in range(90)], settings)
    assert np.allclose(
        [actual[n] for n in range(90)],
        [(*row, row[1] - row[2]) for row in expected],
        atol=1e-9,
    )


def test_words_beyond_broadcast_limit_remain_in_vocabulary(spark):
    texts = ["a a a a a a a a b b b b", "c c d d a b"]
    result = cross_entropy_difference(
        make_documents(spark, texts), lit(True), ModelSettings(max_words=3)
    )
    actual = collect_by_id(result, "n_tokens", "target_bits", "background_bits")
    assert np.allclose(
        [actual[0], actual[1]], brute_force_scores(texts, [True, True], ModelSettings())
    )


@pytest.mark.parametrize(
    ("order", "max_words", "chunks_per_group"), [(2, 20, 1000), (3, 0, 1000), (4, 8, 4)]
)
def test_small_broadcast_limit_does_not_change_scores(
    spark, as_if_huge, monkeypatch, order, max_words, chunks_per_group
):
    monkeypatch.setattr("footfall.llm.lm_scoring._CHUNKS_PER_GROUP", chunks_per_group)
    monkeypatch.setattr("footfall.llm.lm_scoring.BATCH_BYTES", 300)
    rng = random.Random(order)
    settings = ModelSettings(order=order, prior=3.0, max_words=max_words)
    words = [f"w{i}" for i in range(205)]
    texts = [
        " ".join(rng.choices(words, [20] * 5 + [1] * 200, k=rng.randint(0, 30)))
        for _ in range(90)
    ]
    # These texts produce chunks that contain no rare words.
    texts += ["w0 " * 200, "unseen " * 100, "w1 " * 200, ""]
    result = cross_entropy_difference(
        make_documents(spark, texts), col("doc_id") % 3 == 0, settings
    )
    actual = collect_by_id(result, "n_tokens", "target_bits", "background_bits")
    expected = brute_force_scores(
        texts, [i % 3 == 0 for i in range(len(texts))], settings
    )
    assert np.allclose(
        [actual[i] for i in range(len(texts))], expected, rtol=0, atol=1e-9
    )


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, medium_dir
):
    labels = read_table(spark, medium_dir, "labels")
    docs = read_table(spark, medium_dir, "documents").join(
        labels.where(~is_held_out()), "doc_id", "left"
    )
    rows = (
        cross_entropy_difference(docs, col("quality") == 1)
        .join(labels.where(is_held_out()), "doc_id")
        .collect()
    )
    high_quality_scores, low_quality_scores = (
        np.array([row.score for row in rows if row.quality == label])
        for label in (1, 0)
    )
    assert (high_quality_scores[:, None] < low_quality_scores).mean() > 0.75


def test_query_matches_brute_force(spark, tiny_dir):
    texts = collect_by_id(read_table(spark, tiny_dir, "documents"), "text")
    quality = collect_by_id(read_table(spark, tiny_dir, "labels"), "quality")
    actual = collect_by_id(
        queries.quality_entropy_scores(spark, tiny_dir),
        "n_tokens",
        "target_bits",
        "background_bits",
    )
    expected = brute_force_scores(
        list(texts.values()),
        [quality.get(doc_id) == 1 for doc_id in texts],
        ModelSettings(),
        20,
    )
    assert len(actual) == len(texts) and np.allclose(
        [actual[doc_id] for doc_id in texts][:20], expected
    )


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    rows = cross_entropy_difference(docs, col("lang") == "fr").collect()
    assert (
        len(rows) == 8
        and len(set(rows)) == 7
        and all(math.isfinite(row.score) for row in rows)
    )
    token_counts = {row.doc_id: row.n_tokens for row in rows}
    assert (
        token_counts[0] == token_counts[1] == token_counts[2] == 1
        and token_counts[3] > 200_000
    )
    assert set(
        collect_by_id(cross_entropy_difference(docs, lit(None)), "score").values()
    ) == {0}
    assert cross_entropy_difference(docs.limit(0), lit(True)).count() == 0
