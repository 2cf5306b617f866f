import collections
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from footfall.llm import subwords, varints
from footfall.llm.arrays import lengths_to_bounds
from footfall.llm.batches import aggregate_texts
from footfall.llm.sampling import sample_per_class, limit_bytes_per_class
from footfall.llm.words import split_on_whitespace, split_terms
from tests.llm.samples import make_documents

quick_settings = settings(max_examples=100, deadline=None, database=None)
texts_strategy = st.lists(
    st.text("ab \n\x0b\x1cÉé,\x00漢🙂", max_size=40), min_size=1, max_size=5
)


def to_word_lists(words):
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@quick_settings
@given(texts_strategy)
def test_whitespace_split_hashes_match_iff_words_match(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    assert to_word_lists(words) == [re.findall("[^ \t-\r]+", text) for text in texts]
    flat_words = sum(to_word_lists(words), [])
    assert (
        len(set(flat_words))
        == len(set(words.hashes))
        == len(set(zip(flat_words, words.hashes)))
    )


def test_terms_are_lowercased_and_split_on_punctuation():
    texts = pa.array(["“Élan”—VITAL, 42x!!", "", "漢字ok"])
    assert to_word_lists(split_terms(texts)) == [
        ["élan", "vital", "42x"],
        [],
        ["漢", "字", "ok"],
    ]
    assert to_word_lists(split_terms(texts, keep_symbols=True))[0] == [
        "“",
        "élan",
        "”—",
        "vital",
        ",",
        "42x",
        "!!",
    ]


def test_subword_counts_match_per_word_ngrams_across_windows(monkeypatch):
    texts = ["Banana, banana a", "", "é 12 nab"]
    expected = [
        collections.Counter(
            f" {word} "[start : start + size]
            for word in re.findall(r"[^\W\d]+", text.lower())
            for size in (1, 2, 3)
            for start in range(len(word) + 3 - size)
        )
        for text in texts
    ]
    for window in (1000, 5):
        monkeypatch.setattr(subwords, "_WINDOW", window)
        bags = subwords.count_subwords(pa.array(texts), range(1, 4), 20, str.isalpha)
        actual = [sorted(row) for row in np.split(bags.values, bags.bounds[1:-1])]
        assert actual == [
            sorted(count for ngram, count in ngram_counts.items() if ngram != " ")
            for ngram_counts in expected
        ]


@quick_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)), min_size=1))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    bounds = lengths_to_bounds([len(row) for row in rows])
    unpacked = varints.unpack(pa.chunked_array([varints.pack(values, bounds)]))
    assert [part.tolist() for part in unpacked] == [values.tolist(), bounds.tolist()]


def test_two_level_aggregation_includes_every_text(spark, monkeypatch):
    monkeypatch.setattr("footfall.llm.batches._MIN_BLOCK_BYTES", 32)
    docs = make_documents(spark, ["x" * (i % 7) for i in range(70)])
    length_counts = aggregate_texts(
        docs,
        [7],
        np.int64,
        lambda acc, texts: np.add.at(acc, list(map(len, texts.to_pylist())), 1),
    )
    assert length_counts.tolist() == [10] * 7


def test_stratified_sample_respects_limits_and_keeps_all_minority_rows(spark):
    kind_expr = "if(id < 10, 'rare', if(id < 20, NULL, 'common')) AS kind"
    df = spark.range(5000).selectExpr("id", kind_expr, "'abcd' AS text")
    sample = sample_per_class(df.union(df.limit(5)), "kind", col("id"), 100)
    assert dict(sample.groupBy("kind").count().collect()) == {"rare": 10, "common": 100}
    assert dict(
        limit_bytes_per_class(sample, "kind", 200).groupBy("kind").count().collect()
    ) == {"rare": 10, "common": 50}
