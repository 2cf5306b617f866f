import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.decontamination import LeakRules, lcs_lengths, drop_leaks, find_leaks
from footfall.llm.latent_space import (
    LatentSpaceSettings,
    split_passages,
    fit_latent_space,
)
from footfall.llm.tables import read_table
from footfall.llm.words import split_terms
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())


def collect_leaked_items(result):
    return {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in collect_by_id(result, "leaks").items()
    }


def normalize_text(text):
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def test_benchmark_leaks_match_brute_force_search(spark, small_dir):
    items = sorted(
        (row.item_id, normalize_text(row.text))
        for row in read_table(spark, small_dir, "benchmark").collect()
    )
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in collect_by_id(
            read_table(spark, small_dir, "documents"), "text"
        ).items()
    }
    expected = {
        doc_id: [item_id for item_id, item_text in items if item_text in text]
        for doc_id, text in texts.items()
    }
    assert (
        any(expected.values())
        and collect_leaked_items(queries.benchmark_leaks(spark, small_dir)) == expected
    )


def test_detects_paraphrased_items_with_single_or_multiple_blocks(
    spark, tiny_dir, medium_dir
):
    items = read_table(spark, medium_dir, "benchmark")
    rng = random.Random(1)
    tokenized_docs = [
        row.text.split() for row in read_table(spark, tiny_dir, "documents").collect()
    ]
    texts = []
    for item, doc_words in zip(items.collect(), tokenized_docs):
        # Apply a deletion, substitution or insertion to about 20% of the words.
        edits = ["", rng.choice(doc_words), f"{{}} {rng.choice(doc_words)}"]
        item_words = item.text.split()
        paraphrase = [
            rng.choice(edits).replace("{}", word) if rng.random() < 0.2 else word
            for word in item_words
        ]
        texts.append(
            (
                item.item_id,
                " ".join(
                    [*doc_words[:40], " ".join(paraphrase).title(), *doc_words[40:]]
                ),
            )
        )
    detected = collect_leaked_items(find_leaks(make_documents(spark, texts), items))
    assert np.mean([item_id in leaks for item_id, leaks in detected.items()]) > 0.97
    assert (
        collect_leaked_items(
            find_leaks(make_documents(spark, texts), items, block_bytes=20_000)
        )
        == detected
    )


def test_cosine_search_has_high_recall_against_exhaustive_search(spark, tiny_dir):
    items = read_table(spark, tiny_dir, "benchmark")
    rng = random.Random(2)
    filler = " ".join(
        collect_by_id(read_table(spark, tiny_dir, "documents"), "text").values()
    ).split()
    texts = []
    for item in items.collect() * 3:
        paraphrase = [
            rng.choice(filler) if rng.random() < 0.35 else word
            for word in item.text.split()
        ]
        texts.append(
            " ".join(
                [*rng.choices(filler, k=rng.randint(0, 60)), *paraphrase, *filler[:30]]
            )
        )
    docs = make_documents(spark, texts)
    space_settings = LatentSpaceSettings(dimensions=32)
    exhaustive_rules = LeakRules(candidate_share=-1e9, min_cosine=-2)
    expected, actual = (
        collect_leaked_items(find_leaks(docs, items, rules, space_settings))
        for rules in (exhaustive_rules, LeakRules())
    )
    recalled = [actual[doc_id] == leaks for doc_id, leaks in expected.items() if leaks]
    assert len(recalled) > 60 and np.mean(recalled) >= 0.9


def test_loose_paraphrase_is_a_leak_only_if_answer_is_present(spark):
    question = generate_text("question", 30).split()
    # Swapping the halves keeps every word, but the longest common subsequence covers only half of them.
    paraphrase = " ".join(question[15:] + question[:15])
    texts = [
        f"{generate_text(1)} {paraphrase} {answer} {generate_text(2)}"
        for answer in ("Forty-two apples!", "seven pears")
    ]
    result = find_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, [(7, " ".join(question), "forty two apples")]),
    )
    leaks = collect_by_id(result, "leaks")
    assert [(leak.item_id, leak.lcs_share, leak.answer_found) for leak in leaks[0]] == [
        (7, 0.5, True)
    ]
    assert leaks[1] == []


def test_detects_excerpts_of_long_items(spark):
    item_words = generate_text("long item", 300).split()
    excerpts = [
        item_words[:100],
        item_words[131:171],
        item_words[-30:],
        ["other" if i % 5 == 0 else word for i, word in enumerate(item_words[100:200])],
        [*item_words[:100], generate_text(3, 1000), *item_words],
        # A short phrase and a shuffled excerpt must not be flagged as leaks.
        item_words[48:63],
        random.Random(3).sample(item_words[:100], 100),
    ]
    docs = make_documents(
        spark,
        [
            f"{generate_text(1)} {' '.join(excerpt)} {generate_text(2)}"
            for excerpt in excerpts
        ],
    )
    items = make_benchmark(
        spark,
        [
            (6, generate_text("unseen", 70), None),
            (7, " ".join(item_words), None),
            (8, generate_text(8, 70), None),
        ],
    )
    leaks = collect_by_id(find_leaks(docs, items), "leaks")
    actual = [
        [(leak.item_id, leak.lcs_share, leak.answer_found) for leak in leaks[doc_id]]
        for doc_id in range(7)
    ]
    expected_matches = [(100, False), (40, False), (30, True), (80, False), (300, True)]
    assert actual == [
        *[
            [(7, lcs_length / 300, has_answer)]
            for lcs_length, has_answer in expected_matches
        ],
        [],
        [],
    ]
    assert set(collect_by_id(drop_leaks(docs, items), "text")) == {5, 6}


def test_randomized_svd_approximates_exact_svd(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    space = fit_latent_space(
        docs,
        docs.limit(0),
        LatentSpaceSettings(dimensions=20, corpus_terms=300, power_iterations=1),
    )
    passages = split_passages(
        split_terms(docs.toArrow()["text"].combine_chunks()), 48, 48
    )
    weights = space.weights(passages)
    matrix = np.zeros((len(weights), len(space.basis)))
    row_indices = np.arange(len(weights))[:, None]
    np.add.at(
        matrix,
        (row_indices, space.term[passages.buckets]),
        weights / np.linalg.norm(weights, axis=1, keepdims=True),
    )
    optimal_energy = (np.linalg.svd(matrix[:, 1:], compute_uv=False)[:20] ** 2).sum()
    assert np.allclose(space.basis.T @ space.basis, np.eye(20), atol=1e-4)
    assert ((matrix @ space.basis) ** 2).sum() > 0.95 * optimal_energy


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=30)
)
def test_lcs_lengths_match_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[-1])
            )
    assert lcs_lengths(left, [right]) == [row[-1]]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    long_text_tail = " ".join(generate_text("long", 200_000).split()[-40:])
    rows = [
        (1, long_text_tail, None),
        (2, generate_text(4, 20), ""),
        (2, generate_text(4, 20), ""),
        (3, None, None),
        (4, "123", None),
    ]
    items = make_benchmark(spark, [*rows, (None, generate_text(5, 30), None)])
    assert collect_leaked_items(find_leaks(docs, items)) == {
        0: [],
        1: [],
        2: [],
        3: [1],
        4: [2],
        None: [None],
        6: [],
    }
    clean_docs = drop_leaks(docs, items)
    assert clean_docs.columns == docs.columns and clean_docs.count() == 4
    assert_extra_columns_preserved(clean_docs)
    assert drop_leaks(docs, items.limit(0)).count() == 8
    assert (
        find_leaks(docs.limit(0), items).count()
        == find_leaks(docs.limit(0), items.limit(0)).count()
        == 0
    )


def test_multi_block_search_persists_no_text_and_handles_duplicate_and_null_ids(
    spark, as_if_huge
):
    contaminated_text = f"{generate_text(1)} {generate_text('first', 30)} {generate_text(2)} {generate_text('second', 30)}"
    rows = [
        *[(doc_id, contaminated_text) for doc_id in range(40)],
        (0, generate_text(3)),
        (None, contaminated_text),
        (None, None),
    ]
    docs = make_documents(spark, rows).selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )
    items = make_benchmark(
        spark,
        [
            (1, generate_text("first", 30), None),
            *[(2, generate_text("second", 30), None)] * 2,
        ],
    )
    result = find_leaks(docs, items, block_bytes=300)
    actual = Counter(
        (row.text, tuple(leak.item_id for leak in row.leaks))
        for row in result.collect()
    )
    assert actual == {
        (contaminated_text, (1, 2)): 41,
        (generate_text(3), ()): 1,
        (None, ()): 1,
    }
    assert result.columns == docs.columns
    assert_extra_columns_preserved(result, replaced=["leaks"])
    assert spark.read.parquet(*result.inputFiles()).columns == ["digest", "leaks"]
