import itertools
import random
import re

import pytest
from pyspark.sql.functions import col

from footfall.llm import lsh_forest, near_dedup, queries
from footfall.llm.lsh_forest import LshForestSettings
from footfall.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from footfall.llm.shingles import SimilaritySettings
from tests.compare import assert_rows_equal
from tests.conftest import LARGE_DATA_CONF, settings
from tests.llm.samples import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_components(texts):
    """Return each text's shingle count and connected component by comparing all pairs."""
    tokenized = [
        re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text))
        for text in texts
    ]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
            if words
        }
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingles[i] and 4 * len(shingles[i] & shingles[j]) >= 3 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return {i: (len(shingles[i]), component_ids[i]) for i in range(len(texts))}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "the", f"w{rng.random()}"])
    return " ".join(words)


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, small_dir),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        small_dir,
    )


def test_similarity_threshold_short_texts_and_ascii_case_folding(spark):
    words = generate_text(1, 104).split()
    # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
    texts = [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        "Two  Words",
        "two\nwords",
        "É",
        "é",
    ]
    expected = {
        0: (100, 0),
        1: (75, 0),
        2: (74, 2),
        3: (1, 3),
        4: (1, 3),
        5: (1, 5),
        6: (1, 6),
    }
    assert (
        collect_by_id(
            group_near_duplicates(make_documents(spark, texts)),
            "n_shingles",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize("conf", [{}, LARGE_DATA_CONF], ids=["small", "as if huge"])
def test_dense_clusters_and_chains_match_brute_force(spark, conf):
    rng = random.Random(2)
    near_duplicates = [
        apply_random_edits(generate_text("base", 120), rng.randint(0, 6), rng)
        for _ in range(400)
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 70)} {generate_text(i, rng.randint(5, 40))}"
        for i in range(150)
    ]
    chain = itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=generate_text("chain", 100),
    )
    texts = [*near_duplicates, *shared_passage_texts, *chain]
    rng.shuffle(texts)
    with settings(spark, conf):
        actual = collect_by_id(
            group_near_duplicates(make_documents(spark, texts)),
            "n_shingles",
            "component_id",
        )
    assert actual == brute_force_components(texts)


def test_candidate_count_is_linear_in_cluster_size(spark):
    rng = random.Random(3)
    forest_settings = LshForestSettings(trees=8)
    docs = make_documents(
        spark,
        [apply_random_edits(generate_text("base", 200), 2, rng) for _ in range(2000)],
    )
    candidates = lsh_forest.find_candidate_pairs(
        lsh_forest.with_minhash_signatures(docs, SimilaritySettings(), forest_settings),
        SimilaritySettings(),
        forest_settings,
    )
    assert (
        2000
        < candidates.where(col("dst").isNotNull()).count()
        < 2000 * forest_settings.trees * forest_settings.leaf_size / 2
    )


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    singletons = [(doc_id, doc_id, True) for doc_id in (0, 1, 2, 3, 4, 4, None, 6)]
    assert_rows_equal(group_near_duplicates(docs).drop("n_shingles"), singletons)
    deduplicated = drop_near_duplicates(
        docs.union(docs.where("doc_id >= 3").withColumn("doc_id", col("doc_id") + 10))
    )
    assert deduplicated.columns == docs.columns and deduplicated.count() == 7
    assert_extra_columns_preserved(deduplicated)
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_duplicate_rows_do_not_multiply_pairs_to_verify(spark, monkeypatch):
    edge_counts = []
    original_link_components = near_dedup.link_components

    def link_components_spy(edges, save):
        edge_counts.append(edges.count())
        return original_link_components(edges, save)

    monkeypatch.setattr(near_dedup, "link_components", link_components_spy)
    docs = make_documents(
        spark,
        [(1, generate_text(1, 100)), (2, f"{generate_text(1, 100)} and more")] * 50,
    )
    assert_rows_equal(
        group_near_duplicates(docs).select("doc_id", "component_id"),
        [(1, 1), (2, 1)] * 50,
    )
    assert edge_counts == [1, 1]
