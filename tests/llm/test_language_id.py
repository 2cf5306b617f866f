import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.language_id import identify_languages, train_language_model
from footfall.llm.tables import read_table
from tests.llm.samples import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_language_model(read_table(spark, small_dir, "documents"))


def test_held_out_accuracy(spark, small_dir):
    labels = collect_by_id(read_table(spark, small_dir, "documents"), "lang")
    rows = queries.document_languages(spark, small_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95
    assert np.mean([row.accepted_lang == row.lang_pred for row in held_out]) > 0.95


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(
        model.languages.count(language) > 1 for language in ("de", "en", "es", "fr")
    )
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-3)


def test_unseen_language_is_rejected(spark, model):
    texts = [
        "Съешь же ещё этих мягких булок",
        "Szybki brązowy lis przeskakuje",
        "123 ... !?",
    ]
    predictions = collect_by_id(
        identify_languages(make_documents(spark, texts), model),
        "nearest_lang",
        "accepted_lang",
    )
    assert [predictions[i][1] for i in range(3)] == ["und"] * 3
    assert [predictions[i][0] == "und" for i in range(3)] == [False, False, True]


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    result = identify_languages(docs, train_language_model(docs))
    predictions = collect_by_id(result, "nearest_lang", "score")
    assert result.count() == 8 and predictions[0] == predictions[1] == predictions[
        2
    ] == ("und", 0)
    assert [predictions[doc_id][0] for doc_id in (3, 4, None)] == ["en", "fr", "fr"]
    assert_extra_columns_preserved(result, replaced=["score"])

    empty_model = train_language_model(docs.limit(0))
    assert set(
        collect_by_id(identify_languages(docs, empty_model), "nearest_lang").values()
    ) == {"und"}
    assert identify_languages(docs.limit(0), empty_model).count() == 0
