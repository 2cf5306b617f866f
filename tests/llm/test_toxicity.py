import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.tables import read_table
from footfall.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.samples import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)

# Insults made up for the tests.
INSULTS = ("zwyxkopf", "quavjack", "vexwitz")


@pytest.fixture(scope="module")
def model():
    texts = [f"{generate_text(i, 30)} {INSULTS[i % 3] * (i < 30)}" for i in range(120)]
    return fit(pa.array(texts), (np.arange(120) < 30).astype(int))


def test_held_out_precision_and_recall(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    )
    rows = scores.collect()
    assert len(rows) == read_table(spark, medium_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.toxic is not None]
    true_positives = sum(row.toxic * row.predicted for row in eval_rows)
    assert true_positives / sum(row.toxic for row in eval_rows) > 0.9
    assert true_positives / sum(row.predicted for row in eval_rows) > 0.9


def test_subword_embeddings_generalize_to_unseen_misspellings(model):
    suffixes = ["zwyxkopff", "QUAVJAK", "vexw1tz", "harmless"]
    scores = model.scores(
        pa.array([f"{generate_text('new', 10)} {suffix}" for suffix in suffixes])
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    texts = [
        generate_text(1, 20_000),
        f"{generate_text(1, 20_000)} {' '.join(INSULTS * 400)}",
    ]
    assert list(
        collect_by_id(drop_toxic(make_documents(spark, texts), model), "text")
    ) == [0]


def test_edge_cases(spark, model):
    docs = make_edge_case_documents(spark)
    scores = collect_by_id(score_toxicity(docs, model), "toxicity")
    assert scores[0] == scores[1] == scores[2] and max(scores.values()) < 0.5
    non_toxic = drop_toxic(docs, model)
    assert non_toxic.columns == docs.columns and non_toxic.count() == 8
    assert_extra_columns_preserved(non_toxic)
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (4, 1), (None, 0), (0, 0), (6, None), (99, 0)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = make_edge_case_documents(spark)
    model = train_toxicity_model(
        docs, table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    )
    assert score_toxicity(docs, model).agg(F.max("toxicity")).first()[0] < 0.5


def test_duplicate_rows_do_not_count_toward_sample_byte_limit(spark):
    rows = [
        (i, f"{generate_text(i, 30)} {INSULTS[i % 3] * (i < 10)}") for i in range(20)
    ]
    labels = table(
        spark,
        [(i, int(i < 10)) for i in range(20)],
        doc_id=pa.int64(),
        toxic=pa.int32(),
    )
    settings = TrainingSettings(max_bytes_per_class=4_000)
    baseline_model, model_with_duplicates = (
        train_toxicity_model(make_documents(spark, rows * num_copies), labels, settings)
        for num_copies in (1, 30)
    )
    assert np.array_equal(baseline_model.embeddings, model_with_duplicates.embeddings)
