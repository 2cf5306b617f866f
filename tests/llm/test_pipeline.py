import re

import pytest

import corpus_pipeline
from footfall.llm.tables import read_table
from footfall.workspace import materialize_to_parquet
from tests.llm.samples import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_edge_case_documents,
)
from tests.llm.test_decontamination import normalize_text
from tests.llm.test_near_dedup import brute_force_components


def iter_stage_results(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_removes_only_expected_rows_from_its_input(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    *filtered, tokens = iter_stage_results(spark, docs, small_dir)
    assert all(result.dtypes == docs.dtypes for result in filtered)
    non_toxic, exact_deduped, near_deduped, decontaminated = (
        dict(sorted(collect_by_id(result, "text").items())) for result in filtered
    )

    labels = collect_by_id(read_table(spark, small_dir, "labels"), "toxic")
    assert sum(
        (doc_id in non_toxic) == bool(toxic) for doc_id, toxic in labels.items()
    ) < 0.02 * len(labels)

    ids_by_ascending_priority = sorted(
        non_toxic, key=lambda doc_id: (len(non_toxic[doc_id]), -doc_id)
    )
    assert set(exact_deduped) == set(
        {
            re.sub("[ \t-\r]", "", non_toxic[doc_id]): doc_id
            for doc_id in ids_by_ascending_priority
        }.values()
    )

    components = brute_force_components(list(exact_deduped.values()))
    assert list(near_deduped) == [
        doc_id for i, doc_id in enumerate(exact_deduped) if components[i][1] == i
    ]

    benchmark_texts = [
        normalize_text(row.text)
        for row in read_table(spark, small_dir, "benchmark").collect()
    ]
    assert list(decontaminated) == [
        doc_id
        for doc_id, text in near_deduped.items()
        if not any(map(normalize_text(text).count, benchmark_texts))
    ]

    assert (
        docs.count()
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    assert collect_by_id(tokens, "is_lossless") == dict.fromkeys(decontaminated, True)
    assert collect_by_id(
        corpus_pipeline.run(spark, small_dir), "token_ids"
    ) == collect_by_id(tokens, "token_ids")


def test_edge_cases(spark, small_dir):
    docs = make_edge_case_documents(spark)
    *filtered, tokens = iter_stage_results(spark, docs, small_dir)
    assert all(result.columns == docs.columns for result in filtered)
    non_toxic_ids = set(collect_by_id(filtered[0], "text"))
    assert {0, 1, 2} <= non_toxic_ids and tokens.count() == len(non_toxic_ids) - 2
    assert collect_by_id(tokens, "is_lossless") == dict.fromkeys(
        non_toxic_ids - {0, 1}, True
    )
    assert_extra_columns_preserved(tokens, replaced=["token_ids"])


def test_empty_input_produces_empty_output(spark, tiny_dir):
    assert [
        result.count()
        for result in iter_stage_results(
            spark, make_edge_case_documents(spark).limit(0), tiny_dir
        )
    ] == [0] * 5


def test_failed_run_resumes_from_last_checkpoint(
    spark, tiny_dir, small_dir, tmp_path, monkeypatch
):
    def keep_even_ids(spark, docs, data_dir):
        return docs.where("doc_id % 2 = 0")

    def failing_stage(spark, docs, data_dir):
        return docs.where("assert_true(doc_id < 0, 'out of order') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_even_ids), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="out of order"):
        corpus_pipeline.run_with_checkpoints(spark, tiny_dir, str(tmp_path))
    assert not (tmp_path / "second").exists()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", corpus_pipeline.tokenized)],
    )
    results = corpus_pipeline.run_with_checkpoints(spark, tiny_dir, str(tmp_path))
    expected = collect_by_id(
        keep_even_ids(spark, read_table(spark, tiny_dir, "documents"), tiny_dir), "text"
    )
    assert collect_by_id(results["second"], "is_lossless") == dict.fromkeys(
        expected, True
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_with_checkpoints(spark, small_dir, str(tmp_path))
