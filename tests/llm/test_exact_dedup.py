import hashlib

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from footfall.llm import exact_dedup, queries
from footfall.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_copies(spark, small_dir), queries.EXACT_COPIES_SQL, small_dir
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = ["ab c", "a b\tc", "a\x0bb\nc", "abC", "a bc", None, "\r\n"]
    marked = collect_by_id(
        mark_exact_duplicates(make_documents(spark, texts)),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )
    assert [marked[i][:3] for i in range(7)] == [
        (1, 3, False),
        (1, 3, True),
        (1, 3, False),
        (3, 1, True),
        (4, 1, True),
        (6, 2, False),
        (6, 2, True),
    ]
    assert marked[0][3] == hashlib.sha256(b"abc").hexdigest()


def test_skewed_group_is_split_across_partitions_and_merged(spark):
    texts = [generate_text(i if i % 2 else "hot", 10) for i in range(2000)]
    texts[1234] += " "
    docs = make_documents(spark, texts)
    partition_counts = (
        exact_dedup._in_ranges(docs, "doc_id", "text")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) < 500
    expected = [
        (n, n, 1, True) if n % 2 else (n, 1234, 1000, n == 1234) for n in range(2000)
    ]
    assert_rows_equal(mark_exact_duplicates(docs).drop("text_sha256"), expected)


def test_groups_with_common_prefix_are_merged_across_range_boundaries(spark):
    docs = make_documents(
        spark,
        [
            f"{generate_text('header', 20)} {generate_text(i % 100, 5)}"
            for i in range(2000)
        ],
    )
    assert_rows_equal(
        mark_exact_duplicates(docs).drop("text_sha256"),
        [(n, n % 100, 20, n < 100) for n in range(2000)],
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicates_with_same_id_are_split_across_ranges(spark, doc_id):
    docs = spark.range(0, 2000, numPartitions=16).select(
        lit(doc_id).cast("bigint"), lit("same")
    )
    docs = docs.toDF("doc_id", "text")
    range_counts = (
        exact_dedup._in_ranges(docs, "doc_id", "text")
        .groupBy("range")
        .count()
        .collect()
    )
    assert max(count for _, count in range_counts) <= 500
    assert_rows_equal(
        mark_exact_duplicates(docs).groupBy("group_size", "kept").count(),
        [(2000, True, 1), (2000, False, 1999)],
    )


def test_texts_differing_only_in_last_character_are_not_duplicates(spark):
    docs = make_documents(spark, [generate_text(1, 5000) + suffix for suffix in "aba"])
    assert collect_by_id(mark_exact_duplicates(docs), "keep_id") == {0: 0, 1: 1, 2: 0}


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (0, 2, False),
        (1, 2, False),
        (2, 2, True),
        (3, 3, True),
        (4, 4, True),
        (4, 4, False),
    ]
    marked = mark_exact_duplicates(docs, docs.columns)
    assert_rows_equal(
        marked.select("doc_id", "keep_id", "kept"),
        [*expected, (None, None, True), (6, 6, True)],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and deduplicated.count() == 5
    assert_extra_columns_preserved(deduplicated)
    assert mark_exact_duplicates(docs.limit(0)).count() == 0
