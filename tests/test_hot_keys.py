"""Tests for the operators that mitigate data skew from hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    repeat,
    spark_partition_id,
)

from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import skew_aware_join, measure_size
from footfall.operators.ordered import build_ordered_groups
from footfall.operators.quantiles import compute_exact_percentiles
from footfall.session import BROADCAST_BYTES
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.conftest import settings


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    data = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(200)}"]),
            rng.choice([None, 5, 5, n]),
            n,
            value,
        )
        for n, value in enumerate(rng.choices([None, None, *range(-50, 50, 7)], k=2000))
    ]
    return spark.createDataFrame(
        data, "key string, time bigint, id bigint, value bigint"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"]
        for row in df.groupBy(spark_partition_id().alias("task")).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_split_groups_match_native_window_functions(rows, as_if_huge):
    groups = build_ordered_groups(rows, ["key"], ["time", "id"])
    assert groups.is_split
    split_groups = (
        groups.with_earlier("min", low="value")
        .with_earlier("max", high="value")
        .with_earlier("sum", total="value")
        .with_previous(before="id")
        .with_next(after="id")
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = [
        aggregate("value").over(preceding_window).alias(aggregate.__name__)
        for aggregate in (F.min, F.max, F.sum)
    ]
    expected_df = rows.select(
        "*", *running_aggs, lag("id").over(window), lead("id").over(window)
    )
    assert_rows_equal(split_groups.rows, to_sorted_rows(expected_df))


def test_split_groups_handle_chunks_emptied_by_filter(rows, as_if_huge):
    predicate = col("id") % 300 == 0
    result_df = (
        build_ordered_groups(rows, ["key"], ["id"])
        .where(predicate)
        .with_next(after="id")
        .rows
    )
    expected_df = rows.where(predicate).withColumn(
        "after", lead("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(result_df, to_sorted_rows(expected_df))


def test_small_groups_are_not_split(rows):
    assert not build_ordered_groups(rows, ["key"], ["time", "id"]).is_split


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(spark):
    skewed_df = spark.range(600_000).select(
        lit("hot").alias("key"), lit(5).alias("time"), "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = (
            build_ordered_groups(skewed_df, ["key"], ["time", "id"])
            .with_earlier("sum", before=lit(1))
            .rows
        )
        correct_df = numbered_df.where(coalesce("before", lit(0)) == col("id"))
        assert correct_df.count() == 600_000
        assert largest_task_share(correct_df) < 0.4


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_skew_aware_join_matches_native_join(spark, rows, how, broadcast_bytes):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k7", 2), ("unused", 3), (None, 4)], "key string, found int"
    )
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        assert_rows_equal(
            skew_aware_join(rows, lookup_df, ["key"], ["id"], how),
            to_sorted_rows(rows.join(lookup_df, "key", how)),
        )


def test_skew_aware_join_spreads_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, as_if_huge
):
    skewed_df = spark.range(10_000).withColumn("key", col("id") * 0)
    lookup_df = spark.range(5).selectExpr("id AS key", "id AS found")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            largest_task_share(
                skew_aware_join(skewed_df, lookup_df, ["key"], ["id"], "inner")
            )
            < 0.55
        )


def test_broadcast_check_uses_byte_size_not_row_count(spark):
    with settings(spark, {BROADCAST_BYTES: "10000"}):
        assert measure_size(spark.range(100)).fits_broadcast
        assert not measure_size(
            spark.range(2).select(repeat(lit("x"), 6000).alias("text"))
        ).fits_broadcast


def test_bloom_prefilter_keeps_all_rows_when_broadcast_is_disabled(spark, rows):
    keys_df = spark.createDataFrame([("hot",)], "key string")
    assert bloom_prefilter(rows, keys_df).count() == rows.where("key = 'hot'").count()
    with settings(spark, {BROADCAST_BYTES: "-1"}):
        assert bloom_prefilter(rows, keys_df).count() == rows.count()


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_kept"), [("32", 100_000), ("8000", 2_000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, broadcast_bytes, most_kept
):
    keys_df = spark.range(0, 100_000, 100).select(col("id").cast("int"))
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        row_count, match_count = (
            bloom_prefilter(spark.range(100_000), keys_df)
            .selectExpr("count(*)", "count_if(id % 100 = 0)")
            .first()
        )
    assert match_count == 1_000 and row_count <= most_kept


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(5)
    groups = {
        n: [rng.choice([0, rng.randrange(-(10**7), 10**7)]) for _ in range(n)]
        for n in (1, 2, 10, 999)
    }
    values_df = spark.createDataFrame(
        [(n, value) for n in groups for value in groups[n]], "n int, value bigint"
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = [
        (n, n, *[sorted(groups[n])[-(-n * p // 100) - 1] for p in percentiles.values()])
        for n in groups
    ]
    assert_rows_equal(
        compute_exact_percentiles(values_df, ["n"], "value", percentiles), expected
    )
