"""Approximate aggregations using fixed-size sketches, for when exact results would shuffle too much data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from footfall.functions.clock import HOUR_MS, calendar_periods, date_of, floor_to
from footfall.functions.ids import explode_ids
from footfall.functions.windows import (
    explode_windows,
    sliding_window_end,
    sliding_window_range,
)
from footfall.operators.kpi_windows import KPI_WINDOW_MS
from footfall.operators.sessions import aggregate_sessions

# Maps each distinct-count metric to its source column.
DISTINCT_COUNTS = {"visitors": "uvid", "sessions": "ssid", "ips": "cip"}

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Frequent-item sketches are pre-merged in this many groups, so no single task receives one from every input task.
_MERGE_GROUPS = 256


def build_distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog aggregate. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(*columns), _HLL_BITS)


def _merge_and_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)


def estimate_unique_counts(hits: DataFrame) -> DataFrame:
    """Estimate distinct visitors, sessions and IPs per hour, day and month by merging hourly sketches."""
    sketches = [
        build_distinct_sketch(column).alias(name)
        for name, column in DISTINCT_COUNTS.items()
    ]
    return (
        hits.groupBy(floor_to("sstime", HOUR_MS).alias("hour_ms"))
        .agg(count("*").alias("pv"), *sketches)
        .select(calendar_periods("hour_ms"), "pv", *DISTINCT_COUNTS)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("pv").alias("pv"),
            *[_merge_and_estimate(name) for name in DISTINCT_COUNTS],
        )
    )


def build_daily_page_summaries(hits: DataFrame) -> DataFrame:
    """Return the view count and a ``visitors`` sketch for each page and date."""
    return hits.groupBy("urlname", date_of("sstime").alias("hit_date")).agg(
        count("*").alias("pv"), build_distinct_sketch("uvid").alias("visitors")
    )


def estimate_weekly_reach(daily_summaries: DataFrame) -> DataFrame:
    """Estimate distinct visitors per page and week (starting Monday) using only the daily summaries."""
    return daily_summaries.groupBy(
        "urlname", trunc("hit_date", "week").alias("week_start")
    ).agg(
        F.sum("pv").alias("pv"),
        count("*").alias("active_days"),
        _merge_and_estimate("visitors"),
    )


def estimate_sliding_depth(
    hits: DataFrame, length_ms: int = KPI_WINDOW_MS, slide_ms: int = HOUR_MS
) -> DataFrame:
    """Estimate the session count and mean depth per sliding window without grouping by session."""
    return (
        hits.withColumns(sliding_window_range(col("sstime"), length_ms, slide_ms))
        .groupBy("first_no", "last_no")
        .agg(
            count("*").alias("pv"),
            build_distinct_sketch("ssid").alias("sessions"),
            build_distinct_sketch("ssid", "urlname").alias("session_pages"),
        )
        .select("*", explode_windows())
        .groupBy(sliding_window_end(slide_ms).alias("stime"))
        .agg(
            F.sum("pv").alias("pv"),
            _merge_and_estimate("sessions"),
            _merge_and_estimate("session_pages"),
        )
        .withColumn("avgdeep", col("session_pages") / col("sessions"))
    )


def estimate_session_time_quantiles(
    hits: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles by session start date."""
    quantiles = [p / 100 for p in percentiles]
    return (
        aggregate_sessions(hits)
        .groupBy(date_of("start_ms").alias("start_date"))
        .agg(
            count("*").alias("sessions"),
            percentile_approx("duration_ms", quantiles, _QUANTILE_ACCURACY).alias("at"),
        )
        .select(
            "start_date",
            "sessions",
            *[get("at", i).alias(f"p{p}_ms") for i, p in enumerate(percentiles)],
        )
    )


def find_heavy_hitters(
    hits: DataFrame,
    columns: Sequence[str] = ("cip", "uvid", "ssid", "urlname"),
    min_share: float = 0.01,
) -> DataFrame:
    """For each column, return all values with at least ``min_share`` of the hits and none with less than half that.

    Each task builds a frequent-items sketch sized to keep the count error below a tenth of ``min_share``.
    The reporting threshold is 75% of ``min_share``, which allows for that error in either direction.
    """
    max_tracked = int(40 / min_share)
    top_k = int(2 / min_share)
    merge_aggs = [
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("seen").alias("seen"),
    ]
    return (
        hits.select(explode_ids(columns), spark_partition_id().alias("task"))
        .groupBy("id_kind", (col("task") % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(id_value, {max_tracked})").alias("sketch"),
            count("*").alias("seen"),
        )
        .groupBy("id_kind")
        .agg(*merge_aggs)
        .select(
            "id_kind", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "seen"
        )
        .where(col("count") >= col("seen") * min_share * 0.75)
        .toDF("id_kind", "id_value", "hits", "total_hits")
    )
