"""Visitor and client IP address reports.

Hits are pre-aggregated to one row per day or time slot before any window partitioned by visitor, so
partition size is bounded by the time range rather than by the visitor's traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    first,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_millis,
    when,
)

from footfall.functions.clock import MINUTE_MS, date_of, floor_to, hour_of_day
from footfall.functions.ids import explode_ids, is_visitor_id
from footfall.operators.graphs import connected_components
from footfall.operators.history import get_first_hits
from footfall.operators.joins import skew_aware_join
from footfall.operators.sessions import kpis, aggregate_sessions
from footfall.workspace import checkpoint_eagerly

ACTIVE_WINDOW_DAYS = (1, 7, 28)

# Block length, in rate windows, for burst detection. Hits at the end of a block are replicated into the next.
_WINDOWS_PER_BLOCK = 10


def _group_value_counts(hits: DataFrame, key: str, columns: list[str]) -> GroupedData:
    """Count hits per ``key`` and ``id_value`` of each column in a single scan, and group the counts by ``key``."""
    value_counts = (
        hits.select(key, explode_ids(columns))
        .groupBy(key, "id_kind", "id_value")
        .count()
    )
    count_columns = {
        name: when(col("id_kind") == name, col("count")) for name in columns
    }
    return value_counts.withColumns(count_columns).groupBy(key)


def _mode_agg(column: str) -> Column:
    """Aggregate ``_group_value_counts`` output to a column's mode, breaking ties by the smallest value."""
    return F.min(when(col(column).isNotNull(), struct(-col(column), "id_value")))[
        "id_value"
    ]


def _get_active_days(hits: DataFrame) -> DataFrame:
    return hits.select("uvid", date_of("sstime").alias("hit_date")).distinct()


def count_rolling_active_visitors(hits: DataFrame) -> DataFrame:
    """Count exact distinct visitors over trailing 1-, 7- and 28-day windows for each date with a hit.

    Each active day covers its visitor only until their next active day, which prevents double counting.
    Only the aggregated counts, not the visitor rows, are exploded over the following days.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    next_date = lead("hit_date").over(Window.partitionBy("uvid").orderBy("hit_date"))
    visitor_counts = [
        F.sum(when(col("days_ago") < days, col("count"))).alias(f"visitors_{days}d")
        for days in ACTIVE_WINDOW_DAYS
    ]
    return (
        _get_active_days(hits)
        .withColumn(
            "stands_for", least(datediff(next_date, "hit_date"), lit(max_window_days))
        )
        .groupBy("hit_date", "stands_for")
        .count()
        .withColumn("days_ago", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("hit_date", col("days_ago")).alias("hit_date"))
        .agg(*visitor_counts)
        .where(col("visitors_1d").isNotNull())
        .withColumn(
            "stickiness", col("visitors_1d") / col(f"visitors_{max_window_days}d")
        )
    )


def compute_retention_cohorts(hits: DataFrame) -> DataFrame:
    """Group visitors into cohorts by first-seen date and compute retention ``day_offset`` days later."""
    return (
        _get_active_days(hits)
        .withColumn("cohort_date", F.min("hit_date").over(Window.partitionBy("uvid")))
        .groupBy("cohort_date", datediff("hit_date", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size",
            first("visitors").over(
                Window.partitionBy("cohort_date").orderBy("day_offset")
            ),
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def compute_visitor_kpis(hits: DataFrame) -> DataFrame:
    """Compute ``first_ms``, ``last_ms``, ``pv``, session count and session KPIs per visitor."""
    return (
        aggregate_sessions(hits, within=["uvid"])
        .groupBy("uvid")
        .agg(
            F.min("start_ms").alias("first_ms"),
            F.max("end_ms").alias("last_ms"),
            F.sum("hits").alias("pv"),
            *kpis(),
        )
    )


def build_visitor_profiles(hits: DataFrame) -> DataFrame:
    """Build a lifetime summary per visitor. Both join sides are grouped by visitor, avoiding an extra shuffle."""
    dated_hits = hits.withColumn("day", date_of("sstime").cast("string"))
    activity_stats = _group_value_counts(
        dated_hits, "uvid", ["cip", "day", "urlname"]
    ).agg(
        count("cip").alias("ips"),
        count("day").alias("active_days"),
        _mode_agg("urlname").alias("top_page"),
    )
    return (
        compute_visitor_kpis(hits)
        .join(activity_stats, "uvid")
        .select(
            "uvid",
            timestamp_millis("first_ms").alias("first_time"),
            timestamp_millis("last_ms").alias("last_time"),
            *[
                "pv",
                "sessions",
                "ips",
                "active_days",
                "top_page",
                "br",
                "avgtime",
                "avgdeep",
            ],
        )
    )


def build_address_profiles(hits: DataFrame) -> DataFrame:
    """Build a summary per client IP. A low ``top_share`` indicates a gateway, a high one a single visitor."""
    address_stats = _group_value_counts(hits, "cip", ["uvid", "ssid"]).agg(
        F.sum("uvid").alias("pv"),
        count("uvid").alias("visitors"),
        count("ssid").alias("sessions"),
        _mode_agg("uvid").alias("top_uvid"),
        (F.max("uvid") / F.sum("uvid")).alias("top_share"),
    )
    new_visitor_counts = (
        get_first_hits(hits, "uvid", "cip")
        .groupBy("cip")
        .agg(count("*").alias("newcust"))
    )
    return (
        address_stats.join(new_visitor_counts, "cip", "left")
        .fillna({"newcust": 0})
        .select("cip", "pv", "visitors", "sessions", "newcust", "top_uvid", "top_share")
    )


def detect_bursts(
    hits: DataFrame, min_rate: int = 10, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return visitors with at least ``min_rate`` hits within ``window_ms``, with peak rate and burst hit count.

    Hits are counted per millisecond and partitioned into time blocks to bound the rows each task sorts. The
    rate is the difference of two running sums, because a sliding frame would be recomputed for every row.
    """
    block_ms = _WINDOWS_PER_BLOCK * window_ms
    hit_block = floor_to("sstime", block_ms)
    overlapping_blocks = array_distinct(
        array(hit_block, floor_to(col("sstime") + window_ms - 1, block_ms))
    )
    block_window = Window.partitionBy("uvid", "block").orderBy("sstime")
    running_count = F.sum("count").over(block_window)
    expired_count = F.sum("count").over(
        block_window.rangeBetween(Window.unboundedPreceding, -window_ms)
    )
    return (
        hits.groupBy("uvid", "sstime")
        .count()
        .withColumn("block", explode(overlapping_blocks))
        .withColumn("rate", running_count - coalesce(expired_count, lit(0)))
        .where(col("block") == hit_block)
        .groupBy("uvid")
        .agg(
            F.max("rate").alias("peak_rate"),
            timestamp_millis(min_by("sstime", struct(-col("rate"), "sstime"))).alias(
                "peak_time"
            ),
            F.sum(when(col("rate") >= min_rate, col("count"))).alias("fast_hits"),
            F.sum("count").alias("pv"),
        )
        .where(col("peak_rate") >= min_rate)
    )


def compute_robot_split(hits: DataFrame, max_active_hours: int = 20) -> DataFrame:
    """Compute daily page views and KPIs separately for ``robots`` and ``people``, splitting sessions at midnight.

    A visitor is a robot if they ever had a burst, or hits in more than ``max_active_hours`` hours of one date.
    Malformed visitor ids are shared by many people, so they are never classified as robots.
    """
    dated_hits = hits.withColumn("hit_date", date_of("sstime"))
    identified_hits = dated_hits.where(is_visitor_id("uvid"))
    high_activity_days = (
        identified_hits.withColumn("hour", hour_of_day("sstime"))
        .groupBy("uvid", "hit_date")
        .agg(expr("bit_count(bit_or(shiftleft(1, hour)))").alias("hours_awake"))
        .where(col("hours_awake") > max_active_hours)
    )
    robots = (
        detect_bursts(identified_hits)
        .select("uvid")
        .union(high_activity_days.select("uvid"))
        .distinct()
    )
    labelled_hits = skew_aware_join(
        dated_hits,
        robots.withColumn("audience", lit("robots")),
        ["uvid"],
        spread_by=["row_key"],
    )
    return (
        aggregate_sessions(
            labelled_hits.fillna({"audience": "people"}),
            within=["hit_date", "audience"],
        )
        .groupBy("hit_date", "audience")
        .agg(F.sum("hits").alias("pv"), *kpis())
    )


def build_identity_clusters(
    history: DataFrame, max_visitors_per_address: int = 10
) -> DataFrame:
    """Cluster well-formed visitor ids that are transitively connected by shared IP addresses.

    Addresses with more visitors than the limit are treated as gateways and add no edges. The others link each
    of their visitors to the smallest visitor id, which yields the same connected components as linking all pairs.
    """
    visitor_addresses = checkpoint_eagerly(
        history.where(is_visitor_id("uvid")).select("uvid", "cip").distinct()
    )
    shared_addresses = (
        visitor_addresses.where(col("cip").isNotNull())
        .groupBy("cip")
        .agg(F.min("uvid").alias("dst"), count("*").alias("visitors"))
        .where(col("visitors").between(2, max_visitors_per_address))
    )
    edges = skew_aware_join(
        visitor_addresses, shared_addresses, ["cip"], spread_by=["uvid"], how="inner"
    ).select(col("uvid").alias("src"), "dst")
    clusters = connected_components(edges).withColumnRenamed("node", "uvid")
    return (
        visitor_addresses.select("uvid")
        .distinct()
        .join(clusters, "uvid", "left")
        .select(
            "uvid",
            coalesce("component", "uvid").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
