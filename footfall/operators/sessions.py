"""Session aggregations and the three session KPIs. A session is all hits with the same ``ssid``.

``br``       bounce rate: the fraction of sessions with exactly one hit. Two hits on one page are not a bounce.
``avgtime``  mean time from a session's first hit to its last, in ms.
``avgdeep``  mean number of distinct pages in a session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    timestamp_millis,
    try_divide,
    when,
    xxhash64,
)

from footfall.functions.clock import HOUR_MS, date_of, floor_to
from footfall.operators.history import (
    TIME_ORDER,
    get_first_hits,
    key_matches,
    get_valid_hits,
)
from footfall.operators.quantiles import compute_exact_percentiles

_SAMPLE_BUCKETS = 1 << 32


def aggregate_sessions(
    hits: DataFrame, within: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return per-session ``hits``, ``pages``, ``start_ms``, ``end_ms``, ``duration_ms`` and ``extra`` aggregates.

    The ``within`` columns are additional grouping keys that split sessions. Spark first aggregates by session and
    page, so the final task for a hot session receives only one partial aggregate per upstream task.
    """
    return (
        hits.groupBy("ssid", *within)
        .agg(
            count("*").alias("hits"),
            count_distinct("urlname").alias("pages"),
            F.min("sstime").alias("start_ms"),
            F.max("sstime").alias("end_ms"),
            *extra,
        )
        .withColumn("duration_ms", col("end_ms") - col("start_ms"))
    )


def is_bounce(hit_count_col: str = "hits") -> Column:
    """Return 1 if the session has exactly one hit, otherwise 0."""
    return (col(hit_count_col) == 1).cast("int")


def kpis() -> list[Column]:
    """Return aggregate expressions over per-session rows for the ``sessions`` count and the three KPIs."""
    return [
        count("*").alias("sessions"),
        avg(is_bounce()).alias("br"),
        avg("duration_ms").alias("avgtime"),
        avg("pages").alias("avgdeep"),
    ]


def compute_session_kpis(hits: DataFrame) -> DataFrame:
    """Return the overall KPIs as a single row, or an empty DataFrame if there are no hits."""
    return aggregate_sessions(hits).agg(*kpis()).where(col("sessions") > 0)


def compute_session_stats(hits: DataFrame) -> DataFrame:
    """Return the per-session KPI inputs: hit and page counts, start, end, duration and bounce flag."""
    return aggregate_sessions(hits).select(
        "ssid",
        "hits",
        "pages",
        timestamp_millis("start_ms").alias("start_time"),
        timestamp_millis("end_ms").alias("end_time"),
        "duration_ms",
        is_bounce().alias("bounce"),
    )


def compute_kpis_by_landing_page(hits: DataFrame) -> DataFrame:
    """Compute session KPIs by landing page."""
    landing_page = min_by("urlname", struct(*TIME_ORDER)).alias("landing_page")
    return (
        aggregate_sessions(hits, extra=[landing_page])
        .groupBy("landing_page")
        .agg(*kpis())
    )


def compute_kpis_by_visitor_type(hits: DataFrame) -> DataFrame:
    """Compute KPIs by start date and visitor type: ``new`` if a session has a new visitor, else ``returning``."""
    new_visitor_sessions = (
        get_first_hits(hits, "uvid", "ssid").select("ssid").distinct()
    )
    return (
        aggregate_sessions(hits)
        .join(
            new_visitor_sessions.withColumn("visitor_type", lit("new")), "ssid", "left"
        )
        .fillna({"visitor_type": "returning"})
        .groupBy(date_of("start_ms").alias("start_date"), "visitor_type")
        .agg(*kpis())
    )


def compute_depth_distribution(hits: DataFrame) -> DataFrame:
    """Count sessions by depth, with the fraction at or above each depth and exact duration percentiles."""
    sessions = aggregate_sessions(hits).withColumnRenamed("pages", "depth")
    depth_stats = compute_exact_percentiles(
        sessions, ["depth"], "duration_ms", {"median_ms": 50, "p90_ms": 90}
    )
    # n hits produce at most sqrt(2n) distinct depths, so a single-partition window is safe.
    cumulative_window = Window.orderBy(desc("depth"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = (
        F.sum("count").over(cumulative_window) / F.sum("count").over(total_window)
    ).alias("share_at_least")
    return depth_stats.select(
        "depth", col("count").alias("sessions"), share, "median_ms", "p90_ms"
    )


def find_shared_sessions(hits: DataFrame) -> DataFrame:
    """Find session ids shared by multiple visitors, with the duration and bounces they would have if split."""
    return (
        aggregate_sessions(hits, within=["uvid"])
        .groupBy("ssid")
        .agg(
            count("*").alias("visitors"),
            F.sum("hits").alias("hits"),
            (F.max("end_ms") - F.min("start_ms")).alias("duration_ms"),
            F.sum("duration_ms").alias("split_duration_ms"),
            F.sum(is_bounce()).alias("hidden_bounces"),
        )
        .where(col("visitors") > 1)
    )


def compute_peak_concurrency(hits: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions and when it was first reached, for each hour with hits.

    A session is active from its first hit to its last, inclusive. Start and end events are netted per
    millisecond, so an hour has at most 3.6 million rows regardless of traffic, and only the hourly totals
    need a global sort.
    """

    def make_event(at_ms: Column, delta: int) -> Column:
        return struct(at_ms.alias("at_ms"), lit(delta).alias("step"))

    start_event = make_event(col("start_ms"), 1)
    end_event = make_event(col("end_ms") + 1, -1)
    events = aggregate_sessions(hits).select(inline(array(start_event, end_event)))
    active_hours = hits.select(
        floor_to("sstime", HOUR_MS).alias("at_ms"), lit(0).alias("step")
    )
    prior_hours_window = Window.orderBy("hour_ms").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        events.unionByName(active_hours)
        .groupBy("at_ms")
        .agg(F.sum("step").alias("net"), bool_or(col("step") == 0).alias("has_hit"))
        .withColumn("hour_ms", floor_to("at_ms", HOUR_MS))
        .withColumn(
            "rise", F.sum("net").over(Window.partitionBy("hour_ms").orderBy("at_ms"))
        )
        .groupBy("hour_ms")
        .agg(
            F.sum("net").alias("net"),
            F.max("rise").alias("rise"),
            min_by("at_ms", struct(-col("rise"), "at_ms")).alias("peak_ms"),
            bool_or("has_hit").alias("has_hit"),
        )
        .withColumn(
            "already_open", coalesce(F.sum("net").over(prior_hours_window), lit(0))
        )
        .where("has_hit")
        .select(
            timestamp_millis("hour_ms").alias("hour_start"),
            (col("already_open") + col("rise")).alias("peak_sessions"),
            timestamp_millis("peak_ms").alias("peak_time"),
        )
    )


def sample_sessions(hits: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all hits for about ``fraction`` of the sessions, sampled deterministically by session id and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError("the share must lie between 0 and 1")
    bucket = pmod(xxhash64(lit(seed), "ssid"), lit(_SAMPLE_BUCKETS))
    return hits.where(bucket < int(fraction * _SAMPLE_BUCKETS))


def compute_kpis_by_key_pattern(
    history: DataFrame, patterns: Sequence[str]
) -> DataFrame:
    """Return the matching row count, hit count and KPIs for each row key pattern, numbered from 1."""
    pattern_numbers = [
        when(key_matches(pattern), number) for number, pattern in enumerate(patterns, 1)
    ]
    matched = history.withColumn(
        "pattern_no", explode(array_compact(array(*pattern_numbers)))
    )
    row_counts = matched.groupBy("pattern_no").agg(count("*").alias("scanned_rows"))
    sessions = aggregate_sessions(get_valid_hits(matched), ["pattern_no"]).groupBy(
        "pattern_no"
    )
    return (
        history.sparkSession.range(1, len(patterns) + 1)
        .select(col("id").cast("int").alias("pattern_no"))
        .join(row_counts, "pattern_no", "left")
        .join(sessions.agg(F.sum("hits").alias("hits"), *kpis()), "pattern_no", "left")
        .fillna(0, ["scanned_rows", "hits", "sessions"])
    )


def count_lost_hits(hits: DataFrame) -> DataFrame:
    """Count lost hits by session start date, using gaps in the client-side sequence numbers.

    Here a session is keyed by visitor and session id, and the browser numbers its hits from 0. It is checked only
    if all its sequence numbers are numeric. Hits lost after the last received hit cannot be detected.
    """
    seq_no = when(
        col("sscount").rlike(r"^[0-9]{1,9}\z"), col("sscount").try_cast("bigint")
    ).alias("number")
    has_valid_sequence = count("number") == count("*")
    return (
        hits.groupBy("uvid", "ssid", seq_no)
        .agg(F.min("sstime").alias("start_ms"))
        .groupBy("uvid", "ssid")
        .agg(
            date_of(F.min("start_ms")).alias("start_date"),
            when(has_valid_sequence, count("*")).alias("received"),
            when(has_valid_sequence, F.max("number") + 1 - count("*")).alias("lost"),
        )
        .groupBy("start_date")
        .agg(
            count("*").alias("sessions"),
            count("lost").alias("checked_sessions"),
            count_if(col("lost") > 0).alias("gapped_sessions"),
            *[
                coalesce(F.sum(name), lit(0)).alias(f"{name}_hits")
                for name in ("received", "lost")
            ],
        )
        .withColumn(
            "loss_rate",
            try_divide("lost_hits", col("received_hits") + col("lost_hits")),
        )
    )
