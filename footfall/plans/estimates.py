"""Fast approximations using sketches, Bloom filters and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import known_ids, store
from footfall.operators import sketches
from footfall.operators.history import get_valid_hits
from footfall.operators.sessions import aggregate_sessions
from footfall.sinks import layouts, new_table
from footfall.sources.history import read_hits, read_hit_history
from footfall.sources.tables import read_table


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors, sessions and IP addresses per hour, day and month.

    Avoids shuffling ids and is typically accurate to within one percent. Page views are exact.
    """
    return sketches.estimate_unique_counts(read_hits(spark, data_dir))


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a visitor sketch per page and day, and merge the sketches to estimate weekly reach per page.

    Daily counts are not additive because visitors return, but sketches can be merged without rescanning the hits.
    """
    summaries = new_table(spark, "page-summaries", layouts.PAGE_SUMMARIES)
    summaries.replace(sketches.build_daily_page_summaries(read_hits(spark, data_dir)))
    return sketches.estimate_weekly_reach(summaries.read())


def approx_session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the session count and mean depth for every five-hour window.

    A cheaper alternative to the exact backfill when only depth is needed, as it keeps no per-session rows.
    """
    return sketches.estimate_sliding_depth(read_hits(spark, data_dir))


def approx_session_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration per day.

    A few very long sessions dominate the mean, so the median better represents a typical session.
    """
    return sketches.estimate_session_time_quantiles(read_hits(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses, visitors, sessions and pages that account for roughly 1% or more of all hits.

    Detects the gateways, probes and blank cookies that skew reports, in a single pass with little memory.
    """
    return sketches.find_heavy_hitters(read_hits(spark, data_dir))


def approx_new_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of known visitors and IP addresses, and probe it with those in the messages.

    An id that is not in the filter is definitely new, so only possible matches need a lookup in the store.
    """
    id_filter = new_table(spark, "id-filter", layouts.ID_FILTER)
    known_ids.build_id_filter(read_hit_history(spark, data_dir), id_filter)
    return known_ids.probe_id_filter(
        read_table(spark, data_dir, "hit_messages"), id_filter
    )


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all hits for a deterministic 10% sample of sessions, and return those sessions.

    Useful for prototyping reports. Whole sessions are sampled because sampling individual hits would bias every KPI.
    """
    sample = new_table(spark, "sample", layouts.HISTORY)
    store.write_session_sample(read_hit_history(spark, data_dir), sample)
    return aggregate_sessions(get_valid_hits(sample.read())).select(
        "ssid", "hits", "pages", "duration_ms"
    )
