"""Models trained on data before a cutoff, with predictions returned alongside the actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import Instant
from footfall.models.bounces import predict_bounces
from footfall.models.forecast import forecast_week
from footfall.models.next_pages import suggest_next_pages
from footfall.models.returns import predict_returns
from footfall.models.robots import score_robots
from footfall.models.segments import segment_visitors
from footfall.sources.history import read_hits
from footfall.sources.tables import read_table

HITS_CUTOFF = "2024-03-11 00:00:00"
VERDICTS_CUTOFF = "2024-03-27 00:00:00"


def bounce_prediction(
    spark: SparkSession, data_dir: str, cutoff: Instant = HITS_CUTOFF
) -> DataFrame:
    """Predict each session's bounce probability from its first hit.

    Lets the site intervene before the visitor leaves. Returns one row per session that started after the cutoff.
    """
    return predict_bounces(read_hits(spark, data_dir), cutoff)


def visitor_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: Instant = HITS_CUTOFF
) -> DataFrame:
    """Predict the probability that each visitor returns within a week.

    Identifies candidates for re-engagement. Returns one row per visitor seen before the cutoff.
    """
    return predict_returns(read_hits(spark, data_dir), cutoff)


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: Instant = HITS_CUTOFF
) -> DataFrame:
    """Forecast hourly page views and visitors for the week after the cutoff.

    For planning capacity and maintenance windows. Each forecast is returned alongside the actual count.
    """
    return forecast_week(read_hits(spark, data_dir), cutoff)


def robot_visitor_scoring(
    spark: SparkSession, data_dir: str, cutoff: Instant = VERDICTS_CUTOFF
) -> DataFrame:
    """Predict the probability that each visitor is a robot.

    Generalizes from a small labelled set to all visitors, so that reports can exclude robots.
    """
    return score_robots(
        read_hits(spark, data_dir),
        read_table(spark, data_dir, "visitor_labels"),
        cutoff,
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five behavioural segments.

    Uses session count and session KPIs as features, which separates visitors who bounce once from frequent
    and highly engaged visitors.
    """
    return segment_visitors(read_hits(spark, data_dir))


def next_page_suggestions(
    spark: SparkSession, data_dir: str, cutoff: Instant = HITS_CUTOFF
) -> DataFrame:
    """Predict the three most likely next pages for each page.

    For link suggestions and prefetching. Low-traffic pages fall back on their section's transition statistics.
    """
    return suggest_next_pages(read_hits(spark, data_dir), cutoff)
