"""Sessionize each visitor's hits into visits by inactivity timeout, without relying on browser session ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    timestamp_millis,
)

from footfall.functions.clock import MINUTE_MS, floor_to
from footfall.operators.joins import skew_aware_join

VISIT_TIMEOUT_MS = 30 * MINUTE_MS


def aggregate_activity_spans(hits: DataFrame, timeout_ms: int) -> DataFrame:
    """Aggregate ``start_ms``, ``end_ms`` and ``hits`` per visitor and ``slot_ms``, a time slot of ``timeout_ms``.

    A visitor's hits in one slot always belong to the same visit, and the time range bounds the slots per visitor.
    """
    return hits.groupBy("uvid", floor_to("sstime", timeout_ms).alias("slot_ms")).agg(
        F.min("sstime").alias("start_ms"),
        F.max("sstime").alias("end_ms"),
        count("*").alias("hits"),
    )


def with_visit_no(spans: DataFrame, timeout_ms: int) -> DataFrame:
    """Number each visitor's visits from 1. The spans, from ``start_ms`` to ``end_ms``, may overlap."""
    visitor_window = Window.partitionBy("uvid").orderBy("start_ms", "end_ms")
    gap_ms = col("start_ms") - F.max("end_ms").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("begins", coalesce(gap_ms > timeout_ms, lit(True)).cast("int"))
        .withColumn("visit_no", F.sum("begins").over(visitor_window))
        .drop("begins")
    )


def sessionize_visits(hits: DataFrame, timeout_ms: int = VISIT_TIMEOUT_MS) -> DataFrame:
    """Return one row per visit. A gap of exactly ``timeout_ms`` does not start a new visit."""
    visit_slots = with_visit_no(
        aggregate_activity_spans(hits, timeout_ms), timeout_ms
    ).drop("start_ms", "end_ms")
    hits_with_slot = hits.withColumn("slot_ms", floor_to("sstime", timeout_ms))
    return (
        skew_aware_join(
            hits_with_slot,
            visit_slots,
            ["uvid", "slot_ms"],
            spread_by=["row_key"],
            how="inner",
            counted_in="hits",
        )
        .groupBy("uvid", "visit_no")
        .agg(
            timestamp_millis(F.min("sstime")).alias("start_time"),
            timestamp_millis(F.max("sstime")).alias("end_time"),
            count("*").alias("hits"),
            count_distinct("urlname").alias("pages"),
            count_distinct("ssid").alias("session_ids"),
        )
    )
