"""Feed health metrics: volume, data quality and ingestion latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_millis,
    unix_millis,
    when,
)

from footfall.functions.clock import HOUR_MS, date_of, floor_to
from footfall.functions.ids import is_session_id, is_visitor_id
from footfall.operators.history import STORE_ORDER
from footfall.operators.ordered import build_ordered_groups
from footfall.operators.parsing import REJECTION_REASONS, split_lines
from footfall.operators.quantiles import compute_percentiles_from_counts
from footfall.workspace import checkpoint_eagerly


def compute_hourly_quality(messages: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages, rejected lines by reason, hits and malformed IDs per arrival hour."""
    is_hit = col("reason").isNull()
    return (
        split_lines(messages)
        .groupBy(
            "msg_id",
            timestamp_millis(floor_to(unix_millis("received_at"), HOUR_MS)).alias(
                "hour_start"
            ),
            "reason",
            (is_hit & ~is_visitor_id("uvid")).alias("odd_uvid"),
            (is_hit & ~is_session_id("ssid")).alias("odd_ssid"),
        )
        .count()
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("messages"),
            *[
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ],
            count_if(is_hit).alias("hits"),
            count_if("odd_uvid").alias("odd_uvid"),
            count_if("odd_ssid").alias("odd_ssid"),
        )
    )


def compute_arrival_delays(hits: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and counts of future-dated (clock skew) and out-of-order hits per storage date.

    A hit is out of order if a newer hit from the same visitor was stored before it.
    """
    stored_ms = unix_millis("stored_at")
    delay_counts = checkpoint_eagerly(
        build_ordered_groups(
            hits.select("uvid", "sstime", *STORE_ORDER),
            ["uvid"],
            STORE_ORDER,
            save=True,
        )
        .with_earlier("max", newest="sstime")
        .rows.groupBy(
            date_of(stored_ms).alias("stored_date"),
            (stored_ms - col("sstime")).alias("delay_ms"),
        )
        .agg(
            count("*").alias("tally"),
            count_if(col("newest") > col("sstime")).alias("out_of_order"),
        )
    )
    percentiles = compute_percentiles_from_counts(
        delay_counts,
        ["stored_date"],
        "delay_ms",
        {"median_ms": 50, "p99_ms": 99, "max_ms": 100},
    )
    return (
        delay_counts.groupBy("stored_date")
        .agg(
            F.sum("tally").alias("hits"),
            F.sum(when(col("delay_ms") < 0, col("tally")).otherwise(0)).alias(
                "early_hits"
            ),
            F.sum("out_of_order").alias("out_of_order"),
        )
        .join(percentiles, "stored_date")
        .select(
            "stored_date",
            "hits",
            "early_hits",
            "median_ms",
            "p99_ms",
            "max_ms",
            "out_of_order",
        )
    )
