"""Resolve batches of requests in a single pass over the hit store instead of one scan per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from footfall.functions.clock import half_day_start
from footfall.functions.ids import parse_epoch_ms
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.cells import QUALIFIERS
from footfall.operators.flags import (
    ID_COLUMNS,
    SEEN_IDS_KEY,
    PERIOD_FLAGS,
    explode_id_occurrences,
)
from footfall.operators.joins import skew_aware_join
from footfall.operators.ordered import build_ordered_groups
from footfall.workspace import checkpoint_eagerly


def resolve_scan_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the count and latest time of earlier hits in the same half-day for each request's visitor or session.

    Requests and stored hits are unioned into one timeline per id and half-day and resolved with running
    aggregates. A frequently requested hot key therefore costs requests + hits rather than requests * hits.
    Invalid requests get null results.
    """
    metric = coalesce(
        *[when(col("id_kind") == ID_COLUMNS[flag], flag) for flag in PERIOD_FLAGS]
    )
    parsed_requests = requests.select(
        "request_id",
        metric.alias("metric"),
        "id_value",
        parse_epoch_ms("end_time").alias("at_ms"),
    ).withColumn("since_ms", half_day_start("at_ms"))
    is_valid = (
        col("metric").isNotNull()
        & col("id_value").isNotNull()
        & col("at_ms").isNotNull()
    )
    valid_requests = parsed_requests.where(is_valid)

    hit_ids = (
        history.withColumn("sstime", parse_epoch_ms("sstime"))
        .select(explode_id_occurrences(PERIOD_FLAGS))
        .dropna()
    )
    hit_counts = (
        bloom_prefilter(hit_ids, valid_requests.select(*SEEN_IDS_KEY))
        .groupBy(*SEEN_IDS_KEY, "seen_ms")
        .agg(count("*").alias("hits"))
        .withColumn("at_ms", col("seen_ms"))
    )
    # Requests have a null seen_ms, so they sort before hits in the same millisecond.
    timeline = checkpoint_eagerly(
        valid_requests.unionByName(hit_counts, allowMissingColumns=True)
    )
    results = (
        build_ordered_groups(timeline, SEEN_IDS_KEY, ["at_ms", "seen_ms", "request_id"])
        .with_earlier("sum", matches="hits")
        .with_earlier("max", last_sstime="seen_ms")
        .rows.where(col("request_id").isNotNull())
        .select(
            "request_id",
            coalesce("matches", lit(0)).alias("matches"),
            "last_sstime",
            col("last_sstime").isNull().cast("int").alias("is_first"),
        )
    )
    return results.unionByName(
        parsed_requests.where(~is_valid).select("request_id"), allowMissingColumns=True
    )


def resolve_lookup_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the count and the first and last ``stored_at`` of rows matching each request's column and value.

    Requests identify columns by the store's column qualifiers. Invalid requests get null results.
    """
    join_keys = ["qualifier", "wanted"]
    is_valid = col("qualifier").isin(*QUALIFIERS.values()) & col("wanted").isNotNull()
    cells = history.withColumnsRenamed(QUALIFIERS).unpivot(
        "stored_at", list(QUALIFIERS.values()), *join_keys
    )
    match_stats = (
        bloom_prefilter(cells, requests.where(is_valid).select(join_keys))
        .groupBy(join_keys)
        .agg(
            count("*").alias("found"),
            F.min("stored_at").alias("first_stored"),
            F.max("stored_at").alias("last_stored"),
        )
    )
    return skew_aware_join(
        requests, match_stats, join_keys, spread_by=["lookup_id"]
    ).select(
        "lookup_id",
        when(is_valid, coalesce("found", lit(0))).alias("matches"),
        "first_stored",
        "last_stored",
        when(is_valid, col("found").isNull().cast("int")).alias("is_new"),
    )
