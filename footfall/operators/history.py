"""Validation, queries and maintenance for the hit store.

The store enforces no schema. Any cell can be null, and ``sstime`` is a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, unix_millis, xxhash64

from footfall.functions.clock import (
    HALF_DAY_MS,
    Instant,
    epoch_ms_to_date,
    date_of,
    epoch_ms,
)
from footfall.functions.ids import (
    TIME_DIGITS,
    explode_ids,
    is_time,
    row_key,
    parse_epoch_ms,
    format_sstime,
)
from footfall.sources.tables import CELLS

# Sort keys for ingestion order and event-time order.
STORE_ORDER = ("stored_at", "row_key")
TIME_ORDER = ("sstime", "row_key")

# Ids that count as new only on their first-ever occurrence.
LIFETIME_ID_COLUMNS = ("uvid", "cip")


def _is_valid_hit() -> Column:
    is_valid = is_time("sstime")
    for column in ("sstime", "urlname", "uvid", "ssid", "cip"):
        is_valid &= col(column).isNotNull()
    return is_valid


def filter_valid_rows(history: DataFrame) -> DataFrame:
    """Return the rows that reports can use: those with a valid timestamp, a page and all three ids."""
    return history.where(_is_valid_hit())


def filter_invalid_rows(history: DataFrame) -> DataFrame:
    """Return the rows that fail validation."""
    return history.where(~_is_valid_hit())


def get_valid_hits(history: DataFrame) -> DataFrame:
    """Return the valid rows with ``sstime`` cast to bigint, the format that reports expect for ``hits``."""
    return filter_valid_rows(history).withColumn(
        "sstime", col("sstime").try_cast("bigint")
    )


def with_hit_date(history: DataFrame) -> DataFrame:
    """Add the UTC partition column ``hit_date``; null if the timestamp is invalid."""
    return history.withColumn("hit_date", date_of(parse_epoch_ms("sstime")))


def history_rows(
    hits: DataFrame, key_suffix: Column | str = "msg_id", stored_at: str = "received_at"
) -> DataFrame:
    """Convert parsed hits to the store's schema. Rows are stamped with the arrival time so replays are idempotent."""
    history_rows = hits.withColumns(
        {
            "sstime": format_sstime(),
            "stored_at": col(stored_at),
            "hit_date": date_of("sstime"),
        }
    )
    return history_rows.withColumn("row_key", row_key(key_suffix))


def filter_by_time_range(history: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return the valid hits with ``start_ms <= sstime < end_ms``.

    Fixed-width timestamps sort the same as strings and as numbers, so the bounds are pushed down to the
    Parquet scan. Tables partitioned by ``hit_date`` also get partition pruning.
    """
    min_ms = max(start_ms, 0)
    max_ms = min(end_ms, 10**TIME_DIGITS) - 1
    if min_ms > max_ms:
        return get_valid_hits(history.where(lit(False)))
    in_range = col("sstime").between(
        str(min_ms).zfill(TIME_DIGITS), str(max_ms).zfill(TIME_DIGITS)
    )
    if "hit_date" in history.columns:
        in_range &= col("hit_date").between(
            epoch_ms_to_date(min_ms), epoch_ms_to_date(max_ms)
        )
    return get_valid_hits(history.where(in_range))


def filter_trailing_window(
    history: DataFrame, as_of: Instant, length_ms: int, key_pattern: str = ""
) -> DataFrame:
    """Return the valid hits in ``[as_of - length_ms, as_of)`` whose row key matches ``key_pattern``."""
    end_ms = epoch_ms(as_of)
    return filter_by_time_range(
        history.where(key_matches(key_pattern)) if key_pattern else history,
        end_ms - length_ms,
        end_ms,
    )


def filter_by_key_range(history: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return the rows whose key is lexicographically in ``[start_ms, end_ms)``, regardless of cell values."""
    return history.where(
        (col("row_key") >= str(start_ms)) & (col("row_key") < str(end_ms))
    )


def key_matches(pattern: str) -> Column:
    """Check whether the row key contains a match for the regex, in DOTALL mode."""
    return col("row_key").rlike(f"(?s){pattern}")


def range_scan(history: DataFrame, end_time: Instant, key_pattern: str) -> DataFrame:
    """Return the rows whose key is between the start of the half-day and ``end_time`` and matches ``key_pattern``."""
    end_ms = epoch_ms(end_time)
    in_range = filter_by_key_range(history, end_ms - end_ms % HALF_DAY_MS, end_ms)
    return in_range.where(col("row_key").rlike(key_pattern)).select("row_key", *CELLS)


def column_lookup(history: DataFrame, column: str, value: str) -> DataFrame:
    """Return the rows where ``column`` equals ``value``, with no time filter."""
    if column not in CELLS:
        raise ValueError(f"unknown column {column!r}; the store has {', '.join(CELLS)}")
    return history.where(col(column) == value).select("row_key", *CELLS)


def get_first_hits(hits: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the ``columns`` of the first ingested hit for each value of ``key``."""
    first_hit = min_by(struct(*columns), struct(*STORE_ORDER))
    return hits.groupBy(key).agg(first_hit.alias("first")).select(key, "first.*")


def deduplicate_hits(history: DataFrame) -> DataFrame:
    """Deduplicate on all seven cells, keeping the first ingested row and the group's row count as ``copies``."""
    # The hash does not affect grouping. It is the leading key so that the sort rarely has to compare strings.
    return (
        history.groupBy(xxhash64(*CELLS), *CELLS)
        .agg(F.min(struct(*STORE_ORDER)).alias("kept"), count("*").alias("copies"))
        .select("kept.row_key", *CELLS, "kept.stored_at", "copies")
    )


def find_expired_ids(history: DataFrame, cutoff: Instant) -> DataFrame:
    """Return the visitor ids and client IPs that appear only in rows stored before ``cutoff``."""
    return (
        history.select(explode_ids(LIFETIME_ID_COLUMNS), "stored_at")
        .where(col("id_value").isNotNull())
        .groupBy("id_kind", "id_value")
        .agg(count("*").alias("hits"), F.max("stored_at").alias("last_stored"))
        .where(unix_millis("last_stored") < epoch_ms(cutoff))
    )
