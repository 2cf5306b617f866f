"""Query, write and maintenance plans for the hit store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import HALF_DAY_MS, Instant, dates_between, epoch_ms
from footfall.jobs import known_ids, store
from footfall.operators import cells, history, requests
from footfall.operators.kpi_windows import KPI_WINDOW_MS
from footfall.plans import sql
from footfall.sinks import layouts, new_table
from footfall.sources.history import read_key_range, read_hit_history
from footfall.sources.tables import CELLS, read_table, get_table_path

SCAN_END = "2024-03-08 20:00:00"
VALID_KEY_PATTERN = "^[0-9]{13}_[0-9]{20}_[0-9]{10}_[0-9]{1,2}$"
WINDOW_END = "2024-03-09 01:00:00"
GATEWAY_IP = "198.51.100.7"
EXPIRY_CUTOFF = "2024-03-04 00:00:00"


def history_range_scan(
    spark: SparkSession,
    data_dir: str,
    end_time: Instant = SCAN_END,
    key_pattern: str = VALID_KEY_PATTERN,
) -> DataFrame:
    """Return stored rows from the start of the half-day up to ``end_time`` whose row key matches the pattern.

    For ad hoc inspection of a visitor's or session's recent hits. Row keys are prefixed with the timestamp,
    so the scan reads little data.
    """
    history_df = read_key_range(
        spark,
        get_table_path(data_dir, "hit_history"),
        end_time,
        epoch_ms(end_time) % HALF_DAY_MS,
    )
    return history.range_scan(history_df, end_time, key_pattern)


RANGE_SCAN_SQL = f"""
SELECT row_key, {sql.CELLS} FROM hit_history
WHERE row_key >= ({epoch_ms(SCAN_END)} // {sql.HALF_DAY} * {sql.HALF_DAY})::VARCHAR
  AND row_key < '{epoch_ms(SCAN_END)}' AND regexp_matches(row_key, '{VALID_KEY_PATTERN}')"""


def history_window_scan(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = WINDOW_END,
    length_ms: int = KPI_WINDOW_MS,
) -> DataFrame:
    """Partition the stored hits by date and read a trailing window using partition pruning.

    This is how the KPI job reads its five-hour window from years of history. Invalid rows are
    quarantined.
    """
    table = new_table(spark, "history", layouts.HISTORY)
    quarantine_table = new_table(spark, "unusable-rows", layouts.INVALID_HISTORY)
    store.import_hits(read_hit_history(spark, data_dir), table, quarantine_table)
    history_df = table.read(
        hit_date=dates_between(epoch_ms(as_of) - length_ms, epoch_ms(as_of))
    )
    return history.filter_trailing_window(history_df, as_of, length_ms).select(
        "row_key", "hit_date", *CELLS
    )


WINDOW_SCAN_SQL = f"""
WITH {sql.STORED_HITS}
SELECT row_key, hit_date, {sql.CELLS} FROM hits
WHERE sstime >= {epoch_ms(WINDOW_END) - sql.WINDOW} AND sstime < {epoch_ms(WINDOW_END)}"""


def history_column_lookup(
    spark: SparkSession, data_dir: str, column: str = "cip", value: str = GATEWAY_IP
) -> DataFrame:
    """Return all stored rows where ``column`` equals ``value``.

    For tracing an IP or visitor across the full history. Strings must match exactly, and an unknown column
    raises an error.
    """
    return history.column_lookup(read_hit_history(spark, data_dir), column, value)


COLUMN_LOOKUP_SQL = (
    f"SELECT row_key, {sql.CELLS} FROM hit_history WHERE cip = '{GATEWAY_IP}'"
)


def history_scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's visitor or session was seen earlier in the half-day.

    Resolves all requests in a single pass over the store. Invalid requests stay in the output with null
    results.
    """
    return requests.resolve_scan_requests(
        read_table(spark, data_dir, "scan_requests"), read_hit_history(spark, data_dir)
    )


SCAN_RESULTS_SQL = f"""
WITH {sql.STORED_HITS},
asked AS (
    SELECT *, TRY_CAST(end_time AS BIGINT) AS end_ms FROM scan_requests
    WHERE id_kind IN ('uvid', 'ssid') AND id_value IS NOT NULL AND regexp_full_match(end_time, '[0-9]{{13}}')),
seen AS (
    SELECT 'uvid' AS kind, uvid AS id, sstime FROM stored WHERE regexp_full_match(ssid, '[0-9]{{10}}')
    UNION ALL
    SELECT 'ssid', ssid, sstime FROM stored WHERE regexp_full_match(uvid, '[0-9]{{20}}')),
answers AS (
    SELECT request_id, count(sstime) AS matches, max(sstime) AS last_sstime
    FROM asked LEFT JOIN seen
      ON kind = id_kind AND id = id_value AND sstime < end_ms AND sstime >= end_ms // {sql.HALF_DAY} * {sql.HALF_DAY}
    GROUP BY request_id)
SELECT request_id, matches, last_sstime, (matches = 0)::INT AS is_first
FROM scan_requests LEFT JOIN answers USING (request_id)"""


def history_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's value has ever been stored in the requested column.

    Resolves all requests in a single pass, returning each one's match count and first and last storage times.
    """
    requests_df = read_table(spark, data_dir, "lookup_requests")
    return requests.resolve_lookup_requests(
        requests_df, read_hit_history(spark, data_dir)
    )


LOOKUP_RESULTS_SQL = f"""
WITH stored_cells AS (
    SELECT unnest({list(cells.QUALIFIERS.values())}) AS qualifier, unnest([{sql.CELLS}]) AS wanted, stored_at
    FROM hit_history),
answers AS (
    SELECT lookup_id, count(stored_at) AS matches, {sql.to_utc("min(stored_at)")} AS first_stored,
           {sql.to_utc("max(stored_at)")} AS last_stored
    FROM lookup_requests LEFT JOIN stored_cells USING (qualifier, wanted)
    WHERE wanted IS NOT NULL AND qualifier IN {tuple(cells.QUALIFIERS.values())} GROUP BY lookup_id)
SELECT lookup_id, matches, first_stored, last_stored, (matches = 0)::INT AS is_new
FROM lookup_requests LEFT JOIN answers USING (lookup_id)"""


def history_decode_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the pending puts into one row per key.

    Converts a wide-column store export (lists of versioned binary cells) into rows, keeping the latest
    version of each cell.
    """
    return cells.decode_puts(read_table(spark, data_dir, "history_puts"))


def history_merge_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending puts into the store and return every row with its merge ``outcome``.

    Applies cell-level updates without rewriting the table. A put fills missing cells but never overwrites a
    newer value.
    """
    table = new_table(spark, "history", layouts.HISTORY)
    store.import_rows(read_hit_history(spark, data_dir), table)
    outcomes = store.merge_puts(
        read_table(spark, data_dir, "history_puts"), table
    ).select("row_key", "outcome")
    return (
        table.read()
        .drop("hit_date")
        .join(outcomes, "row_key", "left")
        .fillna({"outcome": "unchanged"})
    )


def history_export_cells(
    spark: SparkSession, data_dir: str, file_bytes: int = store.EXPORT_FILE_BYTES
) -> DataFrame:
    """Export the store as binary cells in sorted files and read the export back.

    For bulk loading into a wide-column store, which requires sorted files with disjoint key ranges.
    """
    export_table = new_table(spark, "cells", layouts.CELL_EXPORT)
    store.export_cells(read_hit_history(spark, data_dir), export_table, file_bytes)
    return export_table.read()


def history_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store and return each retained row's key with the size of its duplicate group.

    Browser resends and retries store one hit under several keys, which inflates page views and hides
    bounces. The earliest stored row is kept.
    """
    deduplicated_table = new_table(spark, "history", layouts.HISTORY_WITH_COPIES)
    store.deduplicate_resends(read_hit_history(spark, data_dir), deduplicated_table)
    return deduplicated_table.read().select("row_key", "stored_at", "copies")


DEDUPLICATED_HISTORY_SQL = f"""
SELECT row_key, {sql.to_utc("stored_at")} AS stored_at, count(*) OVER (PARTITION BY {sql.CELLS}) AS copies
FROM hit_history h QUALIFY row_number() OVER (PARTITION BY {sql.CELLS} ORDER BY h.stored_at, row_key) = 1"""


def history_expiry(
    spark: SparkSession, data_dir: str, cutoff: Instant = EXPIRY_CUTOFF
) -> DataFrame:
    """Rewrite the store without rows stored before ``cutoff`` and return the expired ids.

    Enforces a fixed retention period. Visitors and IPs that occur only in expired rows are saved, so that
    they do not count as new when they return.
    """
    retained_table = new_table(spark, "history", layouts.HISTORY)
    expired_ids_table = new_table(spark, "expired", layouts.EXPIRED_IDS)
    store.expire_rows(
        read_hit_history(spark, data_dir), cutoff, retained_table, expired_ids_table
    )
    return expired_ids_table.read()


EXPIRED_IDS_SQL = f"""
WITH ids AS (
    SELECT unnest(['uvid', 'cip']) AS id_kind, unnest([uvid, cip]) AS id_value, {sql.to_utc("stored_at")} AS stored
    FROM hit_history)
SELECT id_kind, id_value, count(*) AS hits, max(stored) AS last_stored
FROM ids ANTI JOIN (SELECT * FROM ids WHERE stored >= '{EXPIRY_CUTOFF}') USING (id_kind, id_value)
WHERE id_value IS NOT NULL GROUP BY ALL"""


def first_seen_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor and IP registry from the store, then merge in the ids from the messages.

    Holds one row per id with its first-seen and last-seen times, so detecting new ids needs no store scan.
    """
    registry = new_table(spark, "registry", layouts.REGISTRY)
    known_ids.build_registry(read_hit_history(spark, data_dir), registry)
    known_ids.merge_into_registry(read_table(spark, data_dir, "hit_messages"), registry)
    return known_ids.read_registered_ids(registry)


REGISTRY_SQL = f"""
WITH {sql.MESSAGE_HITS},
sightings AS (
    SELECT unnest(['uvid', 'cip']) AS id_kind, unnest([uvid, cip]) AS id_value, {sql.to_utc("seen")} AS seen_at, is_new
    FROM (SELECT uvid, cip, stored_at AS seen, 0 AS is_new FROM hit_history
          UNION ALL SELECT uvid, cip, received_at, 1 FROM hits))
SELECT id_kind, id_value, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS hits,
       min(is_new) AS is_new
FROM sightings WHERE id_value IS NOT NULL GROUP BY ALL"""
