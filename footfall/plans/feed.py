"""Parsing, quarantine and data quality monitoring for the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import store
from footfall.operators import feed, parsing, repairs
from footfall.plans import sql
from footfall.sinks import layouts, new_table
from footfall.sources.history import read_hits
from footfall.sources.tables import CELLS, read_table


def parse_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed message into a typed hit.

    This is the first step of every job that consumes the queue. Redelivered messages are deduplicated, but the
    same line sent as two messages counts as two hits.
    """
    return parsing.parse_hits(read_table(spark, data_dir, "hit_messages"), CELLS)


PARSED_HITS_SQL = f"WITH {sql.MESSAGE_HITS} SELECT msg_id, {sql.CELLS} FROM hits"


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed message with its rejection reason, and return the quarantine table.

    A malformed line must not fail a job or be silently dropped. It is stored unchanged so it can be repaired
    and resent.
    """
    table = new_table(spark, "quarantine", layouts.QUARANTINE)
    store.quarantine_malformed(read_table(spark, data_dir, "hit_messages"), table)
    return table.read()


MALFORMED_LINES_SQL = f"""
WITH {sql.MESSAGE_HITS}
SELECT msg_id, {sql.to_utc("received_at")} AS received_at, reason, line FROM lines WHERE reason IS NOT NULL"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed lines that have an unambiguous fix, so they can be resent.

    Returns one row per repaired message, with its rejection reason and the repair applied. Lines that are
    truncated or have no timestamp stay in quarantine.
    """
    return repairs.repair_lines(
        parsing.get_malformed_lines(read_table(spark, data_dir, "hit_messages"))
    )


REPAIRED_LINES_SQL = f"""
WITH {sql.MESSAGE_HITS},
broken AS (
    SELECT msg_id, reason, line, p[3] AS t, len(f) AS filled, string_split(line, '|') AS f,
           string_split(split_part(line, '|', 15), '_') AS p
    FROM lines WHERE reason IS NOT NULL),
times AS (
    SELECT *, unnest(
        CASE WHEN regexp_full_match(t, '[0-9]{{10}}') THEN {{'repair': 'time_in_seconds', 'ms': t || '000'}}
             WHEN regexp_full_match(t, '[0-9]{{16}}') THEN ('time_in_microseconds', t[:13])
             WHEN regexp_full_match(t, ' *[0-9]{{13}} *') THEN ('padded_time', trim(t)) END)
    FROM broken WHERE reason = 'bad_time')
FROM (
SELECT msg_id, reason, repair,
       array_to_string(f[:14] || [array_to_string(p[:2] || [ms] || p[4:], '_')] || f[16:], '|') AS line
FROM times WHERE ms IS NOT NULL
UNION ALL
SELECT msg_id, reason, 'missing_address', rtrim(line, '|') || '|unknown'
FROM broken WHERE filled = 15 AND regexp_full_match(t, '[0-9]{{13}}')
UNION ALL
SELECT msg_id, reason, 'separator_in_title', array_to_string(f[:2] || [f[3] || '/' || f[4]] || f[5:], '|')
FROM broken
WHERE filled > 16 AND regexp_full_match(split_part(f[16], '_', 3), '[0-9]{{13}}')
  AND f[2] LIKE '/%' AND f[3] NOT LIKE '/%' AND f[3] LIKE '% ' AND f[4] LIKE ' %'
  AND regexp_full_match(f[5], '[A-Za-z][A-Za-z0-9_-]*') AND regexp_full_match(f[6], '[0-9]+x[0-9]+')
) QUALIFY count(*) OVER (PARTITION BY msg_id) = 1"""


def feed_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, malformed lines and invalid ids per arrival hour.

    Surfaces a broken tracking script or collector before it becomes visible in the traffic metrics.
    """
    return feed.compute_hourly_quality(read_table(spark, data_dir, "hit_messages"))


FEED_QUALITY_SQL = f"""
WITH {sql.MESSAGE_HITS}
SELECT date_trunc('hour', {sql.to_utc("received_at")}) AS hour_start, sum(copies)::BIGINT AS deliveries,
       count(*) AS messages,
       count(*) FILTER (reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (reason = 'bad_session_field') AS bad_session_field,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (reason IS NULL) AS hits,
       count(*) FILTER (reason IS NULL AND NOT regexp_full_match(f[14], '[0-9]{{20}}')) AS odd_uvid,
       count(*) FILTER (reason IS NULL AND NOT regexp_full_match(p[1], '[0-9]{{10}}')) AS odd_ssid
FROM lines JOIN (SELECT msg_id, count(*) AS copies FROM hit_messages GROUP BY msg_id) USING (msg_id)
GROUP BY 1"""


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency and out-of-order hits per day.

    The percentiles show how long a report or watermark must wait to include nearly all of its hits.
    """
    return feed.compute_arrival_delays(read_hits(spark, data_dir))


ARRIVAL_DELAYS_SQL = f"""
WITH {sql.STORED_HITS},
delays AS (
    SELECT epoch_ms(stored_ms)::DATE AS stored_date, stored_ms - sstime AS delay,
           EXISTS (SELECT 1 FROM hits e WHERE e.uvid = h.uvid AND e.arrival < h.arrival AND e.sstime > h.sstime)
               AS overtaken
    FROM hits h)
SELECT stored_date, count(*) AS hits, count(*) FILTER (delay < 0) AS early_hits,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(delay) AS max_ms, count(*) FILTER (overtaken) AS out_of_order
FROM delays GROUP BY stored_date"""
