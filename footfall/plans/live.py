"""Auxiliary streaming jobs. Each plan replays the message archive through one job and returns its final table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.sinks import layouts, new_table
from footfall.sources.tables import CELLS, read_table
from footfall.streaming.alerts import AddressRateAlerts
from footfall.streaming.half_days import ClosedHalfDays, EstimatedHalfDays
from footfall.streaming.ingest import HistoryIngest, LateHitRouter, ResendFilter
from footfall.streaming.replay import replay
from footfall.streaming.sessions import SessionTable, SlidingKpis
from footfall.streaming.sightings import FirstSightings, NewIdsWithExpiry
from footfall.streaming.traffic import HourlyTraffic
from footfall.streaming.visits import FinishedVisits, VisitTable


def _replay_to_table(
    spark: SparkSession, data_dir: str, job_type: type, **parameters: object
) -> DataFrame:
    """Replay the archive through a job with a single output table and return that table."""
    table = new_table(spark, job_type.__name__, job_type.layout)
    replay(job_type(table, **parameters), read_table(spark, data_dir, "hit_messages"))
    return table.read()


def history_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the hit store from the message queue only.

    For sites that need the hits but no real-time facts. Row keys are suffixed with the message id, so
    identical hits never overwrite each other.
    """
    history = new_table(spark, "history", layouts.HISTORY)
    job = HistoryIngest(history, new_table(spark, "quarantine", layouts.QUARANTINE))
    replay(job, read_table(spark, data_dir, "hit_messages"))
    return history.read().select("row_key", "hit_date", *CELLS)


INGESTED_HISTORY_SQL = f"""
WITH {sql.MESSAGE_HITS}
SELECT concat_ws('_', time_text, uvid, ssid, msg_id) AS row_key, epoch_ms(sstime)::DATE AS hit_date,
       url, urlname, uvid, ssid, sscount, time_text AS sstime, cip
FROM hits"""


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit first-seen events: per half-day for visitors and sessions, and all-time for visitors and IPs.

    Counting these events gives exact distinct counts in any tool that can count rows.
    """
    return _replay_to_table(spark, data_dir, FirstSightings)


FIRST_OCCURRENCES_SQL = f"""
WITH {sql.MESSAGE_HITS}
SELECT 'uv' AS metric, uvid AS id_value, sstime // {sql.HALF_DAY} * {sql.HALF_DAY} AS since_ms FROM hits
UNION SELECT 'vv', ssid, sstime // {sql.HALF_DAY} * {sql.HALF_DAY} FROM hits
UNION SELECT 'newcust', uvid, 0 FROM hits
UNION SELECT 'newip', cip, 0 FROM hits"""


def stream_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by hour, updating the totals as late hits arrive.

    Feeds a real-time dashboard: one row per hour with the sums of the five measures.
    """
    return _replay_to_table(spark, data_dir, HourlyTraffic)


HOURLY_TRAFFIC_SQL = f"""
WITH {sql.MESSAGE_HITS}, {sql.facts()}
SELECT date_trunc('hour', epoch_ms(sstime)) AS hour_start, {sql.MEASURE_SUMS} FROM facts GROUP BY 1"""


def stream_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of every session.

    Returns one row per session id, with its hit count, depth, start and end times, and landing and exit
    pages, for monitoring active sessions.
    """
    return _replay_to_table(spark, data_dir, SessionTable)


SESSION_TABLE_SQL = f"""
WITH {sql.MESSAGE_HITS}
SELECT ssid, count(*) AS hits, count(DISTINCT urlname) AS pages, epoch_ms(min(sstime)) AS start_time,
       epoch_ms(max(sstime)) AS end_time, first(urlname ORDER BY sstime, msg_id) AS landing_page,
       last(urlname ORDER BY sstime, msg_id) AS exit_page, (count(*) = 1)::INT AS bounce
FROM hits GROUP BY ssid"""


def stream_session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session KPIs directly from the queue over five-hour windows that slide hourly.

    Replaces the scheduled job where hourly latency is too high. Late hits update the windows they belong to,
    so no restatement is needed.
    """
    return _replay_to_table(spark, data_dir, SlidingKpis)


LIVE_KPIS_SQL = f"WITH {sql.MESSAGE_HITS}, {sql.SLIDING_WINDOWS} {sql.SLIDING_KPIS}"


def stream_inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits into visits by inactivity gap, merging two visits when a late hit closes their gap.

    Returns one row per visit, including open visits. For sites with unreliable session ids.
    """
    return _replay_to_table(spark, data_dir, VisitTable)


VISIT_TABLE_SQL = f"""
WITH {sql.MESSAGE_HITS}, {sql.VISITS}
SELECT uvid, epoch_ms(min(sstime)) AS start_time, epoch_ms(max(sstime)) AS end_time, count(*) AS hits
FROM visited GROUP BY uvid, visit_no"""


def stream_finished_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each visit once, five hours after it ends. This is the bounded-state variant of the visit table."""
    return _replay_to_table(spark, data_dir, FinishedVisits)


def _on_time_hits_sql(delay_ms: int, step_ms: int) -> str:
    """Build the CTEs ``hits`` (hits not behind the watermark on arrival) and ``closed`` (the final watermark)."""
    watermark_template = f"(max(sstime) FILTER (sstime <= stored_ms + 600000) {{}} - {delay_ms}) // {step_ms} * {step_ms}"
    arrival_watermark = watermark_template.format(
        "OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return f"""
sent AS (WITH {sql.MESSAGE_HITS} FROM hits),
hits AS (FROM sent QUALIFY sstime >= coalesce({arrival_watermark}, 0)),
closed AS (SELECT {watermark_template.format("")} FROM sent)"""


FINISHED_VISITS_SQL = f"""
WITH {_on_time_hits_sql(5 * sql.HOUR, sql.HOUR // 2)}, {sql.VISITS}
SELECT uvid, epoch_ms(min(sstime)) AS start_time, epoch_ms(max(sstime)) AS end_time, count(*) AS hits
FROM visited GROUP BY uvid, visit_no HAVING max(sstime) + 1800000 < (FROM closed)"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid hits by their raw log line.

    Removes both queue redeliveries and browser resends for downstream jobs. The first copy to arrive is
    kept.
    """
    return _replay_to_table(spark, data_dir, ResendFilter).select(
        "msg_id", "received_at", "uvid", "ssid", "sstime"
    )


DEDUPLICATED_HITS_SQL = f"""
WITH {sql.MESSAGE_HITS}
SELECT msg_id, {sql.to_utc("received_at")} AS received_at, uvid, ssid, sstime
FROM hits QUALIFY msg_id = min(msg_id) OVER (PARTITION BY line)"""


def stream_late_hit_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each hit as on time, too late for a KPI window, or future-dated.

    Hits that would alter published metrics are diverted to a side table rather than dropped.
    """
    on_time_table, diverted_table = (
        new_table(spark, name, LateHitRouter.layout) for name in ("on-time", "diverted")
    )
    replay(
        LateHitRouter(on_time_table, diverted_table),
        read_table(spark, data_dir, "hit_messages"),
    )
    return (
        on_time_table.read()
        .unionByName(diverted_table.read())
        .select("msg_id", "sstime", "mark_ms", "route")
    )


HIT_ROUTES_SQL = f"""
WITH {sql.MESSAGE_HITS},
marked AS (
    SELECT *, max(sstime) FILTER (NOT is_future)
                  OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_ms
    FROM (SELECT *, sstime * 1000 > epoch_us(received_at) + 600000000 AS is_future FROM hits))
SELECT msg_id, sstime, mark_ms,
       CASE WHEN is_future THEN 'future' WHEN mark_ms - sstime > {sql.WINDOW} THEN 'late' ELSE 'on_time' END AS route
FROM marked"""


def stream_new_ids_with_expiry(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(days=7)
) -> DataFrame:
    """Flag each hit's visitor and IP as new if they were not seen within the last ``span``.

    This is the bounded-state variant of ``newcust`` and ``newip``. ``span`` acts as a TTL: an id that is
    inactive for longer expires and counts as new again.
    """
    return _replay_to_table(spark, data_dir, NewIdsWithExpiry, span=span)


NEW_IDS_WEEK_TTL_SQL = f"""
WITH {sql.MESSAGE_HITS},
arrivals AS (SELECT msg_id, uvid, cip, {sql.to_utc("received_at")} AS arrived FROM hits)
SELECT msg_id,
       (NOT EXISTS (SELECT 1 FROM arrivals e WHERE e.uvid = h.uvid AND e.msg_id < h.msg_id
                    AND e.arrived >= h.arrived - INTERVAL 168 HOURS))::INT AS newcust,
       (NOT EXISTS (SELECT 1 FROM arrivals e WHERE e.cip = h.cip AND e.msg_id < h.msg_id
                    AND e.arrived >= h.arrived - INTERVAL 168 HOURS))::INT AS newip
FROM arrivals h"""


def stream_ip_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each client IP and minute with at least ten hits.

    Detects scrapers and request floods in real time. The visitor count distinguishes a busy gateway from a
    single client.
    """
    return _replay_to_table(spark, data_dir, AddressRateAlerts)


RATE_ALERTS_SQL = f"""
WITH {sql.MESSAGE_HITS}
SELECT cip, date_trunc('minute', epoch_ms(sstime)) AS minute_start, count(*) AS hits,
       count(DISTINCT uvid) AS visitors, list(msg_id ORDER BY msg_id)[10] AS trigger_msg_id
FROM hits GROUP BY 1, 2 HAVING count(*) >= 10"""


def stream_closed_half_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit totals for half-days that ended over two days before the latest plausible event time.

    For consumers that need final, immutable metrics. Hits that arrive after their half-day was published
    are dropped.
    """
    return _replay_to_table(spark, data_dir, ClosedHalfDays)


CLOSED_HALF_DAYS_SQL = f"""
WITH {_on_time_hits_sql(48 * sql.HOUR, sql.HALF_DAY)}
SELECT epoch_ms(sstime // {sql.HALF_DAY} * {sql.HALF_DAY}) AS half_day, count(*) AS pv,
       count(DISTINCT uvid) AS visitors, count(DISTINCT ssid) AS sessions, count(DISTINCT cip) AS ips
FROM hits WHERE sstime < (FROM closed) GROUP BY 1"""


def stream_approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of visitors, sessions and IPs per half-day.

    The state is three small sketches per half-day, regardless of cardinality. Page views are exact.
    """
    return _replay_to_table(spark, data_dir, EstimatedHalfDays)
