"""Session KPIs over five-hour windows: point-in-time, per scheduled run, and hourly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import Instant, epoch_ms
from footfall.jobs import kpis
from footfall.operators.history import filter_by_key_range
from footfall.operators.kpi_windows import KPI_WINDOW_MS, compute_window_edge_bias
from footfall.operators.sessions import compute_kpis_by_key_pattern
from footfall.plans import sql
from footfall.sinks import layouts, new_table
from footfall.sources.history import (
    read_hits,
    read_key_range,
    read_hit_history,
    read_window,
)
from footfall.sources.tables import read_table, get_table_path

AS_OF = "2024-03-08 20:00:00"
# Row key patterns matching all keys, well-formed keys, and the uptime probe's keys.
KEY_PATTERNS = (
    "^.*$",
    "^[0-9]{13}_[0-9]{20}_[0-9]{10}_[0-9][0-9]?$",
    "_70000000000000000007_",
)


def session_kpi_job(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Run the scheduled job once and return the KPI table.

    Measures visitor engagement in the five hours before ``as_of``. Returns one row, or none if the window has
    no hits.
    """
    table = new_table(spark, "kpis", layouts.KPIS)
    kpis.publish(
        read_window(
            spark, get_table_path(data_dir, "hit_history"), as_of, KPI_WINDOW_MS
        ),
        table,
        as_of,
    )
    return table.read()


KPIS_AS_OF_SQL = f"""
WITH {sql.STORED_HITS},
sessions AS (
    SELECT stime_ms, {sql.SESSION_TOTALS} FROM (SELECT *, {epoch_ms(AS_OF)} AS stime_ms FROM hits)
    WHERE {sql.IN_RUN_WINDOW} GROUP BY stime_ms, ssid)
SELECT epoch_ms(stime_ms) AS stime, {sql.KPIS} FROM sessions GROUP BY stime_ms"""


def session_kpis_by_key_pattern(
    spark: SparkSession,
    data_dir: str,
    end_time: Instant = AS_OF,
    patterns: tuple[str, ...] = KEY_PATTERNS,
) -> DataFrame:
    """Compute KPIs per row key pattern for the five hours before ``end_time``.

    Shows how much malformed ids or a single visitor, such as a probe, affect the published metrics.
    """
    history = read_key_range(
        spark, get_table_path(data_dir, "hit_history"), end_time, KPI_WINDOW_MS
    )
    return compute_kpis_by_key_pattern(
        filter_by_key_range(
            history, epoch_ms(end_time) - KPI_WINDOW_MS, epoch_ms(end_time)
        ),
        patterns,
    )


PATTERN_KPIS_SQL = f"""
WITH {sql.STORED_HITS},
patterns AS (
    SELECT generate_subscripts(p, 1)::INT AS pattern_no, unnest(p) AS pattern FROM (SELECT {list(KEY_PATTERNS)} p)),
scanned AS (
    SELECT pattern_no, row_key
    FROM patterns LEFT JOIN hit_history ON regexp_matches(row_key, pattern, 's')
     AND row_key >= '{epoch_ms(AS_OF) - sql.WINDOW}' AND row_key < '{epoch_ms(AS_OF)}'),
sessions AS (SELECT pattern_no, {sql.SESSION_TOTALS} FROM scanned JOIN hits USING (row_key) GROUP BY pattern_no, ssid)
SELECT pattern_no, scanned_rows, coalesce(sum(hits), 0)::BIGINT AS hits, count(hits) AS sessions, {sql.KPIS}
FROM (SELECT pattern_no, count(row_key) AS scanned_rows FROM scanned GROUP BY 1) LEFT JOIN sessions USING (pattern_no)
GROUP BY pattern_no, scanned_rows"""


def session_kpi_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI table with one row per scheduled run, using only hits stored before the run started.

    Backfills missed runs with exactly the values they would have published at the time.
    """
    table = new_table(spark, "kpis", layouts.RUN_KPIS)
    kpis.catch_up(
        read_hit_history(spark, data_dir),
        read_table(spark, data_dir, "kpi_runs"),
        table,
    )
    return table.read()


RUN_KPIS_SQL = f"""
WITH {sql.STORED_HITS}, {sql.RUNS},
sessions AS (
    SELECT run_id, stime_ms, {sql.SESSION_TOTALS}
    FROM runs JOIN hits ON {sql.IN_RUN_WINDOW} AND stored_ms < stime_ms GROUP BY run_id, stime_ms, ssid)
SELECT run_id, epoch_ms(stime_ms) AS stime, {sql.KPIS} FROM sessions GROUP BY ALL"""


def kpi_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's original KPIs, restate them for late-arriving hits, and return the corrections.

    A run cannot count hits that have not arrived yet. Returns one row per affected run, with the late hit
    count and the KPIs of the complete window.
    """
    history = read_hit_history(spark, data_dir)
    schedule = read_table(spark, data_dir, "kpi_runs")
    table = new_table(spark, "kpis", layouts.RUN_KPIS)
    kpis.catch_up(history, schedule, table)
    return kpis.restate(history, schedule, table)


RESTATED_KPIS_SQL = f"""
WITH {sql.STORED_HITS}, {sql.RUNS},
sessions AS (
    SELECT run_id, stime_ms, {sql.SESSION_TOTALS}, count(*) FILTER (stored_ms >= stime_ms) AS late
    FROM runs JOIN hits ON {sql.IN_RUN_WINDOW} GROUP BY run_id, stime_ms, ssid)
SELECT run_id, epoch_ms(stime_ms) AS stime, sum(late)::BIGINT AS late_hits, {sql.KPIS}
FROM sessions GROUP BY ALL HAVING sum(late) > 0"""


def session_kpis_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPI table for every hour of the history.

    Produces a continuous time series for charts in a single pass, whereas running the scheduled job for each
    hour would read every hit five times.
    """
    table = new_table(spark, "kpis", layouts.WINDOW_KPIS)
    kpis.backfill(read_hit_history(spark, data_dir), table)
    return table.read()


SLIDING_KPIS_SQL = f"WITH {sql.STORED_HITS}, {sql.SLIDING_WINDOWS} {sql.SLIDING_KPIS}"


def kpi_window_edge_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much truncating sessions at window boundaries inflates bounce rate and shortens duration.

    A session with only its last hit inside a window looks like a bounce. Returns one row per hourly window,
    with metrics for both truncated and complete sessions.
    """
    return compute_window_edge_bias(read_hits(spark, data_dir))


EDGE_BIAS_SQL = f"""
WITH {sql.STORED_HITS}, {sql.SLIDING_WINDOWS},
inside AS (SELECT stime, ssid, {sql.SESSION_TOTALS} FROM windowed GROUP BY stime, ssid),
whole AS (SELECT ssid, {sql.SESSION_TOTALS} FROM hits GROUP BY ssid)
SELECT stime, count(*) AS sessions, count(*) FILTER (whole.hits > inside.hits) AS cut_sessions,
       avg((inside.hits = 1)::INT) AS br, avg((whole.hits = 1)::INT) AS whole_br,
       avg(inside.duration_ms) AS avgtime, avg(whole.duration_ms) AS whole_avgtime
FROM inside JOIN whole USING (ssid) GROUP BY stime"""
