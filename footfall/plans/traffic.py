"""Site-wide traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import traffic
from footfall.operators.flags import compute_partial_measures
from footfall.operators.history import STORE_ORDER
from footfall.plans import sql
from footfall.sources.history import read_hits

SITE_ZONE = "America/New_York"


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the five traffic measures by hour, day and month.

    This is the standard traffic report. Measures are additive: hours sum to days and days to months.
    """
    return traffic.rollup(
        compute_partial_measures(read_hits(spark, data_dir), STORE_ORDER, save=True)
    )


ROLLUP_SQL = f"""
WITH {sql.STORED_HITS}, {sql.facts()}
SELECT grain, date_trunc(grain, epoch_ms(sstime))::TIMESTAMP AS period_start, {sql.MEASURE_SUMS}
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM facts) GROUP BY ALL"""


def traffic_by_local_period(
    spark: SparkSession, data_dir: str, zone: str = SITE_ZONE
) -> DataFrame:
    """Count page views, unique visitors and visits per half-day and day in the site's time zone.

    Periods follow local wall-clock time rather than UTC, including across DST transitions.
    """
    return traffic.aggregate_by_local_period(read_hits(spark, data_dir), zone)


LOCAL_PERIODS_SQL = f"""
WITH {sql.STORED_HITS},
clocked AS (SELECT *, timezone('{SITE_ZONE}', timezone('UTC', epoch_ms(sstime))) AS wall FROM hits),
placed AS (
    SELECT *, wall::DATE AS local_date, unnest(['day', CASE WHEN hour(wall) < 12 THEN 'am' ELSE 'pm' END]) AS period
    FROM clocked),
older AS (
    SELECT h.*,
           EXISTS (SELECT 1 FROM placed e
                   WHERE e.local_date = h.local_date AND e.period = h.period AND e.uvid = h.uvid
                     AND e.arrival < h.arrival AND e.sstime < h.sstime AND regexp_full_match(e.ssid, '[0-9]{{10}}'))
               AS visitor_seen,
           EXISTS (SELECT 1 FROM placed e
                   WHERE e.local_date = h.local_date AND e.period = h.period AND e.ssid = h.ssid
                     AND e.arrival < h.arrival AND e.sstime < h.sstime AND regexp_full_match(e.uvid, '[0-9]{{20}}'))
               AS session_seen
    FROM placed h)
SELECT local_date, period, count(*) AS pv, count(*) FILTER (NOT visitor_seen) AS uv,
       count(*) FILTER (NOT session_seen) AS vv
FROM older GROUP BY ALL"""


def unique_visitor_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each half-day's summed ``uv`` with its exact distinct visitor count.

    Breaks the overcount down by cause: late hits, tied timestamps and malformed session ids.
    """
    return traffic.compute_uv_overcount(read_hits(spark, data_dir))


UV_OVERCOUNT_SQL = f"""
WITH {sql.STORED_HITS},
causes AS (
    SELECT h.sstime // {sql.HALF_DAY} * {sql.HALF_DAY} AS half_day_ms,
           CASE WHEN count(e.row_key) = 0 THEN 'first'
                WHEN bool_or(e.sstime < h.sstime AND regexp_full_match(e.ssid, '[0-9]{{10}}')) THEN NULL
                WHEN bool_or(e.sstime < h.sstime) THEN 'odd'
                WHEN bool_or(e.sstime = h.sstime) THEN 'tied' ELSE 'late' END AS cause
    FROM hits h LEFT JOIN hits e
      ON e.uvid = h.uvid AND e.sstime // {sql.HALF_DAY} = h.sstime // {sql.HALF_DAY} AND e.arrival < h.arrival
    GROUP BY h.row_key, h.sstime)
SELECT epoch_ms(half_day_ms) AS half_day, count(cause) AS uv, count(*) FILTER (cause = 'first') AS visitors,
       count(*) FILTER (cause = 'odd') AS odd_id_hits, count(*) FILTER (cause = 'tied') AS tied_hits,
       count(*) FILTER (cause = 'late') AS late_hits
FROM causes GROUP BY half_day_ms"""


def daily_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day with traffic counts and session KPIs.

    Feeds the daily summary email. Visitors, sessions and IPs are exact distinct counts, and sessions are
    split at midnight.
    """
    return traffic.build_daily_report(read_hits(spark, data_dir))


DAILY_REPORT_SQL = f"""
WITH {sql.STORED_HITS}, {sql.facts()},
counts AS (
    SELECT hit_date, count(*) AS pv, count(DISTINCT uvid) AS visitors, count(DISTINCT ssid) AS sessions,
           count(DISTINCT cip) AS ips, sum(newcust)::BIGINT AS newcust, sum(newip)::BIGINT AS newip
    FROM facts GROUP BY hit_date),
sessions AS (SELECT hit_date, {sql.SESSION_TOTALS} FROM hits GROUP BY hit_date, ssid)
SELECT * FROM counts JOIN (SELECT hit_date, {sql.KPIS} FROM sessions GROUP BY hit_date) USING (hit_date)"""


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most viewed pages.

    Shows which pages drove traffic, with each page's visitors, sessions and share of daily page views.
    """
    return traffic.get_top_pages(read_hits(spark, data_dir))


TOP_PAGES_SQL = f"""
WITH {sql.STORED_HITS}
SELECT hit_date, (row_number() OVER (PARTITION BY hit_date ORDER BY count(*) DESC, urlname))::INT AS page_rank,
       urlname, count(*) AS pv, count(DISTINCT uvid) AS visitors, count(DISTINCT ssid) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY hit_date) AS pv_share
FROM hits GROUP BY hit_date, urlname QUALIFY page_rank <= 10"""


def traffic_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic spikes and drops by comparing each hour with the same hour of the previous seven days.

    Hours with no hits are included, since an outage produces no rows. The baseline is a median, so it is
    robust to a single outlier day.
    """
    return traffic.detect_hourly_anomalies(read_hits(spark, data_dir))


ANOMALOUS_HOURS_SQL = f"""
WITH {sql.STORED_HITS},
counts AS (SELECT sstime // {sql.HOUR} AS hour_no, count(*) AS pv FROM hits GROUP BY 1),
hours AS (
    SELECT hour_no, coalesce(pv, 0) AS pv
    FROM (SELECT DISTINCT hour_no // 24 * 24 + unnest(range(24)) AS hour_no FROM counts)
    LEFT JOIN counts USING (hour_no)),
judged AS (
    SELECT h.hour_no, h.pv, median(e.pv)::BIGINT AS baseline
    FROM (SELECT *, hour_no - 24 * unnest(range(1, 8)) AS earlier FROM hours) h JOIN hours e ON e.hour_no = h.earlier
    GROUP BY ALL HAVING count(*) = 7)
SELECT epoch_ms(hour_no * {sql.HOUR}) AS hour_start, pv, baseline,
       CASE WHEN pv > 2 * baseline THEN 'spike' WHEN pv < baseline / 2 THEN 'drop' ELSE 'normal' END AS status
FROM judged"""
