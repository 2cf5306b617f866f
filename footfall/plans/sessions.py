"""Session-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sessions, visits
from footfall.plans import sql
from footfall.sources.history import read_hits

_SESSIONS_CTE = f"""
sessions AS (
    SELECT ssid, {sql.SESSION_TOTALS}, min(sstime) AS start_ms, max(sstime) AS end_ms,
           first(urlname ORDER BY sstime, row_key) AS landing_page
    FROM hits GROUP BY ssid)"""


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's hit count, depth, duration and bounce flag.

    The KPIs are aggregated from this table; use it to drill down into an unexpected average.
    """
    return sessions.compute_session_stats(read_hits(spark, data_dir))


SESSION_STATS_SQL = f"""
WITH {sql.STORED_HITS}, {_SESSIONS_CTE}
SELECT ssid, hits, pages, epoch_ms(start_ms) AS start_time, epoch_ms(end_ms) AS end_time, duration_ms,
       (hits = 1)::INT AS bounce
FROM sessions"""


def landing_page_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session KPIs by landing page.

    Shows which landing pages have high bounce rates.
    """
    return sessions.compute_kpis_by_landing_page(read_hits(spark, data_dir))


LANDING_PAGE_KPIS_SQL = f"""
WITH {sql.STORED_HITS}, {_SESSIONS_CTE}
SELECT landing_page, count(*) AS sessions, {sql.KPIS} FROM sessions GROUP BY landing_page"""


def new_vs_returning_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session KPIs for new and returning visitors.

    An influx of new visitors shifts site-wide averages without any change in behaviour, so the two groups
    are reported separately.
    """
    return sessions.compute_kpis_by_visitor_type(read_hits(spark, data_dir))


VISITOR_TYPE_KPIS_SQL = f"""
WITH {sql.STORED_HITS}, {_SESSIONS_CTE}, {sql.facts()}
SELECT epoch_ms(start_ms)::DATE AS start_date,
       CASE WHEN ssid IN (SELECT ssid FROM facts WHERE newcust = 1) THEN 'new' ELSE 'returning' END AS visitor_type,
       count(*) AS sessions, {sql.KPIS}
FROM sessions GROUP BY 1, 2"""


def session_depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by depth, with exact duration percentiles.

    Averages hide the skew: most sessions are short and a few are very long. Returns one row per depth
    (number of distinct pages).
    """
    return sessions.compute_depth_distribution(read_hits(spark, data_dir))


DEPTH_DISTRIBUTION_SQL = f"""
WITH {sql.STORED_HITS}, {_SESSIONS_CTE}
SELECT pages AS depth, count(*) AS sessions,
       sum(count(*)) OVER (ORDER BY pages DESC) / sum(count(*)) OVER () AS share_at_least,
       list(duration_ms ORDER BY duration_ms)[(count(*) + 1) // 2] AS median_ms,
       list(duration_ms ORDER BY duration_ms)[(count(*) * 9 + 9) // 10] AS p90_ms
FROM sessions GROUP BY pages"""


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session ids shared by multiple visitors, which the KPIs count as a single session.

    Returns one row per shared id, with the duration and bounce count it would have if split by visitor.
    """
    return sessions.find_shared_sessions(read_hits(spark, data_dir))


SHARED_SESSIONS_SQL = f"""
WITH {sql.STORED_HITS}, {_SESSIONS_CTE},
own AS (SELECT ssid, {sql.SESSION_TOTALS} FROM hits GROUP BY ssid, uvid)
SELECT ssid, count(*) AS visitors, s.hits, s.duration_ms, sum(own.duration_ms)::BIGINT AS split_duration_ms,
       count(*) FILTER (own.hits = 1) AS hidden_bounces
FROM sessions s JOIN own USING (ssid) GROUP BY ALL HAVING count(*) > 1"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions in each hour.

    For capacity planning. A session is active from its first hit to its last.
    """
    return sessions.compute_peak_concurrency(read_hits(spark, data_dir))


PEAK_CONCURRENCY_SQL = f"""
WITH {sql.STORED_HITS}, {_SESSIONS_CTE},
moments AS (SELECT start_ms AS at_ms FROM sessions UNION SELECT sstime // {sql.HOUR} * {sql.HOUR} FROM hits),
loads AS (
    SELECT at_ms, count(ssid) AS open_sessions
    FROM moments LEFT JOIN sessions ON start_ms <= at_ms AND at_ms <= end_ms GROUP BY at_ms)
SELECT epoch_ms(at_ms // {sql.HOUR} * {sql.HOUR}) AS hour_start, max(open_sessions) AS peak_sessions,
       epoch_ms(first(at_ms ORDER BY open_sessions DESC, at_ms)) AS peak_time
FROM loads GROUP BY 1"""


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's hits into visits, splitting on inactivity gaps of more than 30 minutes.

    An alternative session definition that does not rely on browser session ids; ``session_ids`` shows where
    the two disagree.
    """
    return visits.sessionize_visits(read_hits(spark, data_dir))


VISITS_SQL = f"""
WITH {sql.STORED_HITS}, {sql.VISITS}
SELECT uvid, visit_no, epoch_ms(min(sstime)) AS start_time, epoch_ms(max(sstime)) AS end_time, count(*) AS hits,
       count(DISTINCT urlname) AS pages, count(DISTINCT ssid) AS session_ids
FROM visited GROUP BY uvid, visit_no"""


def lost_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or invalid hits per day, based on gaps in the browsers' sequence counters.

    Quantifies the page view undercount and shows when a collector started dropping hits.
    """
    return sessions.count_lost_hits(read_hits(spark, data_dir))


LOST_HITS_SQL = f"""
WITH {sql.STORED_HITS},
sessions AS (
    SELECT min(hit_date) AS start_date, count(DISTINCT TRY_CAST(sscount AS BIGINT)) AS received,
           bool_and(coalesce(regexp_full_match(sscount, '[0-9]{{1,9}}'), false)) AS checked,
           max(TRY_CAST(sscount AS INT))::BIGINT + 1 - received AS lost
    FROM hits GROUP BY uvid, ssid)
SELECT start_date, count(*) AS sessions, count(*) FILTER (checked) AS checked_sessions,
       count(*) FILTER (checked AND lost > 0) AS gapped_sessions,
       coalesce(sum(received) FILTER (checked), 0)::BIGINT AS received_hits,
       coalesce(sum(lost) FILTER (checked), 0)::BIGINT AS lost_hits,
       lost_hits / nullif(received_hits + lost_hits, 0) AS loss_rate
FROM sessions GROUP BY start_date"""
