"""Reports on visitors and client IPs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import visitors
from footfall.plans import sql
from footfall.sources.history import read_hits, read_hit_history


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active visitor counts over rolling 1-day, 7-day and 28-day windows.

    Returns one row per date. ``stickiness``, the 1-day to 28-day ratio, measures engagement rather than reach.
    """
    return visitors.count_rolling_active_visitors(read_hits(spark, data_dir))


ROLLING_ACTIVE_SQL = f"""
WITH {sql.STORED_HITS}
SELECT d.hit_date, count(DISTINCT uvid) FILTER (h.hit_date = d.hit_date) AS visitors_1d,
       count(DISTINCT uvid) FILTER (h.hit_date > d.hit_date - 7) AS visitors_7d,
       count(DISTINCT uvid) AS visitors_28d, visitors_1d / visitors_28d AS stickiness
FROM (SELECT DISTINCT hit_date FROM hits) d JOIN hits h ON h.hit_date BETWEEN d.hit_date - 27 AND d.hit_date
GROUP BY d.hit_date"""


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by day offset for each daily cohort of new visitors.

    Shows whether the site retains the visitors it acquires.
    """
    return visitors.compute_retention_cohorts(read_hits(spark, data_dir))


RETENTION_SQL = f"""
WITH {sql.STORED_HITS},
cohorts AS (
    SELECT uvid, min(hit_date) AS cohort_date, count(*) OVER (PARTITION BY min(hit_date)) AS cohort_size
    FROM hits GROUP BY uvid)
SELECT cohort_date, (hit_date - cohort_date)::INT AS day_offset, count(DISTINCT uvid) AS visitors, cohort_size,
       visitors / cohort_size AS retention
FROM hits JOIN cohorts USING (uvid) GROUP BY 1, 2, 4"""


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lifetime profile of each visitor.

    Includes first and last hit times, activity counts, top page and session KPIs, for targeting and support.
    """
    return visitors.build_visitor_profiles(read_hits(spark, data_dir))


VISITOR_PROFILES_SQL = f"""
WITH {sql.STORED_HITS},
counts AS (
    SELECT uvid, epoch_ms(min(sstime)) AS first_time, epoch_ms(max(sstime)) AS last_time, count(*) AS pv,
           count(DISTINCT ssid) AS sessions, count(DISTINCT cip) AS ips, count(DISTINCT hit_date) AS active_days,
           first(urlname ORDER BY views DESC, urlname) AS top_page
    FROM (SELECT *, count(*) OVER (PARTITION BY uvid, urlname) AS views FROM hits) GROUP BY uvid),
sessions AS (SELECT uvid, {sql.SESSION_TOTALS} FROM hits GROUP BY uvid, ssid)
SELECT * FROM counts JOIN (SELECT uvid, {sql.KPIS} FROM sessions GROUP BY uvid) USING (uvid)"""


def client_ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each client IP to distinguish shared gateways from high-volume visitors.

    Check this before blocking an IP: ``top_share`` is the fraction of its hits that came from its most
    active visitor.
    """
    return visitors.build_address_profiles(read_hits(spark, data_dir))


ADDRESS_PROFILES_SQL = f"""
WITH {sql.STORED_HITS}, {sql.facts()}
SELECT cip, count(*) AS pv, count(DISTINCT uvid) AS visitors, count(DISTINCT ssid) AS sessions,
       sum(newcust)::BIGINT AS newcust, first(uvid ORDER BY sent DESC, uvid) AS top_uvid,
       max(sent) / count(*) AS top_share
FROM (SELECT *, count(*) OVER (PARTITION BY cip, uvid) AS sent FROM facts) GROUP BY cip"""


def burst_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with at least ten hits within a minute.

    This rate indicates automated traffic, which inflates page views and depth. Returns one row per flagged
    visitor, with their peak rate.
    """
    return visitors.detect_bursts(read_hits(spark, data_dir))


BURSTS_SQL = f"""
WITH {sql.STORED_HITS},
rates AS (
    SELECT uvid, sstime,
           count(*) OVER (PARTITION BY uvid ORDER BY sstime RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS rate
    FROM hits)
SELECT uvid, max(rate) AS peak_rate, epoch_ms(first(sstime ORDER BY rate DESC, sstime)) AS peak_time,
       count(*) FILTER (rate >= 10) AS fast_hits, count(*) AS pv
FROM rates GROUP BY uvid HAVING max(rate) >= 10"""


def robot_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily page views and session KPIs by human and robot traffic to show how robots skew site metrics."""
    return visitors.compute_robot_split(read_hits(spark, data_dir))


ROBOT_SPLIT_SQL = f"""
WITH {sql.STORED_HITS},
suspects AS (
    SELECT uvid FROM ({BURSTS_SQL})
    UNION
    SELECT uvid FROM hits GROUP BY uvid, hit_date HAVING count(DISTINCT sstime // {sql.HOUR}) > 20),
sessions AS (
    SELECT hit_date, ssid, {sql.SESSION_TOTALS},
           if(regexp_full_match(uvid, '[0-9]{{20}}') AND uvid IN (FROM suspects), 'robots', 'people') AS audience
    FROM hits GROUP BY ALL)
SELECT hit_date, audience, sum(hits)::BIGINT AS pv, count(*) AS sessions, {sql.KPIS} FROM sessions GROUP BY ALL"""


def visitor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitor ids by shared IPs, since cleared cookies and multiple devices give one person several ids.

    The cluster count is a low estimate of the number of people. Busy gateway IPs are not used to link ids.
    """
    return visitors.build_identity_clusters(read_hit_history(spark, data_dir))


IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
uses AS (SELECT DISTINCT uvid, cip FROM hit_history WHERE regexp_full_match(uvid, '[0-9]{20}')),
quiet AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY cip) <= 10),
reach(uvid, other) AS (
    SELECT uvid, uvid FROM uses
    UNION
    SELECT reach.uvid, b.uvid FROM reach JOIN quiet a ON a.uvid = reach.other JOIN quiet b ON b.cip = a.cip)
SELECT uvid, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY uvid"""
