"""Visitor acquisition and site search reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.browsers import BROWSER_PATTERNS, DEVICE_PATTERNS
from footfall.operators import acquisition
from footfall.operators.parsing import parse_hits
from footfall.plans import sql
from footfall.sources.history import read_hits
from footfall.sources.tables import read_table

ORDER_PAGE = "/thanks"
SEARCH_PAGE = "/search"


def _read_logged_hits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return parse_hits(
        read_table(spark, data_dir, "hit_messages"),
        ["ssid", "sstime", "urlname", *columns],
    )


def _url_parameter_sql(url: str, name: str) -> str:
    value = f"regexp_extract(split_part({url}, '#', 1), '[?&]{name}=([^&]*)', 1)"
    return f"nullif(url_decode(replace({value}, '+', ' ')), '')"


def _url_host_sql(url: str) -> str:
    return rf"regexp_extract(lower({url}), '//(?:www\.|m\.)?([^/?#]*)', 1)"


def channel_kpis(
    spark: SparkSession, data_dir: str, goal_page: str = ORDER_PAGE
) -> DataFrame:
    """Compute session KPIs and conversion rate by channel and source, to compare traffic quality."""
    return acquisition.channel_kpis(
        _read_logged_hits(spark, data_dir, "url", "referrer"), goal_page
    )


CHANNEL_KPIS_SQL = f"""
WITH {sql.MESSAGE_HITS},
sessions AS (
    SELECT {sql.SESSION_TOTALS}, max((urlname = '{ORDER_PAGE}')::INT) AS converted,
           first(url ORDER BY sstime, msg_id) AS landing,
           first(split_part(line, '|', 12) ORDER BY sstime, msg_id) AS referrer
    FROM hits GROUP BY ssid),
sources AS (SELECT *, {_url_parameter_sql("landing", "from")} AS campaign, {_url_host_sql("referrer")} AS site FROM sessions)
SELECT CASE WHEN campaign IS NOT NULL THEN 'campaign' WHEN site = '' THEN 'direct'
            WHEN site = {_url_host_sql("landing")} THEN 'internal'
            WHEN {_url_parameter_sql("referrer", "q")} IS NOT NULL THEN 'search' ELSE 'referral' END AS channel,
       coalesce(campaign, site) AS source, count(*) AS sessions, {sql.KPIS}, avg(converted) AS conversion
FROM sources GROUP BY 1, 2"""


def audience_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a session KPI cube over device, browser and language, to find poorly supported clients."""
    return acquisition.audience_cube(
        _read_logged_hits(spark, data_dir, "user_agent", "language")
    )


_DEVICE_CASES_SQL = " ".join(
    f"WHEN regexp_matches(agent, '{pattern}', 'i') THEN '{name}'"
    for name, pattern in DEVICE_PATTERNS.items()
)
_KNOWN_BROWSERS_SQL = ", ".join(
    f"'{name}/' || nullif(regexp_extract(agent, '{pattern}([0-9]+)', 1), '')"
    for name, pattern in BROWSER_PATTERNS.items()
)

AUDIENCE_CUBE_SQL = f"""
WITH {sql.MESSAGE_HITS},
sessions AS (
    SELECT {sql.SESSION_TOTALS}, first(split_part(line, '|', 13) ORDER BY sstime, msg_id) AS agent,
           lower(first(split_part(line, '|', 7) ORDER BY sstime, msg_id)) AS language
    FROM hits GROUP BY ssid),
equipped AS (
    SELECT *, CASE {_DEVICE_CASES_SQL} ELSE 'other' END AS device,
           coalesce({_KNOWN_BROWSERS_SQL}, split_part(split_part(agent, ' ', 1), '.', 1)) AS browser
    FROM sessions)
SELECT device, browser, language, count(*) AS sessions, sum(hits)::BIGINT AS pv, {sql.KPIS}
FROM equipped GROUP BY CUBE (device, browser, language) HAVING count(*) > 0"""


def campaign_attribution(
    spark: SparkSession, data_dir: str, goal_page: str = ORDER_PAGE
) -> DataFrame:
    """Attribute orders to campaigns across sessions using first-click, last-click and linear models."""
    return acquisition.campaign_attribution(read_hits(spark, data_dir), goal_page)


ATTRIBUTED_ORDERS_SQL = f"""
WITH {sql.STORED_HITS},
events AS (
    SELECT uvid, urlname, {_url_parameter_sql("url", "from")} AS campaign, row_number() OVER (ORDER BY sstime, row_key) AS place
    FROM hits WHERE regexp_full_match(uvid, '[0-9]{{20}}')),
clicks AS (
    SELECT campaign, place,
           (SELECT min(o.place) FROM events o
            WHERE o.uvid = c.uvid AND o.place >= c.place AND o.urlname = '{ORDER_PAGE}') AS next_order
    FROM events c WHERE campaign IS NOT NULL),
credited AS (
    SELECT *, place = min(place) OVER journey AS is_first, place = max(place) OVER journey AS is_last,
           1 / count(*) OVER journey AS share
    FROM clicks WINDOW journey AS (PARTITION BY next_order))
SELECT campaign, count(*) AS clicks, count(DISTINCT next_order) AS assisted_orders,
       count(next_order) FILTER (is_first) AS first_click_orders,
       count(next_order) FILTER (is_last) AS last_click_orders,
       coalesce(sum(share) FILTER (next_order IS NOT NULL), 0) AS linear_orders
FROM credited GROUP BY campaign"""


def site_search_terms(
    spark: SparkSession, data_dir: str, search_page: str = SEARCH_PAGE
) -> DataFrame:
    """Report site search terms with their exit and retry rates."""
    return acquisition.search_terms(read_hits(spark, data_dir), search_page)


SEARCH_TERMS_SQL = f"""
WITH {sql.STORED_HITS},
steps AS (
    SELECT ssid, urlname, lower({_url_parameter_sql("url", "q")}) AS term,
           lead(urlname) OVER (PARTITION BY ssid ORDER BY sstime, row_key) AS next_page
    FROM hits)
SELECT term, count(*) AS searches, count(DISTINCT ssid) AS sessions, 1 - count(next_page) / count(*) AS exit_rate,
       count(*) FILTER (next_page = urlname) / count(*) AS retry_rate
FROM steps WHERE urlname = '{SEARCH_PAGE}' AND term IS NOT NULL GROUP BY term"""
