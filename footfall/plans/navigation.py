"""Reports on page navigation within sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import graphs, navigation
from footfall.plans import sql
from footfall.sources.history import read_hits

HOME_PAGE = "/index"
PURCHASE_STEPS = (HOME_PAGE, "/cart", "/checkout", "/thanks")

_STEPS_CTE = """
steps AS (
    SELECT ssid, urlname, row_number() OVER session AS place, lead(urlname) OVER session AS next_page,
           lead(sstime) OVER session - sstime AS dwell_ms
    FROM hits WINDOW session AS (PARTITION BY ssid ORDER BY sstime, row_key))"""


def page_exits_and_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exit rate and average dwell time of each page.

    Identifies the pages where visitors drop off. Dwell time is undefined for a session's last hit.
    """
    return navigation.compute_exits_and_dwell(read_hits(spark, data_dir))


EXITS_AND_DWELL_SQL = f"""
WITH {sql.STORED_HITS}, {_STEPS_CTE}
SELECT urlname, count(*) AS pv, count(*) - count(next_page) AS exits, exits / pv AS exit_rate,
       avg(dwell_ms) AS avg_dwell_ms
FROM steps GROUP BY urlname"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities.

    Covers all observed transitions, including reloads. Probabilities sum to 1 for each source page.
    """
    return navigation.compute_transition_stats(read_hits(spark, data_dir))


TRANSITIONS_SQL = f"""
WITH {sql.STORED_HITS}, {_STEPS_CTE}
SELECT urlname AS from_page, next_page AS to_page, count(*) AS moves, count(DISTINCT ssid) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY urlname) AS probability
FROM steps WHERE next_page IS NOT NULL GROUP BY urlname, next_page"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common full session paths.

    Shows which user journeys to design for. Reloads are excluded, and paths are never truncated.
    """
    return navigation.get_top_paths(read_hits(spark, data_dir))


TOP_PATHS_SQL = f"""
WITH {sql.STORED_HITS}, {_STEPS_CTE},
paths AS (
    SELECT string_agg(urlname, ' > ' ORDER BY place) AS path
    FROM steps WHERE next_page IS DISTINCT FROM urlname GROUP BY ssid)
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS path_rank, path, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS session_share
FROM paths GROUP BY path QUALIFY path_rank <= 100"""


def page_funnel(
    spark: SparkSession, data_dir: str, steps: Sequence[str] = PURCHASE_STEPS
) -> DataFrame:
    """Count the sessions that reach each funnel step in order; by default, from the home page to a purchase.

    Returns one row per step; ``conversion`` shows where sessions drop off.
    """
    return navigation.compute_funnel(read_hits(spark, data_dir), steps)


FUNNEL_SQL = f"""
WITH RECURSIVE {sql.STORED_HITS}, {_STEPS_CTE},
wanted AS (SELECT unnest(range(1, {len(PURCHASE_STEPS) + 1})) AS step_no, unnest({list(PURCHASE_STEPS)}) AS urlname),
reached(ssid, step_no, place) AS (
    SELECT DISTINCT ssid, 0::BIGINT, 0::BIGINT FROM hits
    UNION
    SELECT s.ssid, w.step_no, s.place
    FROM reached r JOIN wanted w ON w.step_no = r.step_no + 1
    JOIN steps s ON s.ssid = r.ssid AND s.urlname = w.urlname AND s.place > r.place)
SELECT step_no::INT AS step_no, urlname, sessions, sessions / nullif(before, 0) AS conversion
FROM (SELECT *, (SELECT count(DISTINCT ssid) FROM reached r WHERE r.step_no = w.step_no) AS sessions,
             (SELECT count(DISTINCT ssid) FROM reached r WHERE r.step_no = w.step_no - 1) AS before
      FROM wanted w)"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the graph of observed transitions.

    Unlike page views, this also credits pages that important pages lead to. Scores sum to 1.
    """
    hits = read_hits(spark, data_dir)
    return graphs.page_rank(
        navigation.get_page_nodes(hits), navigation.links(hits)
    ).withColumnRenamed("node", "urlname")


def page_click_distance(
    spark: SparkSession, data_dir: str, start: str = HOME_PAGE
) -> DataFrame:
    """Compute the shortest click distance from the start page to each page over observed transitions.

    Identifies hard-to-reach pages. The distance is null for pages that are unreachable from ``start``.
    """
    hits = read_hits(spark, data_dir)
    return graphs.compute_shortest_distances(
        navigation.get_page_nodes(hits), navigation.links(hits), start
    ).withColumnRenamed("node", "urlname")
