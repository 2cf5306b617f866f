"""Shared DuckDB SQL fragments for each plan's reference query.

They implement the definitions as literally as possible, using a different approach from the Spark code.
"""

from __future__ import annotations

HOUR = 3_600_000
HALF_DAY = 12 * HOUR
WINDOW = 5 * HOUR

# "stored": all stored rows, with sstime parsed as epoch milliseconds; "hits": the valid rows.
STORED_HITS = """
stored AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(sstime, '[0-9]{13}') THEN sstime::BIGINT END AS sstime),
           epoch_us(stored_at) // 1000 AS stored_ms
    FROM hit_history),
hits AS (
    SELECT *, epoch_ms(sstime)::DATE AS hit_date, row_number() OVER (ORDER BY stored_at, row_key) AS arrival
    FROM stored
    WHERE sstime IS NOT NULL AND urlname IS NOT NULL AND uvid IS NOT NULL AND ssid IS NOT NULL AND cip IS NOT NULL)"""

# "lines": deduplicated messages split into fields, with a rejection reason if invalid; "hits": the valid lines.
MESSAGE_HITS = """
fields AS (SELECT DISTINCT msg_id, received_at, line, string_split(rtrim(line, '|'), '|') AS f FROM hit_messages),
lines AS (
    SELECT *, string_split(rtrim(f[15], '_'), '_') AS p,
           CASE WHEN line IS NULL OR len(f) < 16 THEN 'too_few_fields'
                WHEN len(p) < 3 THEN 'bad_session_field'
                WHEN NOT regexp_full_match(p[3], '[0-9]{13}') THEN 'bad_time' END AS reason
    FROM fields),
hits AS (
    SELECT msg_id, msg_id AS arrival, received_at, epoch_us(received_at) // 1000 AS stored_ms, line,
           f[1] AS url, f[2] AS urlname, f[14] AS uvid, p[1] AS ssid, p[2] AS sscount, p[3] AS time_text,
           TRY_CAST(p[3] AS BIGINT) AS sstime, f[16] AS cip
    FROM lines WHERE reason IS NULL)"""

SESSION_TOTALS = "count(*) AS hits, count(DISTINCT urlname) AS pages, max(sstime) - min(sstime) AS duration_ms"
KPIS = "avg((hits = 1)::INT) AS br, avg(duration_ms) AS avgtime, avg(pages) AS avgdeep"

# "windowed": one row per hit and five-hour window that contains it. Windows slide hourly.
SLIDING_WINDOWS = f"""
windowed AS (SELECT *, epoch_ms((sstime // {HOUR} + unnest([1, 2, 3, 4, 5])) * {HOUR}) AS stime FROM hits)"""

SLIDING_KPIS = f"""
SELECT stime, count(*) AS sessions, {KPIS}
FROM (SELECT stime, {SESSION_TOTALS} FROM windowed GROUP BY stime, ssid) GROUP BY stime"""

# "visited": each hit with its visit number.
VISITS = """
paused AS (SELECT *, sstime - lag(sstime) OVER (PARTITION BY uvid ORDER BY sstime) AS pause FROM hits),
visited AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800000) OVER (PARTITION BY uvid ORDER BY sstime) AS visit_no
    FROM paused)"""

RUNS = "runs AS (SELECT run_id, epoch_us(fired_at) // 1000 AS stime_ms FROM kpi_runs WHERE fired_at IS NOT NULL)"
IN_RUN_WINDOW = f"sstime >= stime_ms - {WINDOW} AND sstime < stime_ms"

MEASURE_SUMS = ", ".join(
    f"sum({name})::BIGINT AS {name}" for name in ("pv", "uv", "vv", "newip", "newcust")
)
FACT_COLUMNS = "epoch_ms(sstime) AS date, pv, uv, vv, newip, newcust"
CELLS = "url, urlname, uvid, ssid, sscount, sstime, cip"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def facts(lookup_table: str = "hits") -> str:
    """Build the "facts" CTE: "hits" with the five measures, checked against prior hits in ``lookup_table``."""
    no_prior_hit = (
        f"NOT EXISTS (SELECT 1 FROM {lookup_table} e WHERE e.arrival < h.arrival"
    )
    earlier_in_half_day = (
        f"e.sstime // {HALF_DAY} = h.sstime // {HALF_DAY} AND e.sstime < h.sstime"
    )
    return f"""
facts AS (
    SELECT h.*, 1 AS pv,
           ({no_prior_hit} AND e.uvid = h.uvid AND {earlier_in_half_day} AND regexp_full_match(e.ssid, '[0-9]{{10}}')))::INT AS uv,
           ({no_prior_hit} AND e.ssid = h.ssid AND {earlier_in_half_day} AND regexp_full_match(e.uvid, '[0-9]{{20}}')))::INT AS vv,
           ({no_prior_hit} AND e.cip = h.cip))::INT AS newip,
           ({no_prior_hit} AND e.uvid = h.uvid))::INT AS newcust
    FROM hits h)"""
