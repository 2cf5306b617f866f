"""Traffic facts (one row of measures per hit), built by the streaming job or its batch equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis

from footfall.functions.clock import Instant, epoch_ms
from footfall.jobs import kpis, store, traffic, upkeep
from footfall.jobs.traffic import TrafficTables
from footfall.plans import sql
from footfall.sinks import layouts, new_table
from footfall.sources.history import read_hit_history
from footfall.sources.tables import read_table
from footfall.streaming.replay import (
    IMMEDIATE_TRIGGER_INTERVAL,
    crash_and_resume,
    drain,
    build_replay_queue,
    replay,
)
from footfall.streaming.traffic import TrafficFacts, audit_delivery
from footfall.workspace import new_temp_path

LATE_LOAD_AT = "2024-03-18 18:00:00"


def _create_empty_tables(spark: SparkSession) -> TrafficTables:
    return TrafficTables.under(spark, new_temp_path(spark, "traffic"))


def _create_tables_with_history(spark: SparkSession, data_dir: str) -> TrafficTables:
    tables = _create_empty_tables(spark)
    store.import_rows(read_hit_history(spark, data_dir), tables.history)
    return tables


def traffic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages through the streaming job on top of the hit history, and return the fact table.

    This is the production path: lines are parsed, flagged, stored and quarantined per micro-batch. Each hit
    gets one row of 0/1 measures, so downstream reports only need to sum them.
    """
    tables = _create_tables_with_history(spark, data_dir)
    replay(TrafficFacts(tables), read_table(spark, data_dir, "hit_messages"))
    return tables.facts.read().drop("row_key")


def traffic_facts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages in one batch on top of the hit history, and return the fact table.

    Use for scheduled loads or to clear a backlog. The facts match those of the streaming job, and
    the new hits are added to the history.
    """
    tables = _create_tables_with_history(spark, data_dir)
    traffic.load(read_table(spark, data_dir, "hit_messages"), tables)
    return tables.facts.read().drop("row_key")


def traffic_stream_shared_store(
    spark: SparkSession, data_dir: str, loaded_at: Instant = LATE_LOAD_AT
) -> DataFrame:
    """Run the streaming job on an empty store into which another job loads the hit history at ``loaded_at``.

    Shows that the streaming job picks up external loads from the store alone: it resumes from its checkpoint and
    no longer counts the loaded visitors and IP addresses as new. Previously written facts are unchanged.
    """
    messages = read_table(spark, data_dir, "hit_messages")
    tables = _create_empty_tables(spark)
    cutoff_msg_id = (
        messages.where(unix_millis("received_at") >= epoch_ms(loaded_at))
        .agg(F.min("msg_id"))
        .first()[0]
    )
    is_after_load = coalesce(col("msg_id") >= lit(cutoff_msg_id), lit(False))
    queue = build_replay_queue(messages.where(~is_after_load), min_batches=1)
    checkpoint = new_temp_path(spark, "checkpoint")
    drain(
        TrafficFacts(tables).start(spark, queue, checkpoint, IMMEDIATE_TRIGGER_INTERVAL)
    )
    store.import_rows(read_hit_history(spark, data_dir), tables.history)
    queue = build_replay_queue(
        messages.where(is_after_load), min_batches=2, after=queue
    )
    drain(
        TrafficFacts(tables).start(spark, queue, checkpoint, IMMEDIATE_TRIGGER_INTERVAL)
    )
    return tables.facts.read().drop("row_key")


def _facts_with_history_sql(cutoff_msg_id_sql: str) -> str:
    """Build the message facts query, treating all history rows as arriving just before the cutoff message."""
    return f"""
WITH {sql.MESSAGE_HITS},
earlier AS (
    SELECT arrival, uvid, ssid, sstime, cip FROM hits
    UNION ALL
    SELECT ({cutoff_msg_id_sql}) - 1, uvid, ssid,
           CASE WHEN regexp_full_match(sstime, '[0-9]{{13}}') THEN sstime::BIGINT END, cip
    FROM hit_history),
{sql.facts("earlier")}
SELECT msg_id, {sql.FACT_COLUMNS} FROM facts"""


FACTS_AFTER_HISTORY_SQL = _facts_with_history_sql(
    "SELECT min(msg_id) FROM hit_messages"
)
FACTS_WITH_LATE_LOAD_SQL = _facts_with_history_sql(
    f"SELECT min(msg_id) FROM hit_messages WHERE {sql.to_utc('received_at')} >= '{LATE_LOAD_AT}'"
)


def traffic_facts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill facts for the full message archive in one batch, assuming an empty store.

    Use for an initial load or after the counting rules change. Overwrites the fact table and leaves the
    history unchanged.
    """
    tables = _create_empty_tables(spark)
    traffic.backfill(
        read_table(spark, data_dir, "hit_messages"), tables.facts, tables.quarantine
    )
    return tables.facts.read().drop("row_key")


ARCHIVE_FACTS_SQL = f"WITH {sql.MESSAGE_HITS}, {sql.facts()} SELECT msg_id, {sql.FACT_COLUMNS} FROM facts"


def traffic_facts_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the hit store.

    Recovers from lost or duplicated facts when the messages are no longer available. Hits are counted in
    ingestion order. This is the same table that batch loads and the streaming job write.
    """
    table = new_table(spark, "facts", layouts.FACTS)
    traffic.rebuild(read_hit_history(spark, data_dir), table)
    return table.read().drop("msg_id")


STORED_FACTS_SQL = f"WITH {sql.STORED_HITS}, {sql.facts()} SELECT row_key, {sql.FACT_COLUMNS} FROM facts"


def visitor_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete visitors labelled as robots from the fact table and the store, and return the remaining facts.

    Also suitable for erasure requests. Facts are corrected as if the deleted hits had never arrived; ``corrected``
    flags those that became the first hit of their session or IP address as a result.
    """
    tables = _create_tables_with_history(spark, data_dir)
    erasures = new_table(spark, "erasures", layouts.ERASURES)
    traffic.rebuild(read_hit_history(spark, data_dir), tables.facts)
    robots = read_table(spark, data_dir, "visitor_labels").where("is_robot")
    corrected_keys = upkeep.erase_visitors(
        robots, tables.history, tables.facts, erasures
    )
    facts = tables.facts.read().drop("msg_id")
    return facts.join(
        corrected_keys.withColumn("corrected", lit(True)), "row_key", "left"
    ).fillna({"corrected": False})


FACTS_AFTER_ERASURE_SQL = f"""
WITH at_first AS MATERIALIZED ({STORED_FACTS_SQL}),
remaining AS (FROM hit_history ANTI JOIN (FROM visitor_labels WHERE is_robot) USING (uvid)),
at_last AS ({STORED_FACTS_SQL.replace("hit_history", "remaining")})
SELECT l.*, (l.uv, l.vv, l.newip, l.newcust) <> (f.uv, f.vv, f.newip, f.newcust) AS corrected
FROM at_last l JOIN at_first f USING (row_key)"""


def traffic_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the streaming job midway, resume it, and count rows per message in its three tables.

    Exercises failure recovery: the job fails with a batch written but not committed, so Spark delivers it twice.
    Each hit must still have one fact and one history row, and each malformed message one quarantine row.
    """
    messages = read_table(spark, data_dir, "hit_messages")
    tables = _create_empty_tables(spark)
    crash_and_resume(
        TrafficFacts(tables),
        spark,
        build_replay_queue(messages),
        new_temp_path(spark, "checkpoint"),
    )
    return audit_delivery(messages, tables)


DELIVERY_AUDIT_SQL = f"""
WITH {sql.MESSAGE_HITS}, {sql.facts()}
SELECT msg_id, (reason IS NULL)::BIGINT AS fact_rows, (reason IS NULL)::BIGINT AS history_rows,
       (reason IS NOT NULL)::BIGINT AS quarantine_rows, uv, vv, newip, newcust
FROM lines LEFT JOIN facts USING (msg_id)"""


def ingest_to_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into empty tables, then build a report from those tables for each scheduled run.

    Runs the pipeline end to end. Returns one row per run with at least one hit, containing the summed measures
    and KPIs for its five-hour window.
    """
    tables = _create_empty_tables(spark)
    reports = new_table(spark, "run-reports", layouts.RUN_REPORTS)
    replay(TrafficFacts(tables), read_table(spark, data_dir, "hit_messages"))
    kpis.catch_up(
        tables.history.read(),
        read_table(spark, data_dir, "kpi_runs"),
        reports,
        facts=tables.facts.read(),
    )
    return reports.read()


RUN_REPORTS_SQL = f"""
WITH {sql.MESSAGE_HITS}, {sql.facts()}, {sql.RUNS},
sessions AS (
    SELECT run_id, stime_ms, {sql.SESSION_TOTALS}, {sql.MEASURE_SUMS}
    FROM runs JOIN facts ON {sql.IN_RUN_WINDOW} AND stored_ms < stime_ms GROUP BY run_id, stime_ms, ssid)
SELECT run_id, epoch_ms(stime_ms) AS stime, {sql.MEASURE_SUMS}, {sql.KPIS} FROM sessions GROUP BY ALL"""
