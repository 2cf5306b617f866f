"""Streaming tables of sessions and their KPIs. Sessions never close, so no hit is dropped as late.

A session's set of pages could outgrow a single state row, so each page of a session gets a separate row.
Session-level rows have a null page in their key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    shiftright,
    timestamp_millis,
)

from footfall.functions.clock import HOUR_MS
from footfall.functions.windows import (
    explode_windows,
    explode_windows_from_bitmask,
    sliding_window_end,
    sliding_window_range,
    window_bitmask,
)
from footfall.operators.kpi_windows import KPI_WINDOW_MS
from footfall.operators.sessions import is_bounce
from footfall.sinks import FolderTable, Table, layouts
from footfall.sources.queue import Queue
from footfall.streaming.job import MicroBatch, StreamingJob, read_hit_stream
from footfall.streaming.memory import KeyedState

# Running totals from which a window's KPIs are derived. All are monotonically non-decreasing.
_WINDOW_SUMS = ("sessions", "longer_sessions", "total_ms", "pages")


def _read_page_views(spark: SparkSession, queue: Queue) -> DataFrame:
    return queue.once(
        read_hit_stream(spark, queue).select(*queue.order, "ssid", "urlname", "sstime")
    )


@dataclass
class SessionTable(StreamingJob):
    """Maintains a table with the current state of every session; each batch upserts the sessions it updated."""

    table: FolderTable

    layout = layouts.SESSIONS

    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        self._memory = KeyedState(
            spark, checkpoint, ["ssid", "page"], noted={"pages": F.sum}
        )
        stack_expr = f"stack(2, urlname, NULL, NULL, struct(sstime, {', '.join(queue.order)}, urlname)) AS (page, hit)"
        observations_df = _read_page_views(spark, queue).selectExpr("ssid", stack_expr)
        return self._memory.aggregate(
            observations_df, F.min("hit").alias("first"), F.max("hit").alias("last")
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        is_new_page = col("page").isNotNull() & col("times_before").isNull()
        sessions_df = (
            batch_df.groupBy("ssid")
            .agg(
                F.max("times").alias("hits"),
                (coalesce(F.max("pages"), lit(0)) + count_if(is_new_page)).alias(
                    "pages"
                ),
                timestamp_millis(F.max("first.sstime")).alias("start_time"),
                timestamp_millis(F.max("last.sstime")).alias("end_time"),
                F.max("first.urlname").alias("landing_page"),
                F.max("last.urlname").alias("exit_page"),
            )
            .withColumn("bounce", is_bounce())
        )
        new_pages_df = batch_df.where(is_new_page).selectExpr("ssid", "1 AS pages")
        batch.run(
            lambda: self.table.upsert(sessions_df, batch.name),
            lambda: self._memory.save(batch_df, batch, new_pages_df),
        )


@dataclass
class SlidingKpis(StreamingJob):
    """Incrementally maintains the KPIs of every sliding window, replacing the scheduled batch job.

    State is kept at three levels: per session and page (with a bitmask of the windows it appears in), per
    session and window, and per window. Each batch adds the deltas from the first two levels to the window
    totals, so it never scans a whole window.
    """

    table: Table
    length_ms: int = KPI_WINDOW_MS
    slide_ms: int = HOUR_MS

    layout = layouts.WINDOW_KPIS

    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        tracked_aggs = {
            "windows": bit_or("bit"),
            "duration_ms": F.max("sstime") - F.min("sstime"),
        }
        merge_funcs = dict.fromkeys(_WINDOW_SUMS, F.max)
        self._memory = KeyedState(
            spark, checkpoint, ["session", "page", "number"], tracked_aggs, merge_funcs
        )
        stack_expr = """
            stack(3, ssid, urlname, word_no,
                     ssid, NULL,    window_no,
                     NULL, NULL,    window_no) AS (session, page, number)"""
        return self._memory.aggregate(
            _read_page_views(spark, queue)
            .withColumns(
                sliding_window_range(col("sstime"), self.length_ms, self.slide_ms)
            )
            .select("*", explode_windows())
            .withColumn("word_no", shiftright("window_no", 6))
            .select(
                expr(stack_expr),
                "sstime",
                window_bitmask("window_no", "window_no").alias("bit"),
            )
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        window_sums_df = batch.saved(_update_window_sums(batch_df))
        kpis_df = window_sums_df.withColumn(
            "stime", sliding_window_end(self.slide_ms)
        ).selectExpr(
            "stime",
            "sessions",
            "(sessions - longer_sessions) / sessions AS br",
            "total_ms / sessions AS avgtime",
            "pages / sessions AS avgdeep",
        )
        feedback_df = window_sums_df.withColumnRenamed("window_no", "number")
        batch.run(
            lambda: self.table.upsert(kpis_df, batch.name),
            lambda: self._memory.save(batch_df, batch, feedback_df),
        )


def _update_window_sums(state_df: DataFrame) -> DataFrame:
    """Add the batch's session and page deltas to the running totals of each updated window."""
    previous_sums_df = state_df.where("session IS NULL").selectExpr(
        "number AS window_no", *_WINDOW_SUMS
    )
    session_deltas_df = state_df.where(
        "session IS NOT NULL AND page IS NULL"
    ).selectExpr(
        "number AS window_no",
        "int(times_before IS NULL) AS sessions",
        "int(times > 1 AND coalesce(times_before, 0) <= 1) AS longer_sessions",
        "duration_ms - coalesce(duration_ms_before, 0) AS total_ms",
    )
    new_windows = explode_windows_from_bitmask(
        "windows & ~coalesce(windows_before, 0)", word_no="number"
    )
    page_deltas_df = state_df.where("page IS NOT NULL").select(
        new_windows, lit(1).alias("pages")
    )
    return (
        previous_sums_df.unionByName(session_deltas_df, allowMissingColumns=True)
        .unionByName(page_deltas_df, allowMissingColumns=True)
        .groupBy("window_no")
        .agg(*[F.sum(name).alias(name) for name in _WINDOW_SUMS])
    )
