"""Streaming jobs that ingest hits into the history table, deduplicate them, or route them by lateness."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    unix_millis,
    when,
)

from footfall.functions.clock import MINUTE_MS
from footfall.operators.history import history_rows
from footfall.operators.kpi_windows import KPI_WINDOW_MS
from footfall.operators.ordered import build_ordered_groups
from footfall.operators.parsing import (
    filter_accepted,
    filter_rejected,
    split_lines,
    clear_accepted_lines,
)
from footfall.sinks import FolderTable, layouts
from footfall.sources.queue import Queue
from footfall.streaming.job import (
    MicroBatch,
    StreamingJob,
    union_messages_and_state,
    read_hit_stream,
    split_messages_and_state,
)
from footfall.streaming.memory import KeyedState, emit_first_occurrences

# How far a browser's clock may run ahead of the queue's before its hits are treated as future-dated.
MAX_CLOCK_SKEW_MS = 10 * MINUTE_MS


def has_future_timestamp(max_lead_ms: int = MAX_CLOCK_SKEW_MS) -> Column:
    """Return whether a hit's event time is more than ``max_lead_ms`` after its arrival time."""
    return col("sstime") > unix_millis("received_at") + max_lead_ms


class HighWaterMark:
    """Computes each hit's ``mark_ms``: the latest valid event time among all preceding messages.

    Unlike a watermark, it advances per message, so it is independent of batch boundaries. Future-dated hits
    are ignored, so a skewed browser clock cannot push it ahead.
    """

    def __init__(
        self,
        spark: SparkSession,
        queue: Queue,
        checkpoint: str,
        max_lead_ms: int = MAX_CLOCK_SKEW_MS,
    ):
        self._memory = KeyedState(
            spark, checkpoint, ["feed"], tracked={"newest": F.max("believed_ms")}
        )
        self._queue = queue
        self._max_lead_ms = max_lead_ms

    def along(self, hits_df: DataFrame, once: bool = False) -> DataFrame:
        """Union the hits, deduplicated if ``once`` is set, with the ``newest`` time before and after each batch."""
        valid_event_time = when(~has_future_timestamp(self._max_lead_ms), col("sstime"))
        hits_df = hits_df.withColumns({"feed": lit(0), "believed_ms": valid_event_time})
        state_df = self._memory.aggregate(hits_df.select("feed", "believed_ms"))
        return union_messages_and_state(
            self._queue.once(hits_df) if once else hits_df, state_df
        )

    def marked(
        self, hits_df: DataFrame, state_df: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Add the ``mark_ms`` column to a batch's hits."""
        df = hits_df.unionByName(
            state_df.selectExpr("feed", "newest_before AS believed_ms"),
            allowMissingColumns=True,
        )
        ordered_groups = build_ordered_groups(
            df, ["feed"], self._queue.order, batch.messages
        )
        return ordered_groups.with_earlier("max", mark_ms="believed_ms").rows.where(
            col("msg_id").isNotNull()
        )

    def save(self, state_df: DataFrame, batch: MicroBatch) -> None:
        self._memory.save(state_df, batch)


@dataclass
class HistoryIngest(StreamingJob):
    """Appends one row per hit to the history table, partitioned by event date. Rejected lines are quarantined."""

    history: FolderTable
    quarantine: FolderTable

    output_mode = "append"

    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        return queue.once(clear_accepted_lines(split_lines(queue.deliveries(spark))))

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.run(
            lambda: self.history.append(
                history_rows(filter_accepted(batch_df)), batch.name
            ),
            lambda: self.quarantine.append(filter_rejected(batch_df), batch.name),
        )


@dataclass
class ResendFilter(StreamingJob):
    """Deduplicates hits by raw line, keeping the first occurrence no matter how much later duplicates arrive.

    The deduplication key is the SHA-256 digest of the full line.
    """

    table: FolderTable

    layout = layouts.HITS

    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        hits_df = read_hit_stream(spark, queue)
        digests_df = hits_df.select(
            *queue.order, unhex(sha2("line", 256)).alias("digest")
        )
        arrival_order = struct(*queue.order) if len(queue.order) > 1 else queue.order[0]
        first_msg_id = min_by("msg_id", arrival_order).alias("msg_id")
        return union_messages_and_state(
            hits_df.drop("line"),
            emit_first_occurrences(digests_df, ["digest"], first_msg_id),
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        hits_df, new_lines_df = split_messages_and_state(batch_df)
        self.table.append(
            hits_df.dropDuplicates(["msg_id"]).join(
                new_lines_df, "msg_id", "left_semi"
            ),
            batch.name,
        )


@dataclass
class LateHitRouter(StreamingJob):
    """Routes ``on_time`` hits to one table, and ``late`` or ``future`` hits to another.

    A hit is late if it is more than ``max_delay_ms`` behind its ``HighWaterMark``.
    """

    on_time: FolderTable
    diverted: FolderTable
    max_delay_ms: int = KPI_WINDOW_MS
    max_lead_ms: int = MAX_CLOCK_SKEW_MS

    layout = layouts.ROUTED_HITS

    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        self._mark = HighWaterMark(spark, queue, checkpoint, self.max_lead_ms)
        return self._mark.along(read_hit_stream(spark, queue).drop("line"), once=True)

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        hits_df, state_df = split_messages_and_state(batch_df)
        route = (
            when(col("believed_ms").isNull(), "future")
            .when(col("sstime") < col("mark_ms") - self.max_delay_ms, "late")
            .otherwise("on_time")
        )
        routed_df = batch.saved(
            self._mark.marked(hits_df, state_df, batch).withColumn("route", route)
        )
        is_on_time = col("route") == "on_time"
        batch.run(
            lambda: self.on_time.append(routed_df.where(is_on_time), batch.name),
            lambda: self.diverted.append(routed_df.where(~is_on_time), batch.name),
            lambda: self._mark.save(state_df, batch),
        )
