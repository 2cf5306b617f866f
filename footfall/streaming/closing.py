"""Streaming jobs that emit each result once, when it is final, and then evict its state.

Each hit is compared with its own high-water mark: the latest valid event time among the preceding messages.
Unlike a watermark, which advances only between batches, this makes lateness independent of batch boundaries.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from footfall.functions.clock import epoch_ms_to_date, date_of, floor_to
from footfall.sinks import FolderTable, Layout, Table
from footfall.sources.queue import Queue
from footfall.streaming.ingest import HighWaterMark
from footfall.streaming.job import (
    MicroBatch,
    StreamingJob,
    read_hit_stream,
    split_messages_and_state,
)

# Buffered hits and carried-over visitor activity intervals. A row is processed once the cutoff passes its sstime.
_PENDING_HITS = Layout(
    "msg_id bigint, sstime bigint, uvid string, ssid string, cip string, start_ms bigint, end_ms bigint, hits bigint",
    key=("sstime",),
    partition_by=("day",),
    derived={"day": lambda: date_of("sstime")},
)


class WindowFinalizationJob(StreamingJob):
    """Finalizes event time in fixed steps, up to ``wait`` before the high-water mark, and drops late hits.

    On-time hits are buffered in a table stored with the checkpoint, so the streaming state is a single number.
    """

    table: Table
    wait: str

    @property
    @abstractmethod
    def step_ms(self) -> int:
        """The step size, in milliseconds, by which the finalization cutoff advances."""

    @abstractmethod
    def close(
        self, ready_df: DataFrame, cutoff_ms: int, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame | None]:
        """Finalize all pending rows before ``cutoff_ms``. Return the results and any intervals to carry over."""

    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        wait_interval = (
            spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(self.wait)
        )
        self._wait_ms = wait_interval.intervalMs()
        self._waiting = FolderTable(spark, f"{checkpoint}/waiting", _PENDING_HITS)
        self._forgotten: set[date] = set()
        self._mark = HighWaterMark(spark, queue, checkpoint)
        return self._mark.along(
            read_hit_stream(spark, queue).drop("line", "url", "urlname", "sscount")
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        hits_df, state_df = split_messages_and_state(batch_df)
        prev_cutoff_ms, cutoff_ms = state_df.select(
            self._closed_at("newest_before"), self._closed_at("newest")
        ).first()
        event_time = col("sstime")
        first_day = epoch_ms_to_date(prev_cutoff_ms)
        last_day = epoch_ms_to_date(cutoff_ms)
        on_time_df = self._mark.marked(hits_df.distinct(), state_df, batch).where(
            event_time >= self._closed_at("mark_ms")
        )
        interval_columns = {
            "start_ms": event_time,
            "end_ms": event_time,
            "hits": lit(1),
        }
        on_time_df = batch.saved(
            _PENDING_HITS.conform(on_time_df.withColumns(interval_columns))
        )
        pending_df = on_time_df.where(event_time >= cutoff_ms)
        if cutoff_ms > prev_cutoff_ms:
            days = [date.fromisoformat(day) for day in self._waiting.partition_values()]
            self._forget({day for day in days if day < first_day})
            buffered_df = self._waiting.read(
                day=[day for day in days if first_day <= day <= last_day]
            )
            # Deduplicate, since a redelivered hit may have been buffered twice.
            ready_df = (
                buffered_df.union(on_time_df)
                .where(event_time.between(prev_cutoff_ms, cutoff_ms - 1))
                .distinct()
            )
            results_df, carryover_df = self.close(ready_df, cutoff_ms, batch)
            self.table.append(results_df, batch.name)
            if carryover_df is not None:
                deferred_df = carryover_df.withColumn("sstime", lit(cutoff_ms))
                pending_df = pending_df.unionByName(
                    deferred_df, allowMissingColumns=True
                )
        batch.run(
            lambda: self._waiting.append(pending_df, batch.name),
            lambda: self._mark.save(state_df, batch),
        )

    def _closed_at(self, mark_col: str) -> Column:
        return greatest(floor_to(col(mark_col) - self._wait_ms, self.step_ms), lit(0))

    def _forget(self, days: set[date]) -> None:
        """Purge the buffer's partitions for days that committed batches have finalized."""
        if days := days - self._forgotten:
            self._waiting.replace_partitions(
                _PENDING_HITS.no_rows(self._waiting.spark), day=days
            )
            self._waiting.sweep()
            self._forgotten |= days
