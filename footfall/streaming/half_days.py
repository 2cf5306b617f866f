"""Streaming half-day totals in bounded memory: exact and emitted once, or approximate and updated indefinitely."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    hll_sketch_estimate,
    timestamp_millis,
)

from footfall.functions.clock import HALF_DAY_MS, half_day_start
from footfall.operators.sketches import DISTINCT_COUNTS, build_distinct_sketch
from footfall.sinks import Table, layouts
from footfall.sources.queue import Queue
from footfall.streaming.closing import WindowFinalizationJob
from footfall.streaming.job import MicroBatch, StreamingJob, read_hit_stream

_ID_COLUMNS = list(DISTINCT_COUNTS.values())


@dataclass
class ClosedHalfDays(WindowFinalizationJob):
    """Emits a half-day's exact totals once, when event time is ``wait`` past its end, and then evicts its state.

    Late hits for an already finalized half-day are dropped.
    """

    table: Table
    wait: str = "2 days"

    layout = layouts.HALF_DAY_TOTALS
    step_ms = HALF_DAY_MS

    def close(
        self, ready_df: DataFrame, cutoff_ms: int, batch: MicroBatch
    ) -> tuple[DataFrame, None]:
        distinct_counts = [
            count_distinct(id_col).alias(name)
            for name, id_col in DISTINCT_COUNTS.items()
        ]
        half_day = timestamp_millis(half_day_start("sstime")).alias("half_day")
        return (
            ready_df.groupBy(half_day).agg(count("*").alias("pv"), *distinct_counts),
            None,
        )


@dataclass
class EstimatedHalfDays(StreamingJob):
    """Maintains exact page views and approximate distinct counts, using three small HLL sketches per half-day."""

    table: Table

    layout = layouts.HALF_DAY_TOTALS

    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        hits_df = queue.once(
            read_hit_stream(spark, queue).select("msg_id", "sstime", *_ID_COLUMNS)
        )
        estimates = [
            hll_sketch_estimate(build_distinct_sketch(id_col)).alias(name)
            for name, id_col in DISTINCT_COUNTS.items()
        ]
        half_day = timestamp_millis(half_day_start("sstime")).alias("half_day")
        return hits_df.groupBy(half_day).agg(count("*").alias("pv"), *estimates)

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table.upsert(batch_df, batch.name)
