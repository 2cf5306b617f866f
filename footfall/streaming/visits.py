"""Streaming sessionization: splits each visitor's hits into visits at inactivity gaps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_millis,
    when,
)

from footfall.functions.clock import floor_to
from footfall.operators.visits import VISIT_TIMEOUT_MS, with_visit_no
from footfall.sinks import FolderTable, Table, layouts
from footfall.sources.queue import Queue
from footfall.streaming.closing import WindowFinalizationJob
from footfall.streaming.job import MicroBatch, StreamingJob, read_hit_stream
from footfall.streaming.memory import KeyedState

# Visits grow monotonically, so these aggregates always yield a visit's latest state.
_VISIT_AGGREGATES = {"start_ms": F.min, "end_ms": F.max, "hits": F.max}


@dataclass
class FinishedVisits(WindowFinalizationJob):
    """Appends each visit once, when event time is ``wait`` past its inactivity timeout, then evicts it from the state.

    The watermark advances in steps of ``max_pause_ms``, and hits older than the watermark are dropped.
    """

    table: Table
    max_pause_ms: int = VISIT_TIMEOUT_MS
    wait: str = "5 hours"

    layout = layouts.VISITS

    @property
    def step_ms(self) -> int:
        return self.max_pause_ms

    def close(
        self, ready_spans: DataFrame, watermark_ms: int, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        # Spans starting in the same slot belong to one visit, so pre-aggregate hot visitors before any window function.
        visit_aggs = (
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("hits").alias("hits"),
        )
        spans = ready_spans.groupBy(
            "uvid", floor_to("start_ms", self.max_pause_ms).alias("slot_ms")
        ).agg(*visit_aggs)
        visits = (
            with_visit_no(spans, self.max_pause_ms)
            .groupBy("uvid", "visit_no")
            .agg(*visit_aggs)
        )
        visits = batch.saved(visits.drop("visit_no"))
        is_finished = col("end_ms") + self.max_pause_ms < watermark_ms
        time_columns = {
            "start_time": timestamp_millis("start_ms"),
            "end_time": timestamp_millis("end_ms"),
        }
        return visits.where(is_finished).withColumns(time_columns), visits.where(
            ~is_finished
        )


@dataclass
class VisitTable(StreamingJob):
    """Upserts visits as hits arrive. A late hit can extend a visit at either end or merge two visits.

    Unlike ``FinishedVisits``, this includes open visits and never drops hits, at the cost of unbounded state.
    Time is bucketed into slots of ``max_pause_ms``, so a slot overlaps at most one visit per visitor.
    Each slot's state holds the visit that overlaps it, and each hit looks up its own slot and both adjacent slots.
    """

    table: FolderTable
    max_pause_ms: int = VISIT_TIMEOUT_MS

    layout = layouts.VISITS

    def plan(self, spark: SparkSession, queue: Queue, checkpoint_dir: str) -> DataFrame:
        self._memory = KeyedState(
            spark,
            checkpoint_dir,
            ["uvid", "slot_ms"],
            {"slot_hits": count("own_ms")},
            _VISIT_AGGREGATES,
        )
        event_ms = col("sstime")
        gap_ms = self.max_pause_ms
        observations = (
            queue.once(read_hit_stream(spark, queue).select("msg_id", "uvid", "sstime"))
            .select("*", self._each_slot(event_ms - gap_ms, event_ms + gap_ms))
            .select(
                "uvid",
                "slot_ms",
                when(col("slot_ms") == floor_to(event_ms, gap_ms), event_ms).alias(
                    "own_ms"
                ),
            )
        )
        return self._memory.aggregate(
            observations,
            F.min("own_ms").alias("first_ms"),
            F.max("own_ms").alias("last_ms"),
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        spans = batch.saved(self._parts_of_grown_visits(batch_df))
        visits = spans.where("is_first").select("uvid", "visit.*")
        superseded = spans.where(
            ~col("is_new") & (col("start_ms") != col("visit.start_ms"))
        )
        time_columns = {
            "start_time": timestamp_millis("start_ms"),
            "end_time": timestamp_millis("end_ms"),
        }
        visits_by_slot = visits.select(
            "*", self._each_slot(col("start_ms"), col("end_ms"))
        )
        batch.run(
            lambda: self.table.upsert(
                visits.withColumns(time_columns),
                batch.name,
                delete=superseded.withColumns(time_columns),
            ),
            lambda: self._memory.save(batch_df, batch, visits_by_slot),
        )

    def _parts_of_grown_visits(self, slots: DataFrame) -> DataFrame:
        """Return the slots with new hits and the existing visits they extend, each with its merged ``visit`` struct."""
        added_hits_expr = "slot_hits - coalesce(slot_hits_before, 0) AS hits"
        new_spans = slots.selectExpr(
            "uvid",
            "first_ms AS start_ms",
            "last_ms AS end_ms",
            added_hits_expr,
            "true AS is_new",
        )
        existing_visits = slots.selectExpr(
            "uvid", *_VISIT_AGGREGATES, "false AS is_new"
        )
        spans = (
            new_spans.unionByName(existing_visits)
            .where("hits > 0")
            .repartition("uvid")
            .distinct()
        )
        visit_window = Window.partitionBy("uvid", "visit_no")
        visit_aggs = {"start_ms": F.min, "end_ms": F.max, "hits": F.sum}
        return (
            with_visit_no(spans, self.max_pause_ms)
            .withColumns(
                {
                    "visit": struct(
                        *[
                            agg_fn(name).over(visit_window).alias(name)
                            for name, agg_fn in visit_aggs.items()
                        ]
                    ),
                    "grew": bool_or("is_new").over(visit_window),
                    "is_first": row_number().over(visit_window.orderBy("start_ms"))
                    == 1,
                }
            )
            .where("grew")
        )

    def _each_slot(self, start_ms: Column, end_ms: Column) -> Column:
        step_ms = self.max_pause_ms
        return explode(
            sequence(
                floor_to(start_ms, step_ms), floor_to(end_ms, step_ms), lit(step_ms)
            )
        ).alias("slot_ms")
