"""Streaming alerts for client IP addresses with a high hit rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    timestamp_millis,
)

from footfall.functions.clock import MINUTE_MS, floor_to
from footfall.sinks import FolderTable, layouts
from footfall.sources.queue import Queue
from footfall.streaming.job import (
    MicroBatch,
    StreamingJob,
    union_messages_and_state,
    read_hit_stream,
    split_messages_and_state,
)
from footfall.streaming.memory import KeyedState

_ADDRESS_MINUTE_KEY = ("cip", "minute_start")


@dataclass
class AddressRateAlerts(StreamingJob):
    """Raises an alert as soon as an address has ``limit`` hits in one clock minute, and keeps its counts current.

    ``trigger_msg_id`` is the message that reached the limit. A gateway's visitor set would not fit in one
    state row, so each visitor gets a separate row, and the row with a null ``uvid`` holds the counts.
    """

    table: FolderTable
    limit: int = 10

    layout = layouts.RATE_ALERTS

    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        merge_funcs = dict.fromkeys(["hits", "visitors", "trigger_msg_id"], F.max)
        self._memory = KeyedState(
            spark, checkpoint, [*_ADDRESS_MINUTE_KEY, "uvid"], noted=merge_funcs
        )
        minute_start = timestamp_millis(floor_to("sstime", MINUTE_MS))
        hits_df = read_hit_stream(spark, queue).withColumn("minute_start", minute_start)
        keys_df = hits_df.selectExpr(
            *_ADDRESS_MINUTE_KEY, "explode(array(uvid, NULL)) AS uvid"
        )
        self._order = queue.order
        return union_messages_and_state(
            queue.once(hits_df.select(*queue.order, *_ADDRESS_MINUTE_KEY)),
            self._memory.aggregate(keys_df),
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        hits_df, state_df = split_messages_and_state(batch_df)
        previous_hits = coalesce(F.max("hits"), lit(0))
        new_visitors = count_if(col("uvid").isNotNull() & col("times_before").isNull())
        earliest_msg_ids = sort_array(collect_list("early"))["msg_id"]
        trigger_msg_id = get(
            earliest_msg_ids, (self.limit - previous_hits - 1).cast("int")
        )
        minute_counts_df = batch.saved(
            state_df.unionByName(hits_df, allowMissingColumns=True)
            .unionByName(self._earliest(hits_df), allowMissingColumns=True)
            .groupBy(*_ADDRESS_MINUTE_KEY)
            .agg(
                (previous_hits + count("msg_id")).alias("hits"),
                (coalesce(F.max("visitors"), lit(0)) + new_visitors).alias("visitors"),
                coalesce(F.max("trigger_msg_id"), trigger_msg_id).alias(
                    "trigger_msg_id"
                ),
            )
        )
        batch.run(
            lambda: self.table.upsert(
                minute_counts_df.where(col("hits") >= self.limit), batch.name
            ),
            lambda: self._memory.save(state_df, batch, minute_counts_df),
        )

    def _earliest(self, hits_df: DataFrame) -> DataFrame:
        """Return the first ``limit`` hits per address and minute, the only ones that can trigger an alert.

        Spark applies the limit before the shuffle, which reduces skew from hot addresses.
        """
        row_num = row_number().over(
            Window.partitionBy(*_ADDRESS_MINUTE_KEY).orderBy(*self._order)
        )
        ranked_df = hits_df.select(
            *_ADDRESS_MINUTE_KEY,
            struct(*self._order).alias("early"),
            row_num.alias("place"),
        )
        return ranked_df.where(col("place") <= self.limit).drop("place")
