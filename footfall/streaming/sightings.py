"""Streaming jobs that detect new visitors, sessions and IP addresses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    unix_micros,
    when,
)

from footfall.functions.clock import floor_to
from footfall.functions.ids import explode_ids
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.flags import (
    LIFETIME_FLAGS,
    HALF_DAY_RULES,
    ID_COLUMNS,
    SEEN_IDS_KEY,
    CountingRules,
    explode_id_occurrences,
)
from footfall.operators.history import LIFETIME_ID_COLUMNS
from footfall.operators.ordered import build_ordered_groups
from footfall.sinks import FolderTable, Layout, Table, layouts
from footfall.sources.queue import Queue
from footfall.streaming.horizon import RetentionHorizon, median_arrival_agg
from footfall.streaming.job import (
    MicroBatch,
    StreamingJob,
    union_messages_and_state,
    read_hit_stream,
    split_messages_and_state,
)
from footfall.streaming.memory import KeyedState, emit_first_occurrences

_ID_COLUMNS = ["id_value", "id_kind"]
_MESSAGE_ID_KIND = "message"

_LAST_ARRIVALS_LAYOUT = Layout(
    "id_value string, id_kind string, arrived_us bigint, batch_no bigint, era bigint",
    tuple(_ID_COLUMNS),
    partition_by=("era",),
)


@dataclass
class FirstSightings(StreamingJob):
    """Appends one event per first occurrence: per half-day for visitors and sessions, all-time for visitors and IPs.

    Counting the events gives exact distinct counts: unlike in the fact table, tied and late hits are not counted again.
    """

    table: FolderTable
    rules: CountingRules = HALF_DAY_RULES

    layout = layouts.FIRST_OCCURRENCES

    def plan(self, spark: SparkSession, queue: Queue, checkpoint_dir: str) -> DataFrame:
        return emit_first_occurrences(
            read_hit_stream(spark, queue).select(
                explode_id_occurrences(rules=self.rules)
            ),
            SEEN_IDS_KEY,
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table.append(batch_df, batch.name)


@dataclass
class NewIdsWithExpiry(StreamingJob):
    """Flags hits whose visitor or IP address has not been seen within ``span``, using bounded state.

    ``received_at`` is divided into time buckets (eras) of length ``span`` plus ``clock_slack``. The state holds each
    ID's last arrival per era, and old eras are evicted. Arrivals are also logged to a table in the checkpoint directory,
    partitioned by era. IDs are looked up there only when clock skew exceeds the slack, so flags are exact for any skew.
    Message IDs go only to the arrivals table, so state size scales with visitors rather than hits. To detect
    redeliveries, a batch reads the logged message IDs within its own ID range; an ordered queue yields none.
    """

    table: Table
    span: timedelta = timedelta(days=7)
    clock_slack: timedelta = timedelta(hours=1)

    layout = layouts.NEW_ID_FLAGS

    def __post_init__(self) -> None:
        if self.span <= timedelta(0):
            raise ValueError("the span must be positive")

    def plan(self, spark: SparkSession, queue: Queue, checkpoint_dir: str) -> DataFrame:
        self._span_us = self.span // timedelta(microseconds=1)
        self._era_ms = (self.span + self.clock_slack) // timedelta(milliseconds=1) + 1
        self._memory = KeyedState(
            spark,
            checkpoint_dir,
            [*_ID_COLUMNS, "era"],
            tracked={"last": F.max("arrived_us")},
        )
        self._horizon = RetentionHorizon(
            spark, checkpoint_dir, self._era_ms, self._era_ms
        )
        self._filed = FolderTable(
            spark, f"{checkpoint_dir}/arrivals", _LAST_ARRIVALS_LAYOUT
        )
        self._order = queue.order

        arrived_us = col("arrived_us")
        hits = read_hit_stream(spark, queue).select(
            "msg_id", "received_at", *LIFETIME_ID_COLUMNS
        )
        # Each arrival looks up both eras that could hold a recent arrival, but updates only its own.
        first_era = self._era(arrived_us - self._span_us)
        observations = (
            _arrivals(hits)
            .withColumn("era", explode(array(first_era, first_era + self._era_ms)))
            .select(
                *_ID_COLUMNS,
                "era",
                when(col("era") == self._era(arrived_us), arrived_us).alias(
                    "arrived_us"
                ),
            )
        )
        return union_messages_and_state(
            hits,
            self._memory.aggregate(observations, expiry=(self._horizon, col("era"))),
        )

    def summary(self) -> Sequence[Column]:
        first_era = self._era(F.min(unix_micros("received_at")) - self._span_us)
        return (
            median_arrival_agg(),
            first_era,
            F.min(_message_id()),
            F.max(_message_id()),
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        hits, state_rows = split_messages_and_state(batch_df)
        median_arrival_ms, first_era, *_ = batch.summary
        arrivals = _arrivals(hits)
        prior_arrivals = state_rows.selectExpr(
            *_ID_COLUMNS, "last_before AS arrived_us"
        ).dropna()
        if eras := self._eras_beyond_the_state(first_era):
            logged_arrivals = bloom_prefilter(
                self._filed.read(era=eras).where(col("batch_no") < batch.number),
                arrivals.select(_ID_COLUMNS),
            )
            prior_arrivals = prior_arrivals.union(
                logged_arrivals.groupBy(_ID_COLUMNS).agg(F.max("arrived_us"))
            )

        is_new = coalesce(col("last_us") < col("arrived_us") - self._span_us, lit(True))
        # If a message is duplicated within the batch, only the first copy processed can flag an ID as new.
        flag_aggs = [
            bool_or(is_new & (col("id_kind") == ID_COLUMNS[flag])).alias(flag)
            for flag in LIFETIME_FLAGS
        ]
        flags = (
            build_ordered_groups(
                arrivals.unionByName(prior_arrivals, allowMissingColumns=True),
                _ID_COLUMNS,
                self._order,
                batch.messages,
            )
            .with_earlier("max", last_us="arrived_us")
            .rows.where(col("msg_id").isNotNull())
            .groupBy("msg_id")
            .agg(*flag_aggs, F.max("arrived_us").alias("arrived_us"))
        )
        populated_state = state_rows.where("last IS NOT NULL")
        updated_arrivals = populated_state.where("NOT last <=> last_before").selectExpr(
            *_ID_COLUMNS, "last AS arrived_us"
        )
        deliveries = (
            _arrivals(hits, [_MESSAGE_ID_KIND])
            .select(*_ID_COLUMNS, "arrived_us")
            .dropna()
        )
        metadata_columns = {
            "batch_no": lit(batch.number),
            "era": self._era(col("arrived_us")),
        }
        # List the files before appending this batch's output, which may trigger compaction.
        prior_deliveries = self._delivered_before(batch)
        batch.run(
            lambda: self.table.append(
                self._without_redeliveries(flags, prior_deliveries), batch.name
            ),
            lambda: self._filed.append(
                updated_arrivals.union(deliveries).withColumns(metadata_columns),
                batch.name,
            ),
            lambda: self._memory.save(populated_state, batch),
        )
        self._horizon.witness(median_arrival_ms)

    def _delivered_before(self, batch: MicroBatch) -> DataFrame:
        """Return the messages from earlier batches that may have been redelivered in this one."""
        _, first_era, min_msg_id, max_msg_id = batch.summary
        return (
            self._filed.read(era=self._filed_eras(first_era))
            .where(
                (col("id_kind") == _MESSAGE_ID_KIND)
                & col("id_value").between(min_msg_id, max_msg_id)
            )
            .where(col("batch_no") < batch.number)
            .selectExpr(
                "try_cast(id_value AS bigint) AS delivered_id",
                "arrived_us AS delivered_us",
            )
        )

    def _without_redeliveries(
        self, flags: DataFrame, prior_deliveries: DataFrame
    ) -> DataFrame:
        if prior_deliveries.isEmpty():
            return flags
        is_recent = col("delivered_us") >= col("arrived_us") - self._span_us
        return flags.join(
            prior_deliveries,
            (col("msg_id") == col("delivered_id")) & is_recent,
            "left_anti",
        )

    def _era(self, timestamp_us: Column) -> Column:
        return call_function(
            "div", floor_to(timestamp_us, 1000 * self._era_ms), lit(1000)
        )

    def _filed_eras(self, first_era: int) -> list[int]:
        return [
            era for era in map(int, self._filed.partition_values()) if era >= first_era
        ]

    def _eras_beyond_the_state(self, first_era: int) -> list[int]:
        """Return the logged eras from ``first_era`` on that were evicted from the state or not looked up by every hit."""
        return [
            era
            for era in self._filed_eras(first_era)
            if era < self._horizon.ms or era > first_era + self._era_ms
        ]


def _message_id() -> Column:
    return col("msg_id").cast("string")


def _arrivals(
    hits: DataFrame, id_kinds: Sequence[str] = LIFETIME_ID_COLUMNS
) -> DataFrame:
    timestamped_hits = hits.withColumns(
        {_MESSAGE_ID_KIND: _message_id(), "arrived_us": unix_micros("received_at")}
    )
    return timestamped_hits.select(
        "msg_id", "received_at", explode_ids(id_kinds), "arrived_us"
    )
