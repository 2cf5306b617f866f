"""Streaming traffic metrics that match the batch jobs exactly, however late a hit arrives."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    least,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from footfall.folders import Folder
from footfall.functions.clock import DAY_MS, HOUR_MS, date_of, floor_to
from footfall.functions.ids import row_key, row_key_number
from footfall.jobs.traffic import TrafficTables, build_stored_id_occurrences
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.flags import (
    FLAGS,
    LIFETIME_FLAGS,
    HALF_DAY_RULES,
    MEASURES,
    SEEN_IDS_KEY,
    PERIOD_FLAGS,
    CountingRules,
    compute_partial_measures,
    build_seen_ids,
    explode_id_occurrences,
    build_traffic_facts,
)
from footfall.operators.history import history_rows
from footfall.operators.parsing import (
    filter_accepted,
    filter_rejected,
    split_lines,
    clear_accepted_lines,
)
from footfall.operators.traffic import compute_hourly_totals
from footfall.session import defaults
from footfall.sinks import Table, layouts
from footfall.sinks.follower import IncrementalConsumer
from footfall.sinks.loads import MIN_FILE_ROWS
from footfall.sources.queue import Queue
from footfall.streaming.horizon import RetentionHorizon, median_arrival_agg
from footfall.streaming.job import (
    MicroBatch,
    StreamingJob,
    union_messages_and_state,
    read_hit_stream,
    split_messages_and_state,
)
from footfall.streaming.memory import KeyedState

_NEVER_MS = 1 << 50
# Spark's default 4 MB open cost overweights the small files of sparse dates, packing the large dates into a few tasks.
_BALANCED_SCAN_CONF = {"spark.sql.files.openCostInBytes": "32k"}


def _state_expiry_time() -> Column:
    """Return the timestamp that determines when a key is evicted from the state."""
    return when(col("metric").isin(*LIFETIME_FLAGS), _NEVER_MS).otherwise(
        col("since_ms")
    )


def _is_permanently_seen() -> Column:
    """Return whether a visitor or IP address is already in the state permanently, so saving it again is redundant."""
    return (
        col("metric").isin(*LIFETIME_FLAGS)
        & least("oldest_before", "oldest_stored").isNotNull()
    )


def _last_stored_ms() -> Column:
    return unix_millis(F.max("stored_at"))


def _get_previously_seen(state_rows: DataFrame, first_seen_ms: Column) -> DataFrame:
    return state_rows.select(*SEEN_IDS_KEY, first_seen_ms.alias("seen_ms")).where(
        "seen_ms IS NOT NULL"
    )


@dataclass
class TrafficFacts(StreamingJob):
    """The main job: writes a fact row and a history row for each hit, and quarantines all other messages.

    Hits are flagged against all earlier messages and all stored rows, whichever job wrote them. The state holds
    every visitor and IP address, plus the earliest timestamp per ID and period for the last ``state_days``. Older
    hits are rare and are checked against the stored rows for their date. Rows written by other jobs are merged
    into the state in the next batch.
    """

    tables: TrafficTables
    rules: CountingRules = HALF_DAY_RULES
    state_days: int = 7

    def plan(self, spark: SparkSession, queue: Queue, checkpoint_dir: str) -> DataFrame:
        self._memory = KeyedState(
            spark,
            checkpoint_dir,
            SEEN_IDS_KEY,
            {"oldest": F.min("seen_ms")},
            {"oldest_stored": F.min},
        )
        self._horizon = RetentionHorizon(
            spark, checkpoint_dir, self.state_days * DAY_MS, DAY_MS
        )
        self._store = IncrementalConsumer(
            self.tables.history, Folder(spark, f"{checkpoint_dir}/followed")
        )
        self._order = queue.order
        if self._memory.is_blank:
            pending_writes = self._store.news()
            history = self.tables.history.read()
            if (
                pending_writes
                and (last_stored_ms := history.agg(_last_stored_ms()).first()[0])
                is not None
            ):
                self._horizon.follow(last_stored_ms)
            with defaults(spark, _BALANCED_SCAN_CONF):
                self._memory.seed(
                    self._state_of(history).withColumnRenamed(
                        "seen_ms", "oldest_stored"
                    )
                )
            self._store.take(pending_writes)
        parsed = split_lines(queue.deliveries(spark))
        # A redelivery duplicates a retained message, so it cannot change a minimum.
        occurrences = filter_accepted(parsed).select(
            explode_id_occurrences(rules=self.rules)
        )
        state_rows = self._memory.aggregate(
            occurrences, expiry=(self._horizon, _state_expiry_time())
        )
        return union_messages_and_state(
            queue.once(clear_accepted_lines(parsed)), state_rows
        )

    def summary(self) -> Sequence[Column]:
        return median_arrival_agg(), self._old_days(), F.min("msg_id"), F.max("msg_id")

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        messages, state_rows = split_messages_and_state(batch_df)
        hits = filter_accepted(messages)
        tables = self.tables
        previously_seen = _get_previously_seen(
            state_rows, least("oldest_before", "oldest_stored")
        )
        median_arrival_ms, late_dates, *_ = batch.summary
        if external_writes := [
            name for name in self._store.news() if batch.job_name not in name
        ]:
            previously_seen = previously_seen.unionByName(
                self._learn(tables.history.read_written(external_writes), hits, batch)
            )
            # Loading the external writes may have advanced the retention horizon.
            late_dates = messages.agg(self._old_days()).first()[0]
        late_history = tables.rows_near(late_dates, self.rules) if late_dates else None

        def write_facts() -> None:
            seen_ids = previously_seen
            if late_dates:
                seen_ids = seen_ids.unionByName(
                    batch.saved(
                        self._looked_up(hits.where(self._is_old()), late_history)
                    )
                )
            tables.facts.append(self._facts(hits, seen_ids, batch), batch.name)

        batch.run(
            write_facts,
            lambda: tables.history.append(
                history_rows(hits), batch.name, is_scan=batch.messages >= MIN_FILE_ROWS
            ),
            lambda: tables.quarantine.append(filter_rejected(messages), batch.name),
            lambda: self._memory.save(state_rows.where(~_is_permanently_seen()), batch),
        )
        self._store.take(external_writes)
        self._horizon.witness(median_arrival_ms)

    def _is_old(self) -> Column:
        return self.rules.period_start("sstime") < self._horizon.ms

    def _old_days(self) -> Column:
        """Return an aggregate over messages that collects the dates of hits older than the retention horizon."""
        return collect_set(
            when(col("reason").isNull() & self._is_old(), date_of("sstime"))
        )

    def _facts(
        self, hits: DataFrame, seen_ids: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Build the fact rows. Queue order identifies hits within a batch, so the long row keys are joined last, if needed."""
        facts = build_traffic_facts(
            hits, self._order, seen_ids, self.rules, batch.messages
        )
        if "row_key" not in self.tables.facts.layout.columns:
            return facts
        # Including the date in the join key reuses the partitioning from the aggregation, so the facts are not reshuffled.
        row_keys = hits.select(
            "msg_id",
            timestamp_millis("sstime").alias("date"),
            row_key("msg_id").alias("row_key"),
        )
        return facts.join(row_keys, ["msg_id", "date"])

    def _learn(
        self, external_rows: DataFrame, hits: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Merge another job's rows into the state and return their seen IDs for the current batch.

        As on the initial run, expired periods stay in the history table only. The retention horizon follows the
        earlier of the rows' latest write time and the batch's median arrival time.
        """
        median_arrival_ms, _, min_msg_id, max_msg_id = batch.summary
        in_batch_range = row_key_number("row_key").between(
            lit(min_msg_id), lit(max_msg_id)
        )
        last_stored_ms, may_overlap = external_rows.agg(
            _last_stored_ms(), bool_or(in_batch_range)
        ).first()
        if None not in (last_stored_ms, median_arrival_ms):
            self._horizon.follow(min(last_stored_ms, median_arrival_ms))
        with defaults(batch.spark, _BALANCED_SCAN_CONF):
            seen_ids = batch.saved(
                self._state_of(
                    _exclude_batch_hits(external_rows, hits)
                    if may_overlap
                    else external_rows
                )
            )
        self._memory.seed(seen_ids.withColumnRenamed("seen_ms", "oldest_stored"), batch)
        return seen_ids

    def _state_of(self, history: DataFrame) -> DataFrame:
        """Build seen IDs from history rows and expired IDs, keeping only keys within the retention horizon."""
        occurrences = build_stored_id_occurrences(
            history, rules=self.rules
        ).unionByName(self.tables.expired_sightings())
        return build_seen_ids(
            occurrences.where(_state_expiry_time() >= self._horizon.ms)
        )

    def _looked_up(self, late_hits: DataFrame, history: DataFrame) -> DataFrame:
        """Look up seen IDs for hits older than the retention horizon in the history rows for their dates."""
        occurrences = build_stored_id_occurrences(
            history, PERIOD_FLAGS, self.rules, beside=["row_key"]
        )
        lookup_keys = late_hits.select(
            explode_id_occurrences(PERIOD_FLAGS, self.rules)
        ).select(*SEEN_IDS_KEY)
        return build_seen_ids(
            _exclude_batch_hits(bloom_prefilter(occurrences, lookup_keys), late_hits)
        )


def _exclude_batch_hits(stored_rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Exclude the batch's own hits from the stored rows, since they may be written before their flags are computed."""
    return stored_rows.join(
        hits.select(row_key("msg_id").alias("row_key")), "row_key", "left_anti"
    )


@dataclass
class HourlyTraffic(StreamingJob):
    """Upserts hourly totals. A late hit updates the hour it belongs to, however old.

    Hourly totals are kept in the state alongside the seen IDs, under the metric ``hour``.
    """

    table: Table
    rules: CountingRules = HALF_DAY_RULES

    layout = layouts.HOURLY_TRAFFIC

    def plan(self, spark: SparkSession, queue: Queue, checkpoint_dir: str) -> DataFrame:
        measure_aggs = dict.fromkeys(MEASURES, F.max)
        self._memory = KeyedState(
            spark,
            checkpoint_dir,
            SEEN_IDS_KEY,
            {"oldest": F.min("seen_ms")},
            measure_aggs,
        )
        self._order = queue.order
        hits = read_hit_stream(spark, queue).select(
            *queue.order, "sstime", "uvid", "ssid", "cip"
        )
        hour_keys = hits.select(*_hour_key(floor_to("sstime", HOUR_MS)))
        observations = hits.select(
            explode_id_occurrences(rules=self.rules)
        ).unionByName(hour_keys, allowMissingColumns=True)
        return union_messages_and_state(
            queue.once(hits), self._memory.aggregate(observations)
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        hits, state_rows = split_messages_and_state(batch_df)
        previously_seen = _get_previously_seen(state_rows, col("oldest_before"))
        increments = compute_partial_measures(
            hits, self._order, previously_seen, self.rules, batch.messages
        )
        prior_totals = state_rows.where("pv IS NOT NULL").selectExpr(
            "since_ms AS sstime", *MEASURES
        )
        totals = batch.saved(
            compute_hourly_totals(
                prior_totals.unionByName(increments.drop(*self._order))
            )
        )
        batch.run(
            lambda: self.table.upsert(
                totals.withColumn("hour_start", timestamp_millis("hour_ms")), batch.name
            ),
            lambda: self._memory.save(
                state_rows, batch, totals.select(*_hour_key(col("hour_ms")), *MEASURES)
            ),
        )


def _hour_key(hour_ms: Column) -> list[Column]:
    return [
        lit("").alias("id_value"),
        lit("hour").alias("metric"),
        hour_ms.alias("since_ms"),
    ]


def audit_delivery(messages: DataFrame, tables: TrafficTables) -> DataFrame:
    """Return each message's flags and its row counts in the fact, history and quarantine tables.

    With exactly-once delivery, the counts are 1, 1, 0 for a hit and 0, 0, 1 for a rejected message.
    """
    # Hits are keyed by row key and rejected messages by message ID; the two formats cannot collide.
    message_id = col("msg_id").cast("string")
    audit_key = (
        when(col("reason").isNull(), row_key("msg_id"))
        .otherwise(message_id)
        .alias("row_key")
    )
    rows_by_table = {
        "fact_rows": tables.facts.read().select("row_key", *FLAGS),
        "history_rows": tables.history.read().select("row_key"),
        "quarantine_rows": tables.quarantine.read().select(message_id.alias("row_key")),
    }
    combined = split_lines(messages).select("msg_id", audit_key)
    for name, table_df in rows_by_table.items():
        combined = combined.unionByName(
            table_df.withColumn("found_in", lit(name)), allowMissingColumns=True
        )
    counts = [count_if(col("found_in") == name).alias(name) for name in rows_by_table]
    return (
        combined.groupBy("row_key")
        .agg(
            F.max("msg_id").alias("msg_id"),
            *counts,
            *[F.max(flag).alias(flag) for flag in FLAGS],
        )
        .where(col("msg_id").isNotNull())
        .drop("row_key")
    )
