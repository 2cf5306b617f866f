"""Batch jobs that populate the fact table: one row of traffic measures per hit."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall.functions.clock import date_of
from footfall.functions.ids import row_key, row_key_number, parse_epoch_ms
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.flags import (
    FLAGS,
    LIFETIME_FLAGS,
    HALF_DAY_RULES,
    ID_COLUMNS,
    SEEN_IDS_KEY,
    PERIOD_FLAGS,
    CountingRules,
    build_seen_ids,
    explode_id_occurrences,
    build_traffic_facts,
)
from footfall.operators.history import STORE_ORDER, history_rows, get_valid_hits
from footfall.operators.parsing import (
    filter_accepted,
    filter_rejected,
    split_lines,
    clear_accepted_lines,
)
from footfall.session import run_concurrently
from footfall.sinks import FolderTable, Table, layouts
from footfall.sinks.follower import IncrementalConsumer
from footfall.workspace import scratch_space


@dataclass(frozen=True)
class TrafficTables:
    """Output tables for hits. ``expired_ids`` holds the visitor ids and IP addresses expired from ``history``."""

    facts: Table
    history: FolderTable
    quarantine: FolderTable
    expired_ids: FolderTable | None = None

    @classmethod
    def under(cls, spark: SparkSession, base_path: str) -> TrafficTables:
        """Return the tables, each located in a subfolder of ``base_path``."""
        return cls(
            facts=FolderTable(spark, f"{base_path}/facts", layouts.FACTS),
            history=FolderTable(spark, f"{base_path}/history", layouts.HISTORY),
            quarantine=FolderTable(
                spark, f"{base_path}/quarantine", layouts.QUARANTINE
            ),
            expired_ids=FolderTable(
                spark, f"{base_path}/expired_ids", layouts.EXPIRED_IDS
            ),
        )

    def rows_near(self, hit_dates: Collection[date], rules: CountingRules) -> DataFrame:
        """Read the UTC date partitions that can overlap the counting periods of hits on ``hit_dates``."""
        margin_days = (
            0
            if rules.zone == "UTC" and 24 % rules.period_hours == 0
            else rules.period_hours // 24 + 1
        )
        offsets = [timedelta(offset) for offset in range(-margin_days, margin_days + 1)]
        return self.history.read(
            hit_date={day + offset for day in hit_dates for offset in offsets}
        )

    def known_ids(self) -> DataFrame:
        """Return occurrences of every stored visitor id and IP address, from a sidecar registry.

        The registry is first updated incrementally, reading only what any job has written since the last call.
        """
        registry_dir = self.history.current_version() / "known_ids"
        registry = FolderTable(registry_dir.spark, registry_dir.path, layouts.KNOWN_IDS)
        consumer = IncrementalConsumer(self.history, registry_dir / "followed")
        key_columns = layouts.KNOWN_IDS.columns
        if new_writes := consumer.news():
            ids = (
                build_stored_id_occurrences(
                    self.history.read_written(new_writes), LIFETIME_FLAGS
                )
                .select(key_columns)
                .dropna()
                .distinct()
            )
            registry.append(
                ids.join(
                    bloom_prefilter(registry.read(), ids), key_columns, "left_anti"
                )
            )
            consumer.take(new_writes)
        return registry.read().selectExpr(
            *key_columns, "0L AS since_ms", "0L AS seen_ms"
        )

    def expired_sightings(self) -> DataFrame:
        """Return occurrences of the visitor ids and IP addresses that have expired from the store."""
        expired = (
            self.expired_ids.read()
            if self.expired_ids
            else layouts.EXPIRED_IDS.no_rows(self.history.spark)
        )
        id_kinds = [ID_COLUMNS[flag] for flag in LIFETIME_FLAGS]
        id_columns = [
            when(col("id_kind") == kind, col("id_value")).alias(kind)
            for kind in id_kinds
        ]
        return expired.select(id_columns).select(explode_id_occurrences(LIFETIME_FLAGS))


def build_stored_id_occurrences(
    history: DataFrame,
    flags: Sequence[str] = FLAGS,
    rules: CountingRules = HALF_DAY_RULES,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Explode stored rows, valid or not, into id occurrences, passing through the columns listed in ``beside``."""
    return history.withColumn("sstime", parse_epoch_ms("sstime")).select(
        *beside, explode_id_occurrences(flags, rules)
    )


def build_message_facts(
    hits: DataFrame, seen_ids: DataFrame | None, rules: CountingRules
) -> DataFrame:
    """Build facts for parsed messages, using the same row keys as the hit store."""
    return build_traffic_facts(
        hits.withColumn("row_key", row_key("msg_id")),
        ["msg_id", "row_key"],
        seen_ids,
        rules,
    )


def build_history_facts(
    history: DataFrame, rules: CountingRules = HALF_DAY_RULES
) -> DataFrame:
    """Build facts for the stored hits, evaluated in the order they were stored."""
    return build_traffic_facts(
        get_valid_hits(history), STORE_ORDER, rules=rules
    ).withColumn("msg_id", row_key_number("row_key"))


def backfill(
    messages: DataFrame,
    facts: Table,
    quarantine: FolderTable,
    rules: CountingRules = HALF_DAY_RULES,
) -> None:
    """Overwrite the facts from a full archive, matching what the streaming job would produce from an empty store."""
    with scratch_space(messages.sparkSession) as materialize:
        parsed = materialize(
            clear_accepted_lines(split_lines(messages))
            .drop("url", "urlname", "sscount")
            .distinct(),
            "split",
        )
        run_concurrently(
            messages.sparkSession,
            lambda: facts.replace(
                build_message_facts(filter_accepted(parsed), None, rules)
            ),
            lambda: quarantine.append_missing(filter_rejected(parsed)),
        )


def load(
    messages: DataFrame, tables: TrafficTables, rules: CountingRules = HALF_DAY_RULES
) -> None:
    """Compute facts for new messages against the stored history, then append the facts and the hits.

    Loads are idempotent and may overlap. Facts are written before hits, so a retry after a failure
    between the two writes never finds a stored hit whose facts are missing.
    """
    with scratch_space(messages.sparkSession) as materialize:
        parsed = materialize(
            clear_accepted_lines(split_lines(messages)).distinct(), "split"
        )
        # 13-digit timestamps span fewer than 116,000 dates, which bounds the size of the collected set.
        hit_dates_agg = collect_set(when(col("reason").isNull(), date_of("sstime")))
        lower_bounds = F.min("msg_id"), unix_micros(F.min("received_at"))
        min_msg_id, min_received_us, hit_dates = parsed.agg(
            *lower_bounds, hit_dates_agg
        ).first()
        if min_msg_id is None:
            return
        # Only rows within these bounds can come from a previous attempt to load the same messages.
        has_recent_id = col("msg_id") >= min_msg_id
        is_recently_stored = col("stored_at") >= timestamp_micros(lit(min_received_us))

        hits = filter_accepted(parsed)
        lookup_keys = hits.select(explode_id_occurrences(rules=rules)).select(
            *SEEN_IDS_KEY
        )
        occurrences = build_stored_id_occurrences(
            tables.rows_near(hit_dates, rules), PERIOD_FLAGS, rules
        )
        occurrences = occurrences.unionByName(tables.known_ids()).unionByName(
            tables.expired_sightings()
        )
        seen_ids = materialize(
            build_seen_ids(bloom_prefilter(occurrences, lookup_keys)), "memory"
        )
        run_concurrently(
            messages.sparkSession,
            lambda: tables.facts.append_missing(
                build_message_facts(hits, seen_ids, rules), has_recent_id
            ),
            lambda: tables.quarantine.append_missing(
                filter_rejected(parsed), has_recent_id
            ),
        )
        tables.history.append_missing(
            history_rows(hits), is_recently_stored, hit_date=hit_dates
        )


def rebuild(
    history: DataFrame, facts: Table, rules: CountingRules = HALF_DAY_RULES
) -> None:
    """Rebuild the facts from the stored hits. Batch loads and the streaming job can continue on the same table."""
    facts.replace(build_history_facts(history, rules))
