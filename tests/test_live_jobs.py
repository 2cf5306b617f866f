"""Tests for streaming jobs with uneven batch boundaries, redeliveries, restarts and crashes."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from footfall.functions.clock import DAY_MS, HALF_DAY_MS, epoch_ms
from footfall.jobs import store, traffic
from footfall.jobs.traffic import TrafficTables
from footfall.operators.flags import FLAGS
from footfall.plans import facts, feed, live
from footfall.sinks import FolderTable, layouts, open_table
from footfall.sources.queue import FolderQueue, KafkaQueue, parse_kafka_records
from footfall.sources.tables import CELLS, read_table
from footfall.streaming.alerts import AddressRateAlerts
from footfall.streaming.half_days import ClosedHalfDays, EstimatedHalfDays
from footfall.streaming.ingest import HistoryIngest, LateHitRouter, ResendFilter
from footfall.streaming.replay import (
    IMMEDIATE_TRIGGER_INTERVAL,
    crash_and_resume,
    drain,
    build_replay_queue,
    replay,
)
from footfall.streaming.sessions import SessionTable, SlidingKpis
from footfall.streaming.sightings import FirstSightings, NewIdsWithExpiry
from footfall.streaming.traffic import HourlyTraffic, TrafficFacts
from footfall.streaming.visits import FinishedVisits, VisitTable
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql
from tests.conftest import settings
from tests.made_up import (
    MIDNIGHT_MS,
    QueueFeeder,
    at_minute,
    generate_edge_case_messages,
    make_df,
    line,
    make_message,
    messages,
    session,
    make_stored_row,
    make_visitor_id,
    write_tables,
)
from tests.test_estimates import HALF_DAY_COUNTS_SQL, assert_close_counts
from tests.test_sinks import make_derby_table_url, create_legacy_fact_table

TRACK_STATE_ROWS_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


class StreamHarness:
    """Run streaming jobs against a test queue, checkpoint and output directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.feed = QueueFeeder(folder / "queue")
        self.checkpoint = str(folder / "checkpoint")

    def table(self, layout, name="table"):
        return FolderTable(self.spark, str(self.folder / name), layout)

    def run(self, job, *batches):
        """Enqueue the batches, run the job until they are processed, then stop it."""
        for batch in batches:
            self.feed.send(batch)
        query = job.start(
            self.spark, self.feed.queue, self.checkpoint, IMMEDIATE_TRIGGER_INTERVAL
        )
        drain(query)
        return query

    def rough_ride(self, job):
        """Run the job on edge-case messages in uneven, shuffled batches with redeliveries and a mid-run crash."""
        all_messages = generate_edge_case_messages()
        rng = random.Random(2)
        for start, end in ((0, 130), (130, 290), (290, len(all_messages))):
            batch = (
                all_messages[start:end]
                + rng.sample(all_messages[:end], 20)
                + all_messages[max(start - 1, 0) : start]
            )
            self.feed.send(rng.sample(batch, len(batch)))
        crash_and_resume(job, self.spark, self.feed.queue, self.checkpoint)


@pytest.fixture
def stage(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (HourlyTraffic, live.HOURLY_TRAFFIC_SQL),
        (FirstSightings, live.FIRST_OCCURRENCES_SQL),
        (SessionTable, live.SESSION_TABLE_SQL),
        (SlidingKpis, live.LIVE_KPIS_SQL),
        (VisitTable, live.VISIT_TABLE_SQL),
        (ResendFilter, live.DEDUPLICATED_HITS_SQL),
        (AddressRateAlerts, live.RATE_ALERTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_output_matches_sql_after_redelivery_and_crash(
    stage, awkward_dir, job_type, query
):
    table = stage.table(job_type.layout)
    stage.rough_ride(job_type(table))
    assert_matches_sql(
        table.read().select(run_sql(query, awkward_dir).column_names),
        query,
        awkward_dir,
    )


def test_jdbc_facts_are_correct_after_redelivery_and_crash(
    spark, stage, awkward_dir, as_if_huge
):
    history = stage.table(layouts.HISTORY, "history")
    quarantine = stage.table(layouts.QUARANTINE, "quarantine")
    tables = TrafficTables(
        open_table(spark, make_derby_table_url(), layouts.FACTS), history, quarantine
    )
    export_df = read_table(spark, awkward_dir, "hit_history")
    store.import_rows(export_df, history)
    stage.rough_ride(TrafficFacts(tables))
    assert_matches_sql(
        tables.facts.read().drop("row_key"), facts.FACTS_AFTER_HISTORY_SQL, awkward_dir
    )
    assert_matches_sql(quarantine.read(), feed.MALFORMED_LINES_SQL, awkward_dir)
    assert history.read().count() == export_df.count() + tables.facts.read().count()


def test_ingested_history_is_correct_after_redelivery_and_crash(stage, awkward_dir):
    history = stage.table(layouts.HISTORY)
    stage.rough_ride(
        HistoryIngest(history, stage.table(layouts.QUARANTINE, "quarantine"))
    )
    assert_matches_sql(
        history.read().select("row_key", "hit_date", *CELLS),
        live.INGESTED_HISTORY_SQL,
        awkward_dir,
    )


def test_hit_routing_is_correct_after_redelivery_and_crash(
    stage, awkward_dir, as_if_huge
):
    on_time, diverted = (
        stage.table(LateHitRouter.layout, name) for name in ("on_time", "diverted")
    )
    stage.rough_ride(LateHitRouter(on_time, diverted))
    routed_df = (
        on_time.read()
        .unionByName(diverted.read())
        .select("msg_id", "sstime", "mark_ms", "route")
    )
    assert_matches_sql(routed_df, live.HIT_ROUTES_SQL, awkward_dir)
    assert_rows_equal(on_time.read().select("route").distinct(), [("on_time",)])
    assert_rows_equal(
        diverted.read().select("route").distinct(), [("late",), ("future",)]
    )


def test_ttl_flags_are_correct_after_redelivery_crash_and_clock_jumps(
    stage, awkward_dir
):
    table = stage.table(NewIdsWithExpiry.layout)
    stage.rough_ride(NewIdsWithExpiry(table))
    assert_matches_sql(table.read(), live.NEW_IDS_WEEK_TTL_SQL, awkward_dir)


def test_estimates_stay_within_tolerance_after_redelivery_and_crash(stage, awkward_dir):
    table = stage.table(EstimatedHalfDays.layout)
    stage.rough_ride(EstimatedHalfDays(table))
    assert_close_counts(table.read(), HALF_DAY_COUNTS_SQL, awkward_dir, exact_columns=2)


def test_traffic_job_keeps_state_across_clean_restarts(spark, stage):
    tables = TrafficTables.under(spark, str(stage.folder))
    stage.run(TrafficFacts(tables))
    stage.run(TrafficFacts(tables), messages(line(at_minute(10))))
    stage.run(
        TrafficFacts(tables),
        messages(
            line(at_minute(10)),
            line(at_minute(20)),
            line(at_minute(5)),
            line(at_minute(7)),
        ),
    )
    expected = [(1, 1, 1, 1, 1), (2, 0, 0, 0, 0), (3, 1, 1, 0, 0), (4, 0, 0, 0, 0)]
    assert_rows_equal(tables.facts.read().select("msg_id", *FLAGS), expected)


@pytest.fixture
def topic(spark, stage, monkeypatch):
    # No broker is available, so mock the topic with the queue folder. IDs are encoded as 100 * offset + partition.
    records_df = stage.feed.queue.deliveries(spark).selectExpr(
        "int(msg_id % 100) AS partition",
        "msg_id div 100 AS offset",
        "received_at AS timestamp",
        "binary(line) value",
    )
    monkeypatch.setattr(
        KafkaQueue, "deliveries", lambda *_: parse_kafka_records(records_df)
    )
    return KafkaQueue("broker.example:9092", "hits")


@pytest.mark.parametrize("cut", [1, 3], ids=["two batches", "one batch"])
def test_traffic_job_orders_by_arrival_across_kafka_partitions(
    spark, stage, topic, cut
):
    records = [
        make_message(900, line(at_minute(10)), at_minute(30)),
        make_message(101, line(at_minute(20)), at_minute(31)),
        make_message(201, line(at_minute(5)), at_minute(32)),
    ]
    stage.feed.send(records[:cut])
    stage.feed.send(records[cut:])
    tables = TrafficTables.under(spark, str(stage.folder))
    drain(
        TrafficFacts(tables).start(
            spark, topic, stage.checkpoint, IMMEDIATE_TRIGGER_INTERVAL
        )
    )
    assert_rows_equal(
        tables.facts.read().select("date", "uv", "newcust"),
        [(at_minute(10), 1, 1), (at_minute(20), 0, 0), (at_minute(5), 1, 0)],
    )


@pytest.mark.parametrize(
    ("job", "options", "column", "expected"),
    [
        (AddressRateAlerts, {"limit": 2}, "trigger_msg_id", [(1 << 16) + 1]),
        (ResendFilter, {}, "msg_id", [9 << 16, (1 << 16) + 1]),
        (SessionTable, {}, "landing_page", ["/first"]),
    ],
)
def test_other_jobs_order_by_arrival_across_kafka_partitions(
    stage, topic, job, options, column, expected
):
    first = line(at_minute(10), urlname="/first")
    second = line(at_minute(10), urlname="/second")
    stage.feed.send(
        [
            make_message(900, first, at_minute(30)),
            make_message(101, second, at_minute(31)),
            make_message(201, first, at_minute(32)),
        ]
    )
    table = stage.table(job.layout)
    drain(
        job(table, **options).start(
            stage.spark, topic, stage.checkpoint, IMMEDIATE_TRIGGER_INTERVAL
        )
    )
    assert_rows_equal(table.read().select(column), [(value,) for value in expected])


def test_failed_write_stops_job_and_is_retried_on_restart(spark, stage, monkeypatch):
    def failing_append(rows, load):
        raise OSError("the database is down")

    tables = TrafficTables.under(spark, str(stage.folder))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="the database is down"
    ):
        patched.setattr(tables.facts, "append", failing_append)
        stage.run(
            TrafficFacts(tables), messages(line(at_minute(1)), line(at_minute(2)))
        )
    assert tables.history.read().count() == 2
    stage.run(TrafficFacts(tables))
    assert_rows_equal(
        tables.facts.read().select("msg_id", *FLAGS), [(1, 1, 1, 1, 1), (2, 0, 0, 0, 0)]
    )
    assert tables.history.read().count() == 2


def test_state_is_updated_once_when_batch_is_read_repeatedly(stage):
    job = SlidingKpis(stage.table(SlidingKpis.layout))
    query = stage.run(job, *[[make_message(n, line(at_minute(n)))] for n in range(2)])
    # One state row for the page, plus a session row and a window row for each of the five windows.
    assert [
        progress.stateOperators[0].numRowsUpdated
        for progress in query.recentProgress[:2]
    ] == [11, 11]


def test_checkpoint_notes_are_pruned_without_data_loss_on_restart(stage):
    table = stage.table(SessionTable.layout)
    batches = [
        [make_message(n, line(at_minute(n), urlname=page))]
        for n, page in enumerate("abcdae")
    ]
    stage.run(SessionTable(table), *batches[:4])
    assert len(list((stage.folder / "checkpoint" / "notes").iterdir())) == 2
    stage.run(SessionTable(table), *batches[4:])
    assert_rows_equal(
        table.read().select("hits", "pages", "landing_page", "exit_page"),
        [(6, 5, "a", "e")],
    )


def test_visit_is_emitted_once_and_not_closed_by_clock_skew(stage):
    def make_hit_message(msg_id, minute, received_minute=None):
        return make_message(
            msg_id, line(at_minute(minute)), at_minute(received_minute or minute)
        )

    table = stage.table(FinishedVisits.layout)
    stage.run(
        FinishedVisits(table),
        [
            make_hit_message(1, 10),
            make_hit_message(2, 70),
            make_hit_message(3, 101),
            make_hit_message(4, 90_000, received_minute=102),
        ],
    )
    assert_rows_equal(table.read(), [])
    merging_hit = make_hit_message(5, 40, received_minute=200)
    too_late_hit = make_hit_message(7, 85, received_minute=600)
    stage.run(
        FinishedVisits(table),
        [make_hit_message(2, 70), merging_hit, make_hit_message(6, 500)],
        [make_hit_message(6, 500)],
        [too_late_hit],
    )
    assert_rows_equal(
        table.read(),
        [
            (make_visitor_id(1), at_minute(10), at_minute(70), 3),
            (make_visitor_id(1), at_minute(101), at_minute(101), 1),
        ],
    )


def test_finished_visits_match_sql_when_hits_are_within_allowed_lateness(
    stage, awkward_dir
):
    table = stage.table(FinishedVisits.layout)
    future_ms = epoch_ms("2024-12-31")
    stage.rough_ride(FinishedVisits(table, wait="60 days"))
    stage.run(
        FinishedVisits(table, wait="60 days"),
        [make_message(10**9, line(future_ms), future_ms)],
    )
    expected_visits = to_sorted_rows(
        run_sql(
            f"FROM ({live.VISIT_TABLE_SQL}) WHERE year(start_time) = 2024", awkward_dir
        )
    )
    assert len(expected_visits) > 100
    assert_rows_equal(table.read().where("year(start_time) = 2024"), expected_visits)


def test_late_hit_merges_two_visits_without_leaving_stale_rows(stage):
    table = stage.table(VisitTable.layout)
    stage.run(
        VisitTable(table),
        messages(*[line(at_minute(minute)) for minute in (10, 40, 70, 130, 160, 191)]),
    )
    single_hit_visit = (make_visitor_id(1), at_minute(191), at_minute(191), 1)
    assert_rows_equal(
        table.read(),
        [
            (make_visitor_id(1), at_minute(10), at_minute(70), 3),
            (make_visitor_id(1), at_minute(130), at_minute(160), 2),
            single_hit_visit,
        ],
    )
    stage.run(
        VisitTable(table),
        messages(line(at_minute(100)), first_id=7),
        messages(line(at_minute(-20)), first_id=8),
    )
    assert_rows_equal(
        table.read(),
        [(make_visitor_id(1), at_minute(-20), at_minute(160), 7), single_hit_visit],
    )


def test_alert_fires_on_hit_that_reaches_limit(stage):
    table = stage.table(AddressRateAlerts.layout)
    for msg_id, expected in enumerate([[], [(2, 2, 2)], [(3, 2, 2)]], 1):
        stage.run(
            AddressRateAlerts(table, limit=2),
            [
                make_message(
                    msg_id, line(at_minute(0), uvid=make_visitor_id(msg_id % 2))
                )
            ],
        )
        assert_rows_equal(
            table.read().select("hits", "visitors", "trigger_msg_id"), expected
        )


def test_closed_half_day_is_emitted_once_and_ignores_later_hits(stage):
    def make_hit_message(msg_id, days, received_days=None, **fields):
        return make_message(
            msg_id,
            line(at_minute(days * 1440), **fields),
            at_minute((received_days or days) * 1440),
        )

    table = stage.table(ClosedHalfDays.layout)
    far_future_hit = make_hit_message(3, 400, received_days=0.3)
    near_future_hit = make_hit_message(4, 0.6, received_days=0.3)
    morning_hits = [make_hit_message(1, 0.1), make_hit_message(2, 0.2, ssid=session(2))]
    stage.run(
        ClosedHalfDays(table),
        [*morning_hits, far_future_hit, near_future_hit, make_hit_message(5, 2.4)],
    )
    assert_rows_equal(table.read(), [])

    stage.run(
        ClosedHalfDays(table),
        [
            make_hit_message(1, 0.1),
            make_hit_message(6, 0.01, 2.5, uvid=make_visitor_id(2)),
            make_hit_message(7, 2.6),
        ],
    )
    assert_rows_equal(table.read(), [(MIDNIGHT_MS, 3, 2, 2, 1)])

    stage.run(
        ClosedHalfDays(table),
        [
            make_hit_message(8, 0.3, 3),
            make_hit_message(9, 0.7, 3),
            make_hit_message(10, 3.1),
        ],
    )
    assert_rows_equal(
        table.read(),
        [(MIDNIGHT_MS, 3, 2, 2, 1), (MIDNIGHT_MS + HALF_DAY_MS, 2, 1, 1, 1)],
    )


def test_each_hit_refreshes_ttl_and_expired_ids_are_evicted(stage):
    def make_hit_message(msg_id, received_ms, visitor_index=0):
        return make_message(
            msg_id,
            line(
                at_minute(0),
                uvid=make_visitor_id(visitor_index),
                cip=str(visitor_index),
            ),
            MIDNIGHT_MS + received_ms,
        )

    table = stage.table(NewIdsWithExpiry.layout)
    initial_batch = [make_hit_message(-n, 0, n) for n in range(200)]
    batches = [
        initial_batch,
        [make_hit_message(1, DAY_MS)],
        [make_hit_message(2, 2 * DAY_MS), make_hit_message(3, 3 * DAY_MS + 1)],
    ]
    batches += [[make_hit_message(msg_id, 9 * DAY_MS)] for msg_id in range(4, 9)]
    with settings(stage.spark, TRACK_STATE_ROWS_CONF):
        query = stage.run(NewIdsWithExpiry(table, span=timedelta(days=1)), *batches)
    state_rows = [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert state_rows[0] > 400 and state_rows[len(batches)] < 20

    # Evicted time ranges still apply to a redelivery, and to a hit whose arrival time falls back into them.
    stage.run(
        NewIdsWithExpiry(table, span=timedelta(days=1)),
        [
            initial_batch[0],
            make_hit_message(9, DAY_MS, 7),
            make_hit_message(10, 2 * DAY_MS, 8),
        ],
    )
    flagged_msg_ids = (0, 3, 4, 10)
    assert_rows_equal(
        table.read().where("msg_id >= 0"),
        [(n, int(n in flagged_msg_ids), int(n in flagged_msg_ids)) for n in range(11)],
    )


def test_ttl_state_stays_bounded_for_repeat_visitor(stage):
    table = stage.table(NewIdsWithExpiry.layout)
    hit_messages = [
        make_message(2 * n, line(at_minute(0)), at_minute(n)) for n in range(200)
    ]
    late_hit = make_message(1, line(at_minute(0)), at_minute(0))
    restamped_redelivery = make_message(2, line(at_minute(0)), at_minute(300))
    batches = (
        [hit_messages[0], *hit_messages[:100]],
        hit_messages[90:],
        [hit_messages[0], late_hit, restamped_redelivery],
    )
    with settings(stage.spark, TRACK_STATE_ROWS_CONF):
        query = stage.run(NewIdsWithExpiry(table), *batches)
    assert (
        max(
            operator.numRowsTotal
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        < 10
    )
    assert_rows_equal(
        table.read(), [(0, 1, 1), (1, 0, 0), *[(2 * n, 0, 0) for n in range(1, 200)]]
    )


def test_future_dated_batch_does_not_affect_later_flags(stage):
    table = stage.table(NewIdsWithExpiry.layout)
    days_ahead = {1: 60}
    batches = [
        [
            make_message(
                n,
                line(at_minute(0), uvid=make_visitor_id(n % 3)),
                at_minute(n + 1440 * days_ahead.get(n, 0)),
            )
        ]
        for n in range(6)
    ]
    job = NewIdsWithExpiry(table)
    stage.run(job, *batches)
    assert_rows_equal(table.read(), [(n, int(n < 3), int(n < 2)) for n in range(6)])
    assert job._horizon.ms < MIDNIGHT_MS


@pytest.mark.parametrize("redelivered_within", [None, "7 days"])
def test_counts_out_of_order_messages_and_deduplicates_redeliveries(
    spark, stage, redelivered_within
):
    def make_hit_message(msg_id, visitor_index):
        return make_message(
            msg_id, line(at_minute(0), uvid=make_visitor_id(visitor_index))
        )

    tables = TrafficTables.under(spark, str(stage.folder))
    stage.feed.send([make_hit_message(100_000, 1), make_hit_message(100_001, 1)])
    stage.feed.send(
        [
            make_hit_message(90_000, 2),
            make_message(5, "?"),
            make_hit_message(100_000, 1),
        ]
    )
    stage.feed.send([make_hit_message(100_002, 2), make_hit_message(90_000, 2)])
    queue = FolderQueue(stage.feed.queue.path, 1, redelivered_within)
    crash_and_resume(TrafficFacts(tables), spark, queue, stage.checkpoint)
    expected = [(90_000, 1), (100_000, 1), (100_001, 0), (100_002, 0)]
    assert_rows_equal(tables.facts.read().select("msg_id", "newcust"), expected)
    assert (tables.history.read().count(), tables.quarantine.read().count()) == (4, 1)


def test_backlog_is_fully_processed_in_bounded_batches(spark, stage, monkeypatch):
    monkeypatch.setattr("footfall.sources.queue.MAX_BATCH_BYTES", 1)
    for n in range(3):
        stage.feed.send([make_message(n, line(at_minute(n)))])
    table = stage.table(ResendFilter.layout)
    drain(
        ResendFilter(table).start(
            spark,
            FolderQueue(stage.feed.queue.path),
            stage.checkpoint,
            IMMEDIATE_TRIGGER_INTERVAL,
        )
    )
    assert len(table.writes()) == table.read().count() == 3


def test_late_hit_flags_stay_exact_after_old_half_days_are_evicted(spark, stage):
    def make_hit_message(msg_id, minute, received_days, session_index=0):
        return make_message(
            msg_id,
            line(at_minute(minute), ssid=session(session_index)),
            at_minute(received_days * 1440),
        )

    tables = TrafficTables.under(spark, str(stage.folder))
    year_minutes = 365 * 1440
    old_rows = [
        make_stored_row(at_minute(5 - year_minutes), ssid=session(0)),
        make_stored_row(at_minute(-5)),
    ]
    store.import_rows(make_df(spark, "hit_history", old_rows), tables.history)
    batches = [[make_hit_message(-n, 5, 1, n) for n in range(200)]]
    batches += [[make_hit_message(msg_id, 30 * 1440, 30)] for msg_id in range(1, 6)]
    with settings(spark, TRACK_STATE_ROWS_CONF):
        query = stage.run(TrafficFacts(tables), *batches)
    state_rows = [
        sum(
            operator.numRowsTotal
            for operator in progress.stateOperators
            if operator.operatorName == "stateStoreSave"
        )
        for progress in query.recentProgress
    ]
    assert state_rows[0] > 200 and state_rows[len(batches)] < 20

    stage.feed.send(
        [
            make_hit_message(6, 6, 30),
            make_hit_message(7, 4, 30),
            make_hit_message(8, 6 - year_minutes, 30),
            make_hit_message(9, 4 - year_minutes, 30),
        ]
    )
    stage.feed.send(
        [
            make_hit_message(10, 4.5, 30),
            make_hit_message(11, 3, 30),
            make_hit_message(12, 2, 30),
        ]
    )
    crash_and_resume(
        TrafficFacts(tables),
        spark,
        stage.feed.queue,
        stage.checkpoint,
        crash_in_batch=len(batches) + 2,
    )
    expected = [(msg_id, int(msg_id in (7, 9, 11, 12)), 0) for msg_id in range(6, 13)]
    assert_rows_equal(
        tables.facts.read().where("msg_id > 5").select("msg_id", "vv", "newcust"),
        expected,
    )


def test_running_job_does_not_flag_batch_loaded_visitor_as_new(spark, stage):
    tables = TrafficTables.under(spark, str(stage.folder))
    stage.feed.send(messages(line(at_minute(1))))
    query = TrafficFacts(tables).start(
        spark, stage.feed.queue, stage.checkpoint, IMMEDIATE_TRIGGER_INTERVAL
    )
    query.processAllAvailable()
    backlog = messages(
        *[line(at_minute(2), uvid=make_visitor_id(n)) for n in (2, 3)], first_id=2
    )
    traffic.load(
        make_df(spark, "hit_messages", backlog),
        TrafficTables.under(spark, str(stage.folder)),
    )
    for n in (2, 3, 4):
        stage.feed.send(
            [make_message(10 + n, line(at_minute(3), uvid=make_visitor_id(n)))]
        )
    drain(query)
    later_facts_df = tables.facts.read().where("msg_id > 10")
    assert_rows_equal(
        later_facts_df.select("msg_id", "uv", "newcust"),
        [(12, 0, 0), (13, 0, 0), (14, 1, 1)],
    )


def test_old_half_days_loaded_by_another_job_count_without_entering_state(spark, stage):
    def make_hit_message(msg_id, minute, session_index):
        return make_message(
            msg_id,
            line(at_minute(minute), ssid=session(session_index)),
            at_minute(month_minutes),
        )

    tables = TrafficTables.under(spark, str(stage.folder))
    month_minutes = 30 * 1440
    stage.run(TrafficFacts(tables), [make_hit_message(1, month_minutes, 0)])
    imported_rows = [
        make_stored_row(at_minute(month_minutes), ssid=session(200)),
        *[make_stored_row(at_minute(5), ssid=session(n)) for n in range(200)],
    ]
    store.import_rows(make_df(spark, "hit_history", imported_rows), tables.history)
    batches = [make_hit_message(2, 6, 2), make_hit_message(3, 4, 3)], [
        make_hit_message(4, 6, 4),
        make_hit_message(5, 4.5, 3),
        make_hit_message(6, month_minutes + 1, 200),
    ]
    with settings(spark, TRACK_STATE_ROWS_CONF):
        query = stage.run(TrafficFacts(tables), *batches)
    assert (
        max(
            operator.numRowsTotal
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        < 20
    )
    assert_rows_equal(
        tables.facts.read().select("msg_id", "vv"),
        [(n, int(n in (1, 3))) for n in range(1, 7)],
    )


def test_hit_stored_by_another_job_is_excluded_from_its_own_history(spark, stage):
    tables = TrafficTables.under(spark, str(stage.folder))
    fields = {"uvid": make_visitor_id(2)}
    stage.run(TrafficFacts(tables), messages(line(at_minute(1))))
    stored_row = make_stored_row(
        at_minute(2),
        row_key=f"{at_minute(2)}_{make_visitor_id(2)}_{session(1)}_2",
        **fields,
    )
    store.import_rows(make_df(spark, "hit_history", [stored_row]), tables.history)
    stage.run(TrafficFacts(tables), [make_message(2, line(at_minute(2), **fields))])
    assert_rows_equal(
        tables.facts.read().where("msg_id = 2").select("row_key", "newcust"),
        [(stored_row["row_key"], 1)],
    )


def test_traffic_job_appends_to_legacy_six_column_table(spark, stage):
    history = stage.table(layouts.HISTORY, "history")
    quarantine = stage.table(layouts.QUARANTINE, "quarantine")
    tables = TrafficTables(create_legacy_fact_table(spark), history, quarantine)
    stage.feed.send(messages(line(at_minute(1))))
    stage.feed.send(messages(line(at_minute(2)), line(at_minute(2)), first_id=2))
    crash_and_resume(TrafficFacts(tables), spark, stage.feed.queue, stage.checkpoint)
    assert tables.facts.read().count() == 4
    assert_rows_equal(
        tables.facts.read().where("year(date) > 2020"),
        [(at_minute(1), 1, 1, 1, 1, 1), *[(at_minute(2), 1, 0, 0, 0, 0)] * 2],
    )


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (ClosedHalfDays, live.CLOSED_HALF_DAYS_SQL),
        (FinishedVisits, live.FINISHED_VISITS_SQL),
    ],
    ids=["half-days", "visits"],
)
def test_finalized_rows_are_independent_of_batch_boundaries(
    spark, stage, small_dir, job_type, query
):
    table = stage.table(job_type.layout)
    replay(
        job_type(table), read_table(spark, small_dir, "hit_messages"), min_batches=14
    )
    assert_matches_sql(table.read(), query, small_dir)


def test_ttl_flags_are_correct_with_extreme_arrival_times(spark, tmp_path):
    arrival_dates = [
        "2024-01-01",
        "1969-12-31",
        "2024-01-09",
        "2400-01-01",
        "1969-12-30",
        "2024-03-01",
        "1970-01-01",
    ] * 2
    rows = [
        make_message(n, line(at_minute(0), cip=str(n % 3)), epoch_ms(arrival_date))
        for n, arrival_date in enumerate(arrival_dates)
    ]
    data_dir = write_tables(tmp_path, hit_messages=rows)
    assert_matches_sql(
        live.stream_new_ids_with_expiry(spark, data_dir),
        live.NEW_IDS_WEEK_TTL_SQL,
        data_dir,
    )


def test_archive_replay_preserves_queue_order(spark, medium_dir, tmp_path):
    archive_df = read_table(spark, medium_dir, "hit_messages")
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.selectExpr("min(msg_id)", "max(msg_id)", "count(*)").first()
        )

    deliveries_df = build_replay_queue(archive_df).deliveries(spark)
    drain(
        deliveries_df.writeStream.foreachBatch(record_batch_stats).start(
            checkpointLocation=str(tmp_path)
        )
    )
    assert (
        len(batch_stats) == 3
        and sum(count for *_, count in batch_stats) == archive_df.count()
    )
    assert all(
        previous[1] < current[0]
        for previous, current in zip(batch_stats, batch_stats[1:])
    )


def test_starting_job_does_not_modify_session_config(spark, stage):
    original_conf = spark.conf.getAll
    stage.run(FirstSightings(stage.table(FirstSightings.layout)))
    assert spark.conf.getAll == original_conf
