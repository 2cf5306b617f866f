"""Tests for the batch jobs that populate the fact table, including retries and reruns."""

import pytest

from footfall.folders import Folder
from footfall.jobs import store, traffic
from footfall.jobs.traffic import TrafficTables
from footfall.operators.flags import FLAGS, CountingRules
from footfall.plans.facts import FACTS_AFTER_HISTORY_SQL
from footfall.sinks import FolderTable, layouts
from footfall.sources.tables import read_table
from footfall.streaming.traffic import audit_delivery
from footfall.workspace import get_shared_dir
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.made_up import (
    at_minute,
    make_df,
    line,
    messages,
    session,
    make_stored_row,
    make_visitor_id,
)


@pytest.fixture
def tables(spark, tmp_path):
    return TrafficTables.under(spark, str(tmp_path))


def read_table_rows(tables):
    return [
        to_sorted_rows(table.read())
        for table in (tables.facts, tables.history, tables.quarantine)
    ]


def test_overlapping_and_repeated_loads_match_single_load(spark, awkward_dir, tables):
    history_df, messages_df = (
        read_table(spark, awkward_dir, name) for name in ("hit_history", "hit_messages")
    )
    store.import_rows(history_df, tables.history)
    traffic.load(messages_df.where("msg_id < 500000"), tables)
    traffic.load(messages_df.where("msg_id > 300000"), tables)
    assert_matches_sql(
        tables.facts.read().drop("row_key"), FACTS_AFTER_HISTORY_SQL, awkward_dir
    )

    fact_rows, history_rows, quarantine_rows = read_table_rows(tables)
    assert len(history_rows) == history_df.count() + len(fact_rows)
    assert len(fact_rows) + len(quarantine_rows) == messages_df.distinct().count()
    traffic.load(messages_df, tables)
    assert read_table_rows(tables) == [fact_rows, history_rows, quarantine_rows]


def test_load_can_be_retried_after_history_write_failure(spark, tables, monkeypatch):
    def fail_append(rows, among, hit_date):
        raise OSError("the store is down")

    messages_df = make_df(
        spark, "hit_messages", messages(line(at_minute(1)), line(at_minute(2)))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables.history, "append_missing", fail_append)
        traffic.load(messages_df, tables)
    traffic.load(messages_df, tables)
    assert_rows_equal(
        tables.facts.read().select("msg_id", *FLAGS), [(1, 1, 1, 1, 1), (2, 0, 0, 0, 0)]
    )
    assert tables.history.read().count() == 2


def test_load_cleans_up_only_its_own_intermediate_files(spark, tables):
    shared_dir = Folder(spark, get_shared_dir(spark))
    entries_before = shared_dir.names("*")
    traffic.load(make_df(spark, "hit_messages", messages(line(at_minute(1)))), tables)
    assert shared_dir.names("*") == entries_before
    assert tables.facts.read().count() == 1


def test_ids_from_invalid_and_expired_rows_are_not_flagged_as_new(spark, tables):
    history_rows = [
        make_stored_row("0", stored_ms=at_minute(0)),
        make_stored_row(at_minute(-9000), uvid=make_visitor_id(2), cip="192.0.2.2"),
    ]
    store.import_rows(make_df(spark, "hit_history", history_rows), tables.history)
    store.expire_rows(
        tables.history.read(), at_minute(-1), tables.history, tables.expired_ids
    )
    lines = [
        line(at_minute(n), uvid=make_visitor_id(n), ssid=session(n), cip=f"192.0.2.{n}")
        for n in (1, 2, 3)
    ]
    traffic.load(make_df(spark, "hit_messages", messages(*lines)), tables)
    assert_rows_equal(
        tables.facts.read().select("msg_id", *FLAGS),
        [(1, 1, 1, 0, 0), (2, 1, 1, 0, 0), (3, 1, 1, 1, 1)],
    )


def test_local_period_includes_hits_from_previous_utc_date(spark, tables):
    store.import_rows(
        make_df(spark, "hit_history", [make_stored_row(at_minute(-60))]), tables.history
    )
    traffic.load(
        make_df(spark, "hit_messages", messages(line(at_minute(60)))),
        tables,
        CountingRules(zone="Asia/Tokyo"),
    )
    assert_rows_equal(tables.facts.read().select("uv", "vv"), [(0, 0)])


def test_backfill_replaces_facts_without_duplicating_quarantine_rows(spark, tables):
    for archive in (
        messages("?", line(at_minute(1)), line(at_minute(2))),
        messages("?", line(at_minute(1))),
    ):
        traffic.backfill(
            make_df(spark, "hit_messages", archive), tables.facts, tables.quarantine
        )
    assert_rows_equal(
        tables.facts.read(),
        [
            (
                f"{at_minute(1)}_{make_visitor_id(1)}_{session(1)}_2",
                2,
                at_minute(1),
                1,
                1,
                1,
                1,
                1,
            )
        ],
    )
    assert tables.quarantine.read().count() == 1


def test_rebuild_uses_ingestion_order_and_is_idempotent(spark, tmp_path):
    rows = [
        make_stored_row(at_minute(9), at_minute(10), "b"),
        make_stored_row(at_minute(8), at_minute(10), "a"),
        make_stored_row(at_minute(1), at_minute(11), "0"),
        make_stored_row(at_minute(0), cip=None),
    ]
    fact_table = FolderTable(spark, str(tmp_path), layouts.FACTS)
    for _ in range(2):
        traffic.rebuild(make_df(spark, "hit_history", rows), fact_table)
    assert_rows_equal(
        fact_table.read().select("row_key", "uv", "newcust"),
        [("a", 1, 1), ("b", 0, 0), ("0", 1, 0)],
    )


def test_in_place_rebuild_repairs_facts_and_supports_subsequent_loads(spark, tables):
    # The stored row's key has a suffix that looks like a message ID.
    store.import_rows(
        make_df(
            spark,
            "hit_history",
            [make_stored_row(at_minute(0), row_key=f"{at_minute(0)}_a_b_2")],
        ),
        tables.history,
    )
    messages_df = make_df(
        spark,
        "hit_messages",
        messages(
            *[line(at_minute(n), uvid=make_visitor_id(n % 3)) for n in range(1, 7)], "?"
        ),
    )
    traffic.load(messages_df, tables)
    expected = to_sorted_rows(tables.facts.read())
    facts_df = tables.facts.read()
    tables.facts.replace(
        facts_df.where("msg_id > 1").union(facts_df.where("msg_id = 2"))
    )

    def find_delivery_errors():
        return audit_delivery(messages_df, tables).where(
            "fact_rows <> history_rows OR fact_rows + quarantine_rows <> 1"
        )

    assert_rows_equal(
        find_delivery_errors().select("msg_id", "fact_rows", "history_rows"),
        [(1, 0, 1), (2, 2, 1)],
    )
    traffic.rebuild(tables.history.read(), tables.facts)
    traffic.load(messages_df, tables)
    assert find_delivery_errors().isEmpty()
    assert_rows_equal(tables.facts.read().where("row_key NOT LIKE '%a_b%'"), expected)


def test_load_reads_only_registry_and_affected_date_partitions(spark, tables, tmp_path):
    store.import_rows(
        make_df(
            spark,
            "hit_history",
            [make_stored_row(at_minute(-30 * 1440), uvid=make_visitor_id(9))],
        ),
        tables.history,
    )
    traffic.load(make_df(spark, "hit_messages", messages(line(at_minute(1)))), tables)
    for file in tmp_path.glob("history/*/rows/hit_date=2023-*/**/*.parquet"):
        file.write_bytes(b"corrupted on purpose, so that reading it would fail")
    message_rows = messages(
        *[
            line(at_minute(2), uvid=make_visitor_id(visitor_num))
            for visitor_num in (9, 1, 5)
        ],
        first_id=2,
    )
    traffic.load(make_df(spark, "hit_messages", message_rows), tables)
    assert_rows_equal(
        tables.facts.read().select("msg_id", "uv", "newcust"),
        [(1, 1, 1), (2, 1, 0), (3, 0, 0), (4, 1, 1)],
    )
