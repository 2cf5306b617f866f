"""Tests for the jobs that write KPI tables to folder and SQL sinks."""

import time

import pytest

from footfall.jobs import kpis
from footfall.sinks import layouts, open_table
from tests.compare import assert_rows_equal
from tests.made_up import at_minute, make_df, session, make_stored_row
from tests.test_sinks import make_derby_table_url

HISTORY = [
    make_stored_row(at_minute(-1)),
    make_stored_row(at_minute(0)),
    make_stored_row(at_minute(10), urlname="/b"),
    make_stored_row(at_minute(30), ssid=session(2)),
    # Two hits on the same page: not a bounce, but the session depth is 1.
    make_stored_row(at_minute(5), ssid=session(3)),
    make_stored_row(at_minute(5), ssid=session(3)),
    make_stored_row(at_minute(300), ssid=session(2)),
    make_stored_row(at_minute(20), ssid=session(4), urlname=None),
]


@pytest.fixture(params=["folder", "sql"])
def location(request, tmp_path):
    return (
        str(tmp_path / "kpis")
        if request.param == "folder"
        else make_derby_table_url("kpis")
    )


def make_schedule(spark, *minutes):
    runs = [
        {"run_id": n, "fired_at": None if m is None else at_minute(m) * 1000 + 999}
        for n, m in enumerate(minutes, 1)
    ]
    return make_df(spark, "kpi_runs", runs)


def test_publish_writes_one_row_per_as_of_time_and_skips_empty_windows(spark, location):
    table = open_table(spark, location, layouts.KPIS)
    for as_of in (at_minute(300), at_minute(300), at_minute(5000), at_minute(301)):
        kpis.publish(make_df(spark, "hit_history", HISTORY), table, as_of)
    assert_rows_equal(
        table.read(),
        [
            (at_minute(300), 1 / 3, 200_000.0, 4 / 3),
            (at_minute(301), 1 / 3, 5_400_000.0, 1.0),
        ],
    )


def test_publish_defaults_to_current_time(spark, tmp_path):
    table = open_table(spark, str(tmp_path), layouts.KPIS)
    kpis.publish(
        make_df(
            spark,
            "hit_history",
            [make_stored_row(int(time.time() - 60) * 1000), *HISTORY],
        ),
        table,
    )
    assert_rows_equal(table.read().drop("stime"), [(1.0, 0.0, 1.0)])


def test_publish_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "taken").write_text("a file, not a folder")
    table = open_table(spark, str(tmp_path / "taken" / "kpis"), layouts.KPIS)
    with pytest.raises(Exception, match="taken"):
        kpis.publish(make_df(spark, "hit_history", HISTORY), table, at_minute(300))


def test_catch_up_inserts_only_missing_runs(spark, location):
    table = open_table(spark, location, layouts.RUN_KPIS)
    kpis.catch_up(
        make_df(spark, "hit_history", [make_stored_row(at_minute(0))]),
        make_schedule(spark, 60),
        table,
    )
    updated_history_df = make_df(
        spark,
        "hit_history",
        [
            make_stored_row(at_minute(0)),
            make_stored_row(at_minute(1)),
            make_stored_row(at_minute(2), stored_ms=at_minute(60)),
        ],
    )
    for _ in range(2):
        kpis.catch_up(
            updated_history_df, make_schedule(spark, 60, 60, None, 9000), table
        )
    assert_rows_equal(
        table.read(),
        [(1, at_minute(60), 1.0, 0.0, 1.0), (2, at_minute(60), 0.0, 60_000.0, 1.0)],
    )


def test_restate_upserts_only_runs_with_late_hits(spark, location):
    table = open_table(spark, location, layouts.RUN_KPIS)
    rows = [
        make_stored_row(at_minute(0)),
        make_stored_row(at_minute(1), stored_ms=at_minute(60)),
        make_stored_row(at_minute(1000), stored_ms=at_minute(5000)),
        make_stored_row(at_minute(2000)),
    ]
    history_df = make_df(spark, "hit_history", rows)
    runs_df = make_schedule(spark, 60, 1060, 2060)
    kpis.catch_up(history_df, runs_df, table)
    assert_rows_equal(table.read().select("run_id", "br"), [(1, 1.0), (3, 1.0)])
    for _ in range(2):
        assert_rows_equal(
            kpis.restate(history_df, runs_df, table).select("run_id", "late_hits"),
            [(1, 1), (2, 1)],
        )
        assert_rows_equal(
            table.read().select("run_id", "br"), [(1, 0.0), (2, 1.0), (3, 1.0)]
        )


def test_backfill_overwrites_only_recomputed_hours(spark, location):
    table = open_table(spark, location, layouts.WINDOW_KPIS)
    kpis.backfill(make_df(spark, "hit_history", [make_stored_row(at_minute(0))]), table)
    kpis.backfill(
        make_df(
            spark,
            "hit_history",
            [make_stored_row(at_minute(60)), make_stored_row(at_minute(61))],
        ),
        table,
    )
    assert_rows_equal(
        table.read().select("stime", "br"),
        [(at_minute(60), 1.0), *[(at_minute(60 * hour), 0.0) for hour in range(2, 7)]],
    )
