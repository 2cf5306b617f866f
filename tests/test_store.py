"""Tests for the hit store and its auxiliary tables. The malformed bytes used here are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from footfall.functions.clock import HOUR_MS
from footfall.jobs import known_ids, store
from footfall.operators.cells import QUALIFIERS, decode_puts
from footfall.operators.history import column_lookup, range_scan, filter_trailing_window
from footfall.plans.store import history_decode_puts, history_merge_puts
from footfall.sinks import FolderTable, layouts
from footfall.sources.tables import CELLS
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.conftest import settings
from tests.made_up import (
    MIDNIGHT_MS,
    arrow,
    at_minute,
    make_df,
    line,
    make_message,
    messages,
    make_stored_row,
    make_visitor_id,
)


@pytest.fixture
def history(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "history"), layouts.HISTORY)


def make_put(put_id, row_key, minutes, *cells):
    cell_records = [
        dict(zip(("qualifier", "cell_value", "col_family"), (*cell, "cf1")))
        for cell in cells
    ]
    return {
        "put_id": put_id,
        "row_key": row_key,
        "written_at": at_minute(minutes) * 1000,
        "cells": cell_records,
    }


def read_rows(data_dir, table_name, time_column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    timestamps_ms = [
        us / 1000 if us % 1000 else us // 1000
        for us in table[time_column].cast("int64").to_pylist()
    ]
    return [
        {**row, time_column: ms} for row, ms in zip(table.to_pylist(), timestamps_ms)
    ]


def replay_puts(data_dir):
    """Replay puts in chronological order and return ``{row_key: {column: (timestamp, value)}}``."""
    column_by_qualifier = {
        qualifier: column for column, qualifier in QUALIFIERS.items()
    }
    rows = {}
    puts = read_rows(data_dir, "history_puts", "written_at")
    for put in sorted(puts, key=lambda p: (p["written_at"], p["put_id"])):
        for cell in filter(None, put["cells"] or []):
            if (
                cell["col_family"] == "cf1"
                and cell["qualifier"] in column_by_qualifier
                and cell["cell_value"] is not None
            ):
                version = (
                    put["written_at"],
                    cell["cell_value"].decode(errors="replace"),
                )
                rows.setdefault(put["row_key"], {})[
                    column_by_qualifier[cell["qualifier"]]
                ] = version
    return rows


def test_decode_puts_matches_sequential_replay(spark, medium_dir):
    expected = [
        (
            key,
            *[cells.get(column, (0, None))[1] for column in CELLS],
            max(cells.values())[0],
        )
        for key, cells in replay_puts(medium_dir).items()
    ]
    assert_rows_equal(history_decode_puts(spark, medium_dir), expected)


def test_merge_puts_matches_sequential_replay(spark, small_dir):
    existing_rows = {
        row["row_key"]: row for row in read_rows(small_dir, "hit_history", "stored_at")
    }
    cells_by_key = replay_puts(small_dir)
    expected = []
    for key in existing_rows.keys() | cells_by_key.keys():
        existing, cells = existing_rows.get(key, {}), cells_by_key.get(key, {})
        updates = {
            column: value
            for column, (ts, value) in cells.items()
            if existing.get(column) is None or ts >= existing["stored_at"]
        }
        merged = {**existing, **updates}
        outcome = (
            "inserted"
            if not existing
            else "unchanged" if merged == existing else "updated"
        )
        stored_at = max(
            [existing.get("stored_at", 0), *[ts for ts, _ in cells.values()]]
        )
        expected.append(
            (key, *[merged.get(column) for column in CELLS], stored_at, outcome)
        )
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_rows_equal(history_merge_puts(spark, small_dir), expected)


def test_cell_versions_are_ranked_by_timestamp_then_put_id_then_position(spark):
    puts = [
        make_put(9, "k", 1, ("url", b"older"), ("cip", b"a\xffb")),
        make_put(1, "k", 2, ("url", b"newer"), ("urlname", b"lower id")),
        make_put(
            2, "k", 2, ("urlname", b"first"), ("urlname", b""), ("uvid", b"wrong case")
        ),
        make_put(3, "k", 3, ("url", None), ("ssid", b"other family", "cf2")),
        make_put(4, "nothing counts", 3),
        {**make_put(5, "no list", 3), "cells": None},
        {**make_put(6, "null cell", 3), "cells": [None]},
    ]
    decoded_df = decode_puts(make_df(spark, "history_puts", puts))
    assert_rows_equal(
        decoded_df, [("k", "newer", "", None, None, None, None, "a�b", at_minute(2))]
    )


def test_merge_puts_is_idempotent_and_moves_row_to_new_date_partition(spark, history):
    store.import_rows(
        make_df(
            spark, "hit_history", [make_stored_row(at_minute(5), row_key="k", url=None)]
        ),
        history,
    )
    next_day = str(at_minute(1500)).encode()
    puts = [
        make_put(1, "k", 4, ("url", b"gap"), ("cip", b"stale")),
        make_put(2, "k", 6, ("sstime", next_day)),
    ]
    puts_df = make_df(spark, "history_puts", puts)
    for outcome in ("updated", "unchanged"):
        assert_rows_equal(
            store.merge_puts(puts_df, history).select("outcome"), [(outcome,)]
        )
        assert_rows_equal(
            history.read().select("url", "cip", "stored_at"),
            [("gap", "192.0.2.1", at_minute(6))],
        )
    assert filter_trailing_window(history.read(), at_minute(60), HOUR_MS).count() == 0
    assert filter_trailing_window(history.read(), at_minute(1501), HOUR_MS).count() == 1


def test_range_scan_filters_on_row_key_only(spark):
    keys = [
        f"{MIDNIGHT_MS - 1}_x",
        f"{MIDNIGHT_MS}_x",
        f"{at_minute(1)}_y",
        f"{at_minute(1)}000_x",
        f"{at_minute(2)}_x",
    ]
    history_df = make_df(
        spark, "hit_history", [make_stored_row(None, row_key=key) for key in keys]
    )
    assert_rows_equal(
        range_scan(history_df, at_minute(2), "_x").select("row_key"),
        [(keys[1],), (keys[3],)],
    )
    assert range_scan(history_df, MIDNIGHT_MS, "").count() == 0


def test_lookup_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="agent"):
        column_lookup(make_df(spark, "hit_history", []), "agent", "x")


def test_repeated_import_quarantines_invalid_rows_once(spark, history, tmp_path):
    export_df = make_df(
        spark,
        "hit_history",
        [
            make_stored_row(at_minute(0)),
            make_stored_row(None),
            make_stored_row("0"),
            make_stored_row(at_minute(0), ssid=None),
        ],
    )
    invalid_table = FolderTable(spark, str(tmp_path / "aside"), layouts.INVALID_HISTORY)
    for _ in range(2):
        store.import_hits(export_df, history, invalid_table)
    assert (history.read().count(), invalid_table.read().count()) == (1, 3)
    assert [path.name for path in tmp_path.glob("history/*/rows/hit_date=*")] == [
        "hit_date=2024-01-02"
    ]


def test_quarantine_malformed_is_idempotent(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), layouts.QUARANTINE)
    for _ in range(2):
        store.quarantine_malformed(
            make_df(spark, "hit_messages", messages(None, line(at_minute(0)), "?")),
            table,
        )
    assert_rows_equal(table.read().select("msg_id"), [(1,), (3,)])


def test_deduplicate_resends_drops_no_rows_on_second_pass(spark, history, tmp_path):
    copy_counts_table = FolderTable(
        spark, str(tmp_path / "counted"), layouts.HISTORY_WITH_COPIES
    )
    rows = [
        make_stored_row(at_minute(0), at_minute(2), "a", url=None),
        make_stored_row(at_minute(0), at_minute(1), "b", url=None),
        make_stored_row(at_minute(0), at_minute(3), "c", url=""),
    ]
    store.import_rows(make_df(spark, "hit_history", rows), history)
    for expected in ([("b", 2), ("c", 1)], [("b", 1), ("c", 1)]):
        store.deduplicate_resends(history.read(), copy_counts_table)
        store.deduplicate_resends(history.read(), history)
        assert_rows_equal(
            copy_counts_table.read().select("row_key", "copies"), expected
        )
    assert_rows_equal(
        history.read().drop("hit_date"),
        to_sorted_rows(make_df(spark, "hit_history", rows[1:])),
    )


def test_expire_rows_is_idempotent(spark, history, tmp_path):
    rows = [
        make_stored_row(at_minute(1), cip="gone"),
        make_stored_row(at_minute(2), cip="gone", uvid=None),
        make_stored_row(at_minute(0), at_minute(10), "kept"),
    ]
    store.import_rows(make_df(spark, "hit_history", rows), history)
    expired_ids = FolderTable(spark, str(tmp_path / "expired"), layouts.EXPIRED_IDS)
    for _ in range(2):
        store.expire_rows(history.read(), at_minute(10), history, expired_ids)
        assert_rows_equal(history.read().select("row_key"), [("kept",)])
        assert_rows_equal(expired_ids.read(), [("cip", "gone", 2, at_minute(2))])


@pytest.mark.parametrize(
    "parts",
    [[(0, 2), (0, 3), (0, 3)], [(2, 3), (0, 2), (1, 3)]],
    ids=["in order", "reversed"],
)
def test_registry_does_not_double_count_overlapping_merges(spark, tmp_path, parts):
    registry = FolderTable(spark, str(tmp_path), layouts.REGISTRY)
    known_ids.build_registry(
        make_df(spark, "hit_history", [make_stored_row("0", at_minute(5))]), registry
    )
    message_rows = [
        make_message(
            n, line(at_minute(0), uvid=make_visitor_id(visitor_num)), at_minute(n)
        )
        for n, visitor_num in ((1, 1), (7, 2), (8, 2))
    ]
    for start, end in parts:
        known_ids.merge_into_registry(
            make_df(spark, "hit_messages", message_rows[start:end]), registry
        )
    visitors_df = (
        known_ids.read_registered_ids(registry)
        .where("id_kind = 'uvid'")
        .drop("id_kind")
    )
    assert_rows_equal(
        visitors_df,
        [
            (make_visitor_id(1), at_minute(1), at_minute(5), 2, 0),
            (make_visitor_id(2), at_minute(7), at_minute(8), 2, 1),
        ],
    )


def test_registry_records_merged_messages_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(known_ids, "_MESSAGES_PER_TASK", 100, raising=False)
    registry = FolderTable(spark, str(tmp_path), layouts.REGISTRY)
    messages_df = make_df(
        spark,
        "hit_messages",
        [make_message(1000 * n, line(at_minute(0))) for n in range(1000)],
    )
    for _ in range(2):
        known_ids.merge_into_registry(messages_df, registry)
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*/changes/*/*.parquet")
    ]
    assert sum(rows_per_task) == 1002 and max(rows_per_task) < 200
    assert_rows_equal(
        known_ids.read_registered_ids(registry).select("id_kind", "hits"),
        [("uvid", 1000), ("cip", 1000)],
    )


def test_import_distributes_outlier_dates_across_tasks(spark, history, tmp_path):
    rows = [
        make_stored_row(at_minute(1440 * day + n))
        for day in range(8)
        for n in range(200)
    ]
    outlier_rows = [make_stored_row(at_minute(-1440 * day)) for day in range(10, 130)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.import_rows(make_df(spark, "hit_history", rows + outlier_rows), history)
    files_per_task = Counter(
        file.name.split("-")[1]
        for file in tmp_path.glob("history/*/rows/hit_date=2023-*/**/*.parquet")
    )
    assert (
        files_per_task.total() == len(outlier_rows)
        and max(files_per_task.values()) < len(outlier_rows) / 2
    )
    assert_rows_equal(
        history.read().select("row_key"),
        [(row["row_key"],) for row in rows + outlier_rows],
    )


def test_import_shuffles_only_sparse_dates_and_compresses_files(
    spark, history, tmp_path
):
    batches = [
        [make_stored_row(MIDNIGHT_MS + 2 * n + batch_index) for n in range(10_000)]
        + [make_stored_row(at_minute(-1 - batch_index))]
        for batch_index in range(2)
    ]
    for file_index, rows in enumerate(batches):
        pq.write_table(
            arrow("hit_history", rows), tmp_path / f"export-{file_index}.parquet"
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        store.import_rows(
            spark.read.parquet(*map(str, tmp_path.glob("export-*"))), history
        )
    dense_date_files, sparse_date_files = (
        list(tmp_path.glob(f"history/*/rows/hit_date=2024-01-0{day}/**/*.parquet"))
        for day in (2, 1)
    )
    keys = [[row["row_key"] for row in rows] for rows in batches]
    assert sorted(
        pq.ParquetFile(file).read()["row_key"].to_pylist() for file in dense_date_files
    ) == [keys[0][:-1], keys[1][:-1]]
    assert [
        pq.ParquetFile(file).read()["row_key"].to_pylist() for file in sparse_date_files
    ] == [[keys[1][-1], keys[0][-1]]]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in dense_date_files
    } == {"ZSTD"}
