"""Tests for compaction, fact reconciliation, visitor erasure and cell export."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit, struct, timestamp_millis, unix_millis

from footfall.folders import Folder
from footfall.jobs import store, traffic, upkeep
from footfall.jobs.traffic import TrafficTables
from footfall.operators.cells import decode_puts
from footfall.operators.history import range_scan
from footfall.sinks import FolderTable, layouts
from footfall.sources.history import read_key_range, read_hit_history
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.made_up import at_minute, make_df, session, make_stored_row, make_visitor_id
from tests.test_sinks import create_legacy_fact_table

MINUTES_PER_DAY = 1440


@pytest.fixture
def tables(spark, tmp_path):
    return TrafficTables.under(spark, str(tmp_path))


def load(spark, tables, *minutes):
    store.import_rows(
        make_df(
            spark,
            "hit_history",
            [make_stored_row(at_minute(minute)) for minute in minutes],
        ),
        tables.history,
    )


def list_parquet_files(root_dir, path_substring=""):
    return {path for path in root_dir.rglob("*.parquet") if path_substring in str(path)}


def test_compaction_preserves_concurrent_writes_and_skips_later_dates(
    spark, tables, tmp_path
):
    for minute in range(3):
        load(
            spark,
            tables,
            minute,
            MINUTES_PER_DAY + minute,
            2 * MINUTES_PER_DAY + minute,
        )
    cutoff_date_files = list_parquet_files(tmp_path, "2024-01-04")
    assert (
        upkeep.compact_dates(
            tables.history, date(2024, 1, 4), meanwhile=lambda: load(spark, tables, 9)
        )
        == []
    )
    assert (
        tables.history.read().count() == 10
        and list_parquet_files(tmp_path, "2024-01-04") == cutoff_date_files
    )
    compacted_files = list_parquet_files(tmp_path, "2024-01-03")
    assert (len(list_parquet_files(tmp_path, "2024-01-02")), len(compacted_files)) == (
        2,
        1,
    )

    upkeep.compact_dates(tables.history, date(2024, 1, 4))
    assert (
        len(list_parquet_files(tmp_path, "2024-01-02")) == 1
        and list_parquet_files(tmp_path, "2024-01-03") == compacted_files
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tables, monkeypatch
):
    def fail_on_second_partition(parent, src, dst):
        if "2024-01-03" in dst:
            raise OSError("the machine is gone")
        original_rename(parent, src, dst)

    for minute in range(2):
        load(spark, tables, minute, MINUTES_PER_DAY + minute)
    original_rename = Folder.rename
    rows_before = to_sorted_rows(tables.history.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", fail_on_second_partition)
        upkeep.compact_dates(tables.history, date(2025, 1, 1))
    assert_rows_equal(tables.history.read(), rows_before)


def test_key_range_scan_prunes_partitions_and_finds_rows_with_mismatched_timestamps(
    spark, tables
):
    keys = [
        f"{at_minute(10)}_a",
        f"{at_minute(11)}_b",
        f"{at_minute(12)}_c",
        str(at_minute(13))[:11],
    ]
    rows = [
        make_stored_row(ts, row_key=key)
        for ts, key in zip(
            (at_minute(10), at_minute(90 * MINUTES_PER_DAY), None, at_minute(13)), keys
        )
    ]
    store.import_rows(
        make_df(
            spark,
            "hit_history",
            [
                *rows,
                make_stored_row(at_minute(MINUTES_PER_DAY)),
                make_stored_row(at_minute(90 * MINUTES_PER_DAY)),
            ],
        ),
        tables.history,
    )
    pruned_df = read_key_range(
        spark, tables.history.root.path, at_minute(60), 60 * 60_000
    )
    assert len(pruned_df.inputFiles()) == 4
    assert_rows_equal(
        range_scan(pruned_df, at_minute(60), "").select("row_key"),
        [(key,) for key in keys],
    )


@pytest.mark.parametrize("kind", ["folder", "sql"])
def test_reconciliation_rewrites_only_mismatched_days_and_is_idempotent(
    spark, tmp_path, kind
):
    folder_table = FolderTable(spark, str(tmp_path / "facts"), layouts.KEYLESS_FACTS)
    fact_table = create_legacy_fact_table(spark) if kind == "sql" else folder_table
    audit_table = FolderTable(spark, str(tmp_path / "audit"), layouts.FACT_DIFFERENCES)
    history_df = make_df(
        spark,
        "hit_history",
        [
            make_stored_row(at_minute(minute))
            for minute in (1, 2, 2, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY)
        ],
    )
    expected_df = traffic.build_history_facts(history_df).select(
        fact_table.layout.columns
    )
    date_ms = unix_millis("date")
    # Simulate corruption: duplicate the first day, drop the third, and add an orphan fact on a day with no hits.
    orphan_df = expected_df.where(date_ms == at_minute(MINUTES_PER_DAY)).withColumn(
        "date", timestamp_millis(lit(at_minute(5 * MINUTES_PER_DAY)))
    )
    fact_table.replace(
        expected_df.where(date_ms < at_minute(2 * MINUTES_PER_DAY))
        .union(expected_df.where(date_ms < at_minute(MINUTES_PER_DAY)))
        .union(orphan_df)
    )
    valid_day_files = list_parquet_files(tmp_path, "2024-01-03")

    mismatches_df = upkeep.reconcile_facts(history_df, fact_table, audit_table).select(
        "date", "due_rows", "stored_rows"
    )
    assert_rows_equal(
        mismatches_df,
        [
            (at_minute(1), 1, 2),
            (at_minute(2), 2, 4),
            (at_minute(2 * MINUTES_PER_DAY), 1, 0),
            (at_minute(5 * MINUTES_PER_DAY), 0, 1),
        ],
    )
    assert_rows_equal(fact_table.read(), to_sorted_rows(expected_df))
    assert list_parquet_files(tmp_path, "2024-01-03") == valid_day_files

    files = list_parquet_files(tmp_path)
    assert upkeep.reconcile_facts(history_df, fact_table, audit_table).isEmpty()
    assert list_parquet_files(tmp_path) == files and audit_table.read().count() == 4


def test_erasure_deletes_all_copies_corrects_remaining_facts_and_is_idempotent(
    spark, tables, tmp_path
):
    rows = [
        make_stored_row(at_minute(1)),
        make_stored_row("0"),
        make_stored_row(at_minute(2), uvid=make_visitor_id(2)),
        make_stored_row(at_minute(3), uvid=make_visitor_id(3), ssid=session(3)),
    ]
    store.import_rows(
        make_df(
            spark, "hit_history", [*rows, make_stored_row(at_minute(4), uvid=None)]
        ),
        tables.history,
    )
    traffic.rebuild(tables.history.read(), tables.facts)
    tables.known_ids()
    erasure_log = FolderTable(spark, str(tmp_path / "erasures"), layouts.ERASURES)
    requests_df = spark.createDataFrame(
        [(make_visitor_id(1),), (make_visitor_id(1),), (make_visitor_id(9),), (None,)],
        "uvid string",
    )

    assert_rows_equal(
        upkeep.erase_visitors(requests_df, tables.history, tables.facts, erasure_log),
        [(rows[2]["row_key"],)],
    )
    assert_rows_equal(
        tables.facts.read(),
        to_sorted_rows(
            layouts.FACTS.conform(traffic.build_history_facts(tables.history.read()))
        ),
    )
    assert tables.history.read().count() == 3
    files = list_parquet_files(tmp_path)
    assert not any(
        make_visitor_id(1) in str(pq.ParquetFile(file).read().to_pylist())
        for file in files
    )

    assert upkeep.erase_visitors(
        requests_df, tables.history, tables.facts, erasure_log
    ).isEmpty()
    assert list_parquet_files(tmp_path) == files
    assert_rows_equal(erasure_log.read().drop("erased_at"), [(2, 1, 1)])


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_cell_export_writes_sorted_disjoint_files_and_round_trips(
    spark, request, tmp_path, folder
):
    history_df = read_hit_history(spark, request.getfixturevalue(folder))
    export_table = FolderTable(spark, str(tmp_path), layouts.CELL_EXPORT)
    for _ in range(2):
        store.export_cells(history_df, export_table, file_bytes=50_000)
    cells_by_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in sorted(list_parquet_files(tmp_path, "version=000002"))
    ]
    assert len(cells_by_file) > 2 and [
        {cell["file_no"] for cell in file_cells} for file_cells in cells_by_file
    ] == [{n} for n in range(len(cells_by_file))]
    sort_keys = [
        (cell["row_key"].encode(), cell["qualifier"].encode())
        for file_cells in cells_by_file
        for cell in file_cells
    ]
    assert sort_keys == sorted(set(sort_keys))
    assert all(
        prev_cells[-1]["row_key"] != next_cells[0]["row_key"]
        for prev_cells, next_cells in zip(cells_by_file, cells_by_file[1:])
    )

    cells_expr = array(struct("col_family", "qualifier", "cell_value"))
    puts_df = export_table.read().select(
        "row_key", "written_at", lit(0).alias("put_id"), cells_expr.alias("cells")
    )
    assert_rows_equal(
        decode_puts(puts_df),
        to_sorted_rows(history_df.dropna("all", subset=history_df.columns[1:-1])),
    )
