"""Tests for output tables. SQL tables use an in-memory Derby database embedded in the Spark JVM."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    raise_error,
    timestamp_millis,
    when,
)

from footfall.folders import Folder
from footfall.sinks import (
    FolderTable,
    Layout,
    folder,
    layouts,
    loads,
    open_facts,
    open_table,
)
from footfall.sinks.follower import IncrementalConsumer
from tests.compare import assert_rows_equal
from tests.conftest import settings

LAYOUT = Layout(
    "id bigint, day int, date timestamp", key=("id",), partition_by=("day",)
)


def make_derby_table_url(table_name="facts"):
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true#{table_name}"


def create_legacy_fact_table(spark):
    """Simulate a site's manually created, pre-migration fact table, with no key and one existing row."""
    location = make_derby_table_url()
    open_table(spark, location, LAYOUT)._transaction(
        "CREATE TABLE facts (date TIMESTAMP, pv INT, uv INT, vv INT, newip INT, newcust INT)",
        "INSERT INTO facts VALUES ('2020-01-01 00:00:00', 1, 0, 0, 0, 0)",
    )
    return open_facts(spark, location)


def rows(spark, *id_day_pairs):
    return spark.createDataFrame(list(id_day_pairs), "id bigint, day int").withColumn(
        "date", timestamp_millis("id")
    )


def read_id_and_day(table):
    return table.read().select("id", "day")


@pytest.fixture(params=["folder", "sql"])
def table(request, spark, tmp_path):
    return open_table(
        spark,
        (
            str(tmp_path / "table")
            if request.param == "folder"
            else make_derby_table_url()
        ),
        LAYOUT,
    )


@pytest.fixture
def files(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "table"), LAYOUT)


def test_new_table_is_empty(table):
    assert table.read().columns == LAYOUT.columns
    assert_rows_equal(table.read(), [])


def test_append_is_idempotent_per_load_id(spark, table):
    for _ in range(2):
        table.append(rows(spark, (1, 1), (2, None)), "first")
    table.append(rows(spark, (3, 1)), "second")
    assert_rows_equal(table.read(), [(1, 1, 1), (2, None, 2), (3, 1, 3)])


def test_append_missing_skips_existing_keys(spark, table):
    table.append_missing(rows(spark, (1, 1), (2, 1)))
    table.append_missing(rows(spark, (2, 9), (3, 9)))
    table.append_missing(rows(spark))
    assert_rows_equal(read_id_and_day(table), [(1, 1), (2, 1), (3, 9)])


def test_upsert_keeps_latest_row_across_partitions(spark, table):
    table.append(rows(spark, (1, 1), (2, 1)))
    table.upsert(rows(spark, (2, 2), (3, 2)), "z")
    table.upsert(rows(spark, (3, 3)), "a")
    assert_rows_equal(read_id_and_day(table), [(1, 1), (2, 2), (3, 3)])
    assert_rows_equal(read_id_and_day(table).where("day <= 2"), [(1, 1), (2, 2)])


def test_replace_accepts_rows_read_from_same_table(spark, table):
    table.append(rows(spark, (1, 1), (2, 2)))
    table.replace(table.read().where("id > 1"))
    assert_rows_equal(read_id_and_day(table), [(2, 2)])
    table.replace(rows(spark))
    assert_rows_equal(read_id_and_day(table), [])


@pytest.mark.parametrize("write", ["append", "upsert", "replace"])
def test_partial_write_failure_raises_and_leaves_table_unchanged(spark, table, write):
    table.append(rows(spark, (0, 0)))
    day_expr = when(col("id") == 99, raise_error("the disk is full")).otherwise(1)
    failing_df = spark.range(1, 100, numPartitions=4).withColumns(
        {"day": day_expr, "date": timestamp_millis("id")}
    )
    with pytest.raises(Exception, match="the disk is full"):
        getattr(table, write)(failing_df)
    assert_rows_equal(read_id_and_day(table), [(0, 0)])


def test_hot_partition_is_split_across_tasks_by_key_range(spark, files):
    single_day_df = spark.range(8000).selectExpr(
        "id", "1 AS day", "timestamp_millis(id) AS date"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files.append(single_day_df)
    file_stats = (
        files.read()
        .groupBy(input_file_name())
        .agg(count("*"), F.max("id") - F.min("id") + 1)
        .collect()
    )
    assert len(file_stats) == 8 and all(
        row_count == key_span < 2000 for _, row_count, key_span in file_stats
    )


def test_upsert_can_delete_keys(spark, files):
    files.append(rows(spark, (1, 1)))
    files.upsert(rows(spark, (2, 1), (3, 1)))
    files.upsert(rows(spark, (4, 1)), delete=rows(spark, (1, 1), (2, 1)))
    assert_rows_equal(read_id_and_day(files), [(3, 1), (4, 1)])


def test_compacting_pending_changes_retains_load_ids(
    spark, files, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder, "MAX_PENDING_CHANGES", 2)
    for day in (1, 2, 3, 1):
        files.upsert(rows(spark, (0, day), (day, day)), f"day{day}")
    assert_rows_equal(read_id_and_day(files), [(0, 3), (1, 1), (2, 2), (3, 3)])
    assert (tmp_path / "table" / "version=000002").exists()


def test_small_upserts_do_not_rewrite_large_table(spark, files, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "MAX_PENDING_CHANGES", 1)
    files.append(rows(spark, *[(row_id, 1) for row_id in range(5000)]))
    for day in (2, 3):
        files.upsert(rows(spark, (0, day)))
    assert_rows_equal(read_id_and_day(files).where("id = 0"), [(0, 3)])
    assert not (tmp_path / "table" / "version=000002").exists()


def test_replace_preserves_existing_files_and_reader_snapshots(spark, files, tmp_path):
    files.append(rows(spark, (1, 1)))
    (tmp_path / "table" / "notes.txt").write_text("someone else's")
    snapshot_df = read_id_and_day(files)
    original_paths = set(tmp_path.rglob("*"))
    files.replace(rows(spark, (2, 2)))
    assert original_paths <= set(tmp_path.rglob("*"))
    assert_rows_equal(snapshot_df, [(1, 1)])


def test_sql_table_deduplicates_rows_from_task_retries(spark):
    table = open_table(spark, make_derby_table_url(), LAYOUT)
    table.append(rows(spark, (1, 1), (1, 1)))
    assert_rows_equal(read_id_and_day(table), [(1, 1)])


def test_new_sql_table_rejects_duplicate_keys(spark):
    table = open_table(spark, make_derby_table_url(), LAYOUT)
    with pytest.raises(Exception, match="unique"):
        table.replace(rows(spark, (1, 1), (1, 2)))
    assert_rows_equal(read_id_and_day(table), [])


@pytest.mark.parametrize(
    "location", ["jdbc:derby:memory:x", "jdbc:derby:memory:x#facts; DROP TABLE facts"]
)
def test_sql_location_requires_valid_table_name(spark, location):
    with pytest.raises(ValueError):
        open_table(spark, location, LAYOUT)


def test_table_rejects_mismatched_layout(spark, table):
    table.append(rows(spark, (1, 1)))
    location = (
        table.root.path
        if isinstance(table, FolderTable)
        else f"{table.url}#{table.name}"
    )
    mismatched_table = open_table(
        spark, location, Layout("id bigint, day int", key=("id",))
    )
    for operation in (
        mismatched_table.read,
        lambda: mismatched_table.append(rows(spark, (2, 2))),
        lambda: mismatched_table.replace(rows(spark, (2, 2))),
    ):
        with pytest.raises(ValueError, match="another layout"):
            operation()


def test_keyless_sql_table_skips_replayed_batch_and_keeps_identical_facts(spark):
    table = create_legacy_fact_table(spark)
    identical_facts_df = (
        spark.range(3)
        .selectExpr("timestamp_millis(1001)", *"11111")
        .toDF(*table.layout.columns)
    )
    for load_id in ("first", "first", "second"):
        table.append(identical_facts_df, load_id)
    assert (
        table.layout is layouts.KEYLESS_FACTS
        and len(table.spelling) == 6
        and table.read().count() == 7
    )
    assert_rows_equal(table.read().where("uv = 1"), [(1001, 1, 1, 1, 1, 1)] * 6)


def test_read_lists_only_requested_partitions(spark, files, monkeypatch):
    files.append(rows(spark, (1, 1), (2, 2), (3, None)))
    files.upsert(rows(spark, (4, 1), (5, 2)))
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_paths.extend(original_names(*args))
        or original_names(*args),
    )
    assert_rows_equal(files.read(day=[1, None]).select("id"), [(1,), (3,), (4,)])
    assert_rows_equal(files.read(day=[]), [])
    assert not [path for path in listed_paths if "day=2" in path]


def test_partially_written_load_is_not_visible_until_retried(spark, files, monkeypatch):
    def fail_on_second_partition(parent, src, dst):
        if "day=2" in dst:
            raise OSError("the machine is gone")
        original_rename(parent, src, dst)

    original_rename = Folder.rename
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", fail_on_second_partition)
        files.append(rows(spark, (1, 1), (2, 2)), "load")
    assert_rows_equal(read_id_and_day(files), [])
    files.append(rows(spark, (1, 1), (2, 2)), "load")
    assert_rows_equal(read_id_and_day(files), [(1, 1), (2, 2)])


def test_incremental_consumer_reads_all_rows_after_auto_compaction(
    spark, files, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder, "LOADS_PER_MERGE", 3)
    for row_id in range(12):
        files.append(rows(spark, (row_id, 1)), f"load{row_id}")
    assert_rows_equal(read_id_and_day(files), [(row_id, 1) for row_id in range(12)])
    assert (
        len(files.read().inputFiles()) <= 2
        and len(list(tmp_path.glob("table/*/rows/day=1/*"))) <= 6
    )
    consumer = IncrementalConsumer(files, Folder(spark, str(tmp_path / "progress")))
    assert_rows_equal(
        files.read_written(consumer.news()).select("id"),
        [(row_id,) for row_id in range(12)],
    )
    consumer.take(consumer.news())
    files.append(rows(spark, (12, 1)))
    resumed_consumer = IncrementalConsumer(
        files, Folder(spark, str(tmp_path / "progress"))
    )
    assert_rows_equal(files.read_written(resumed_consumer.news()).select("id"), [(12,)])


def test_compaction_supersedes_but_never_deletes_files_from_previous_run(
    spark, files, tmp_path, monkeypatch
):
    files.append(rows(spark, (1, 1)), "old")
    monkeypatch.setattr(loads, "_own_paths", set())
    for row_id in (2, 3):
        files.append(rows(spark, (row_id, 1)))
        files.merge(files.scattered())
        assert [path.rpartition("/")[2] for path in files.sweep()] == ["load=old"]
    assert_rows_equal(read_id_and_day(files), [(1, 1), (2, 1), (3, 1)])
    assert {path.name for path in tmp_path.glob("table/*/rows/day=1/*")} == {
        "load=old",
        "load=merged-000002",
    }


def test_conflicting_compaction_of_same_loads_is_rejected(spark, files):
    files.append(rows(spark, (1, 1)))
    compaction_candidates = files.scattered()
    files.merge(compaction_candidates)
    with pytest.raises(OSError, match="meanwhile"):
        files.merge(compaction_candidates)
    assert_rows_equal(read_id_and_day(files), [(1, 1)])
