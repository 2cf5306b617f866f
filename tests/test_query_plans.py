"""Check the operators' physical plans: scans are pruned, with no Cartesian products or Python UDFs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from footfall.functions.clock import HOUR_MS
from footfall.jobs.store import import_rows
from footfall.operators.history import column_lookup, range_scan, filter_trailing_window
from footfall.plans import feed, navigation, sessions, traffic
from footfall.sinks import FolderTable, layouts
from footfall.sources.history import read_hits, read_hit_history
from footfall.workspace import get_shared_dir
from tests.made_up import MIDNIGHT_MS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_details(plan, label):
    return " ".join(re.findall(rf"{label}: (.*)", plan))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_trailing_window_prunes_partitions_and_pushes_down_bounds(
    spark, tiny_dir, tmp_path, plan_of
):
    table = FolderTable(spark, str(tmp_path), layouts.HISTORY)
    import_rows(read_hit_history(spark, tiny_dir), table)
    plan = plan_of(
        filter_trailing_window(table.read(), "2024-03-09 01:00", 5 * HOUR_MS)
    )
    assert re.search(
        "hit_date.* >= 2024-03-08.*hit_date.* <= 2024-03-09",
        extract_plan_details(plan, "PartitionFilters"),
    )
    assert "GreaterThanOrEqual(sstime,1709928000000)" in extract_plan_details(
        plan, "PushedFilters"
    )
    assert count_shuffles(plan) == 0


def test_scans_and_lookups_push_down_filters_to_parquet(spark, tiny_dir, plan_of):
    history_df = read_hit_history(spark, tiny_dir)
    scan_plan = plan_of(range_scan(history_df, 1709928000000, ""))
    assert "LessThan(row_key,1709928000000)" in extract_plan_details(
        scan_plan, "PushedFilters"
    )
    assert "EqualTo(cip,x)" in extract_plan_details(
        plan_of(column_lookup(history_df, "cip", "x")), "PushedFilters"
    )


def test_raw_line_is_split_once_and_not_shuffled(spark, tiny_dir, plan_of):
    plan = plan_of(feed.parse_hits(spark, tiny_dir))
    assert plan.count("split(line") == 1
    assert "line#" not in re.search(r"\) Exchange\n(.*)", plan)[1]


def test_session_stats_use_one_pruned_scan_and_aggregate_before_each_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(sessions.session_stats(spark, tiny_dir))
    assert (
        extract_plan_details(plan, "ReadSchema")
        == "struct<urlname:string,uvid:string,ssid:string,sstime:string,cip:string>"
    )
    assert (
        len(re.findall(r"Exchange \(\d+\)\n.*Aggregate", plan))
        == count_shuffles(plan)
        == 2
    )


def test_traffic_rollup_uses_no_joins_or_python_udfs(spark, tiny_dir, plan_of):
    assert not re.search(
        "Join|Cartesian|Python|Arrow", plan_of(traffic.traffic_rollup(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "report",
    [feed.arrival_delay_report, navigation.top_session_paths, traffic.traffic_rollup],
)
def test_report_scans_skewed_input_only_twice(
    spark, tiny_dir, as_if_huge, monkeypatch, report
):
    hot_key_columns = {
        "uvid": lit("hot"),
        "ssid": lit("hot"),
        "sstime": MIDNIGHT_MS + col("sstime") % HOUR_MS,
    }
    hits_df = read_hits(spark, tiny_dir).withColumns(hot_key_columns)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        f"{report.__module__}.read_hits",
        lambda *_: hits_df.mapInArrow(count_rows, hits_df.schema),
    )
    report(spark, tiny_dir).collect()
    assert rows_read.value == 2 * hits_df.count()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
