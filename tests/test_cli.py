"""End-to-end CLI tests covering typical site setup and operations workflows."""

import json
from datetime import timedelta

import pytest

from footfall.cli import build_parser, main
from footfall.cli.live import COMMANDS as LIVE_COMMANDS
from footfall.jobs.known_ids import read_registered_ids
from footfall.plans import facts, kpis, live, store
from footfall.plans.catalog import PLANS, parse_plan_parameters
from footfall.plans.feed import REPAIRED_LINES_SQL
from footfall.sinks import FolderTable, layouts, open_table
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.made_up import QueueFeeder, at_minute, line, make_message
from tests.test_sinks import make_derby_table_url


@pytest.fixture
def run(spark):
    def run_command(*argv, **options):
        for name, value in options.items():
            flag = f"--{name.replace('_', '-')}"
            argv += (flag,) if value is True else (flag, str(value))
        main(argv, spark)

    return run_command


def test_import_stream_compact_and_report_end_to_end(spark, run, tiny_dir, tmp_path):
    history_path = tmp_path / "hit_history.parquet"
    queue_path = tmp_path / "queue"
    facts_url = make_derby_table_url()
    spark.read.parquet(f"{tiny_dir}/hit_messages.parquet").write.parquet(
        str(queue_path)
    )
    (tmp_path / "jdbc.json").write_text(json.dumps({"batchsize": 100}))

    run(
        "import-history", export=f"{tiny_dir}/hit_history.parquet", history=history_path
    )
    run(
        "live-traffic",
        queue=queue_path,
        checkpoint=tmp_path / "checkpoint",
        facts=facts_url,
        jdbc_options=tmp_path / "jdbc.json",
        history=history_path,
        quarantine=tmp_path / "quarantine",
        until_drained=True,
    )
    facts_df = open_table(spark, facts_url, layouts.FACTS).read()
    assert_matches_sql(
        facts_df.drop("row_key"), facts.FACTS_AFTER_HISTORY_SQL, tiny_dir
    )

    table = FolderTable(spark, str(history_path), layouts.HISTORY)
    rows_before = to_sorted_rows(table.read())
    run("compact", table=history_path)
    assert to_sorted_rows(table.read()) == rows_before

    run("report", "daily_site_report", data=tmp_path, output=tmp_path / "daily")
    assert (
        spark.read.parquet(str(tmp_path / "daily"))
        .where("hit_date IN ('2024-02-20', '2024-03-27')")
        .count()
        == 2
    )


def test_compact_detects_table_layout(spark, run, tmp_path):
    assert len({layout.fingerprint for layout in layouts.ALL}) == len(layouts.ALL)
    flags_table = FolderTable(spark, str(tmp_path / "flags"), layouts.NEW_ID_FLAGS)
    for value in (0, 1):
        flags_table.upsert(
            spark.createDataFrame([(7, value, value)], flags_table.layout.schema)
        )
    run("compact", table=tmp_path / "flags")
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "flags/version=000002/rows")).drop("load")
    ) == [(7, 1, 1)]
    with pytest.raises(ValueError, match="no table"):
        run("compact", table=tmp_path)


def test_kpi_commands(spark, run, tiny_dir, tmp_path):
    history_path = f"{tiny_dir}/hit_history.parquet"
    runs_path = f"{tiny_dir}/kpi_runs.parquet"

    def read_table(name, layout):
        return FolderTable(spark, str(tmp_path / name), layout).read()

    run("session-kpis", history=history_path, kpis=tmp_path / "now", as_of=kpis.AS_OF)
    assert_matches_sql(read_table("now", layouts.KPIS), kpis.KPIS_AS_OF_SQL, tiny_dir)
    run("backfill-kpis", history=history_path, kpis=tmp_path / "hourly")
    assert_matches_sql(
        read_table("hourly", layouts.WINDOW_KPIS), kpis.SLIDING_KPIS_SQL, tiny_dir
    )
    run("catch-up-kpis", history=history_path, kpis=tmp_path / "runs", runs=runs_path)
    initial_kpis_df = read_table("runs", layouts.RUN_KPIS)
    assert_matches_sql(initial_kpis_df, kpis.RUN_KPIS_SQL, tiny_dir)
    run("restate-kpis", history=history_path, kpis=tmp_path / "runs", runs=runs_path)
    assert to_sorted_rows(read_table("runs", layouts.RUN_KPIS)) != to_sorted_rows(
        initial_kpis_df
    )


def test_batch_traffic_commands(spark, run, tiny_dir, tmp_path):
    archive_options = {
        "messages": f"{tiny_dir}/hit_messages.parquet",
        "quarantine": tmp_path / "quarantine",
    }
    run("backfill-traffic", facts=tmp_path / "backfilled", **archive_options)
    run(
        "load-traffic",
        facts=tmp_path / "loaded",
        history=tmp_path / "history",
        **archive_options,
    )
    for name in ("backfilled", "loaded"):
        table = FolderTable(spark, str(tmp_path / name), layouts.FACTS)
        assert_matches_sql(
            table.read().drop("row_key"), facts.ARCHIVE_FACTS_SQL, tiny_dir
        )
    run(
        "rebuild-traffic",
        facts=tmp_path / "rebuilt",
        history=f"{tiny_dir}/hit_history.parquet",
    )
    rebuilt_table = FolderTable(spark, str(tmp_path / "rebuilt"), layouts.FACTS)
    assert_matches_sql(
        rebuilt_table.read().drop("msg_id"), facts.STORED_FACTS_SQL, tiny_dir
    )


def test_audit_totals_and_repair_commands(spark, run, tiny_dir, tmp_path):
    table_paths = {name: tmp_path / name for name in ("facts", "history", "quarantine")}
    archive_path = f"{tiny_dir}/hit_messages.parquet"

    def run_and_read_output(command, name, **options):
        run(command, output=tmp_path / name, **options)
        return spark.read.parquet(str(tmp_path / name))

    message_count = spark.read.parquet(archive_path).distinct().count()
    assert (
        run_and_read_output(
            "audit", "before", messages=archive_path, **table_paths
        ).count()
        == message_count
    )
    run("load-traffic", messages=archive_path, **table_paths)
    assert (
        run_and_read_output(
            "audit", "after", messages=archive_path, **table_paths
        ).count()
        == 0
    )

    hourly_df = (
        run_and_read_output("traffic-totals", "totals", facts=table_paths["facts"])
        .where("grain = 'hour'")
        .drop("grain")
    )
    assert_matches_sql(
        hourly_df.withColumnRenamed("period_start", "hour_start"),
        live.HOURLY_TRAFFIC_SQL,
        tiny_dir,
    )
    assert_matches_sql(
        run_and_read_output("mend", "mended", quarantine=table_paths["quarantine"]),
        REPAIRED_LINES_SQL,
        tiny_dir,
    )


def test_store_commands(spark, run, tiny_dir, tmp_path):
    history_path = tmp_path / "history"
    table = FolderTable(spark, str(history_path), layouts.HISTORY)
    run(
        "import-history", export=f"{tiny_dir}/hit_history.parquet", history=history_path
    )

    run(
        "scan",
        history=history_path,
        end_time=store.SCAN_END,
        pattern=store.VALID_KEY_PATTERN,
        output=tmp_path / "scan",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "scan")), store.RANGE_SCAN_SQL, tiny_dir
    )
    run(
        "lookup",
        history=history_path,
        column="cip",
        value=store.GATEWAY_IP,
        output=tmp_path / "lookup",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "lookup")), store.COLUMN_LOOKUP_SQL, tiny_dir
    )
    run(
        "update-registry",
        registry=tmp_path / "registry",
        history=history_path,
        messages=f"{tiny_dir}/hit_messages.parquet",
    )
    registry = FolderTable(spark, str(tmp_path / "registry"), layouts.REGISTRY)
    assert_matches_sql(read_registered_ids(registry), store.REGISTRY_SQL, tiny_dir)

    partition_dir = tmp_path / "logs" / "log_date=2024-01-02"
    partition_dir.mkdir(parents=True)
    (partition_dir / "web.log").write_text(f"{line(at_minute(1))}\n" * 2)
    row_counts = [table.read().count()]
    for command, options in [
        (
            "load-logs",
            {
                "logs": partition_dir.parent,
                "dates": "2024-01-02",
                "quarantine": tmp_path / "quarantine",
            },
        ),
        ("merge-puts", {"puts": f"{tiny_dir}/history_puts.parquet"}),
        ("drop-resends", {}),
        ("expire", {"cutoff": "2024-03-04", "expired_ids": tmp_path / "expired"}),
    ]:
        run(command, history=history_path, **options)
        row_counts.append(table.read().count())
    assert (
        row_counts[0] + 2
        == row_counts[1]
        < row_counts[2]
        > row_counts[3]
        > row_counts[4]
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [command.name for command in LIVE_COMMANDS if command.name != "live-traffic"],
)
def test_each_live_command_writes_its_table(run, tmp_path, name):
    feeder = QueueFeeder(tmp_path / "queue")
    table_path = tmp_path / "table"
    side_output_path = tmp_path / "other"
    feeder.send(
        [
            *[make_message(n, line(at_minute(0)), at_minute(0)) for n in range(10)],
            make_message(10, line(at_minute(9000)), at_minute(9000)),
        ]
    )
    output_options = {
        "live-ingest": {"history": table_path, "quarantine": side_output_path},
        "live-route-late": {"table": table_path, "diverted": side_output_path},
    }
    stream_options = {
        "queue": feeder.folder,
        "checkpoint": tmp_path / "checkpoint",
        "interval": "0 seconds",
    }
    run(
        name,
        until_drained=True,
        **stream_options,
        **output_options.get(name, {"table": table_path}),
    )
    assert list(table_path.rglob("*.parquet"))


def test_live_job_defaults_to_running_indefinitely_with_three_second_trigger():
    command_line = "live-traffic --kafka broker.example:9092 hits --checkpoint c --facts f --history h --quarantine q"
    args = build_parser().parse_args(command_line.split())
    assert (args.interval, args.until_drained) == ("3 seconds", False)


def test_report_accepts_cli_parameters(spark, run, tiny_dir, tmp_path):
    run(
        "report",
        "page_funnel",
        data=tiny_dir,
        set="steps=/cart,/index",
        output=tmp_path / "funnel",
    )
    steps_df = spark.read.parquet(str(tmp_path / "funnel")).select("step_no", "urlname")
    assert to_sorted_rows(steps_df) == [(1, "/cart"), (2, "/index")]


def test_parameter_types_are_inferred_from_defaults():
    assert all(parse_plan_parameters(name, []) == {} for name in PLANS)
    assert (
        parse_plan_parameters(
            "history_window_scan", ["as_of=2024-03-01", "length_ms=5"]
        )["length_ms"]
        == 5
    )
    assert parse_plan_parameters("stream_new_ids_with_expiry", ["span=0.5"]) == {
        "span": timedelta(hours=12)
    }
    with pytest.raises(ValueError, match="takes zone"):
        parse_plan_parameters("traffic_by_local_period", ["timezone=UTC"])


def test_lookup_rejects_unknown_column(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args("lookup --history h --column agent --value x".split())
    assert "agent" in capsys.readouterr().err
