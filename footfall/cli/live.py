"""Commands that run a streaming job until it is stopped."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from footfall.cli import options as o
from footfall.functions.clock import MINUTE_MS
from footfall.sinks import FolderTable, open_table
from footfall.sources.queue import FolderQueue, KafkaQueue
from footfall.streaming.alerts import AddressRateAlerts
from footfall.streaming.half_days import ClosedHalfDays, EstimatedHalfDays
from footfall.streaming.ingest import HistoryIngest, LateHitRouter, ResendFilter
from footfall.streaming.job import DEFAULT_INTERVAL, StreamingJob
from footfall.streaming.replay import drain
from footfall.streaming.sessions import SessionTable, SlidingKpis
from footfall.streaming.sightings import FirstSightings, NewIdsWithExpiry
from footfall.streaming.traffic import HourlyTraffic, TrafficFacts
from footfall.streaming.visits import FinishedVisits, VisitTable


def _add_source_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--queue", help="folder into which Parquet files of messages land"
    )
    source_group.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="Kafka topic of log lines",
    )


STREAM_OPTIONS = o.options(
    _add_source_arguments,
    o.option(
        "--files-per-batch",
        "most queue files in one batch (default: up to 1 GB of them)",
        type=int,
    ),
    o.option(
        "--redelivered-within",
        "forget message ids after a time such as '7 days' (default: never)",
    ),
    o.option(
        "--kafka-options",
        "JSON file of options for Spark's Kafka source",
        type=o.json_file,
        default={},
    ),
    o.required_option(
        "--checkpoint",
        "shared folder for the job's progress; give the same one to resume",
    ),
    o.option(
        "--interval",
        "time between batches (default: %(default)s)",
        default=DEFAULT_INTERVAL,
    ),
    o.option("--until-drained", "stop once the queue is empty", action="store_true"),
)
FOLDER_TABLE_OPTION = o.required_option("--table", "folder of the output table")
OUTPUT_TABLE_OPTION = o.output_table_option("--table", "the output table")
VISIT_GAP_OPTION = o.option(
    "--pause-minutes",
    "longest pause in a visit (default: %(default)s)",
    type=int,
    default=30,
)


def _watermark_delay_option(default: str) -> o.Option:
    return o.option(
        "--wait", "time allowed for late hits (default: %(default)s)", default=default
    )


def _run_streaming_job(job: StreamingJob, spark: SparkSession, args: Namespace) -> None:
    if args.kafka:
        queue = KafkaQueue(*args.kafka, args.kafka_options)
    else:
        queue = FolderQueue(args.queue, args.files_per_batch, args.redelivered_within)
    query = job.start(spark, queue, args.checkpoint, args.interval)
    if args.until_drained:
        drain(query)
    else:
        query.awaitTermination()


@o.command(
    STREAM_OPTIONS,
    o.TRAFFIC_TABLE_OPTIONS,
    o.COUNTING_RULE_OPTIONS,
    o.option(
        "--state-days",
        "older hits are judged from the store (default: %(default)s)",
        type=int,
        default=7,
    ),
)
def live_traffic(spark: SparkSession, args: Namespace) -> None:
    """Convert queued log lines into one traffic fact per hit, and store each hit."""
    _run_streaming_job(
        TrafficFacts(
            o.open_traffic_tables(spark, args),
            o.build_counting_rules(args),
            args.state_days,
        ),
        spark,
        args,
    )


@o.command(STREAM_OPTIONS, o.HISTORY_TABLE_OPTION, o.QUARANTINE_OPTION)
def live_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest hits into the history table without computing facts."""
    _run_streaming_job(
        HistoryIngest(
            o.open_history_table(spark, args), o.open_quarantine_table(spark, args)
        ),
        spark,
        args,
    )


@o.command(STREAM_OPTIONS, OUTPUT_TABLE_OPTION, o.COUNTING_RULE_OPTIONS)
def live_hourly_traffic(spark: SparkSession, args: Namespace) -> None:
    """Continuously update hourly traffic totals."""
    table = open_table(spark, args.table, HourlyTraffic.layout, args.jdbc_options)
    _run_streaming_job(HourlyTraffic(table, o.build_counting_rules(args)), spark, args)


@o.command(STREAM_OPTIONS, OUTPUT_TABLE_OPTION, o.KPI_WINDOW_OPTION)
def live_kpis(spark: SparkSession, args: Namespace) -> None:
    """Continuously update session KPIs over windows that slide hourly."""
    _run_streaming_job(
        SlidingKpis(
            open_table(spark, args.table, SlidingKpis.layout, args.jdbc_options),
            args.length_ms,
        ),
        spark,
        args,
    )


@o.command(STREAM_OPTIONS, FOLDER_TABLE_OPTION)
def live_sessions(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a table of all sessions."""
    _run_streaming_job(
        SessionTable(FolderTable(spark, args.table, SessionTable.layout)), spark, args
    )


@o.command(STREAM_OPTIONS, FOLDER_TABLE_OPTION, VISIT_GAP_OPTION)
def live_visits(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a table of visits, sessionized by inactivity gap."""
    _run_streaming_job(
        VisitTable(
            FolderTable(spark, args.table, VisitTable.layout),
            args.pause_minutes * MINUTE_MS,
        ),
        spark,
        args,
    )


@o.command(
    STREAM_OPTIONS,
    OUTPUT_TABLE_OPTION,
    VISIT_GAP_OPTION,
    _watermark_delay_option(FinishedVisits.wait),
)
def live_finished_visits(spark: SparkSession, args: Namespace) -> None:
    """Append each visit when it closes, then evict its state."""
    table = open_table(spark, args.table, FinishedVisits.layout, args.jdbc_options)
    _run_streaming_job(
        FinishedVisits(table, args.pause_minutes * MINUTE_MS, args.wait), spark, args
    )


@o.command(STREAM_OPTIONS, FOLDER_TABLE_OPTION, o.COUNTING_RULE_OPTIONS)
def live_first_sightings(spark: SparkSession, args: Namespace) -> None:
    """Append first-seen events for visitors, sessions and IP addresses."""
    _run_streaming_job(
        FirstSightings(
            FolderTable(spark, args.table, FirstSightings.layout),
            o.build_counting_rules(args),
        ),
        spark,
        args,
    )


@o.command(
    STREAM_OPTIONS,
    OUTPUT_TABLE_OPTION,
    o.option(
        "--span-days",
        "forget an id after this long (default: 7)",
        type=float,
        default=7,
    ),
    o.option(
        "--clock-slack-hours",
        "how far arrival times usually stray (default: 1)",
        type=float,
        default=1,
    ),
)
def live_new_ids(spark: SparkSession, args: Namespace) -> None:
    """Flag visitors and IP addresses not seen recently, using a TTL to keep state bounded."""
    table = open_table(spark, args.table, NewIdsWithExpiry.layout, args.jdbc_options)
    _run_streaming_job(
        NewIdsWithExpiry(
            table,
            timedelta(days=args.span_days),
            timedelta(hours=args.clock_slack_hours),
        ),
        spark,
        args,
    )


@o.command(STREAM_OPTIONS, FOLDER_TABLE_OPTION)
def live_drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the stream of log lines."""
    _run_streaming_job(
        ResendFilter(FolderTable(spark, args.table, ResendFilter.layout)), spark, args
    )


@o.command(
    STREAM_OPTIONS,
    FOLDER_TABLE_OPTION,
    o.required_option("--diverted", "folder of the table of late and future hits"),
    o.KPI_WINDOW_OPTION,
)
def live_route_late(spark: SparkSession, args: Namespace) -> None:
    """Route hits that are future-dated or too late for a KPI window to a separate table."""
    on_time_table, diverted_table = (
        FolderTable(spark, path, LateHitRouter.layout)
        for path in (args.table, args.diverted)
    )
    _run_streaming_job(
        LateHitRouter(on_time_table, diverted_table, args.length_ms), spark, args
    )


@o.command(
    STREAM_OPTIONS,
    FOLDER_TABLE_OPTION,
    o.option(
        "--limit",
        "hits a minute that raise an alert (default: 10)",
        type=int,
        default=10,
    ),
)
def live_rate_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert for each IP address and minute whose hit count reaches the threshold."""
    _run_streaming_job(
        AddressRateAlerts(
            FolderTable(spark, args.table, AddressRateAlerts.layout), args.limit
        ),
        spark,
        args,
    )


@o.command(
    STREAM_OPTIONS, OUTPUT_TABLE_OPTION, _watermark_delay_option(ClosedHalfDays.wait)
)
def live_closed_half_days(spark: SparkSession, args: Namespace) -> None:
    """Publish exact totals once for each closed half-day window, then evict its state."""
    table = open_table(spark, args.table, ClosedHalfDays.layout, args.jdbc_options)
    _run_streaming_job(ClosedHalfDays(table, args.wait), spark, args)


@o.command(STREAM_OPTIONS, OUTPUT_TABLE_OPTION)
def live_estimates(spark: SparkSession, args: Namespace) -> None:
    """Continuously update approximate distinct counts of visitors, sessions and IP addresses per half-day."""
    _run_streaming_job(
        EstimatedHalfDays(
            open_table(spark, args.table, EstimatedHalfDays.layout, args.jdbc_options)
        ),
        spark,
        args,
    )


COMMANDS = (
    live_traffic,
    live_ingest,
    live_hourly_traffic,
    live_kpis,
    live_sessions,
    live_visits,
    live_finished_visits,
    live_first_sightings,
    live_new_ids,
    live_drop_resends,
    live_route_late,
    live_rate_alerts,
    live_closed_half_days,
    live_estimates,
)
