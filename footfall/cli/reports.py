"""Read-only query and reporting commands."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_millis

from footfall.cli import options as o
from footfall.functions.clock import HALF_DAY_MS, epoch_ms
from footfall.operators.history import column_lookup, range_scan
from footfall.operators.repairs import repair_lines
from footfall.operators.traffic import rollup
from footfall.plans.catalog import PLANS, parse_plan_parameters
from footfall.sinks import open_facts
from footfall.sources.history import read_history, read_key_range
from footfall.sources.tables import CELLS, read_parquet
from footfall.streaming.traffic import audit_delivery


@o.command(
    o.STORED_HITS_OPTION,
    o.required_option(
        "--end-time", f"exclusive end: {o.TIMESTAMP_HELP}", type=epoch_ms
    ),
    o.KEY_PATTERN_OPTION,
    o.OUTPUT_OPTION,
)
def scan(spark: SparkSession, args: Namespace) -> None:
    """Range-scan stored rows from the start of the half-day up to the end time (exclusive)."""
    history = read_key_range(
        spark, args.history, args.end_time, args.end_time % HALF_DAY_MS
    )
    o.write_or_show(range_scan(history, args.end_time, args.pattern), args)


@o.command(
    o.STORED_HITS_OPTION,
    o.required_option("--column", "cell to test", choices=CELLS),
    o.required_option("--value", "exact text"),
    o.OUTPUT_OPTION,
)
def lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch all stored rows where a column equals the given value."""
    o.write_or_show(
        column_lookup(read_history(spark, args.history), args.column, args.value), args
    )


@o.command(o.FACTS_OPTION, o.OUTPUT_OPTION)
def traffic_totals(spark: SparkSession, args: Namespace) -> None:
    """Roll up a fact table by hour, day and month."""
    facts = open_facts(spark, args.facts, args.jdbc_options).read()
    o.write_or_show(rollup(facts, unix_millis("date")), args)


@o.command(o.MESSAGES_OPTION, o.TRAFFIC_TABLE_OPTIONS, o.OUTPUT_OPTION)
def audit(spark: SparkSession, args: Namespace) -> None:
    """List messages that violate exactly-once delivery to the fact, history and quarantine tables."""
    counts = audit_delivery(
        read_parquet(spark, args.messages, "hit_messages"),
        o.open_traffic_tables(spark, args),
    )
    o.write_or_show(
        counts.where("fact_rows <> history_rows OR fact_rows + quarantine_rows <> 1"),
        args,
    )


@o.command(o.QUARANTINE_OPTION, o.OUTPUT_OPTION)
def mend(spark: SparkSession, args: Namespace) -> None:
    """List the recoverable quarantined lines, repaired and ready to resend."""
    o.write_or_show(repair_lines(o.open_quarantine_table(spark, args).read()), args)


@o.command(
    o.option("name", "one of: %(choices)s", choices=sorted(PLANS), metavar="name"),
    o.required_option("--data", "folder of the input tables, each as <table>.parquet"),
    o.option(
        "--set",
        "the plan's parameters, such as zone=Europe/Paris",
        nargs="+",
        metavar="NAME=VALUE",
        default=(),
    ),
    o.OUTPUT_OPTION,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a folder of input tables."""
    o.write_or_show(
        PLANS[args.name](
            spark, args.data, **parse_plan_parameters(args.name, args.set)
        ),
        args,
    )


COMMANDS = (scan, lookup, traffic_totals, audit, mend, report)
