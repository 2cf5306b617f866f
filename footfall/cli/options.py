"""Shared CLI options, and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import HOUR_MS
from footfall.jobs.traffic import TrafficTables
from footfall.operators.flags import CountingRules
from footfall.operators.kpi_windows import KPI_WINDOW_MS
from footfall.sinks import FolderTable, layouts, open_facts

Option = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    name: str
    summary: str
    options: Sequence[Option]
    run: CommandHandler


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Wrap the decorated function in a ``Command`` named after it, with its docstring as the help text."""
    return lambda handler: Command(
        handler.__name__.replace("_", "-"), handler.__doc__, options, handler
    )


def option(name: str, help_text: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def required_option(name: str, help_text: str, **kwargs: object) -> Option:
    return option(name, help_text, required=True, **kwargs)


def options(*option_group: Option) -> Option:
    return lambda parser: [add_option(parser) for add_option in option_group]


def json_file(path: str) -> dict[str, str]:
    """Load connection options from a JSON file, which keeps passwords out of the process list."""
    return {
        name: str(value) for name, value in json.loads(Path(path).read_text()).items()
    }


def output_table_option(name: str, description: str) -> Option:
    """Build the options for an output that can be a folder or a JDBC table."""
    return options(
        required_option(
            name, f"{description}: a folder, or a SQL table as <JDBC URL>#<table>"
        ),
        option(
            "--jdbc-options",
            "JSON file of JDBC options, such as user and password",
            type=json_file,
        ),
    )


def hours(text: str) -> int:
    """Parse a number of hours into milliseconds."""
    return int(float(text) * HOUR_MS)


TIMESTAMP_HELP = "ISO time (UTC unless it names an offset) or epoch ms"

MESSAGES_OPTION = required_option(
    "--messages", "Parquet file or folder of archived messages"
)
STORED_HITS_OPTION = required_option(
    "--history", "history table, or a plain Parquet export of the hit store"
)
HISTORY_TABLE_OPTION = required_option("--history", "folder of the history table")
QUARANTINE_OPTION = required_option(
    "--quarantine", "folder of the table of malformed lines"
)
FACTS_OPTION = output_table_option("--facts", "the fact table")
TRAFFIC_TABLE_OPTIONS = options(
    FACTS_OPTION,
    HISTORY_TABLE_OPTION,
    QUARANTINE_OPTION,
    option("--expired-ids", "folder that `expire` fills"),
)
COUNTING_RULE_OPTIONS = options(
    option("--zone", "time zone of the periods (default: %(default)s)", default="UTC"),
    option(
        "--period-hours",
        "visitors count again after this (default: 12)",
        type=int,
        choices=(12, 24),
        default=12,
    ),
    option(
        "--any-ids",
        "let hits with malformed ids mark a visitor or session as seen",
        action="store_true",
    ),
)
KPI_WINDOW_OPTION = option(
    "--hours",
    "length of the KPI window (default: 5)",
    dest="length_ms",
    type=hours,
    default=KPI_WINDOW_MS,
)
KEY_PATTERN_OPTION = option(
    "--pattern",
    "regular expression to find in the row key (default: any key)",
    default="",
)
OUTPUT_OPTION = option(
    "--output",
    "new folder for the whole result as Parquet (default: print its first rows)",
)


def open_history_table(spark: SparkSession, args: Namespace) -> FolderTable:
    return FolderTable(spark, args.history, layouts.HISTORY)


def open_quarantine_table(spark: SparkSession, args: Namespace) -> FolderTable:
    return FolderTable(spark, args.quarantine, layouts.QUARANTINE)


def open_traffic_tables(spark: SparkSession, args: Namespace) -> TrafficTables:
    return TrafficTables(
        facts=open_facts(spark, args.facts, args.jdbc_options),
        history=open_history_table(spark, args),
        quarantine=open_quarantine_table(spark, args),
        expired_ids=(
            FolderTable(spark, args.expired_ids, layouts.EXPIRED_IDS)
            if args.expired_ids
            else None
        ),
    )


def build_counting_rules(args: Namespace) -> CountingRules:
    return CountingRules(args.period_hours, args.zone, check_ids=not args.any_ids)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)
