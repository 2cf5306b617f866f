"""Commands that run a batch job once. All are safe for a scheduler to retry."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from footfall.cli import options as o
from footfall.functions.clock import epoch_ms
from footfall.jobs import known_ids, kpis, store, traffic, upkeep
from footfall.jobs.log_files import load_lines
from footfall.sinks import FolderTable, layouts, open_facts, open_table
from footfall.sources.history import read_history, read_window
from footfall.sources.log_files import read_log_files
from footfall.sources.tables import read_parquet

KPI_TABLE_OPTION = o.output_table_option("--kpis", "the KPI table")
SCHEDULE_OPTION = o.required_option(
    "--runs", "Parquet file or folder of the scheduler's runs"
)


@o.command(
    o.STORED_HITS_OPTION,
    KPI_TABLE_OPTION,
    o.KPI_WINDOW_OPTION,
    o.KEY_PATTERN_OPTION,
    o.option("--as-of", f"{o.TIMESTAMP_HELP} (default: now)", type=epoch_ms),
)
def session_kpis(spark: SparkSession, args: Namespace) -> None:
    """Append the bounce rate, session duration and session depth for the last five hours."""
    table = open_table(spark, args.kpis, layouts.KPIS, args.jdbc_options)
    as_of = datetime.now(UTC) if args.as_of is None else args.as_of
    kpis.publish(
        read_window(spark, args.history, as_of, args.length_ms),
        table,
        as_of,
        args.length_ms,
        args.pattern,
    )


@o.command(
    o.STORED_HITS_OPTION,
    KPI_TABLE_OPTION,
    o.KPI_WINDOW_OPTION,
    SCHEDULE_OPTION,
    o.option("--facts", "fact table, to sum the traffic too"),
)
def catch_up_kpis(spark: SparkSession, args: Namespace) -> None:
    """Append KPIs for each scheduled run that is missing from the KPI table."""
    table = open_table(
        spark,
        args.kpis,
        layouts.RUN_REPORTS if args.facts else layouts.RUN_KPIS,
        args.jdbc_options,
    )
    facts = (
        open_table(spark, args.facts, layouts.FACTS, args.jdbc_options).read()
        if args.facts
        else None
    )
    schedule = read_parquet(spark, args.runs, "kpi_runs")
    kpis.catch_up(
        read_history(spark, args.history), schedule, table, args.length_ms, facts
    )


@o.command(o.STORED_HITS_OPTION, KPI_TABLE_OPTION, o.KPI_WINDOW_OPTION, SCHEDULE_OPTION)
def restate_kpis(spark: SparkSession, args: Namespace) -> None:
    """Recompute KPIs for runs whose windows received late-arriving hits."""
    table = open_table(spark, args.kpis, layouts.RUN_KPIS, args.jdbc_options)
    kpis.restate(
        read_history(spark, args.history),
        read_parquet(spark, args.runs, "kpi_runs"),
        table,
        args.length_ms,
    )


@o.command(o.STORED_HITS_OPTION, KPI_TABLE_OPTION, o.KPI_WINDOW_OPTION)
def backfill_kpis(spark: SparkSession, args: Namespace) -> None:
    """Backfill KPIs for every hour in the history table."""
    table = open_table(spark, args.kpis, layouts.WINDOW_KPIS, args.jdbc_options)
    kpis.backfill(read_history(spark, args.history), table, args.length_ms)


@o.command(o.MESSAGES_OPTION, o.TRAFFIC_TABLE_OPTIONS, o.COUNTING_RULE_OPTIONS)
def load_traffic(spark: SparkSession, args: Namespace) -> None:
    """Compare a batch of new messages with the stored hits, and append the resulting facts and hits."""
    messages = read_parquet(spark, args.messages, "hit_messages")
    traffic.load(
        messages, o.open_traffic_tables(spark, args), o.build_counting_rules(args)
    )


@o.command(
    o.MESSAGES_OPTION, o.FACTS_OPTION, o.QUARANTINE_OPTION, o.COUNTING_RULE_OPTIONS
)
def backfill_traffic(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the fact table with facts computed from a full message archive."""
    messages = read_parquet(spark, args.messages, "hit_messages")
    facts = open_facts(spark, args.facts, args.jdbc_options)
    traffic.backfill(
        messages,
        facts,
        o.open_quarantine_table(spark, args),
        o.build_counting_rules(args),
    )


@o.command(o.STORED_HITS_OPTION, o.FACTS_OPTION, o.COUNTING_RULE_OPTIONS)
def rebuild_traffic(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the fact table with facts recomputed from the stored hits."""
    facts = open_facts(spark, args.facts, args.jdbc_options)
    traffic.rebuild(
        read_history(spark, args.history), facts, o.build_counting_rules(args)
    )


@o.command(
    o.required_option("--export", "Parquet export of the hit store"),
    o.HISTORY_TABLE_OPTION,
    o.option(
        "--set-aside",
        "folder for rows that no report can use (default: keep them in the history)",
    ),
)
def import_history(spark: SparkSession, args: Namespace) -> None:
    """Import a hit store export into a history table."""
    export = read_parquet(spark, args.export, "hit_history")
    history = o.open_history_table(spark, args)
    if args.set_aside:
        store.import_hits(
            export, history, FolderTable(spark, args.set_aside, layouts.INVALID_HISTORY)
        )
    else:
        store.import_rows(export, history)


@o.command(
    o.required_option(
        "--logs", "folder that holds the daily folders log_date=YYYY-MM-DD"
    ),
    o.option(
        "--dates",
        "days to load (default: all)",
        nargs="+",
        type=date.fromisoformat,
        default=(),
    ),
    o.HISTORY_TABLE_OPTION,
    o.QUARANTINE_OPTION,
    o.OUTPUT_OPTION,
)
def load_logs(spark: SparkSession, args: Namespace) -> None:
    """Load daily text log partitions into the history table, and report load statistics for each."""
    lines = read_log_files(spark, args.logs, args.dates)
    quarantine = FolderTable(spark, args.quarantine, layouts.LOG_QUARANTINE)
    o.write_or_show(
        load_lines(
            lines,
            o.open_history_table(spark, args),
            quarantine,
            min(args.dates, default=None),
        ),
        args,
    )


@o.command(
    o.required_option("--puts", "Parquet file or folder of pending cell writes"),
    o.HISTORY_TABLE_OPTION,
)
def merge_puts(spark: SparkSession, args: Namespace) -> None:
    """Upsert pending cell writes into the history table."""
    affected_rows = store.merge_puts(
        read_parquet(spark, args.puts, "history_puts"),
        o.open_history_table(spark, args),
    )
    affected_rows.groupBy("outcome").count().show()


@o.command(o.HISTORY_TABLE_OPTION)
def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Write a new version of the history table with resent hits deduplicated."""
    history = o.open_history_table(spark, args)
    store.deduplicate_resends(history.read(), history)


@o.command(
    o.HISTORY_TABLE_OPTION,
    o.required_option(
        "--expired-ids", "folder of the table of remembered visitors and addresses"
    ),
    o.required_option(
        "--cutoff", f"rows stored before this expire: {o.TIMESTAMP_HELP}", type=epoch_ms
    ),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Write a new version of the history table without expired rows, recording their visitor ids and IP addresses."""
    history = o.open_history_table(spark, args)
    store.expire_rows(
        history.read(),
        args.cutoff,
        history,
        FolderTable(spark, args.expired_ids, layouts.EXPIRED_IDS),
    )


@o.command(
    o.required_option(
        "--registry", "folder of the table of all visitors and addresses"
    ),
    o.option("--history", "start the registry over from this history table or export"),
    o.option("--messages", "then merge these archived messages into it"),
)
def update_registry(spark: SparkSession, args: Namespace) -> None:
    """Build or update the registry of all known visitors and IP addresses."""
    registry = FolderTable(spark, args.registry, layouts.REGISTRY)
    if args.history:
        known_ids.build_registry(read_history(spark, args.history), registry)
    if args.messages:
        known_ids.merge_into_registry(
            read_parquet(spark, args.messages, "hit_messages"), registry
        )


@o.command(o.required_option("--table", "folder of any table that a job has written"))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a new version with fewer, larger files. Stop its writer first."""
    FolderTable.recognize(spark, args.table, layouts.ALL).compact()


@o.command(
    o.HISTORY_TABLE_OPTION,
    o.required_option(
        "--cutoff", "first date to leave as it is", type=date.fromisoformat
    ),
)
def compact_history(spark: SparkSession, args: Namespace) -> None:
    """Compact the date partitions before the cutoff without stopping ingestion, and list the obsolete folders."""
    for folder in upkeep.compact_dates(o.open_history_table(spark, args), args.cutoff):
        print(folder)


@o.command(
    o.STORED_HITS_OPTION,
    o.FACTS_OPTION,
    o.required_option("--audit", "folder of the table of differences"),
    o.COUNTING_RULE_OPTIONS,
    o.OUTPUT_OPTION,
)
def reconcile_facts(spark: SparkSession, args: Namespace) -> None:
    """Find missing, duplicate and incorrect rows in a six-column fact table, and rewrite the affected days."""
    facts = open_table(spark, args.facts, layouts.KEYLESS_FACTS, args.jdbc_options)
    audit = FolderTable(spark, args.audit, layouts.FACT_DIFFERENCES)
    o.write_or_show(
        upkeep.reconcile_facts(
            read_history(spark, args.history),
            facts,
            audit,
            o.build_counting_rules(args),
        ),
        args,
    )


@o.command(
    o.required_option("--visitors", "text file with one visitor id on each line"),
    o.HISTORY_TABLE_OPTION,
    o.FACTS_OPTION,
    o.required_option("--erasures", "folder of the table that counts what was erased"),
    o.COUNTING_RULE_OPTIONS,
)
def erase_visitors(spark: SparkSession, args: Namespace) -> None:
    """Erase visitors from the history and fact tables, and correct the remaining facts. Stop the writers first."""
    facts = open_table(spark, args.facts, layouts.FACTS, args.jdbc_options)
    lines = spark.read.text(args.visitors)
    erasures = FolderTable(spark, args.erasures, layouts.ERASURES)
    visitor_ids = lines.toDF("uvid").where("uvid != ''")
    upkeep.erase_visitors(
        visitor_ids,
        o.open_history_table(spark, args),
        facts,
        erasures,
        o.build_counting_rules(args),
    )


@o.command(
    o.STORED_HITS_OPTION, o.required_option("--export", "folder of the exported cells")
)
def export_cells(spark: SparkSession, args: Namespace) -> None:
    """Export the history table as sorted binary cells for bulk loading into a wide-column store."""
    store.export_cells(
        read_history(spark, args.history),
        FolderTable(spark, args.export, layouts.CELL_EXPORT),
    )


COMMANDS = (
    session_kpis,
    catch_up_kpis,
    restate_kpis,
    backfill_kpis,
    load_traffic,
    backfill_traffic,
    rebuild_traffic,
    import_history,
    load_logs,
    merge_puts,
    drop_resends,
    expire,
    update_registry,
    compact,
    compact_history,
    reconcile_facts,
    erase_visitors,
    export_cells,
)
