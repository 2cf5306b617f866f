"""Batch jobs that populate the session KPI tables from the hit store."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_millis

from footfall.functions.clock import HOUR_MS, Instant, epoch_ms
from footfall.operators.flags import MEASURES
from footfall.operators.history import (
    filter_by_time_range,
    filter_trailing_window,
    get_valid_hits,
)
from footfall.operators.kpi_windows import (
    KPI_WINDOW_MS,
    compute_restated_kpis,
    compute_run_kpis,
    compute_sliding_kpis,
    get_started_runs,
)
from footfall.operators.sessions import compute_session_kpis
from footfall.sinks import Table
from footfall.workspace import checkpoint_eagerly


def publish(
    history: DataFrame,
    table: Table,
    as_of: Instant | None = None,
    window_ms: int = KPI_WINDOW_MS,
    key_pattern: str = "",
) -> None:
    """Append the KPIs for the window ending at ``as_of`` (default: now). An empty window writes no row."""
    as_of_ms = epoch_ms(datetime.now(timezone.utc) if as_of is None else as_of)
    kpis = compute_session_kpis(
        filter_trailing_window(history, as_of_ms, window_ms, key_pattern)
    )
    table.append_missing(kpis.withColumn("stime", timestamp_millis(lit(as_of_ms))))


def backfill(
    history: DataFrame,
    table: Table,
    window_ms: int = KPI_WINDOW_MS,
    slide_ms: int = HOUR_MS,
) -> None:
    """Upsert the KPIs for every sliding window of the history, keyed by ``stime``."""
    table.upsert(compute_sliding_kpis(get_valid_hits(history), window_ms, slide_ms))


def catch_up(
    history: DataFrame,
    schedule: DataFrame,
    table: Table,
    window_ms: int = KPI_WINDOW_MS,
    facts: DataFrame | None = None,
) -> None:
    """Append a KPI row for each scheduler run that lacks one, using the hits stored as of the run's start.

    If ``facts`` is provided, each row also includes the sums of the five traffic measures over its window.
    """
    pending_runs = checkpoint_eagerly(
        get_started_runs(schedule).join(
            table.read().select("run_id"), "run_id", "left_anti"
        )
    )
    hits = _read_hits_for_runs(history, pending_runs, window_ms)
    if facts is not None:
        hits = hits.join(facts.select("row_key", *MEASURES), "row_key", "left")
    table.append(
        compute_run_kpis(
            hits, pending_runs, window_ms, sums=() if facts is None else MEASURES
        )
    )


def restate(
    history: DataFrame,
    schedule: DataFrame,
    table: Table,
    window_ms: int = KPI_WINDOW_MS,
) -> DataFrame:
    """Upsert corrected KPIs for runs whose windows received late-arriving hits, and return the corrections."""
    runs = get_started_runs(schedule)
    corrections = checkpoint_eagerly(
        compute_restated_kpis(
            _read_hits_for_runs(history, runs, window_ms), runs, window_ms
        )
    )
    table.upsert(corrections)
    return corrections


def _read_hits_for_runs(
    history: DataFrame, runs: DataFrame, window_ms: int
) -> DataFrame:
    """Filter the history to the time range spanned by the runs' windows."""
    start_ms, end_ms = runs.agg(
        F.min("stime_ms") - window_ms, F.max("stime_ms")
    ).first()
    return filter_by_time_range(history, start_ms or 0, end_ms or 0)
