"""Session KPIs over many overlapping windows at once.

A window covers ``[stime - length, stime)`` in event time, and sessions are truncated to its bounds.
A hit belongs to several windows but is not shuffled once per window: each row carries a range of
window numbers, ``first_no`` to ``last_no``, which is exploded only after pre-aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from footfall.functions.clock import DAY_MS, HOUR_MS, floor_to
from footfall.functions.windows import (
    explode_windows,
    explode_windows_from_bitmask,
    explode_bitmap_words,
    sliding_window_end,
    sliding_window_range,
    window_bitmask,
)
from footfall.operators.joins import skew_aware_join, measure_size
from footfall.operators.ordered import with_insertion_index
from footfall.operators.sessions import is_bounce
from footfall.workspace import checkpoint_eagerly

KPI_WINDOW_MS = 5 * HOUR_MS


def _aggregate_sessions_by_window(
    hits: DataFrame, sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate hits to one row per session and ``window_no``.

    Pre-aggregation leaves a session at most one row per window range before repartitioning, whatever its hit count.
    """
    sum_aggs = [F.sum(name).alias(name) for name in ("hits", *sums)]
    time_bound_aggs = [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
    ]
    return (
        hits.withColumns(
            {"hits": lit(1), "start_ms": col("sstime"), "end_ms": col("sstime")}
        )
        .groupBy("ssid", "first_no", "last_no")
        .agg(*sum_aggs, *time_bound_aggs)
        .repartition("ssid")
        .select("*", explode_windows())
        .groupBy("ssid", "window_no")
        .agg(*sum_aggs, *time_bound_aggs)
        .withColumn("duration_ms", col("end_ms") - col("start_ms"))
    )


def _count_pages_by_window(hits: DataFrame) -> DataFrame:
    """Return partial ``pages`` counts that sum to the number of distinct (session, page) pairs per ``window_no``.

    Average depth needs only that sum, so a session's pages never have to be shuffled to a single task.
    """
    return (
        hits.select("*", explode_bitmap_words())
        .groupBy("ssid", "urlname", "word_no")
        .agg(bit_or(window_bitmask()).alias("windows"))
        .groupBy("word_no", "windows")
        .agg(count("*").alias("pages"))
        .select(explode_windows_from_bitmask("windows"), "pages")
    )


def _compute_kpis_by_window(hits: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Compute the ``sums``, ``sessions`` and the three KPIs for each ``window_no``."""
    return (
        _aggregate_sessions_by_window(hits, sums)
        .unionByName(_count_pages_by_window(hits), allowMissingColumns=True)
        .groupBy("window_no")
        .agg(
            *[F.sum(name).alias(name) for name in sums],
            count("hits").alias("sessions"),
            avg(is_bounce()).alias("br"),
            avg("duration_ms").alias("avgtime"),
            (F.sum("pages") / count("hits")).alias("avgdeep"),
        )
    )


def compute_sliding_kpis(
    hits: DataFrame, length_ms: int = KPI_WINDOW_MS, slide_ms: int = HOUR_MS
) -> DataFrame:
    """Compute the KPIs for every non-empty sliding window, with a slide interval of ``slide_ms``."""
    window_kpis = _compute_kpis_by_window(
        hits.withColumns(sliding_window_range(col("sstime"), length_ms, slide_ms))
    )
    return window_kpis.select(
        sliding_window_end(slide_ms).alias("stime"),
        "sessions",
        "br",
        "avgtime",
        "avgdeep",
    )


def compute_window_edge_bias(
    hits: DataFrame, length_ms: int = KPI_WINDOW_MS, slide_ms: int = HOUR_MS
) -> DataFrame:
    """Compute each window's bounce rate and average session duration with and without session truncation."""
    session_window = Window.partitionBy("ssid")
    full_duration = F.max("end_ms").over(session_window) - F.min("start_ms").over(
        session_window
    )
    # A hit outside the window always makes the full duration exceed the in-window duration.
    is_truncated = col("whole_duration_ms") > col("duration_ms")
    return (
        _aggregate_sessions_by_window(
            hits.withColumns(sliding_window_range(col("sstime"), length_ms, slide_ms))
        )
        .withColumn("whole_duration_ms", full_duration)
        .groupBy(sliding_window_end(slide_ms).alias("stime"))
        .agg(
            count("*").alias("sessions"),
            count_if(is_truncated).alias("cut_sessions"),
            avg(is_bounce()).alias("br"),
            avg(when(is_truncated, 0).otherwise(is_bounce())).alias("whole_br"),
            avg("duration_ms").alias("avgtime"),
            avg("whole_duration_ms").alias("whole_avgtime"),
        )
    )


def get_started_runs(schedule: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``stime_ms`` of the scheduled runs that actually started."""
    return schedule.where(col("fired_at").isNotNull()).select(
        "run_id", unix_millis("fired_at").alias("stime_ms")
    )


class _RunWindows:
    """The windows of scheduled runs, which end at irregular times and are numbered sequentially within each day.

    Assigning hits to windows is a range join. It is implemented as an equi-join on the hit's hour bucket,
    which looks up the few run start times whose windows overlap that hour.
    """

    def __init__(self, runs: DataFrame, length_ms: int):
        stime = col("stime_ms")
        index_in_day = (
            dense_rank().over(Window.partitionBy("day_ms").orderBy(stime)) - 1
        )
        runs_with_day = runs.withColumn("day_ms", floor_to(stime, DAY_MS))
        self._runs = runs_with_day.withColumn("window_no", col("day_ms") + index_in_day)
        hour_buckets = sequence(
            floor_to(stime - length_ms, HOUR_MS),
            floor_to(stime - 1, HOUR_MS),
            lit(HOUR_MS),
        )
        starts_by_hour = checkpoint_eagerly(
            self._runs.withColumn("hour_ms", explode(hour_buckets))
            .groupBy("day_ms", "hour_ms")
            .agg(
                F.min("window_no").alias("base_no"),
                sort_array(collect_set(stime)).alias("starts"),
            )
            .drop("day_ms")
        )
        self._starts = measure_size(starts_by_hour)
        self._most_starts = starts_by_hour.agg(F.max(size("starts"))).first()[0] or 0

    def ending(self, hits: DataFrame, after: Column, until: Column) -> DataFrame:
        """Assign each hit the range of windows ending in ``(after, until]``, with one row per day they end on."""
        hits_with_hour = hits.withColumn("hour_ms", floor_to("sstime", HOUR_MS))
        joined = skew_aware_join(
            hits_with_hour,
            self._starts,
            ["hour_ms"],
            spread_by=["row_key"],
            how="inner",
        )
        for name, bound in (("too_early", after), ("reached", until)):
            joined = with_insertion_index(
                joined, name, bound, among="starts", longest=self._most_starts
            )
        base_no = col("base_no")
        start_index = col("too_early")
        end_index = col("reached")
        window_range = struct(
            (base_no + start_index).alias("first_no"),
            (base_no + end_index - 1).alias("last_no"),
        )
        # Drop empty ranges with a generator: the optimizer would inline both searches into a filter many times.
        return joined.select(
            *hits.columns, inline(when(start_index < end_index, array(window_range)))
        )

    def for_each_run(self, window_metrics: DataFrame) -> DataFrame:
        """Join per-window rows to their runs, replacing ``window_no`` with ``run_id`` and ``stime``."""
        runs = self._runs.select(
            "run_id", timestamp_millis("stime_ms").alias("stime"), "window_no"
        )
        return runs.join(window_metrics, "window_no").drop("window_no")


def compute_run_kpis(
    hits: DataFrame,
    runs: DataFrame,
    length_ms: int = KPI_WINDOW_MS,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``stime``, the ``sums``, ``sessions`` and the KPIs for each started run with visible hits.

    A hit is visible to a run if it falls in the run's window and was stored before the run started.
    """
    windows = _RunWindows(runs, length_ms)
    event_time = col("sstime")
    visible_hits = windows.ending(
        hits,
        after=greatest(event_time, unix_millis("stored_at")),
        until=event_time + length_ms,
    )
    return windows.for_each_run(_compute_kpis_by_window(visible_hits, sums))


def compute_restated_kpis(
    hits: DataFrame, runs: DataFrame, length_ms: int = KPI_WINDOW_MS
) -> DataFrame:
    """Compute ``late_hits`` and full-window KPIs for each run whose window received hits after the run started."""
    windows = _RunWindows(runs, length_ms)
    event_time = col("sstime")
    late_counts = (
        windows.ending(
            hits,
            after=event_time,
            until=least(event_time + length_ms, unix_millis("stored_at")),
        )
        .select(explode_windows())
        .groupBy("window_no")
        .agg(count("*").alias("late_hits"))
    )
    restated_kpis = _compute_kpis_by_window(
        windows.ending(hits, after=event_time, until=event_time + length_ms)
    )
    return windows.for_each_run(
        late_counts.join(restated_kpis.drop("sessions"), "window_no")
    )
