"""Clickstream navigation analysis. Hits within a session are ordered by event time, then by row key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from footfall.operators.history import TIME_ORDER
from footfall.operators.joins import skew_aware_join, measure_size
from footfall.operators.ordered import OrderedGroups, build_ordered_groups
from footfall.workspace import checkpoint_eagerly

PATH_SEPARATOR = " > "

# Paths up to this many characters are built for every session; longer ones only if they could make the top N.
_SHORT_PATH_CHARS = 4096


def _order_session_hits(hits: DataFrame, save: bool = False) -> OrderedGroups:
    return build_ordered_groups(
        hits.select("ssid", "urlname", *TIME_ORDER), ["ssid"], TIME_ORDER, save=save
    )


def get_page_transitions(hits: DataFrame) -> DataFrame:
    """Return ``ssid``, ``from_page`` and ``to_page`` for each consecutive pair of session hits, including reloads."""
    return (
        _order_session_hits(hits)
        .with_next(to_page="urlname")
        .rows.where(col("to_page").isNotNull())
        .select("ssid", col("urlname").alias("from_page"), "to_page")
    )


def links(hits: DataFrame) -> DataFrame:
    """Return the navigation graph's edges ``(src, dst)``, excluding reloads, with transition counts as ``weight``."""
    return (
        get_page_transitions(hits)
        .where(col("from_page") != col("to_page"))
        .groupBy(col("from_page").alias("src"), col("to_page").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def get_page_nodes(hits: DataFrame) -> DataFrame:
    """Return each distinct visited page as a ``node`` of the navigation graph."""
    return hits.select(col("urlname").alias("node")).distinct()


def compute_transition_stats(hits: DataFrame) -> DataFrame:
    """Compute the transition count, distinct session count and transition probability for each page pair."""
    transition_counts = checkpoint_eagerly(
        get_page_transitions(hits)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), count_distinct("ssid").alias("sessions"))
    )
    outgoing_totals = transition_counts.groupBy("from_page").agg(
        F.sum("moves").alias("leaving")
    )
    return (
        skew_aware_join(
            transition_counts, outgoing_totals, ["from_page"], spread_by=["to_page"]
        )
        .withColumn("probability", col("moves") / col("leaving"))
        .drop("leaving")
    )


def compute_exits_and_dwell(hits: DataFrame) -> DataFrame:
    """Compute each page's exits, exit rate and average dwell time (time to the next hit, excluding exits)."""
    is_exit = col("next_ms").isNull()
    return (
        _order_session_hits(hits)
        .with_next(next_ms="sstime")
        .rows.groupBy("urlname")
        .agg(
            count("*").alias("pv"),
            count_if(is_exit).alias("exits"),
            avg(is_exit.cast("int")).alias("exit_rate"),
            avg(col("next_ms") - col("sstime")).alias("avg_dwell_ms"),
        )
    )


def compute_funnel(hits: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the sessions that visit the pages in ``steps`` in order, allowing other hits in between.

    ``conversion`` is relative to the previous step, or to all sessions for the first step.
    """
    if not steps:
        raise ValueError("a funnel needs at least one page")
    # Checkpoint first, because a hot session causes these hits to be rescanned for every step.
    funnel_hits = checkpoint_eagerly(
        hits.where(col("urlname").isin(*steps)).select("ssid", "urlname", *TIME_ORDER)
    )
    sessions = _order_session_hits(funnel_hits)
    step_conditions = [col("urlname") == steps[0]]
    for previous_step, page in enumerate(steps[1:], start=1):
        sessions = sessions.with_earlier(
            "max", **{f"past_step_{previous_step}": step_conditions[-1]}
        )
        step_conditions.append(
            (col("urlname") == page) & col(f"past_step_{previous_step}")
        )

    furthest_step = coalesce(
        *[
            when(step_conditions[index], index + 1)
            for index in reversed(range(len(steps)))
        ]
    )
    step_counts = array(
        *[count_if(col("step_no") >= step_no) for step_no in range(len(steps) + 1)]
    )
    previous_count = get("reached", col("index"))
    current_count = get("reached", col("index") + 1)
    return (
        sessions.rows.select("ssid", furthest_step.alias("step_no"))
        .unionByName(hits.select("ssid", lit(0).alias("step_no")))
        .groupBy("ssid")
        .agg(F.max("step_no").alias("step_no"))
        .agg(step_counts.alias("reached"))
        .select("reached", posexplode(lit(list(steps))).alias("index", "urlname"))
        .select(
            (col("index") + 1).alias("step_no"),
            "urlname",
            current_count.alias("sessions"),
            try_divide(current_count, previous_count).alias("conversion"),
        )
    )


def get_top_paths(
    hits: DataFrame, top_n: int = 100, short_chars: int = _SHORT_PATH_CHARS
) -> DataFrame:
    """Return the ``top_n`` most common full session paths, excluding reloads; ties are broken lexicographically.

    The path of an unbounded session can be too large for a single task, yet it rarely makes the top N. Paths
    longer than ``short_chars`` are therefore first summarized by length and prefix, and are built in full
    only if the summary does not rule them out. The result does not depend on ``short_chars``.
    """
    step_chars = length("urlname") + len(PATH_SEPARATOR)
    steps = (
        _order_session_hits(hits, save=True)
        .with_previous(previous="urlname")
        .where(~col("urlname").eqNullSafe(col("previous")))
        .with_earlier("sum", offset=step_chars)
        .rows.select("ssid", "urlname", coalesce("offset", lit(0)).alias("offset"))
    )
    is_in_prefix = col("offset") < short_chars + len(PATH_SEPARATOR)
    path_summaries = checkpoint_eagerly(
        steps.groupBy("ssid").agg(
            substring(_build_path(is_in_prefix), 1, short_chars).alias("path"),
            (F.sum(step_chars) - len(PATH_SEPARATOR)).alias("chars"),
        )
    )
    is_long = col("chars") > short_chars
    session_count, long_session_count = path_summaries.agg(
        count("*"), count_if(is_long)
    ).first()
    path_groups = path_summaries.groupBy("path", "chars").agg(
        count("*").alias("sessions")
    )
    paths = path_groups.where(~is_long).drop("chars")
    candidates = (
        measure_size(
            checkpoint_eagerly(
                _filter_top_path_candidates(path_groups, is_long, top_n).drop(
                    "sessions"
                )
            )
        )
        if long_session_count
        else None
    )
    if candidates and candidates.count:
        candidate_sessions = skew_aware_join(
            path_summaries.where(is_long),
            candidates,
            ["path", "chars"],
            ["ssid"],
            "inner",
        )
        paths = paths.unionByName(
            skew_aware_join(
                steps, candidate_sessions.select("ssid"), ["ssid"], ["offset"], "inner"
            )
            .groupBy("ssid")
            .agg(_build_path(lit(True)).alias("path"))
            .groupBy("path")
            .agg(count("*").alias("sessions"))
        )
    sort_order = [desc("sessions"), asc("path")]
    return (
        paths.orderBy(sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(sort_order)).alias("path_rank"),
            "path",
            "sessions",
            try_divide("sessions", lit(session_count)).alias("session_share"),
        )
    )


def _build_path(is_included: Column) -> Column:
    ordered_steps = sort_array(
        collect_list(when(is_included, struct("offset", "urlname")))
    )
    return array_join(ordered_steps["urlname"], PATH_SEPARATOR)


def _filter_top_path_candidates(
    path_groups: DataFrame, is_long: Column, top_n: int
) -> DataFrame:
    """Return the long-path groups that could make the top N if all their sessions shared the same full path.

    Each group has a lower bound on the session count of its most common path. The group ranked ``top_n``
    by that bound sets the threshold that any top-N path must meet.
    """
    lower_bounds = path_groups.select(
        when(is_long, 1).otherwise(col("sessions")).alias("sessions"), "path"
    )
    threshold = lower_bounds.orderBy(desc("sessions"), "path").offset(top_n - 1).first()
    if threshold is None:
        return path_groups.where(is_long)
    sessions = col("sessions")
    return path_groups.where(
        is_long
        & (
            (sessions > threshold.sessions)
            | (sessions == threshold.sessions) & (col("path") <= threshold.path)
        )
    )
