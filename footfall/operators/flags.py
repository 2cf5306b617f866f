"""Per-hit traffic measures. Each of the five is 0 or 1, so reports only need to sum them.

``pv``       always 1.
``uv``       0 if an earlier-arriving hit has the same visitor and an earlier event time in the same half-day.
``vv``       the same rule, applied to the session.
``newcust``  0 if any earlier-arriving hit has the same visitor, regardless of event time.
``newip``    the same rule, applied to the client IP.

Hits with equal event times therefore all count, as does a late-arriving hit that is the earliest so far in its half-day.

The only state required is the minimum event time per measure, id and period. It is stored in a
*seen-ids* table with the columns ``SEEN_IDS_KEY`` and ``seen_ms``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    every,
    inline,
    lit,
    min_by,
    struct,
    timestamp_millis,
    when,
)

from footfall.functions.clock import HOUR_MS, floor_to, to_local_ms
from footfall.functions.ids import is_session_id, is_visitor_id
from footfall.operators.ordered import build_ordered_groups

PERIOD_FLAGS = ("uv", "vv")
LIFETIME_FLAGS = ("newip", "newcust")
FLAGS = (*PERIOD_FLAGS, *LIFETIME_FLAGS)
MEASURES = ("pv", *FLAGS)

# The id column that each flag is computed from.
ID_COLUMNS = {"uv": "uvid", "vv": "ssid", "newip": "cip", "newcust": "uvid"}

# The id comes first because sorts are fastest when the leading column has high cardinality.
SEEN_IDS_KEY = ("id_value", "metric", "since_ms")


@dataclass(frozen=True)
class CountingRules:
    """Rules for when a visitor or session is counted again.

    ``period_hours`` and ``zone`` define the period in local time: 12 for half-days, 24 for days. With
    ``check_ids``, a hit with a malformed session id does not suppress ``uv`` for later hits, and one with
    a malformed visitor id does not suppress ``vv``.
    """

    period_hours: int = 12
    zone: str = "UTC"
    check_ids: bool = True

    def period_start(self, ms: Column | str) -> Column:
        return floor_to(to_local_ms(ms, self.zone), self.period_hours * HOUR_MS)


HALF_DAY_RULES = CountingRules()


def explode_id_occurrences(
    flags: Sequence[str] = FLAGS, rules: CountingRules = HALF_DAY_RULES
) -> Column:
    """Explode a hit into one seen-ids row per flag; ``seen_ms`` is null if the row must not update the state."""
    has_valid_id = {"uv": is_session_id("ssid"), "vv": is_visitor_id("uvid")}

    def build_occurrence(flag: str) -> Column:
        if flag in LIFETIME_FLAGS:
            since_ms = seen_ms = lit(0).cast("bigint")
        else:
            since_ms = rules.period_start("sstime")
            seen_ms = (
                when(has_valid_id[flag], col("sstime"))
                if rules.check_ids
                else col("sstime")
            )
        return struct(
            lit(flag).alias("metric"),
            col(ID_COLUMNS[flag]).alias("id_value"),
            since_ms.alias("since_ms"),
            seen_ms.alias("seen_ms"),
        )

    return inline(array(*[build_occurrence(flag) for flag in flags]))


def build_seen_ids(occurrences: DataFrame) -> DataFrame:
    """Aggregate id occurrences into a seen-ids table. Rows with a null id or time never match and are dropped."""
    return (
        occurrences.dropna()
        .groupBy(*SEEN_IDS_KEY)
        .agg(F.min("seen_ms").alias("seen_ms"))
    )


def compute_partial_measures(
    hits: DataFrame,
    arrival_cols: Sequence[str],
    seen_ids: DataFrame | None = None,
    rules: CountingRules = HALF_DAY_RULES,
    max_rows: int | None = None,
    save: bool = False,
) -> DataFrame:
    """Return one to four rows per hit that sum to the hit's measures.

    Reports can sum these rows directly, avoiding the shuffle needed to regroup the flags by hit.
    ``arrival_cols`` order and uniquely identify the hits, ``seen_ids`` is the state from before these hits,
    and ``max_rows`` is an optional upper bound on the hit count. With ``save``, hits that have a hot id are
    scanned only twice, at the cost of writing their ids to the shared directory.
    """

    def get_occurrences(df: DataFrame, flags: Sequence[str]) -> DataFrame:
        df = df.select(
            *arrival_cols, "sstime", "cip", explode_id_occurrences(flags, rules)
        )
        if seen_ids is None:
            return df
        # State rows have null arrival columns, so they sort first, and a null sstime, which filters them out later.
        return df.unionByName(
            seen_ids.where(col("metric").isin(*flags)), allowMissingColumns=True
        )

    groups = build_ordered_groups(
        get_occurrences(hits, PERIOD_FLAGS), SEEN_IDS_KEY, arrival_cols, max_rows, save
    )
    period_flags_df = groups.with_earlier("min", oldest="seen_ms").rows.selectExpr(
        *arrival_cols,
        "sstime",
        "metric",
        "oldest IS NULL OR oldest >= sstime AS counts",
    )
    if save and groups.is_split:
        hits = groups.rows.where(
            "metric = 'uv' AND sstime IS NOT NULL"
        ).withColumnRenamed("id_value", "uvid")
    lifetime_flags_df = (
        get_occurrences(hits, LIFETIME_FLAGS)
        .groupBy("id_value", "metric")
        .agg(_first_hit_agg(arrival_cols).alias("first"))
        .selectExpr("first.*", "metric", "true AS counts")
    )
    # Every hit has exactly one "uv" row, which also carries its page view.
    return (
        period_flags_df.unionByName(lifetime_flags_df)
        .where("sstime IS NOT NULL AND (metric = 'uv' OR counts)")
        .selectExpr(
            *arrival_cols,
            "sstime",
            "int(metric = 'uv') AS pv",
            *[f"int(metric = '{flag}' AND counts) AS {flag}" for flag in FLAGS],
        )
    )


def _first_hit_agg(arrival_cols: Sequence[str]) -> Column:
    """Aggregate to the ``arrival_cols`` and ``sstime`` of an id's first hit. The time is null for an already seen id."""
    if list(arrival_cols) != ["msg_id"]:
        return F.min(struct(*arrival_cols, "sstime"))
    # Numeric columns allow hash aggregation, whereas min over a struct forces a sort-based aggregation.
    first_hit_ms = when(every(col("sstime").isNotNull()), min_by("sstime", "msg_id"))
    return struct(F.min("msg_id").alias("msg_id"), first_hit_ms.alias("sstime"))


def build_traffic_facts(
    hits: DataFrame,
    arrival_cols: Sequence[str],
    seen_ids: DataFrame | None = None,
    rules: CountingRules = HALF_DAY_RULES,
    max_rows: int | None = None,
) -> DataFrame:
    """Return one row per hit with its ``arrival_cols``, its event time as ``date`` and the five measures."""
    return (
        compute_partial_measures(hits, arrival_cols, seen_ids, rules, max_rows)
        .groupBy(*arrival_cols, timestamp_millis("sstime").alias("date"))
        .agg(*[F.max(name).alias(name) for name in MEASURES])
    )


def sum_measures() -> list[Column]:
    """Return a sum aggregate for each of the five measures, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in MEASURES]
