"""Site-wide traffic reports over stored hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_millis,
    try_element_at,
    when,
)

from footfall.functions.clock import (
    DAY_MS,
    HOUR_MS,
    calendar_periods,
    date_of,
    floor_to,
    hour_of_day,
    to_local_ms,
)
from footfall.functions.ids import explode_ids
from footfall.operators.flags import (
    MEASURES,
    SEEN_IDS_KEY,
    PERIOD_FLAGS,
    CountingRules,
    sum_measures,
    explode_id_occurrences,
)
from footfall.operators.history import LIFETIME_ID_COLUMNS, STORE_ORDER
from footfall.operators.joins import skew_aware_join
from footfall.operators.ordered import build_ordered_groups
from footfall.operators.sessions import kpis, aggregate_sessions


def compute_hourly_totals(
    measures: DataFrame, time_ms: Column | str = "sstime"
) -> DataFrame:
    """Sum the five measures by ``hour_ms``, from complete or partial fact rows."""
    return measures.groupBy(floor_to(time_ms, HOUR_MS).alias("hour_ms")).agg(
        *sum_measures()
    )


def rollup(measures: DataFrame, time_ms: Column | str = "sstime") -> DataFrame:
    """Roll up the five measures by hour, day and month. Daily and monthly totals are summed from hourly totals."""
    return (
        compute_hourly_totals(measures, time_ms)
        .select(calendar_periods("hour_ms"), *MEASURES)
        .groupBy("grain", "period_start")
        .agg(*sum_measures())
    )


def aggregate_by_local_period(hits: DataFrame, timezone: str) -> DataFrame:
    """Compute ``pv``, ``uv`` and ``vv`` for each ``day``, ``am`` and ``pm`` period in the given ``timezone``.

    All three periods share a single sort by id and local day.
    """
    half_day = when(hour_of_day(to_local_ms("sstime", timezone)) < 12, "am").otherwise(
        "pm"
    )
    hit_ids = hits.select(
        *STORE_ORDER,
        "sstime",
        half_day.alias("half"),
        explode_id_occurrences(PERIOD_FLAGS, CountingRules(24, timezone)),
    )
    is_am = col("half") == "am"

    def make_period(name: Column, min_prior_ms: Column) -> Column:
        return struct(
            name.alias("period"),
            coalesce(min_prior_ms >= col("sstime"), lit(True)).alias("counts"),
        )

    periods = array(
        make_period(lit("day"), least("oldest_am", "oldest_pm")),
        make_period(
            col("half"), when(is_am, col("oldest_am")).otherwise(col("oldest_pm"))
        ),
    )
    return (
        build_ordered_groups(hit_ids, SEEN_IDS_KEY, STORE_ORDER)
        .with_earlier(
            "min",
            oldest_am=when(is_am, col("seen_ms")),
            oldest_pm=when(~is_am, col("seen_ms")),
        )
        .rows.select(date_of("since_ms").alias("local_date"), "metric", inline(periods))
        .groupBy("local_date", "period")
        .agg(
            count_if(col("metric") == "uv").alias("pv"),
            *[
                count_if((col("metric") == flag) & col("counts")).alias(flag)
                for flag in PERIOD_FLAGS
            ],
        )
    )


def compute_uv_overcount(hits: DataFrame) -> DataFrame:
    """Break down each half-day's ``uv`` total into distinct ``visitors`` and three sources of overcounting.

    A visitor is counted again when their older hits had malformed session ids (``odd_id_hits``), when a hit ties
    with the earliest event time so far (``tied_hits``), or when it predates all hits so far (``late_hits``).
    """
    event_ms = col("sstime")
    min_prior_ms = col("oldest")
    return (
        build_ordered_groups(
            hits.select(*STORE_ORDER, "sstime", explode_id_occurrences(["uv"])),
            ["id_value", "since_ms"],
            STORE_ORDER,
        )
        .with_earlier("min", oldest="sstime", oldest_trusted="seen_ms")
        .rows.where(
            col("oldest_trusted").isNull() | (col("oldest_trusted") >= event_ms)
        )
        .groupBy(timestamp_millis("since_ms").alias("half_day"))
        .agg(
            count("*").alias("uv"),
            count_if(min_prior_ms.isNull()).alias("visitors"),
            count_if(min_prior_ms < event_ms).alias("odd_id_hits"),
            count_if(min_prior_ms == event_ms).alias("tied_hits"),
            count_if(min_prior_ms > event_ms).alias("late_hits"),
        )
    )


def build_daily_report(hits: DataFrame) -> DataFrame:
    """Return daily page views, distinct and new id counts, and session KPIs, with sessions split at midnight."""
    dated_hits = hits.withColumn("hit_date", date_of("sstime"))
    session_kpis = (
        aggregate_sessions(dated_hits, within=["hit_date"])
        .groupBy("hit_date")
        .agg(F.sum("hits").alias("pv"), *kpis())
    )
    is_visitor = col("id_kind") == "uvid"
    is_new = col("is_new")
    id_counts = (
        dated_hits.select(explode_ids(LIFETIME_ID_COLUMNS), "hit_date", *STORE_ORDER)
        .groupBy("id_value", "id_kind", "hit_date")
        .agg(F.min(struct(*STORE_ORDER)).alias("first"))
        .withColumn(
            "is_new",
            row_number().over(
                Window.partitionBy("id_value", "id_kind").orderBy("first")
            )
            == 1,
        )
        .groupBy("hit_date")
        .agg(
            count_if(is_visitor).alias("visitors"),
            count_if(~is_visitor).alias("ips"),
            count_if(is_visitor & is_new).alias("newcust"),
            count_if(~is_visitor & is_new).alias("newip"),
        )
    )
    return session_kpis.join(id_counts, "hit_date").select(
        "hit_date",
        "pv",
        "visitors",
        "sessions",
        "ips",
        "newcust",
        "newip",
        "br",
        "avgtime",
        "avgdeep",
    )


def get_top_pages(hits: DataFrame, pages_per_day: int = 10) -> DataFrame:
    """Return the most viewed pages per date. Expensive distinct counts are computed only for those pages."""
    dated_hits = hits.withColumn("hit_date", date_of("sstime"))
    page_keys = ["hit_date", "urlname"]
    window = Window.partitionBy("hit_date").orderBy(desc("count"), "urlname")
    # Each date's subtotal row has a null page. It sorts first and therefore gets rank 0.
    top_pages = (
        dated_hits.groupingSets([page_keys, ["hit_date"]], *page_keys)
        .count()
        .withColumn("place", row_number().over(window))
        .where(col("place") <= pages_per_day + 1)
        .select(
            *page_keys,
            (col("place") - 1).alias("page_rank"),
            first("count").over(window).alias("date_pv"),
        )
        .where(col("page_rank") > 0)
    )
    return (
        skew_aware_join(
            dated_hits, top_pages, page_keys, spread_by=["row_key"], how="inner"
        )
        .groupBy("hit_date", "page_rank", "urlname")
        .agg(
            count("*").alias("pv"),
            count_distinct("uvid").alias("visitors"),
            count_distinct("ssid").alias("sessions"),
            (count("*") / F.max("date_pv")).alias("pv_share"),
        )
    )


def detect_hourly_anomalies(
    hits: DataFrame, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Classify hourly page views as ``spike``, ``drop`` or ``normal`` against that hour's median on preceding days.

    Empty hours are zero-filled to expose outages. A date is evaluated only if it and all its baseline days had hits.
    """
    hourly_views = (
        hits.groupBy(
            floor_to("sstime", DAY_MS).alias("day_ms"),
            hour_of_day("sstime").alias("hour"),
        )
        .count()
        .groupBy("day_ms")
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("views"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("pv", coalesce(try_element_at("views", col("hour")), lit(0)))
    )
    baseline_window = (
        Window.partitionBy("hour")
        .orderBy("day_ms")
        .rangeBetween(-baseline_days * DAY_MS, -DAY_MS)
    )
    views, baseline = col("pv"), col("baseline")
    return (
        hourly_views.withColumn(
            "before", sort_array(collect_list("pv").over(baseline_window))
        )
        .where(size("before") == baseline_days)
        .select(
            timestamp_millis(col("day_ms") + col("hour") * HOUR_MS).alias("hour_start"),
            "pv",
            get("before", (baseline_days - 1) // 2).alias("baseline"),
        )
        .withColumn(
            "status",
            when(views > baseline * factor, "spike")
            .when(views * factor < baseline, "drop")
            .otherwise("normal"),
        )
    )
