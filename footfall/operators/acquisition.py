"""Acquisition reports: traffic channels, device breakdowns and campaign attribution.

Referrer and browser details are in the raw log lines but not in the hit store, so reports that
need them take hits parsed from messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from footfall.functions.browsers import browser, device_class
from footfall.functions.ids import is_visitor_id
from footfall.functions.pages import query_parameter, normalized_host
from footfall.operators.history import TIME_ORDER
from footfall.operators.joins import skew_aware_join
from footfall.operators.ordered import build_ordered_groups
from footfall.operators.sessions import is_bounce, kpis, aggregate_sessions
from footfall.workspace import checkpoint_eagerly

# URL query parameters that hold the campaign name and the search terms.
CAMPAIGN_PARAMETER = "from"
SEARCH_PARAMETER = "q"


def _first_hit_struct(*columns: Column | str) -> Column:
    return min_by(struct(*columns), struct("sstime", "msg_id")).alias("first")


def channel_kpis(hits: DataFrame, goal_page: str) -> DataFrame:
    """Compute session KPIs and the ``goal_page`` conversion rate by the channel and source of the first hit.

    The ``channel`` is the first match of: ``campaign`` for a tagged URL, ``direct`` for no referrer, ``internal``
    for a self-referral, ``search`` when the referrer contains search terms, and otherwise ``referral``.
    The ``source`` is the campaign name or the referrer host.
    """
    campaign = query_parameter("url", CAMPAIGN_PARAMETER)
    referrer_host = normalized_host("referrer")
    channel = (
        when(campaign.isNotNull(), "campaign")
        .when(referrer_host == "", "direct")
        .when(referrer_host == normalized_host("url"), "internal")
        .when(query_parameter("referrer", SEARCH_PARAMETER).isNotNull(), "search")
        .otherwise("referral")
    )
    converted = F.max((col("urlname") == goal_page).cast("int")).alias("converted")
    return (
        aggregate_sessions(
            hits, extra=[_first_hit_struct("url", "referrer"), converted]
        )
        .select("*", "first.*")
        .groupBy(
            channel.alias("channel"), coalesce(campaign, referrer_host).alias("source")
        )
        .agg(*kpis(), avg("converted").alias("conversion"))
    )


def audience_cube(hits: DataFrame) -> DataFrame:
    """Cube page views and session KPIs by ``device``, ``browser`` and ``language``; null marks a rolled-up dimension.

    Dimensions come from each session's first hit. Pre-aggregating avoids expanding every session eightfold in the cube.
    """
    dimensions = {
        "device": device_class("first.user_agent"),
        "browser": browser("first.user_agent"),
        "language": lower("first.language"),
    }
    measures = {
        "sessions": lit(1),
        "pv": "hits",
        "br": is_bounce(),
        "avgtime": "duration_ms",
        "avgdeep": "pages",
    }
    return (
        aggregate_sessions(hits, extra=[_first_hit_struct("user_agent", "language")])
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .cube(*dimensions)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(
            {name: col(name) / col("sessions") for name in ("br", "avgtime", "avgdeep")}
        )
    )


def campaign_attribution(hits: DataFrame, goal_page: str) -> DataFrame:
    """Compute each campaign's ``clicks`` and attributed orders under the standard attribution models.

    An order is a hit on ``goal_page``. Its journey is the visitor's campaign clicks since their previous
    order, across any number of sessions. The order is credited to every campaign in the journey (``assisted``),
    to the first click, to the last click, or evenly across all clicks (``linear``). Malformed visitor IDs
    are excluded because they are shared by many people.
    """
    is_click = col("campaign").isNotNull()
    is_order = col("urlname") == goal_page
    events = checkpoint_eagerly(
        hits.withColumn("campaign", query_parameter("url", CAMPAIGN_PARAMETER))
        .where(is_visitor_id("uvid") & (is_click | is_order))
        .select("uvid", *TIME_ORDER, "campaign", is_order.cast("int").alias("orders"))
    )
    journey_keys = ["uvid", "journey_no"]
    click_no = when(is_click, col("event_no"))
    journey_campaigns = checkpoint_eagerly(
        build_ordered_groups(events, ["uvid"], TIME_ORDER)
        .with_earlier("sum", journey_no="orders", event_no=lit(1))
        .rows.fillna(0)
        .groupBy(*journey_keys, "campaign")
        .agg(
            count("campaign").alias("clicks"),
            F.min(click_no).alias("first_no"),
            F.max(click_no).alias("last_no"),
            F.sum("orders").alias("orders"),
        )
    )
    converted_journeys = (
        journey_campaigns.groupBy(journey_keys)
        .agg(
            F.sum("clicks").alias("all_clicks"),
            F.min("first_no").alias("very_first_no"),
            F.max("last_no").alias("very_last_no"),
            F.sum("orders").alias("all_orders"),
        )
        .where("all_orders > 0 AND all_clicks > 0")
    )
    return (
        skew_aware_join(
            journey_campaigns.where(is_click),
            converted_journeys,
            journey_keys,
            spread_by=["campaign"],
        )
        .groupBy("campaign")
        .agg(
            F.sum("clicks").alias("clicks"),
            count("all_orders").alias("assisted_orders"),
            count_if(col("first_no") == col("very_first_no")).alias(
                "first_click_orders"
            ),
            count_if(col("last_no") == col("very_last_no")).alias("last_click_orders"),
            coalesce(F.sum(col("clicks") / col("all_clicks")), lit(0.0)).alias(
                "linear_orders"
            ),
        )
    )


def search_terms(hits: DataFrame, search_page: str) -> DataFrame:
    """Compute search and session counts, exit rate and retry rate for each site search term."""
    term = when(
        col("urlname") == search_page, lower(query_parameter("url", SEARCH_PARAMETER))
    )
    return (
        build_ordered_groups(
            hits.select("ssid", "urlname", *TIME_ORDER, term.alias("term")),
            ["ssid"],
            TIME_ORDER,
        )
        .with_next(next_page="urlname")
        .rows.where(col("term").isNotNull())
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_distinct("ssid").alias("sessions"),
            avg(col("next_page").isNull().cast("int")).alias("exit_rate"),
            avg(col("next_page").eqNullSafe(search_page).cast("int")).alias(
                "retry_rate"
            ),
        )
    )
