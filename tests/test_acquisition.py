"""Tests for traffic sources, campaign attribution and search terms, using hand-computed expected results."""

from footfall.functions.browsers import browser
from footfall.operators.acquisition import (
    campaign_attribution,
    channel_kpis,
    search_terms,
)
from tests.compare import assert_rows_equal
from tests.made_up import (
    at_minute,
    make_hits_df,
    session,
    make_stored_row,
    make_visitor_id,
)


def make_journey(uvid, *steps):
    """Build one hit per minute, each in its own session. A step is a click on the named campaign, or ``$`` for an order."""
    pages = [
        (
            {"urlname": "/thanks"}
            if step == "$"
            else {"url": f"http://site.example/?from={step}"}
        )
        for step in steps
    ]
    return [
        make_stored_row(at_minute(minute), uvid=uvid, ssid=session(minute), **page)
        for minute, page in enumerate(pages)
    ]


def test_attributes_order_to_clicks_since_previous_order(spark):
    rows = (
        make_journey(make_visitor_id(1), *"abbc$$b$a")
        + make_journey(make_visitor_id(2), "c")
        + make_journey("", "a", "$")
    )
    expected = [
        ("a", 2, 1, 1, 0, 0.25),
        ("b", 3, 2, 1, 1, 1.5),
        ("c", 2, 1, 0, 1, 0.25),
    ]
    assert_rows_equal(
        campaign_attribution(make_hits_df(spark, rows), "/thanks"), expected
    )


def test_first_hit_determines_channel(spark):
    landing_hits = [
        (
            "http://site.example/?x=1&from=new+year",
            "http://find.example/?q=tea",
            "campaign",
            "new year",
        ),
        ("http://site.example/#?from=fragment", "", "direct", ""),
        (
            "http://m.site.example/?from=",
            "http://WWW.site.example/a",
            "internal",
            "site.example",
        ),
        (
            "http://site.example/",
            "http://find.example/?q=100%",
            "search",
            "find.example",
        ),
        (
            "http://site.example/?notfrom=a",
            "http://news.example/",
            "referral",
            "news.example",
        ),
    ]
    rows = [
        (n, session(n), at_minute(0), "/a", url, referrer)
        for n, (url, referrer, *_) in enumerate(landing_hits)
    ]
    order_hit = (
        9,
        session(1),
        at_minute(1),
        "/thanks",
        "http://site.example/?from=later",
        "",
    )
    schema = "msg_id bigint, ssid string, sstime bigint, urlname string, url string, referrer string"
    result_df = channel_kpis(
        spark.createDataFrame([*rows, order_hit], schema), "/thanks"
    )
    expected = [
        (channel, source, float(channel == "direct"))
        for *_, channel, source in landing_hits
    ]
    assert_rows_equal(result_df.select("channel", "source", "conversion"), expected)


def test_decodes_search_terms_and_computes_follow_up_rates(spark):
    def make_search_hit(minute, query):
        return make_stored_row(
            at_minute(minute),
            urlname="/search",
            url=f"http://site.example/search?q={query}",
        )

    non_search_hit = make_stored_row(at_minute(2), url="http://site.example/?q=no")
    rows = [
        make_search_hit(0, "Caf%C3%A9"),
        make_search_hit(1, "tea"),
        non_search_hit,
        make_search_hit(3, "café"),
    ]
    assert_rows_equal(
        search_terms(make_hits_df(spark, rows), "/search"),
        [("café", 2, 1, 0.5, 0.5), ("tea", 1, 1, 0.0, 0.0)],
    )


def test_parses_browser_from_real_user_agents(spark):
    webkit = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko)"
    user_agents = [
        (f"{webkit} Chrome/123.0.0.0 Safari/537.36", "Chrome/123"),
        (f"{webkit} Chrome/123.0.0.0 Safari/537.36 Edg/122.0.2365.92", "Edge/122"),
        (f"{webkit} Chrome/121.0.0.0 Safari/537.36 OPR/107.0.0.0", "Opera/107"),
        (
            "Mozilla/5.0 (X11; Linux x86_64; rv:124.0) Gecko/20100101 Firefox/124.0",
            "Firefox/124",
        ),
        (
            "Mozilla/5.0 (iPhone) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.4 Mobile Safari/604.1",
            "Safari/17",
        ),
        ("curl/8.5.0", "curl/8"),
    ]
    assert_rows_equal(
        spark.createDataFrame(user_agents, "agent string, name string").select(
            "agent", browser("agent")
        ),
        user_agents,
    )
