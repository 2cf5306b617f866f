"""Test plans against their reference SQL on realistic and edge-case data, and check that they run on empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from footfall.plans import (
    acquisition,
    facts,
    feed,
    kpis,
    live,
    navigation,
    sessions,
    store,
    traffic,
    visitors,
)
from footfall.plans.catalog import PLANS
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF

BATCH_PLANS = [
    (facts.traffic_facts_backfill, facts.ARCHIVE_FACTS_SQL),
    (facts.traffic_facts_incremental, facts.FACTS_AFTER_HISTORY_SQL),
    (facts.traffic_facts_rebuild, facts.STORED_FACTS_SQL),
    (facts.visitor_erasure, facts.FACTS_AFTER_ERASURE_SQL),
    (kpis.session_kpis_by_key_pattern, kpis.PATTERN_KPIS_SQL),
    (sessions.lost_hit_report, sessions.LOST_HITS_SQL),
    (feed.parse_hits, feed.PARSED_HITS_SQL),
    (feed.quarantine_lines, feed.MALFORMED_LINES_SQL),
    (feed.quarantine_repair, feed.REPAIRED_LINES_SQL),
    (feed.feed_quality_hourly, feed.FEED_QUALITY_SQL),
    (feed.arrival_delay_report, feed.ARRIVAL_DELAYS_SQL),
    (kpis.session_kpi_job, kpis.KPIS_AS_OF_SQL),
    (kpis.session_kpi_scheduled_runs, kpis.RUN_KPIS_SQL),
    (kpis.kpi_late_restatement, kpis.RESTATED_KPIS_SQL),
    (kpis.session_kpis_sliding, kpis.SLIDING_KPIS_SQL),
    (kpis.kpi_window_edge_bias, kpis.EDGE_BIAS_SQL),
    (store.history_range_scan, store.RANGE_SCAN_SQL),
    (store.history_window_scan, store.WINDOW_SCAN_SQL),
    (store.history_column_lookup, store.COLUMN_LOOKUP_SQL),
    (store.history_scan_requests, store.SCAN_RESULTS_SQL),
    (store.history_lookup_requests, store.LOOKUP_RESULTS_SQL),
    (store.history_drop_resends, store.DEDUPLICATED_HISTORY_SQL),
    (store.history_expiry, store.EXPIRED_IDS_SQL),
    (store.first_seen_registry_merge, store.REGISTRY_SQL),
    (traffic.traffic_rollup, traffic.ROLLUP_SQL),
    (traffic.traffic_by_local_period, traffic.LOCAL_PERIODS_SQL),
    (traffic.unique_visitor_overcount, traffic.UV_OVERCOUNT_SQL),
    (traffic.daily_site_report, traffic.DAILY_REPORT_SQL),
    (traffic.top_pages_daily, traffic.TOP_PAGES_SQL),
    (traffic.traffic_anomaly_hours, traffic.ANOMALOUS_HOURS_SQL),
    (sessions.session_stats, sessions.SESSION_STATS_SQL),
    (sessions.landing_page_kpis, sessions.LANDING_PAGE_KPIS_SQL),
    (sessions.new_vs_returning_kpis, sessions.VISITOR_TYPE_KPIS_SQL),
    (sessions.session_depth_distribution, sessions.DEPTH_DISTRIBUTION_SQL),
    (sessions.shared_session_ids, sessions.SHARED_SESSIONS_SQL),
    (sessions.peak_concurrent_sessions, sessions.PEAK_CONCURRENCY_SQL),
    (sessions.sessionize_by_inactivity, sessions.VISITS_SQL),
    (visitors.rolling_active_visitors, visitors.ROLLING_ACTIVE_SQL),
    (visitors.visitor_retention_cohorts, visitors.RETENTION_SQL),
    (visitors.visitor_profiles, visitors.VISITOR_PROFILES_SQL),
    (visitors.client_ip_profiles, visitors.ADDRESS_PROFILES_SQL),
    (visitors.burst_visitors, visitors.BURSTS_SQL),
    (visitors.robot_traffic_split, visitors.ROBOT_SPLIT_SQL),
    (visitors.visitor_identity_clusters, visitors.IDENTITY_CLUSTERS_SQL),
    (navigation.page_exits_and_dwell, navigation.EXITS_AND_DWELL_SQL),
    (navigation.page_transitions, navigation.TRANSITIONS_SQL),
    (navigation.top_session_paths, navigation.TOP_PATHS_SQL),
    (navigation.page_funnel, navigation.FUNNEL_SQL),
    (acquisition.channel_kpis, acquisition.CHANNEL_KPIS_SQL),
    (acquisition.audience_kpi_cube, acquisition.AUDIENCE_CUBE_SQL),
    (acquisition.campaign_attribution, acquisition.ATTRIBUTED_ORDERS_SQL),
    (acquisition.site_search_terms, acquisition.SEARCH_TERMS_SQL),
]

STREAMING_PLANS = [
    (facts.traffic_stream_job, facts.FACTS_AFTER_HISTORY_SQL),
    (facts.traffic_stream_restart, facts.DELIVERY_AUDIT_SQL),
    (facts.traffic_stream_shared_store, facts.FACTS_WITH_LATE_LOAD_SQL),
    (live.stream_closed_half_days, live.CLOSED_HALF_DAYS_SQL),
    (live.stream_finished_visits, live.FINISHED_VISITS_SQL),
    (facts.ingest_to_kpis_job, facts.RUN_REPORTS_SQL),
    (live.history_ingest_stream, live.INGESTED_HISTORY_SQL),
    (live.stream_first_sightings, live.FIRST_OCCURRENCES_SQL),
    (live.stream_traffic_rollup, live.HOURLY_TRAFFIC_SQL),
    (live.stream_session_table, live.SESSION_TABLE_SQL),
    (live.stream_session_kpis, live.LIVE_KPIS_SQL),
    (live.stream_inactivity_visits, live.VISIT_TABLE_SQL),
    (live.stream_drop_resends, live.DEDUPLICATED_HITS_SQL),
    (live.stream_late_hit_routing, live.HIT_ROUTES_SQL),
    (live.stream_new_ids_with_expiry, live.NEW_IDS_WEEK_TTL_SQL),
    (live.stream_ip_rate_alerts, live.RATE_ALERTS_SQL),
]

SQL_BY_PLAN = {plan.__name__: query for plan, query in BATCH_PLANS + STREAMING_PLANS}


@pytest.fixture(scope="module")
def runs(request, spark, small_dir, awkward_dir, empty_dir):
    """Run the plans for all selected tests in a thread pool, since a single small plan leaves most cores idle."""
    dataset_configs = {
        "small": (small_dir, {}),
        "awkward": (awkward_dir, LARGE_DATA_CONF),
        "empty": (empty_dir, {}),
    }

    def run_plan(name, dataset):
        session, (data_dir, spark_conf) = spark.newSession(), dataset_configs[dataset]
        for setting in spark_conf.items():
            session.conf.set(*setting)
        return PLANS[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params["result"]
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_plan, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, runs):
    return runs[request.param].result()


def parametrize_plans(plan_names, dataset):
    cases = [pytest.param(name, (name, dataset), id=name) for name in plan_names]
    return pytest.mark.parametrize(("name", "result"), cases, indirect=["result"])


@parametrize_plans(SQL_BY_PLAN, "small")
def test_matches_reference_sql(small_dir, name, result):
    assert_matches_sql(result, SQL_BY_PLAN[name], small_dir)


@parametrize_plans([plan.__name__ for plan, _ in BATCH_PLANS], "awkward")
def test_matches_reference_sql_with_hot_keys_split_and_broadcast_disabled(
    awkward_dir, name, result
):
    assert_matches_sql(result, SQL_BY_PLAN[name], awkward_dir)


@parametrize_plans(sorted(PLANS), "empty")
def test_runs_on_empty_tables(name, result):
    expected_row_counts = {
        "page_funnel": 4,
        "hourly_traffic_forecast": 168,
        "session_kpis_by_key_pattern": 3,
    }
    assert result.num_rows == expected_row_counts.get(name, 0)


def test_every_plan_is_documented():
    documented_plans = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs" / "plans.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_plans) == sorted(PLANS)
