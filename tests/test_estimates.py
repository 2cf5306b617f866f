"""Tests that compare approximate results with exact results."""

import math

import pytest

from footfall.operators.sessions import sample_sessions
from footfall.operators.sketches import find_heavy_hitters, estimate_unique_counts
from footfall.plans import estimates, live, sql
from footfall.sources.history import read_hits
from tests import made_up
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql

_COUNTS_SQL = (
    "count(*), count(DISTINCT uvid), count(DISTINCT ssid), count(DISTINCT cip)"
)

HALF_DAY_COUNTS_SQL = f"""
WITH {sql.MESSAGE_HITS} SELECT epoch_ms(sstime // {sql.HALF_DAY} * {sql.HALF_DAY}), {_COUNTS_SQL} FROM hits GROUP BY 1"""


def assert_close_counts(result_df, query, data_dir, exact_columns):
    """Assert the first ``exact_columns`` columns match and the rest are at least 1 and within max(3, 5%) of the exact count."""
    estimated, exact = (
        {row[:exact_columns]: row[exact_columns:] for row in to_sorted_rows(rows)}
        for rows in (result_df, run_sql(query, data_dir))
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimated[key], counts, strict=True):
            assert estimate >= 1 and abs(estimate - count) <= max(3, 0.05 * count), key


def query_exact_rows(query, data_dir):
    return to_sorted_rows(run_sql(f"WITH {sql.STORED_HITS} {query}", data_dir))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_unique_counts(spark, data_dir):
    query = f"""
        WITH {sql.STORED_HITS} SELECT grain, date_trunc(grain, epoch_ms(sstime))::TIMESTAMP, {_COUNTS_SQL}
        FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM hits) GROUP BY 1, 2"""
    assert_close_counts(
        estimates.approx_unique_counts(spark, data_dir),
        query,
        data_dir,
        exact_columns=3,
    )


def test_empty_string_counts_as_distinct_value(spark):
    hits_df = made_up.make_hits_df(
        spark, [made_up.make_stored_row(made_up.MIDNIGHT_MS, uvid="", ssid="", cip="")]
    )
    assert_rows_equal(
        estimate_unique_counts(hits_df)
        .select("visitors", "sessions", "ips")
        .distinct(),
        [(1, 1, 1)],
    )


def test_streaming_unique_counts(spark, medium_dir):
    assert_close_counts(
        live.stream_approx_unique_counts(spark, medium_dir),
        HALF_DAY_COUNTS_SQL,
        medium_dir,
        2,
    )


def test_closed_half_day_windows_include_nearly_all_hits(spark, small_dir):
    published = {
        row[0]: row[1:]
        for row in to_sorted_rows(live.stream_closed_half_days(spark, small_dir))
    }
    exact = {
        row[0]: row[1:]
        for row in to_sorted_rows(run_sql(HALF_DAY_COUNTS_SQL, small_dir))
    }
    query = f"WITH {sql.MESSAGE_HITS} SELECT max(sstime) FROM hits WHERE sstime <= stored_ms + 600000"
    max_event_time = run_sql(query, small_dir)
    closed_windows = [
        start
        for start in exact
        if start + 5 * sql.HALF_DAY <= to_sorted_rows(max_event_time)[0][0]
    ]
    assert set(published) <= set(closed_windows) and max(published) == max(
        closed_windows
    )
    assert all(
        actual <= count
        for start in published
        for actual, count in zip(published[start], exact[start])
    )
    assert sum(counts[0] for counts in published.values()) > 0.98 * sum(
        exact[start][0] for start in closed_windows
    )


def test_page_reach(spark, data_dir):
    query = f"""
        WITH {sql.STORED_HITS}
        SELECT urlname, date_trunc('week', hit_date)::DATE, count(*), count(DISTINCT hit_date), count(DISTINCT uvid)
        FROM hits GROUP BY 1, 2"""
    assert_close_counts(
        estimates.approx_page_reach(spark, data_dir), query, data_dir, exact_columns=4
    )


def test_session_depth(spark, data_dir):
    query = f"""
        WITH {sql.STORED_HITS}, {sql.SLIDING_WINDOWS}
        SELECT stime, count(*), count(DISTINCT ssid), count(DISTINCT (ssid, urlname)) FROM windowed GROUP BY 1"""
    result_df = estimates.approx_session_depth(spark, data_dir)
    assert_close_counts(result_df.drop("avgdeep"), query, data_dir, exact_columns=2)
    assert result_df.where("avgdeep <> session_pages / sessions").isEmpty()


def test_session_time_quantiles(spark, data_dir):
    query = f"""
        SELECT start_date, list(duration_ms ORDER BY duration_ms)
        FROM (SELECT min(hit_date) AS start_date, {sql.SESSION_TOTALS} FROM hits GROUP BY ssid) GROUP BY 1"""
    durations = dict(query_exact_rows(query, data_dir))
    rows = to_sorted_rows(estimates.approx_session_time_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (day, len(values)) for day, values in durations.items()
    }
    for day, count, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count) + 1
            assert (
                durations[day][max(min_rank, 1) - 1]
                <= estimate
                <= durations[day][min(max_rank, count) - 1]
            )


def test_heavy_hitters(spark, data_dir):
    query = """
        SELECT id_kind, id_value, count(*) FROM (
            SELECT unnest(['cip', 'uvid', 'ssid', 'urlname']) AS id_kind, unnest([cip, uvid, ssid, urlname]) AS id_value
            FROM hits) GROUP BY 1, 2"""
    counts = {row[:2]: row[2] for row in query_exact_rows(query, data_dir)}
    total = sum(counts.values()) // 4
    reported = {
        row[:2]: row[2:]
        for row in to_sorted_rows(estimates.approx_heavy_hitters(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= reported.keys()
    for key, (hits, total_hits) in reported.items():
        assert (
            counts[key] >= 0.005 * total
            and abs(hits - counts[key]) <= 0.005 * total
            and total_hits == total
        )


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_column(spark):
    uvid_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 210 = 1 THEN 'too rare' ELSE string(id) END AS uvid"
    result_df = find_heavy_hitters(
        spark.range(0, 500_000, numPartitions=20).selectExpr(uvid_expr), ["uvid"]
    )
    assert_rows_equal(result_df.select("id_value"), [("",)])


def test_id_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    query = f"""
        WITH {sql.MESSAGE_HITS}
        SELECT 'uvid', uvid, count(*), uvid IN (SELECT uvid FROM hit_history) FROM hits GROUP BY uvid
        UNION ALL SELECT 'cip', cip, count(*), cip IN (SELECT cip FROM hit_history) FROM hits GROUP BY cip"""
    exact_membership = {
        row[:3]: row[3] for row in to_sorted_rows(run_sql(query, data_dir))
    }
    approx_membership = {
        row[:3]: row[3]
        for row in to_sorted_rows(estimates.approx_new_id_screen(spark, data_dir))
    }
    assert (
        approx_membership.keys() == exact_membership.keys()
        and None not in approx_membership.values()
    )
    assert all(
        approx_membership[key] for key in exact_membership if exact_membership[key]
    )
    for id_kind in ("uvid", "cip"):
        unknown_keys = [
            key
            for key in exact_membership
            if key[0] == id_kind and not exact_membership[key]
        ]
        assert sum(approx_membership[key] for key in unknown_keys) <= 3 + 0.02 * len(
            unknown_keys
        )


def test_samples_ten_percent_of_complete_sessions_without_bias(spark, data_dir):
    sessions = set(
        query_exact_rows(
            f"SELECT ssid, {sql.SESSION_TOTALS} FROM hits GROUP BY ssid", data_dir
        )
    )
    sample = set(to_sorted_rows(estimates.session_sample(spark, data_dir)))
    assert sample <= sessions
    bounces = {row for row in sessions if row[1] == 1}
    for group in (sessions, bounces, sessions - bounces):
        assert (
            abs(len(group & sample) - len(group) / 10)
            <= 1.5 * math.sqrt(len(group)) + 1
        )


def test_session_sampling_is_independent_of_other_rows(spark, tiny_dir):
    hits_df = read_hits(spark, tiny_dir)
    subset_sample_df = sample_sessions(
        hits_df.where("urlname = '/index'").repartition(5), 0.5
    )
    assert_rows_equal(
        subset_sample_df,
        [
            row
            for row in to_sorted_rows(sample_sessions(hits_df, 0.5))
            if row[2] == "/index"
        ],
    )
