"""Tests for visitor reports, using handcrafted hits with known results."""

from datetime import date

from footfall.operators.visitors import detect_bursts, compute_robot_split
from tests.compare import assert_rows_equal
from tests.made_up import (
    MIDNIGHT_MS,
    at_minute,
    make_hits_df,
    make_stored_row,
    make_visitor_id,
)


def test_burst_window_spans_time_buckets_and_ends_after_exactly_one_minute(spark):
    def make_ten_hits(visitor_num, last_hit_offset_ms):
        timestamps = [at_minute(10) - 30_000] * 9 + [
            at_minute(10) - 30_000 + last_hit_offset_ms
        ]
        return [
            make_stored_row(ts, uvid=make_visitor_id(visitor_num)) for ts in timestamps
        ]

    bursts_df = detect_bursts(
        make_hits_df(spark, make_ten_hits(1, 59_999) + make_ten_hits(2, 60_000))
    )
    assert_rows_equal(
        bursts_df, [(make_visitor_id(1), 10, at_minute(10) + 29_999, 1, 10)]
    )


def test_robot_split_flags_bursts_and_all_day_activity_but_not_blank_ids(spark):
    def make_hourly_hits(uvid, num_hours):
        return [
            make_stored_row(at_minute(60 * hour), uvid=uvid, ssid=uvid)
            for hour in range(num_hours)
        ]

    burst_rows = [
        make_stored_row(MIDNIGHT_MS + ms, uvid=make_visitor_id(1), ssid="burst")
        for ms in range(10)
    ]
    rows = (
        burst_rows
        + make_hourly_hits(make_visitor_id(2), 21)
        + make_hourly_hits(make_visitor_id(3), 20)
        + make_hourly_hits("", 24)
    )
    split_df = compute_robot_split(make_hits_df(spark, rows)).select(
        "hit_date", "audience", "pv", "sessions"
    )
    assert_rows_equal(
        split_df,
        [(date(2024, 1, 2), "robots", 31, 2), (date(2024, 1, 2), "people", 44, 2)],
    )
