"""Tests for the five traffic metrics, using hand-computed expected flags."""

import pytest

from footfall.functions.clock import epoch_ms
from footfall.operators.flags import FLAGS, CountingRules, build_traffic_facts
from footfall.operators.parsing import parse_hits
from tests.made_up import at_minute, make_df, line, messages, session, make_visitor_id

# Each case is a log line and its expected (uv, vv, newip, newcust) flags.
TIES_AND_LATE_HITS = [
    (line(at_minute(10)), (1, 1, 1, 1)),
    (line(at_minute(20)), (0, 0, 0, 0)),
    # Noon starts a new half-day period.
    (line(at_minute(725)), (1, 1, 0, 0)),
    (line(at_minute(30), uvid=make_visitor_id(2), ssid=session(2)), (1, 1, 0, 1)),
    # Late-arriving hit with an earlier event time than all previous hits from this visitor.
    (line(at_minute(5), ssid=session(3), cip="192.0.2.2"), (1, 1, 1, 0)),
    # A hit with an equal timestamp does not count as earlier.
    (line(at_minute(5), ssid=session(3), cip="192.0.2.2"), (1, 1, 0, 0)),
    (line(at_minute(720)), (1, 1, 0, 0)),
    (line(at_minute(730)), (0, 0, 0, 0)),
]

MALFORMED_IDS = [
    (line(at_minute(60), ssid="301"), (1, 1, 1, 1)),
    # A hit with a malformed session ID does not mark its visitor as seen.
    (line(at_minute(65), ssid="301"), (1, 0, 0, 0)),
    (line(at_minute(70)), (1, 1, 0, 0)),
    (line(at_minute(75), cip="192.0.2.8"), (0, 0, 1, 0)),
    (line(at_minute(60), uvid="123", ssid=session(4)), (1, 1, 0, 1)),
    (line(at_minute(62), uvid="123", ssid=session(4)), (0, 1, 0, 0)),
    # IDs are matched literally, never as regular expressions.
    (line(at_minute(80), uvid=".*", ssid=".*"), (1, 1, 0, 1)),
]


def compute_flags(spark, lines, rules=CountingRules()):
    facts_df = build_traffic_facts(
        parse_hits(make_df(spark, "hit_messages", messages(*lines))),
        ["msg_id"],
        rules=rules,
    )
    return [tuple(row) for row in facts_df.orderBy("msg_id").select(*FLAGS).collect()]


@pytest.mark.parametrize("cases", [TIES_AND_LATE_HITS, MALFORMED_IDS])
def test_flags(spark, cases):
    lines, expected = zip(*cases)
    assert compute_flags(spark, lines) == list(expected)


def test_24_hour_period_does_not_reset_at_noon(spark):
    flags = compute_flags(
        spark, [text for text, _ in TIES_AND_LATE_HITS], CountingRules(period_hours=24)
    )
    assert [uv for uv, *_ in flags] == [1, 0, 0, 1, 1, 1, 0, 0]


def test_every_hit_marks_ids_as_seen_when_id_validation_is_disabled(spark):
    flags = compute_flags(
        spark, [text for text, _ in MALFORMED_IDS], CountingRules(check_ids=False)
    )
    assert [(uv, vv) for uv, vv, *_ in flags] == [
        (1, 1),
        (0, 0),
        (0, 1),
        (0, 0),
        (1, 1),
        (0, 0),
        (1, 1),
    ]


def test_morning_period_is_eleven_hours_at_dst_start(spark):
    times = [
        "2024-03-09 23:59-05:00",
        "2024-03-10 00:00-05:00",
        "2024-03-10 11:59-04:00",
        "2024-03-10 12:00-04:00",
    ]
    flags = compute_flags(
        spark,
        [line(epoch_ms(time)) for time in times],
        CountingRules(zone="America/New_York"),
    )
    assert [uv for uv, *_ in flags] == [1, 1, 0, 1]
