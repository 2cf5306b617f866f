"""Tests that compare KPIs over arbitrary overlapping windows with a per-window reference implementation."""

import random
from collections import defaultdict
from statistics import fmean

import pytest

from footfall.functions.clock import HOUR_MS, MINUTE_MS
from footfall.operators.kpi_windows import compute_run_kpis, compute_sliding_kpis
from tests import made_up
from tests.compare import assert_rows_equal
from tests.made_up import at_minute, session, make_stored_row

_rng = random.Random(11)
ROWS = [
    make_stored_row(
        at_minute(minute),
        at_minute(minute + _rng.choice([0, 0, -5, 90])),
        ssid=session(_rng.randrange(9)),
        urlname=page,
    )
    for minute, page in zip(
        _rng.choices(range(-900, 900), k=120), _rng.choices("abc", k=120)
    )
]


def compute_expected_kpis(end_ms, length_ms, rows):
    """Return one row with the window end, session count and three KPIs, or no rows if the window is empty."""
    sessions = defaultdict(list)
    for row in rows:
        if end_ms - length_ms <= int(row["sstime"]) < end_ms:
            sessions[row["ssid"]].append((int(row["sstime"]), row["urlname"]))
    session_metrics = [
        (len(hits) == 1, max(hits)[0] - min(hits)[0], len({page for _, page in hits}))
        for hits in sessions.values()
    ]
    return (
        [(end_ms, len(sessions), *map(fmean, zip(*session_metrics)))]
        if sessions
        else []
    )


@pytest.mark.parametrize(
    ("length", "slide"),
    [(60, 60), (100, 45), (200, 1)],
    ids=["apart", "uneven", "many words"],
)
def test_sliding_windows(spark, length, slide):
    length_ms = length * MINUTE_MS
    slide_ms = slide * MINUTE_MS
    expected = [
        row
        for end_ms in range(at_minute(-900), at_minute(1200), slide_ms)
        for row in compute_expected_kpis(end_ms, length_ms, ROWS)
    ]
    assert_rows_equal(
        compute_sliding_kpis(made_up.make_hits_df(spark, ROWS), length_ms, slide_ms),
        expected,
    )


@pytest.mark.parametrize("length_ms", [20 * MINUTE_MS, 30 * HOUR_MS])
def test_irregular_runs_across_midnight(spark, length_ms):
    start_times_ms = [
        at_minute(minute)
        for minute in [0, 0, *random.Random(12).choices(range(-1000, 2000), k=300)]
    ]
    runs_df = spark.createDataFrame(
        list(enumerate(start_times_ms)), "run_id bigint, stime_ms bigint"
    )
    expected = [
        (run_id, *kpis)
        for run_id, start_ms in enumerate(start_times_ms)
        for kpis in compute_expected_kpis(
            start_ms,
            length_ms,
            [row for row in ROWS if row["stored_at"] < start_ms * 1000],
        )
    ]
    assert_rows_equal(
        compute_run_kpis(made_up.make_hits_df(spark, ROWS), runs_df, length_ms),
        expected,
    )


def test_rejects_slide_longer_than_window(spark):
    with pytest.raises(ValueError, match="slide"):
        compute_sliding_kpis(made_up.make_hits_df(spark, []), MINUTE_MS, HOUR_MS)
