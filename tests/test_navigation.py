"""Tests for funnels and navigation paths against hand-computed results."""

import pytest

from footfall.operators.navigation import compute_funnel, get_top_paths
from footfall.plans.navigation import TOP_PATHS_SQL
from footfall.sources.history import read_hits
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.made_up import make_hits_df, make_session_hits


def test_funnel_enforces_step_order_but_allows_intermediate_pages(spark):
    hits_df = make_hits_df(
        spark,
        make_session_hits(1, *"bxaxbxc")
        + make_session_hits(2, *"acb")
        + make_session_hits(3, *"cba")
        + make_session_hits(4, *"bc"),
    )
    expected = [
        (1, "a", 3, 0.75),
        (2, "b", 2, 2 / 3),
        (3, "c", 1, 0.5),
        (4, "d", 0, 0.0),
        (5, "e", 0, None),
    ]
    assert_rows_equal(compute_funnel(hits_df, list("abcde")), expected)


def test_repeated_funnel_step_requires_separate_hit(spark):
    assert_rows_equal(
        compute_funnel(
            make_hits_df(
                spark, make_session_hits(1, "a") + make_session_hits(2, "a", "a")
            ),
            ["a", "a"],
        ),
        [(1, "a", 2, 1.0), (2, "a", 1, 0.5)],
    )


@pytest.mark.parametrize("short_chars", [1, 6, 4096])
def test_paths_are_compared_as_full_strings(spark, short_chars):
    rows = (
        make_session_hits(1, "a", "a", "b", "c")
        + make_session_hits(2, "a > b", "c")
        + make_session_hits(3, *"abd")
        + make_session_hits(4, *"abe")
        + make_session_hits(5, "z")
    )
    expected = [(1, "a > b > c", 2, 0.4), (2, "a > b > d", 1, 0.2)]
    assert_rows_equal(
        get_top_paths(make_hits_df(spark, rows), 2, short_chars), expected
    )


def test_long_top_path_is_not_truncated(spark):
    pages = [f"/item/{n}" for n in range(2000)]
    assert_rows_equal(
        get_top_paths(make_hits_df(spark, make_session_hits(1, *pages))),
        [(1, " > ".join(pages), 1, 1.0)],
    )


def test_early_pruning_of_long_paths_preserves_ranking(spark, awkward_dir, as_if_huge):
    assert_matches_sql(
        get_top_paths(read_hits(spark, awkward_dir), short_chars=12),
        TOP_PATHS_SQL,
        awkward_dir,
    )
