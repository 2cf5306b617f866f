"""Tests that evaluate the models on held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, unix_millis

from footfall.functions.clock import DAY_MS, HOUR_MS, WEEK_MS, epoch_ms
from footfall.models.bounces import predict_bounces
from footfall.models.forecast import forecast_week
from footfall.models.next_pages import suggest_next_pages
from footfall.models.returns import predict_returns
from footfall.models.robots import score_robots
from footfall.models.segments import segment_visitors
from footfall.plans import predictions, sql
from footfall.plans.visitors import VISITOR_PROFILES_SQL
from footfall.sources.history import read_hits
from footfall.sources.tables import read_table
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql
from tests.made_up import (
    MIDNIGHT_MS,
    make_stored_row,
    make_visitor_id,
    make_session_hits,
)

CUTOFF_MS = epoch_ms(predictions.HITS_CUTOFF)

BOUNCES_SQL = f"""
WITH {sql.STORED_HITS}
SELECT ssid, (count(*) = 1)::INT AS bounce FROM hits GROUP BY ssid HAVING min(sstime) >= {CUTOFF_MS}"""

RETURNS_SQL = f"""
WITH {sql.STORED_HITS}
SELECT uvid, bool_or(sstime >= {CUTOFF_MS} AND sstime < {CUTOFF_MS + WEEK_MS})::INT AS returned
FROM hits GROUP BY uvid HAVING min(sstime) < {CUTOFF_MS}"""

ROBOT_LABELS_SQL = f"""
WITH {sql.STORED_HITS},
verdicts AS (
    SELECT uvid, bool_or(is_robot) AS ever,
           bool_or(is_robot) FILTER ({sql.to_utc("labeled_at")} < '{predictions.VERDICTS_CUTOFF}') AS early
    FROM visitor_labels GROUP BY uvid)
SELECT uvid, CASE WHEN early IS NOT NULL THEN 'train' WHEN ever IS NOT NULL THEN 'test' ELSE 'none' END AS label_use,
       coalesce(early, ever) AS robot
FROM (SELECT DISTINCT uvid FROM hits) LEFT JOIN verdicts USING (uvid)"""

CLASSIFIERS = [
    (predictions.bounce_prediction, BOUNCES_SQL),
    (predictions.visitor_return_prediction, RETURNS_SQL),
    (predictions.robot_visitor_scoring, ROBOT_LABELS_SQL),
]


def run_and_check_classifier(plan, query, spark, data_dir):
    """Return the plan's result after checking that its last column is a probability and the rest match the SQL."""
    result = plan(spark, data_dir).toArrow()
    assert_matches_sql(result.select(result.column_names[:-1]), query, data_dir)
    result_pdf = result.to_pandas()
    assert result_pdf.iloc[:, -1].between(0, 1).all()
    return result_pdf


def roc_auc(y_true, y_score):
    y_true = y_true.astype(bool)
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(params=["small_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bounce_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    result_pdf = run_and_check_classifier(
        predictions.bounce_prediction, BOUNCES_SQL, spark, data_dir
    )
    assert roc_auc(result_pdf.bounce, result_pdf.p_bounce) >= 0.6
    assert abs(result_pdf.bounce.mean() - result_pdf.p_bounce.mean()) <= 0.05


def test_return_model_meets_auc_threshold(spark, data_dir):
    result_pdf = run_and_check_classifier(
        predictions.visitor_return_prediction, RETURNS_SQL, spark, data_dir
    )
    assert roc_auc(result_pdf.returned, result_pdf.p_return) >= 0.68


def test_robot_model_meets_auc_threshold_on_held_out_labels(spark, medium_dir):
    test_pdf = run_and_check_classifier(
        predictions.robot_visitor_scoring, ROBOT_LABELS_SQL, spark, medium_dir
    ).query("label_use == 'test'")
    assert roc_auc(test_pdf.robot, test_pdf.p_robot) >= 0.85


@pytest.mark.parametrize(
    ("plan", "query"), CLASSIFIERS, ids=[plan.__name__ for plan, _ in CLASSIFIERS]
)
def test_classifiers_handle_edge_case_rows(spark, awkward_dir, plan, query):
    run_and_check_classifier(plan, query, spark, awkward_dir)


def assert_same_scores(left_df, right_df):
    scores = [
        {row[0]: row[-1] for row in to_sorted_rows(df)} for df in (left_df, right_df)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_later_session_hits_do_not_leak_into_bounce_probability(spark, tiny_dir):
    hits_df = read_hits(spark, tiny_dir)
    future_hits_df = hits_df.withColumn(
        "sstime", greatest("sstime", lit(CUTOFF_MS)) + 400 * DAY_MS
    )
    assert_same_scores(
        predict_bounces(hits_df, CUTOFF_MS),
        predict_bounces(hits_df.unionByName(future_hits_df), CUTOFF_MS),
    )


@pytest.mark.parametrize("model", [predict_returns, forecast_week])
def test_hits_after_cutoff_do_not_leak_into_predictions(spark, tiny_dir, model):
    hits_df = read_hits(spark, tiny_dir)
    assert_same_scores(
        model(hits_df, CUTOFF_MS),
        model(hits_df.where(col("sstime") < CUTOFF_MS), CUTOFF_MS),
    )


def test_labels_after_cutoff_do_not_leak_into_robot_scores(spark, small_dir):
    hits_df = read_hits(spark, small_dir)
    labels_df = read_table(spark, small_dir, "visitor_labels")
    cutoff_ms = epoch_ms(predictions.VERDICTS_CUTOFF)
    flipped_labels_df = labels_df.withColumn(
        "is_robot", col("is_robot") == (unix_millis("labeled_at") < cutoff_ms)
    )
    assert_same_scores(
        score_robots(hits_df, labels_df, cutoff_ms),
        score_robots(hits_df, flipped_labels_df, cutoff_ms),
    )


@pytest.mark.parametrize(
    ("folder", "share_of_flat_error"), [("small_dir", 1.0), ("medium_dir", 0.6)]
)
def test_forecast_outperforms_mean_baseline(
    spark, request, folder, share_of_flat_error
):
    data_dir = request.getfixturevalue(folder)
    query = f"WITH {sql.STORED_HITS} SELECT sstime // {HOUR_MS}, count(*), count(DISTINCT uvid) FROM hits GROUP BY 1"
    counts = {
        row[0] - CUTOFF_MS // HOUR_MS: row[1:]
        for row in to_sorted_rows(run_sql(query, data_dir))
    }
    previous_week, actuals = (
        np.array([counts.get(start_hour + hour, (0, 0)) for hour in range(168)])
        for start_hour in (-168, 0)
    )
    result = np.array(
        sorted(to_sorted_rows(predictions.hourly_traffic_forecast(spark, data_dir)))
    )
    assert (result[:, 0] == CUTOFF_MS + HOUR_MS * np.arange(168)).all() and (
        result[:, 1:3] == actuals
    ).all()
    mae, baseline_mae = (
        np.abs(forecast - actuals).mean(axis=0)
        for forecast in (result[:, 3:], previous_week.mean(axis=0))
    )
    assert (result[:, 3:] >= 0).all() and (
        mae < share_of_flat_error * baseline_mae
    ).all()


def test_forecast_ignores_one_off_traffic_spike(spark):
    baseline_rows = [
        make_stored_row(MIDNIGHT_MS - hour * HOUR_MS) for hour in range(1, 3 * 168 + 1)
    ]
    spike_rows = [make_stored_row(MIDNIGHT_MS - 30 * HOUR_MS) for _ in range(500)]
    forecast_df = forecast_week(
        made_up.make_hits_df(spark, baseline_rows + spike_rows), MIDNIGHT_MS
    )
    assert_rows_equal(forecast_df.select("pv_forecast"), [(1.0,)] * 168)


def test_forecast_has_no_lookback_limit(spark):
    old_rows = [
        make_stored_row(MIDNIGHT_MS - (10 * 168 + hour) * HOUR_MS)
        for hour in range(1, 169)
    ]
    assert_rows_equal(
        forecast_week(made_up.make_hits_df(spark, old_rows), MIDNIGHT_MS).select(
            "pv_forecast"
        ),
        [(1.0,)] * 168,
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    result = predictions.visitor_segments(spark, data_dir).toArrow()
    query = f"SELECT uvid, sessions, br, avgtime, avgdeep FROM ({VISITOR_PROFILES_SQL})"
    assert_matches_sql(result.drop_columns("segment"), query, data_dir)
    result_pdf = result.to_pandas()
    features = np.column_stack(
        [
            np.log(result_pdf.sessions),
            result_pdf.br,
            np.log1p(result_pdf.avgtime / 1000),
            np.log(result_pdf.avgdeep),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[result_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == result_pdf.segment).mean() >= 0.95
    assert ((features - centroids[result_pdf.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


def test_visitors_with_identical_features_share_one_segment(spark):
    hits_df = made_up.make_hits_df(
        spark, [make_stored_row(MIDNIGHT_MS, uvid=make_visitor_id(n)) for n in range(3)]
    )
    assert_rows_equal(segment_visitors(hits_df).select("segment"), [(0,)] * 3)


def test_suggestions_outperform_popularity_baseline(spark, data_dir):
    query = f"""
        WITH {sql.STORED_HITS}
        SELECT urlname, sstime, lead(urlname) OVER session, lead(sstime) OVER session
        FROM hits WINDOW session AS (PARTITION BY ssid ORDER BY sstime, row_key)"""
    page_views = to_sorted_rows(run_sql(query, data_dir))
    known_pages = {page for page, time, *_ in page_views if time < CUTOFF_MS}
    transitions = [
        (page, target, time)
        for page, _, target, time in page_views
        if target not in (page, None)
    ]
    popular_pages = dict(
        Counter(
            target for _, target, time in transitions if time < CUTOFF_MS
        ).most_common(3)
    )
    held_out = [
        (page, target)
        for page, target, time in transitions
        if time >= CUTOFF_MS and page in known_pages
    ]

    rows = to_sorted_rows(predictions.next_page_suggestions(spark, data_dir))
    suggestions = {
        (page, target)
        for page, _, target in rows
        if target != page and target in known_pages
    }
    assert {row[:2] for row in rows} == {
        (page, rank) for page in known_pages for rank in (1, 2, 3)
    }
    assert len(suggestions) == len(rows) == 3 * len(known_pages)
    assert sum(transition in suggestions for transition in held_out) >= 1.2 * sum(
        target in popular_pages for _, target in held_out
    )


def test_suggestions_fall_back_to_remaining_known_pages(spark):
    hits_df = made_up.make_hits_df(
        spark,
        make_session_hits(1, "a", "c")
        + make_session_hits(2, "b")
        + [make_stored_row(MIDNIGHT_MS + DAY_MS, urlname="too new")],
    )
    expected = [
        ("a", 1, "c"),
        ("a", 2, "b"),
        ("b", 1, "c"),
        ("b", 2, "a"),
        ("c", 1, "a"),
        ("c", 2, "b"),
    ]
    assert_rows_equal(suggest_next_pages(hits_df, MIDNIGHT_MS + DAY_MS), expected)
