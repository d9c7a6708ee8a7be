"""Tests for the ML models, covering holdout accuracy and data leakage."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.learning.automation import score_automated_traffic
from footfall.learning.churn import predict_churn
from footfall.learning.forecast import forecast_active_users
from footfall.learning.segments import USAGE_COLUMNS, segment_users
from footfall.operators.bucketing import days_of
from footfall.queries import estimates
from footfall.queries.reports_sql import IS_COMPONENT_USE, IS_PAGE_VIEW
from footfall.sources.dataset import Dataset
from tests.builders import day, event, make_df, parse_timestamp, rows_of
from tests.sql_comparison import assert_matches_sql, run_sql

CHURN_CUT_OFF = day("2025-02-23")
FORECAST_CUT_OFF = day("2025-03-02")

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


@pytest.fixture
def events(spark, sample_dir):
    return Dataset(spark, sample_dir).events()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@parametrize_datasets
def test_churn_labels_and_idle_days_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT appkey, token, (min(age) FILTER (age >= 0))::INT AS idle_days,
               count(*) FILTER (age BETWEEN -14 AND -1) = 0 AS churned
        FROM (SELECT *, DATE '{CHURN_CUT_OFF}' - log_date AS age FROM app_events)
        GROUP BY ALL HAVING idle_days < 28"""
    scores = estimates.churn_scores(spark, data_dir)
    assert_matches_sql(
        scores.where("score BETWEEN 0 AND 1").drop("score"), sql, data_dir
    )


def test_churn_model_beats_idle_days_and_constant_baselines(events):
    users = predict_churn(events, CHURN_CUT_OFF).toPandas()
    baseline_auc = area_under_curve(users.idle_days, users.churned)
    assert area_under_curve(users.score, users.churned) > baseline_auc
    assert ((users.score - users.churned) ** 2).mean() < 0.8 * users.churned.var(ddof=0)


def test_churn_scores_do_not_leak_data_after_cutoff(events):
    full_scores, truncated_scores = (
        predict_churn(df, CHURN_CUT_OFF).orderBy("appkey", "token").toPandas().score
        for df in (events, events.where(F.col("log_date") <= CHURN_CUT_OFF))
    )
    np.testing.assert_allclose(full_scores, truncated_scores, atol=1e-9)


def test_churn_training_includes_earliest_day(events):
    earliest_events = events.where(F.col("log_date") == days_of(events)[0])
    synthetic_events = earliest_events.withColumn(
        "token", F.explode(F.lit([f"early{n}" for n in range(50)]))
    )
    baseline_total, augmented_total = (
        predict_churn(df, CHURN_CUT_OFF).agg(F.sum("score")).first()[0]
        for df in (events, events.union(synthetic_events))
    )
    assert augmented_total != pytest.approx(baseline_total)


def test_churn_score_defaults_to_half_without_history(spark):
    scores = predict_churn(make_df(spark, [event(CHURN_CUT_OFF)]), CHURN_CUT_OFF)
    assert rows_of(scores, "idle_days", "churned", "score") == [(0, True, 0.5)]


@parametrize_datasets
def test_segment_features_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT appkey, token, count(DISTINCT log_date) AS active_days,
               count(DISTINCT session_id) AS sessions, count(*) FILTER {IS_PAGE_VIEW} AS page_views,
               count(*) FILTER {IS_COMPONENT_USE} AS component_events
        FROM app_events GROUP BY ALL"""
    users = estimates.user_segments(spark, data_dir)
    assert_matches_sql(
        users.where("segment BETWEEN 0 AND 3").drop("segment"), sql, data_dir
    )


def test_segments_have_lower_inertia_than_session_quartiles(events):
    users = segment_users(events).orderBy("sessions", "appkey", "token").toPandas()
    features = np.log1p(users[list(USAGE_COLUMNS)].to_numpy())
    labels = users.segment.to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    quartile_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(features, 4)
    )

    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() < quartile_inertia


@pytest.mark.parametrize("views", [[1], [1, 2, 3, 900], [1, 2, 3, 4, 900]])
def test_uses_as_many_segments_as_distinct_feature_vectors_allow(spark, views):
    rows = [
        event(token=f"{prefix}{n}") for prefix in "ab" for n in views for _ in range(n)
    ]
    segments = set(
        rows_of(segment_users(make_df(spark, rows)), "page_views", "segment")
    )
    assert len(segments) == len(views)
    assert {segment for _, segment in segments} == set(range(min(len(views), 4)))


@parametrize_datasets
def test_forecast_dates_and_actuals_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT appkey, log_date, count(DISTINCT token) AS actual_users
        FROM (SELECT DISTINCT appkey,
                     DATE '{FORECAST_CUT_OFF}' + unnest(range(1, 8))::INT AS log_date
              FROM app_events e WHERE e.log_date <= DATE '{FORECAST_CUT_OFF}')
        LEFT JOIN app_events USING (appkey, log_date) GROUP BY ALL"""
    forecast_df = estimates.active_user_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.where("forecast BETWEEN 0 AND 1e9").drop("forecast"), sql, data_dir
    )


@pytest.mark.parametrize("weeks_earlier", [0, 1, 3])
def test_forecast_beats_seasonal_naive_baseline(events, sample_dir, weeks_earlier):
    forecast_df = forecast_active_users(
        events, FORECAST_CUT_OFF - timedelta(weeks=weeks_earlier)
    )
    sql = """SELECT appkey, e.log_date + 7 AS log_date, count(DISTINCT token) AS last_week
             FROM app_events e GROUP BY ALL"""
    forecast_df = (
        forecast_df.toPandas()
        .merge(run_sql(sql, sample_dir).to_pandas(), how="left")
        .fillna(0)
    )
    naive_error = abs(forecast_df.last_week - forecast_df.actual_users).sum()
    assert (
        abs(forecast_df.forecast - forecast_df.actual_users).sum() < 0.9 * naive_error
    )


def test_forecast_learns_weekly_seasonality_despite_outliers_and_future_data(spark):
    daily_users = {
        FORECAST_CUT_OFF - timedelta(days=n): 20 if n % 7 > 1 else 30 for n in range(42)
    }
    daily_users |= {
        day("2025-02-25"): 0,
        day("2025-01-29"): 300,
        day("2025-03-03"): 500,
    }
    rows = [
        event(d, token=f"u{n}")
        for d, count in daily_users.items()
        for n in range(count)
    ]
    forecast_df = forecast_active_users(make_df(spark, rows), FORECAST_CUT_OFF)
    predictions = [
        prediction for _, prediction in rows_of(forecast_df, "log_date", "forecast")
    ]
    assert predictions == pytest.approx([20] * 5 + [30] * 2, abs=1)


def test_forecast_training_includes_old_history(spark):
    days = [FORECAST_CUT_OFF - timedelta(days=n) for n in range(100, 114)]
    rows = [event(d, token=f"u{n}") for d in days for n in range(5)]
    forecast_df = forecast_active_users(make_df(spark, rows), FORECAST_CUT_OFF)
    assert rows_of(forecast_df, "forecast") == [(5.0,)] * 7


def test_flags_only_injected_bots(spark):
    # Both the human and the bot traffic are synthetic.
    rng = random.Random(2)
    start = parse_timestamp("2025-01-06")
    rows = []
    for user in range(300):
        for session in range(rng.randint(1, 8)):
            session_start = start + timedelta(
                days=rng.randrange(14), minutes=rng.randint(420, 1380)
            )
            timestamps = [
                session_start + timedelta(seconds=30 * n)
                for n in range(rng.randint(1, 15))
            ]
            rows += [
                event(ts, token=f"p{user}", session_id=f"s{session}")
                for ts in timestamps
            ]
    kiosk_timestamps = [start + timedelta(minutes=10 * n) for n in range(400)]
    rows += [event(ts, token="kiosk") for ts in kiosk_timestamps]
    rows += [event(start, token="script", session_id=f"s{n}") for n in range(200)]
    rows += [
        event(
            start + timedelta(days=n), token="farm", session_id=f"s{n}", device=f"D{n}"
        )
        for n in range(30)
    ]

    scores = score_automated_traffic(make_df(spark, rows))
    assert rows_of(scores.where("flagged"), "token", "main_signal") == [
        ("farm", "devices"),
        ("kiosk", "longest_session_hours"),
        ("script", "sessions_per_day"),
    ]
    assert scores.where("flagged != (score >= 0.5)").isEmpty()


@parametrize_datasets
def test_every_user_gets_a_traffic_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT appkey, token, count(*) AS records,
               count(DISTINCT session_id) / count(DISTINCT utc_ts::DATE) AS sessions_per_day,
               count(DISTINCT device) AS devices
        FROM app_events GROUP BY ALL"""
    scores = estimates.automated_traffic_scores(spark, data_dir).where(
        "score BETWEEN 0 AND 1"
    )
    signals = scores.select("appkey", "token", "records", "sessions_per_day", "devices")
    assert_matches_sql(signals, sql, data_dir)
