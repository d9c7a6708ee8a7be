"""Tests for the analysis operators, using hand-computed cases on both sides of each boundary."""

from __future__ import annotations

from datetime import timedelta

import pytest

from footfall.operators import (
    audience,
    first_seen,
    intraday,
    monitoring,
    navigation,
    overviews,
    sessions,
)
from footfall.periods import Period
from footfall.schema import APP_STATE, COMPONENT_STATE, PLACEHOLDER_TOKEN
from tests.builders import day, event, make_df, parse_timestamp, rows_of, sighting

# The first day of week 2025-02.
MONDAY = day("2025-01-06")


def monday_plus(days: int):
    return MONDAY + timedelta(days=days)


def at(time: str, day_offset: int = 0):
    return parse_timestamp(f"{monday_plus(day_offset)} {time}")


@pytest.fixture
def log(spark):
    return lambda *rows: make_df(spark, rows)


@pytest.fixture
def active(spark):
    """Return a factory that builds one page view per token and day offset from ``MONDAY``."""
    return lambda **offsets: make_df(
        spark, [event(monday_plus(n), token=t) for t in offsets for n in offsets[t]]
    )


@pytest.fixture
def state(spark):
    """Return a first-seen state containing only the user ``old``."""
    return make_df(
        spark, [sighting("2024-05-01", token="old", country="SE")], APP_STATE.columns
    )


def figures(df):
    return rows_of(df.drop("appkey"))


def test_hourly_usage(log):
    events = log(
        event(at("10:00:00"), cmd="STARTSESS"),
        event(at("10:59:59"), session_id="s2", log_date=monday_plus(1)),
        event(at("10:30:00"), token="ahead", log_date=monday_plus(-1)),
        event(at("10:30:00"), token="too late", log_date=monday_plus(2)),
        event(at("11:00:00"), cmd="ENDSESS"),
    )
    expected = [("2025-01-06-10", 2, 3, 3), ("2025-01-06-11", 1, 1, 0)]
    assert figures(intraday.hourly_usage(events)) == expected


def test_hourly_new_users(log, state):
    events = log(
        event(at("09:00"), token="old"),
        event(at("11:00")),
        event(at("10:59:59")),
        event(at("08:00"), log_date=monday_plus(1)),
        event(at("23:00"), token="u2", log_date=monday_plus(1)),
    )
    expected = [
        (monday_plus(0), "2025-01-06-10", 1),
        (monday_plus(1), "2025-01-06-23", 1),
    ]
    assert figures(intraday.hourly_new_users(events, state)) == expected


def test_running_totals(log):
    events = log(
        event(at("17:59:59"), cmd="ENDSESS"),
        event(at("18:00:00"), session_id="s2"),
        event(at("22:00:00"), token="u2"),
        event(at("01:00:00", -1), token="yesterday", log_date=monday_plus(0)),
    )
    expected = [(18, 1, 1, 0), (20, 1, 2, 1), (22, 1, 2, 1), (24, 2, 3, 2)]
    assert figures(intraday.running_totals(events).drop("log_date")) == expected


def test_performance_snapshot_with_missing_week(log, state):
    events = log(
        event(at("10:00:00", 6)),
        event(at("10:00:30", 6)),
        *(event(at("10:00:00", 7), token=t, session_id=t) for t in ("u1", "u2", "old")),
        event(at("10:00:10", 7), token="u2", session_id="u2", cmd="ENDSESS"),
        event(monday_plus(21)),
    )
    assert figures(overviews.performance_snapshot(events, state)) == [
        ("2025-02", 1, 1, 1, 2, 30.0, None, None, None),
        ("2025-03", 3, 1, 3, 3, 10.0, 2.0, 2.0, 0.5),
        ("2025-05", 1, 0, 1, 1, None, None, None, None),
    ]


def test_top_dimension_values_with_ties(log):
    countries = {"u1": "ZFEDCB", "u2": "Z"}
    events = log(*(event(token=t, country=c) for t in countries for c in countries[t]))
    top_countries = overviews.distribution_snapshot(events).filter(
        "dimension = 'country'"
    )
    expected = [
        (1, "Z", 2, 1.0),
        *((rank, c, 1, 0.5) for rank, c in enumerate("BCDE", 2)),
    ]
    assert figures(top_countries.drop("period", "dimension")) == expected


def test_component_ranking_with_ties(spark, log):
    component_token_pairs = [
        ("a", "u1"),
        ("a", "u1"),
        ("a", "u2"),
        ("b", "u1"),
        ("b", "u3"),
        ("c", "u3"),
    ]
    events = log(
        *(
            event("2025-01-31", componentkey=c, token=t)
            for c, t in component_token_pairs
        ),
        event("2025-01-31", token="u4"),
        event("2025-02-01", componentkey="c", token="u3"),
    )
    component_state = make_df(
        spark, [sighting("2024-05-01", componentkey="a")], COMPONENT_STATE.columns
    )
    assert figures(overviews.components_snapshot(events, component_state)) == [
        ("2025-01", "a", 3, 2, 1, 0.5, 1),
        ("2025-01", "b", 2, 2, 2, 0.5, 1),
        ("2025-01", "c", 1, 1, 1, 0.25, 3),
        ("2025-02", "c", 1, 1, 0, 1.0, 1),
    ]


def test_late_arrivals(log):
    late_event = event(at("23:59:59"), log_date=monday_plus(1))
    events = log(
        event(at("00:00:00"), log_date=monday_plus(-1)), event(), late_event, late_event
    )
    expected = [(-1, 1, 1, 0.25), (0, 1, 1, 0.5), (1, 2, 1, 1.0)]
    assert figures(monitoring.late_arrivals(events)) == expected


def test_anomalies_with_zero_variance_baseline_and_at_four_week_boundary(log):
    counts = {0: 2, 1: 2, 2: 5, 28: 6, 30: 4}
    events = log(
        *(
            event(monday_plus(n), session_id=f"s{s}")
            for n in counts
            for s in range(counts[n])
        )
    )
    assert figures(monitoring.usage_anomalies(events)) == [
        (monday_plus(0), 2, 0, None, None),
        (monday_plus(1), 2, 1, 2.0, None),
        (monday_plus(2), 5, 2, 2.0, None),
        (monday_plus(28), 6, 3, 3.0, pytest.approx(3 / 3**0.5)),
        (monday_plus(30), 4, 2, 5.5, pytest.approx(-1.5 / 0.5**0.5)),
    ]


def test_count_duplicate_records(log):
    page_view = event()
    session_end = event(cmd="ENDSESS")
    events = log(
        page_view,
        page_view,
        session_end,
        session_end,
        event(at("10:00:01")),
        *[page_view | {"log_date": monday_plus(1)}] * 2,
    )
    assert figures(monitoring.count_duplicate_records(events)) == [
        (monday_plus(0), 5, 2, 0, 1),
        (monday_plus(1), 2, 0, 2, 2),
    ]


def test_session_facts(log):
    events = log(
        event(at("23:59:50"), cmd="STARTSESS"),
        *(event(at("23:59:55"), componentkey=name) for name in "cb"),
        event(at("00:00:05", 1), componentkey="a"),
        event(session_id="s2", cmd="ENDSESS"),
    )
    assert figures(sessions.session_facts(events).drop("token")) == [
        ("s1", at("23:59:50"), at("00:00:05", 1), 15, 1, 3, "b", "a", True, False),
        ("s2", at("10:00"), at("10:00"), 0, 0, 0, None, None, False, True),
    ]


def test_visit_ends_only_when_inactivity_exceeds_thirty_minutes(log):
    events = log(
        event(at("23:15:00")),
        event(at("23:45:00"), session_id="s2"),
        *[event(at("00:15:00", 1))] * 2,
        event(at("00:45:01", 1)),
    )
    assert figures(sessions.visits(events).drop("token")) == [
        (at("23:15:00"), at("00:15:00", 1), 4, 2, None),
        (at("00:45:01", 1), at("00:45:01", 1), 1, 1, 1801),
    ]


def test_sessions_overlapping_by_one_second_are_concurrent(log):
    spans = {"a": (0, 9), "b": (10, 20), "c": (20, 30), "d": (30, 30)}
    events = log(
        *(event(at(f"10:00:{n:02}"), session_id=s) for s in spans for n in spans[s])
    )
    assert figures(sessions.peak_concurrency(events)) == [
        (monday_plus(0), 2, at("10:00:20"))
    ]


def test_user_profiles(log, state):
    late_event = event(
        at("09:00"), log_date=monday_plus(2), country="JP", session_id="s2"
    )
    profiles = audience.user_profiles(log(event(), event(), late_event), state)
    assert figures(profiles.drop("device", "appversion")) == [
        ("old", day("2024-05-01"), None, 0, 0, "SE"),
        ("u1", monday_plus(0), monday_plus(2), 2, 2, "JP"),
    ]


def test_cohort_retention(active, state):
    events = active(a=[0, 6, 21], b=[6, 7], c=[7], old=[0, 7])
    assert figures(audience.cohort_retention(events, state)) == [
        ("2025-02", 0, 2, 2, 1.0),
        ("2025-02", 1, 2, 1, 0.5),
        ("2025-02", 3, 2, 1, 0.5),
        ("2025-03", 0, 1, 1, 1.0),
    ]


def test_user_lifecycle_with_missing_week(active, state):
    events = active(a=[0, 21], b=[6, 7, 21], c=[13], old=[0])
    expected = [
        ("2025-02", 2, 0, 1, 0),
        ("2025-03", 1, 1, 0, 2),
        ("2025-05", 0, 0, 2, 0),
    ]
    assert figures(audience.user_lifecycle(events, state)) == expected


def test_rolling_active_users_at_window_boundaries(active):
    events = active(a=[0], b=[6, 7, 29, 30])
    assert figures(audience.rolling_active_users(events)) == [
        (monday_plus(0), 1, 1, 1, 1.0),
        (monday_plus(6), 1, 2, 2, 0.5),
        (monday_plus(7), 1, 1, 2, 0.5),
        (monday_plus(29), 1, 1, 2, 0.5),
        (monday_plus(30), 1, 1, 1, 1.0),
    ]


def test_version_changes_ignore_late_records_clock_skew_and_placeholder_token(log):
    events = log(
        event(monday_plus(0), appversion="1"),
        event(monday_plus(1), appversion="2"),
        event("2036-01-01", appversion="9", log_date=monday_plus(1)),
        event(at("12:00"), appversion="1", log_date=monday_plus(2)),
        event(monday_plus(3), appversion="unknown"),
        event(monday_plus(4), appversion="2"),
        event(monday_plus(5), appversion="1"),
        *(
            event(monday_plus(n), appversion=f"{n}", token=PLACEHOLDER_TOKEN)
            for n in range(3)
        ),
    )
    assert figures(audience.version_changes(events)) == [
        (monday_plus(1), "1", "2", 1),
        (monday_plus(5), "2", "1", 1),
    ]


def test_group_usage(spark, log):
    memberships = [
        ("a", "shop"),
        ("a", "shop"),
        ("b", "shop"),
        ("b", "help"),
        ("c", None),
    ]
    columns = ("appkey", "componentkey", "group_name")
    groups = make_df(
        spark, [dict(zip(columns, ("app", *row))) for row in memberships], columns
    )
    events = log(
        *(event(componentkey=name) for name in "abc"),
        event(componentkey="d", token="u2"),
    )
    usage = (
        navigation.group_usage(events, groups)
        .filter("grain = 'week'")
        .drop("grain", "period")
    )
    assert figures(usage) == [
        ("(ungrouped)", 2, 2, 2),
        ("help", 1, 1, 1),
        ("shop", 2, 1, 1),
    ]


def test_usage_counts_at_retention_and_month_boundaries(spark):
    dates = [
        "2021-12-30",
        "2021-12-31",
        "2024-11-30",
        "2024-12-01",
        "2024-12-31",
        "2025-01-01",
    ]
    state_df = make_df(
        spark,
        [sighting(first_date, token=first_date) for first_date in dates],
        APP_STATE.columns,
    )
    counts = first_seen.usage_counts(
        state_df, day("2024-12-31"), Period.parse("month", "2024-12"), 36
    )
    assert rows_of(counts) == [("EXPIRED", 1), ("USE", 2), ("USELESS", 3)]
