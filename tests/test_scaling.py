"""Scalability tests for shuffles, storage layout and per-task data volume."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from footfall.operators import audience, first_seen, monitoring, navigation, skew, usage
from footfall.operators.reports import REPORTS, SCHEDULED_REPORTS
from footfall.periods import CALENDAR_GRAINS, Period
from footfall.plans import reporting
from footfall.plans.daily import compare_metrics
from footfall.plans.reporting import Scope, computed_reports
from footfall.plans.state import merge_state, roll_forward
from footfall.schema import APP_STATE, COMPONENT_STATE
from footfall.sources.dataset import Dataset
from footfall.sources.publishing import publish
from tests.builders import (
    day,
    event,
    make_df,
    explain_plan,
    rows_of,
    collect_concurrently,
)

TODAY = day("2025-01-06")


@pytest.fixture
def dataset(spark, odd_dir):
    return Dataset(spark, odd_dir)


def get_id_shuffles(df):
    """Return the partition count and origin of each shuffle keyed on token or session ID."""
    plan = explain_plan(df, "simple")
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), (\w+)", plan)
    return [
        (int(n), origin)
        for keys, n, origin in matches
        if re.search("token|session_id", keys)
    ]


def assert_reports_avoid_reshuffle(events, grains):
    reports = [report for report in SCHEDULED_REPORTS if not report.state]
    with computed_reports(reports, grains, {None: Scope(events, ())}) as results:
        for df in results.values():
            assert {origin for _, origin in get_id_shuffles(df)} == {
                "REPARTITION_BY_NUM"
            }


def test_multi_grain_reports_do_not_reshuffle_shared_sessions(dataset):
    assert_reports_avoid_reshuffle(dataset.events(), CALENDAR_GRAINS)


def test_hot_key_is_not_shuffled(spark):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, NULL, id) AS key")
    regular_df, hot_df = skew.gathered(df, ["key"], rows_per_task=2000)
    sizes = [
        row["count"]
        for row in regular_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 2400
    assert sum(sizes) + hot_df.count() == 40_000
    assert hot_df.filter("key IS NULL").count() == 20_000
    assert "Exchange" not in explain_plan(hot_df)


def test_reports_combine_hot_and_regular_keys(spark):
    rows = [
        event(
            f"2025-01-{1 + n % 9:02} 10:{n % 60:02}:00",
            token=token,
            session_id=session,
            **extra,
        )
        for n in range(60)
        for token, session in (
            ("busy", f"s{n % 25}"),
            (f"u{n % 20}", "0"),
            (f"v{n % 30}", f"t{n}"),
        )
        for extra in ({}, {"componentkey": f"c{n % 2}"})
    ]
    events, reports = make_df(spark, rows), [
        r for r in SCHEDULED_REPORTS if not r.state
    ]
    reports += [REPORTS["sessions_per_user"], REPORTS["session_durations"]]
    expected = collect_concurrently(
        {report: report.compute(events) for report in reports}
    )
    inputs = {None: Scope(events, ())}
    with computed_reports(
        reports, CALENDAR_GRAINS, inputs, events_per_task=100
    ) as results:
        assert all("Union" in explain_plan(df) for df in results.values())
        assert collect_concurrently(results) == expected


def make_component_uses_df(spark, users, components=5):
    """Build a DataFrame with one event per user and component."""
    ids = {
        "token": f"id % {users}",
        "session_id": "id",
        "componentkey": f"id DIV {users}",
    }
    ids["appkey"] = f"id % {users} % 3"
    fields = {name: F.lit(value) for name, value in event(componentkey="c").items()}
    fields |= {
        name: fields[name].cast("timestamp_ntz") for name in ("utc_ts", "local_ts")
    }
    fields |= {name: F.expr(f"string({expr})") for name, expr in ids.items()}
    return spark.range(users * components).withColumns(fields).drop("id")


def test_daily_snapshots_partition_by_user_and_scale_with_day_count(spark):
    empty = make_df(spark, [], COMPONENT_STATE.columns)
    events = make_component_uses_df(spark, 20_000)
    days = [TODAY + timedelta(days=n) for n in range(400)]
    few_days_df, many_days_df = (
        first_seen.build_daily_snapshots(empty, events, COMPONENT_STATE, days[:n])
        for n in (2, 400)
    )
    assert (
        few_days_df.select("token", F.spark_partition_id()).distinct().count() == 20_000
    )
    assert get_id_shuffles(many_days_df)[0][0] > 20


def test_daily_snapshots_sort_at_most_500k_rows_per_task(spark):
    empty = make_df(spark, [], COMPONENT_STATE.columns)
    events = make_component_uses_df(spark, 20_000)
    days = [TODAY + timedelta(days=n) for n in range(400)]
    snapshots = first_seen.build_daily_snapshots(empty, events, COMPONENT_STATE, days)
    # The key count is approximate and may be underestimated by 10%.
    assert 100_000 * len(days) / get_id_shuffles(snapshots)[0][0] <= 550_000


def assert_tasks_are_bounded(df, row_count):
    [task_count] = [
        n for n, origin in get_id_shuffles(df) if origin == "REPARTITION_BY_NUM"
    ]
    assert row_count / task_count <= skew.ROWS_PER_TASK


def test_group_usage_bounds_rows_per_task(spark, dataset):
    result = navigation.group_usage(
        make_component_uses_df(spark, 1_000_000), dataset.component_groups()
    )
    assert_tasks_are_bounded(result, 5_000_000)


def test_sessions_by_hour_bounds_rows_per_task(spark):
    result = REPORTS["component_sessions_by_hour"].compute(
        make_component_uses_df(spark, 1_000_000)
    )
    assert_tasks_are_bounded(result, 5_000_000)


@pytest.mark.parametrize(
    "name",
    [
        "component_sessions_by_hour",
        "country_sessions_by_hour",
        "session_length_histogram",
    ],
)
def test_short_sessions_use_one_shuffle_sized_for_all_grains(spark, name):
    events = make_component_uses_df(spark, 400_000).withColumn(
        "country", F.substring("token", 1, 1)
    )
    result = REPORTS[name].compute(events)
    assert [origin for _, origin in get_id_shuffles(result)] == ["REPARTITION_BY_NUM"]
    assert_tasks_are_bounded(result, 2_000_000 * len(CALENDAR_GRAINS))


def test_long_sessions_are_preaggregated_by_day_only_if_they_fit_shuffle_partitions(
    spark,
):
    events = make_component_uses_df(spark, 30_000).withColumn(
        "session_id", F.col("token")
    )
    within_limit, over_limit = (
        usage.activity_by_period(
            events, CALENDAR_GRAINS, usage.SESSION_ID_KEYS, rows_per_task
        )
        for rows_per_task in (3000, 300)
    )
    assert [o for _, o in get_id_shuffles(within_limit)] == [
        "REPARTITION_BY_NUM",
        "ENSURE_REQUIREMENTS",
    ]
    assert [o for _, o in get_id_shuffles(over_limit)] == ["REPARTITION_BY_NUM"]


@pytest.mark.parametrize(("copies", "is_split"), [(1, True), (4, False)])
def test_multi_grain_activity_matches_per_grain_results_under_skew(
    spark, copies, is_split
):
    rows = [
        event(
            f"{day('2025-01-26') + timedelta(days=n % 11)} {n % 24:02}:00:00",
            session_id=session,
        )
        for n in range(90)
        for session in ("0", f"s{n % 30}", f"t{n}", f"u{n}" if n % 30 else None)
    ]
    events = make_df(spark, rows * copies)
    multi_grain = usage.activity_by_period(
        events, CALENDAR_GRAINS, usage.SESSION_ID_KEYS, 150
    )
    by_grain = {
        g: usage.activity_by_period(events, [g], usage.SESSION_ID_KEYS)
        for g in CALENDAR_GRAINS
    }
    expected = [
        row
        for _, result in sorted(collect_concurrently(by_grain).items())
        for row in result
    ]
    assert ("Union" in explain_plan(multi_grain)) == is_split
    assert rows_of(multi_grain) == expected


def test_merge_shuffles_events_and_state_once(dataset):
    state = dataset.first_seen(COMPONENT_STATE)
    merged = first_seen.merge(state, dataset.events(), COMPONENT_STATE, TODAY)
    assert explain_plan(merged, "simple").count("Exchange") == 1


def test_duplicate_count_shuffles_events_once(dataset):
    assert (
        len(get_id_shuffles(monitoring.count_duplicate_records(dataset.events()))) == 1
    )


def test_duplicate_count_combines_hot_and_regular_sessions(spark):
    next_day = TODAY + timedelta(days=1)
    copies = {
        ("busy", TODAY): 30,
        ("busy", next_day): 5,
        ("s1", TODAY): 2,
        ("s1", next_day): 1,
    }
    rows = [
        event(session_id=s, log_date=d)
        for (s, d), n in copies.items()
        for _ in range(n)
    ]
    result = monitoring.count_duplicate_records(make_df(spark, rows), rows_per_task=10)
    assert rows_of(result) == [
        (TODAY, "app", 32, 30, 0, 30),
        (next_day, "app", 6, 0, 6, 6),
    ]


def test_week_and_month_share_shuffles_and_publish_only_requested_periods(
    dataset, warehouse, monkeypatch
):
    shuffle_spy = Mock(wraps=skew.gathered)
    monkeypatch.setattr(reporting, "gathered", shuffle_spy)
    reports = [
        REPORTS[name] for name in ("new_users", "users_sessions", "session_frequency")
    ]
    periods = [Period.parse("week", "2025-01"), Period.parse("month", "2025-01")]
    reporting.run_periods(warehouse, periods, reports=reports, source=dataset)
    assert shuffle_spy.call_count == 1
    for report in reports:
        input_df = (
            dataset.first_seen(report.state) if report.state else dataset.events()
        )
        expected = report.compute(input_df, ["week", "month"]).filter(
            "period = '2025-01'"
        )
        assert rows_of(warehouse.report_table(report).read()) == rows_of(
            expected, *report.columns
        )


@pytest.mark.parametrize("grain", CALENDAR_GRAINS)
def test_single_grain_reports_do_not_reshuffle_shared_sessions(dataset, grain):
    assert_reports_avoid_reshuffle(dataset.events(), [grain])


def test_clean_log_and_state_snapshots_use_zstd_compression(spark, warehouse):
    days = [TODAY, TODAY + timedelta(days=1)]
    publish(warehouse.clean_log.with_rows(make_component_uses_df(spark, 10), days))
    roll_forward(warehouse, [COMPONENT_STATE], days)
    for table in (warehouse.clean_log, warehouse.snapshots(COMPONENT_STATE)):
        footers = map(parquet.read_metadata, Path(str(table.root)).rglob("*.parquet"))
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


def test_large_lookup_join_does_not_shuffle_unmatched_rows(spark):
    df = spark.range(5000).selectExpr("id", "nullif(string(id % 1000), '7') AS key")
    lookup = spark.range(200).selectExpr(
        "nullif(string(id % 150), '3') AS key", "true AS found"
    )
    joined = skew.bitmap_filtered_join(df, lookup, ["key"], ["id"], broadcast_bytes=100)
    assert rows_of(joined) == rows_of(df.join(lookup, "key", "left"))
    unmatched_plan = explain_plan(joined, "simple").rpartition("\n   +- ")[2]
    assert "Exchange" not in unmatched_plan[: unmatched_plan.index("Range (0, 5000")]


def test_compare_metrics_does_not_sort(spark):
    before = spark.createDataFrame(
        [("gone", 1), ("kept", 2)], "bucket string, amount long"
    )
    after = spark.createDataFrame(
        [("kept", 3), ("new", 4)], "bucket string, amount long"
    )
    comparison = compare_metrics(before, after)
    assert rows_of(comparison) == [("gone", 1, 0), ("kept", 2, 3), ("new", 0, 4)]
    assert "Sort" not in explain_plan(comparison)


def test_user_profiles_aggregate_events_before_sorting(dataset):
    profiles = audience.user_profiles(dataset.events(), dataset.first_seen(APP_STATE))
    plan = explain_plan(profiles, "simple")
    scan_stages = [
        fragment.rpartition("Exchange")[2] for fragment in plan.split("FileScan")[:2]
    ]
    assert all(
        "HashAggregate" in stage and "Sort" not in stage for stage in scan_stages
    )


def test_merged_state_is_clustered_by_user(spark, warehouse):
    merge_state(warehouse, COMPONENT_STATE, make_component_uses_df(spark, 200), TODAY)
    files = Path(str(warehouse.snapshots(COMPONENT_STATE).root)).rglob("*.parquet")
    rows_per_file = (parquet.ParquetFile(file).read().to_pylist() for file in files)
    keys_per_file = [
        [(row["appkey"], row["token"]) for row in rows] for rows in rows_per_file
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sum(len(set(keys)) for keys in keys_per_file) == 200
