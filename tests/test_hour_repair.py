"""Tests for backfilling published hourly reports after a past day's log files arrive late."""

from __future__ import annotations

import pytest
from footfall.periods import Period
from footfall.plans.hourly import backfill_hours, run_hourly
from footfall.plans.reporting import read_reports_long_format
from footfall.runtime.actions import cached_on_first_use
from footfall.runtime.location import Location
from footfall.sources.dashboard import DashboardTree
from footfall.sources.warehouse import Warehouse
from tests.builders import (
    day,
    event,
    log_line,
    list_published_files,
    make_raw_logs,
    rows_of,
    write_log,
)

LATE_DAY = day("2025-01-10")
ON_TIME_EVENTS = [
    event("2025-01-07 08:00", token="early"),
    event("2025-01-10 09:00", token="ender", cmd="ENDSESS"),
    event("2025-01-10 10:00", token="bystander"),
    event("2025-01-10 11:00", token="bystander"),
    event("2025-01-14 12:00", token="returner"),
]
LATE_EVENTS = [
    event("2025-01-10 10:30", token="ender", cmd="ENDSESS"),
    event("1970-01-01 00:00", token="returner"),
]
HOURS = [Period.holding("hour", row["utc_ts"]) for row in ON_TIME_EVENTS]
CHANGED_HOURS = [HOURS[1], HOURS[2], HOURS[4]]


@pytest.fixture
def raw_logs(spark, tmp_path):
    for index, row in enumerate(ON_TIME_EVENTS):
        write_log(tmp_path / "logs", row["log_date"], [log_line(row)], f"web{index}")
    return make_raw_logs(spark, tmp_path / "logs")


def test_resumed_backfill_matches_on_time_run(spark, warehouse, raw_logs, tmp_path):
    def move_or_fail(source, target, original_move_to=Location.move_to):
        if "/device_distribution/_staging" in source.uri:
            raise OSError("stopped")
        original_move_to(source, target)

    run_hourly(warehouse, raw_logs, HOURS)
    files_before = list_published_files(warehouse.root)
    write_log(tmp_path / "logs", LATE_DAY, map(log_line, LATE_EVENTS), "late")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", move_or_fail)
        backfill_hours(warehouse, raw_logs, LATE_DAY)
    dashboard = DashboardTree(spark, tmp_path / "out")
    assert backfill_hours(warehouse, raw_logs, LATE_DAY, dashboard) == CHANGED_HOURS

    on_time_warehouse = Warehouse(spark, tmp_path / "on-time")
    run_hourly(on_time_warehouse, raw_logs, HOURS)
    assert rows_of(read_reports_long_format(warehouse, "hour")) == rows_of(
        read_reports_long_format(on_time_warehouse, "hour")
    )
    exported_hours = sorted(
        hour_dir.name for hour_dir in (tmp_path / "out").glob("hourly/*/*/*/*")
    )
    assert exported_hours == ["09", "10", "12"]

    files_after = list_published_files(warehouse.root)
    replaced_partitions = {
        (file.parts[3][-2:], file.parts[1]) for file in files_before - files_after
    }
    assert {hour for hour, _ in replaced_partitions} == set(exported_hours)
    assert {report for hour, report in replaced_partitions if hour == "12"} == {
        "new_users"
    }
    assert backfill_hours(warehouse, raw_logs, LATE_DAY) == []
    assert list_published_files(warehouse.root) == files_after


def test_backfill_does_not_count_reports_to_materialize_cache(
    spark, warehouse, raw_logs, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    count_calls = []

    def count_spy(df, original_count=dataframe_cls.count):
        count_calls.append(df.columns)
        return original_count(df)

    warehouse.repaired_hours(LATE_DAY).add([HOURS[2]])
    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    assert backfill_hours(warehouse, raw_logs, LATE_DAY) == [HOURS[2]]
    assert not [columns for columns in count_calls if "period" in columns]


def test_lazy_caching_preserves_nulls_duplicates_and_empty_dataframes(spark):
    edge_case_df = spark.sql("VALUES (NULL), (''), ('a'), ('a') AS keys(key)")
    dfs = [edge_case_df, edge_case_df.filter("key = 'b'")]
    expected = [df.collect() for df in dfs]
    with cached_on_first_use(dfs):
        assert all(df.storageLevel.useMemory for df in dfs)
        assert [df.collect() for df in dfs] == expected
    assert not any(df.storageLevel.useMemory for df in dfs)
