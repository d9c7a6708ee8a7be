"""End-to-end tests of the daily, weekly and monthly runs, from raw logs to published reports."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from footfall import cli
from footfall.errors import BadRequestError, NoInputError
from footfall.operators.bucketing import days_of
from footfall.operators.reports import REPORTS, SCHEDULED_REPORTS
from footfall.operators.sketches import estimate_users
from footfall.periods import Period
from footfall.plans import daily, exports
from footfall.plans.hourly import run_hourly
from footfall.plans.preparation import run_preparation
from footfall.plans.reporting import read_reports_long_format, run_report, run_reports
from footfall.plans.state import bootstrap_states, roll_forward, merge_external_states
from footfall.runtime.location import Location
from footfall.schema import APP_STATE, COMPONENT_STATE, STATES
from footfall.sources.dashboard import REPORT_FOLDERS, DashboardTree
from footfall.sources.warehouse import Warehouse
from tests import golden
from tests.builders import (
    event,
    make_df,
    log_line,
    list_published_files,
    make_raw_logs,
    rows_of,
    collect_concurrently,
    sighting,
    write_log,
)
from tests.golden import FIRST_DAY, SECOND_DAY

THIRD_DAY = SECOND_DAY + timedelta(days=1)
LATER_RUN_TIME = datetime(2014, 9, 5)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse with both daily runs completed. Tests must not modify it."""
    folder = tmp_path_factory.mktemp("finished")
    warehouse = Warehouse(spark, folder / "w")
    raw_logs = make_raw_logs(spark, golden.write(folder))
    for log_date in (FIRST_DAY, SECOND_DAY):
        assert daily.run_daily(warehouse, raw_logs, log_date) == [log_date]
    return warehouse


@pytest.fixture
def copy(finished, warehouse) -> Warehouse:
    shutil.copytree(finished.root.uri, warehouse.root.uri)
    return warehouse


@pytest.fixture
def raw_logs(spark, tmp_path):
    return make_raw_logs(spark, golden.write(tmp_path / "logs"))


def read_formatted_reports(warehouse, grain, label):
    period = Period.parse(grain, label)
    tables = {
        r.name: warehouse.report_table(r).read_periods([period])
        for r in SCHEDULED_REPORTS
    }
    reports = collect_concurrently(
        {name: df.drop("grain", "period") for name, df in tables.items()}
    )
    return {name: golden.format_rows(rows) for name, rows in reports.items()}


def read_warehouse_contents(warehouse):
    daily_tables = (
        "clean_log",
        "quarantine",
        "quality_counts",
        "app_keys",
        "component_keys",
    )
    states = {kind.name: warehouse.snapshots(kind) for kind in STATES}
    return collect_concurrently(
        {
            "figures": daily.read_all_metrics(warehouse),
            **{
                (name, d): state.read(d)
                for name, state in states.items()
                for d in state.days()
            },
            **{name: getattr(warehouse, name).read() for name in daily_tables},
        }
    )


def test_daily_run_publishes_expected_tables(finished):
    def read_first_day(table):
        return golden.format_rows(
            rows_of(table.read_days([FIRST_DAY]).drop("log_date"))
        )

    assert (
        read_formatted_reports(finished, "day", "2014-08-20")
        == golden.FIRST_DAY_REPORTS
    )
    assert read_first_day(finished.log_counts) == "appA,9; appB,1"
    assert read_first_day(finished.app_keys) == "appA; appB"
    assert read_first_day(finished.component_keys) == "appA,c1; appB,c2"
    quality_counts = finished.quality_counts.read().groupBy("quality").sum("line_count")
    assert (
        golden.format_rows(rows_of(quality_counts))
        == "CLEAN,12; MALFORMED,7; WASTE,2; WELLFORMED,1"
    )
    rejected = [line for (line,) in rows_of(finished.quarantine.read(), "line")]
    assert rejected == sorted(golden.FIRST_DAY_LINES[10:])
    weekly_users = estimate_users(finished.user_sketches.read(), ["week"]).drop(
        "grain", "period"
    )
    assert golden.format_rows(rows_of(weekly_users)) == "appA,3; appB,1"


def test_late_arriving_earlier_event_counts_user_as_new_again(finished):
    assert (
        read_formatted_reports(finished, "day", "2014-08-21")["new_users"] == "appA,2"
    )


@pytest.mark.parametrize(
    ("grain", "label"), [("week", "2014-34"), ("month", "2014-08")]
)
def test_recomputing_week_or_month_preserves_other_periods(copy, grain, label):
    daily_files = list_published_files(copy.root)
    run_reports(copy, [grain], today=SECOND_DAY, target=label)
    assert read_formatted_reports(copy, grain, label) == golden.FIRST_DAY_REPORTS
    run_reports(copy, [grain], today=LATER_RUN_TIME.date())
    assert read_formatted_reports(copy, grain, label) == golden.BOTH_DAYS_REPORTS
    assert daily_files < list_published_files(copy.root)


def test_report_rerun_for_past_day_uses_that_days_snapshot(copy):
    run_report(copy, "new_users", "day", "2014-08-20", now=LATER_RUN_TIME)
    assert read_formatted_reports(copy, "day", "2014-08-20") == golden.FIRST_DAY_REPORTS


def test_all_reports_support_hourly_grain(copy):
    run_reports(copy, ["hour"], today=SECOND_DAY, target="2014-08-20-01")
    reports = read_formatted_reports(copy, "hour", "2014-08-20-01")
    assert reports["new_users"] == "appA,1"
    assert reports["page_views"] == "appA,3"
    assert reports["session_length_histogram"] == "appA,30,1"
    assert reports["component_users_sessions"] == "appA,c1,1,1"


def test_rerun_of_completed_day_is_noop(copy, raw_logs):
    before = list_published_files(copy.root)
    assert daily.run_daily(copy, raw_logs, SECOND_DAY) == []
    assert list_published_files(copy.root) == before


@pytest.mark.parametrize(
    "stop_at", ["quality_counts", "first_seen/app", "page_views", "finished"]
)
def test_daily_run_resumes_after_partial_publish(
    finished, warehouse, raw_logs, monkeypatch, stop_at
):
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if f"/{stop_at}/" in target.uri and str(FIRST_DAY) not in target.uri:
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", move_or_fail)
        daily.run_daily(warehouse, raw_logs, SECOND_DAY)

    assert SECOND_DAY in daily.run_daily(warehouse, raw_logs, SECOND_DAY)
    assert read_warehouse_contents(warehouse) == read_warehouse_contents(finished)


def test_daily_run_defaults_to_yesterday_and_fails_without_input(
    copy, raw_logs, monkeypatch
):
    monkeypatch.setattr(daily, "utc_now", lambda: datetime(2014, 8, 23, 1))
    with pytest.raises(NoInputError, match="2014-08-22"):
        daily.run_daily(copy, raw_logs)


def test_runs_start_after_bootstrap_date(spark, warehouse, raw_logs):
    state = make_df(
        spark, [sighting("2014-01-01", appkey="appA", token="u3")], APP_STATE.columns
    )
    empty_state = make_df(spark, [], COMPONENT_STATE.columns)
    bootstrap_states(
        warehouse, {APP_STATE: state, COMPONENT_STATE: empty_state}, FIRST_DAY
    )
    assert daily.run_daily(warehouse, raw_logs, SECOND_DAY) == [SECOND_DAY]
    assert (
        read_formatted_reports(warehouse, "day", "2014-08-21")["new_users"] == "appA,2"
    )
    with pytest.raises(BadRequestError):
        daily.backfill(warehouse, raw_logs, FIRST_DAY)


def test_resumed_backfill_of_late_data_matches_on_time_run(
    spark, copy, raw_logs, tmp_path
):
    def make_line(event_time):
        return log_line(event(event_time, appkey="appA", token="u7", componentkey="c1"))

    def simulate_failure(*_):
        raise OSError("stopped")

    write_log(tmp_path / "logs", THIRD_DAY, [make_line(THIRD_DAY)])
    daily.run_daily(copy, raw_logs, THIRD_DAY)
    run_reports(copy, ["week", "month"])
    before = list_published_files(copy.root)
    write_log(tmp_path / "logs", SECOND_DAY, [make_line(SECOND_DAY)], name="late")
    on_time_warehouse = Warehouse(spark, tmp_path / "on-time")
    daily.run_daily(on_time_warehouse, raw_logs, THIRD_DAY, days_per_pass=2)
    run_reports(on_time_warehouse, ["week", "month"])
    expected = read_warehouse_contents(on_time_warehouse)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(daily, "roll_forward", simulate_failure)
        daily.backfill(copy, raw_logs, SECOND_DAY)
    assert daily.run_daily(copy, raw_logs, THIRD_DAY) == []
    assert read_warehouse_contents(copy) == expected
    daily.backfill(copy, raw_logs, SECOND_DAY)
    assert read_warehouse_contents(copy) == expected

    replaced = {str(file) for file in before - list_published_files(copy.root)}
    assert not any(str(FIRST_DAY) in file for file in replaced)
    assert not any(f"clean_log/log_date={THIRD_DAY}" in file for file in replaced)


def test_backfill_fails_when_previous_snapshot_is_missing(
    finished, warehouse, raw_logs
):
    ignore_first_snapshot = shutil.ignore_patterns(f"snapshot_date={FIRST_DAY}")
    shutil.copytree(finished.root.uri, warehouse.root.uri, ignore=ignore_first_snapshot)
    with pytest.raises(NoInputError, match=f"versions of {FIRST_DAY}"):
        daily.backfill(warehouse, raw_logs, SECOND_DAY)
    assert rows_of(warehouse.first_seen(APP_STATE)) == rows_of(
        finished.first_seen(APP_STATE)
    )


@pytest.mark.parametrize(
    ("name", "grain", "target", "error"),
    [
        ("visitors", "day", None, BadRequestError),
        ("page_views", "year", None, BadRequestError),
        ("page_views", "week", "2014-8", BadRequestError),
        ("page_views", "week", "2014-35", NoInputError),
        ("new_users", "week", "2014-33", NoInputError),
        ("new_users", "week", "2014-35", NoInputError),
        ("new_users", "week", "2031-05", NoInputError),
    ],
)
def test_bad_report_requests_fail_and_publish_nothing(
    finished, name, grain, target, error
):
    before = list_published_files(finished.root)
    with pytest.raises(error):
        run_report(finished, name, grain, target, now=LATER_RUN_TIME)
    assert list_published_files(finished.root) == before


def test_new_users_report_fails_without_state_snapshot(warehouse):
    with pytest.raises(NoInputError, match="no version"):
        run_report(warehouse, "new_users", "day", now=LATER_RUN_TIME)


def test_hourly_run_needs_no_daily_run_and_does_not_modify_state(
    warehouse, raw_logs, tmp_path
):
    run_hourly(warehouse, raw_logs, now=datetime(2014, 8, 20, 2, 5))
    reports = read_formatted_reports(warehouse, "hour", "2014-08-20-01")
    assert (reports["new_users"], reports["component_new_users"]) == (
        "appA,1",
        "appA,c1,1",
    )
    assert (reports["page_views"], reports["session_length_histogram"]) == (
        "appA,3",
        "appA,30,1",
    )

    lines = [
        log_line(event("2014-08-25 09:00", appkey="appA", token=t))
        for t in ("u1", "u8")
    ]
    write_log(tmp_path / "logs", "2014-08-25", lines)
    run_hourly(warehouse, raw_logs, [Period.parse("hour", "2014-08-25-09")])
    assert (
        read_formatted_reports(warehouse, "hour", "2014-08-25-09")["new_users"]
        == "appA,1"
    )
    assert {file.parts[0] for file in list_published_files(warehouse.root)} == {
        "reports"
    }
    with pytest.raises(NoInputError):
        run_hourly(warehouse, raw_logs, now=LATER_RUN_TIME)


def test_daily_run_lists_files_only_for_pending_days(copy, raw_logs, monkeypatch):
    requested_days = []
    monkeypatch.setattr(
        raw_logs, "files", lambda days: requested_days.extend(days) or []
    )
    with pytest.raises(NoInputError):
        daily.run_daily(copy, raw_logs, THIRD_DAY)
    assert requested_days == [THIRD_DAY]


def test_daily_export_writes_all_fifteen_folders(spark, finished, tmp_path):
    def read_export(day, name):
        folder = tmp_path / f"daily/{day:%Y/%m/%d}" / REPORT_FOLDERS[name]
        lines = [
            line for file in folder.iterdir() for line in file.read_text().splitlines()
        ]
        return golden.format_rows(sorted(line.split("\t") for line in lines))

    tree = DashboardTree(spark, tmp_path)
    exports.export_daily_outputs(finished, tree, [FIRST_DAY, SECOND_DAY])
    key_lists = {"app_keys": "appA; appB", "component_keys": "appA,c1; appB,c2"}
    expected = golden.FIRST_DAY_REPORTS | key_lists | {"log_counts": "appA,9; appB,1"}
    assert {name: read_export(FIRST_DAY, name) for name in expected} == expected
    assert read_export(SECOND_DAY, "component_frequency") == ""

    before = list_published_files(tmp_path)
    empty_warehouse = Warehouse(spark, tmp_path / "never-run")
    with pytest.raises(NoInputError, match="never computed"):
        exports.export_reports(
            empty_warehouse, tree, [Period.holding("day", FIRST_DAY)]
        )
    assert list_published_files(tmp_path) == before


def test_single_job_overwrites_only_its_own_output(finished, copy):
    before = list_published_files(copy.root)
    run_preparation(copy, "merge_app_first_seen", now=datetime(2014, 8, 22))
    [replaced] = {str(file.parent) for file in before - list_published_files(copy.root)}
    assert replaced == f"first_seen/app/snapshot_date={SECOND_DAY}"
    assert rows_of(copy.first_seen(APP_STATE)) == rows_of(
        finished.first_seen(APP_STATE)
    )


@pytest.mark.parametrize(
    ("name", "target", "error"),
    [
        ("tidy_up", None, BadRequestError),
        ("base_keys", "2014-8-20", BadRequestError),
        ("base_keys", "2014-08-22", NoInputError),
        ("merge_component_first_seen", "2014-08-22", NoInputError),
    ],
)
def test_bad_preparation_requests_fail(finished, name, target, error):
    with pytest.raises(error):
        run_preparation(finished, name, target)


def test_external_state_merge_keeps_existing_users_and_quarantines_bad_lines(
    spark, copy
):
    def make_line(token, year):
        return "\t".join(
            ["appA", token, year, *["01"] * 3, *[f"{year}0101000000"] * 2, *"abcdef"]
        )

    lines = [
        make_line("u1", "2013"),
        make_line("u2", "2015"),
        make_line("theirs", "2014"),
        "broken",
    ]
    external_states = {
        APP_STATE: make_df(spark, [{"line": text} for text in lines], ["line"])
    }
    with pytest.raises(BadRequestError, match=f"stands at {SECOND_DAY}"):
        merge_external_states(copy, external_states, FIRST_DAY)
    merge_external_states(copy, external_states, SECOND_DAY)

    users = rows_of(
        copy.first_seen(APP_STATE).filter("appkey = 'appA'"), "token", "first_date"
    )
    assert (
        golden.format_rows(users)
        == "theirs,2014-01-01; u1,2013-01-01; u2,2014-08-20; u3,2014-08-21"
    )
    assert rows_of(spark.read.parquet(f"{copy.root}/imports/app/refused"), "line") == [
        ("broken",)
    ]


def test_reports_from_shared_aggregates_match_standalone_results(finished, warehouse):
    reports = list(REPORTS.values())
    run_reports(warehouse, ["day", "week"], reports=reports, source=finished)
    inputs = {
        None: finished.events(),
        **{kind: finished.first_seen(kind) for kind in STATES},
    }
    expected = {r.name: r.compute(inputs[r.state], ["day", "week"]) for r in reports}
    published = {r.name: warehouse.report_table(r).read() for r in reports}
    assert collect_concurrently(published) == collect_concurrently(expected)


def test_cli_end_to_end_from_logs_to_dashboard(warehouse, raw_logs, tmp_path):
    def run(command, root=warehouse.root):
        return cli.main([*command.split(), f"--warehouse={root}"])

    def read_lines(folder):
        files = Path(tmp_path, folder).rglob("part-*")
        return sorted(line for file in files for line in file.read_text().splitlines())

    now = "--now=2014-08-22T03:00"
    assert run(f"daily --logs={raw_logs.template} {now}") == 0
    assert run(f"prepare base_keys {now}") == 0
    assert run(f"report --grain=week {now} --deliver-to={tmp_path}/out page_views") == 0
    assert read_lines("out/weekly/2014/34/perform/pageview") == ["appA\t7"]
    assert run(f"report --grain=week --target=2014-01 {now}") == 1
    assert rows_of(read_reports_long_format(warehouse, "week"), "report", "amount") == [
        ("page_views", 7)
    ]

    assert run(f"deliver --target=2014-08-20 --to={tmp_path}/out") == 0
    assert read_lines("out/daily/2014/08/20/perform/usersession") == [
        "appA\t2\t3",
        "appB\t1\t1",
    ]
    assert read_lines("out/daily/2014/08/20/prerole/componentkey") == [
        "appA\tc1",
        "appB\tc2",
    ]
    assert run(f"export-log --grain=month {now} --to={tmp_path}/log") == 0
    assert len(read_lines("log")) == 12

    other = Warehouse(warehouse.spark, tmp_path / "other")
    state_args = (
        f"--app-state={tmp_path}/s/app/* --component-state={tmp_path}/s/component/*"
    )
    assert run(f"export-state --target=2014-08-20 --to={tmp_path}/s") == 0
    assert run(f"adopt --target=2014-08-20 {state_args}", other.root) == 0
    assert run(f"clean --grain=month {now} --logs={raw_logs.template}", other.root) == 0
    assert run(f"backfill {now} --logs={raw_logs.template}", other.root) == 0
    assert run(f"stream first_seen --input={raw_logs.template}", other.root) == 0
    assert rows_of(other.events()) == rows_of(warehouse.events())
    assert rows_of(other.first_seen(APP_STATE)) == rows_of(
        warehouse.first_seen(APP_STATE)
    )
