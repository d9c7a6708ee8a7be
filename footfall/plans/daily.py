"""The daily pipeline and its backfill for late-arriving files."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadRequestError, NoInputError
from footfall.functions.records import sums
from footfall.operators.reports import (
    REPORTS,
    SCHEDULED_REPORTS,
    Report,
    to_long_format,
)
from footfall.periods import CALENDAR_GRAINS, Period, get_overlapping_periods, utc_now
from footfall.plans.erasure import finish_erasures
from footfall.plans.exports import export_daily_outputs
from footfall.plans.ingest import clean_logs, list_keys, summarize_users
from footfall.plans.reporting import (
    Scope,
    publish_reports,
    read_reports_long_format,
    run_periods,
)
from footfall.plans.state import DAYS_PER_PASS, roll_forward, get_base_snapshot_date
from footfall.runtime.actions import run_concurrently
from footfall.schema import STATES, StateKind
from footfall.sources.dashboard import DashboardTree
from footfall.sources.raw_logs import RawLogs
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily(
    warehouse: Warehouse,
    raw_logs: RawLogs,
    day: date | None = None,
    states: Sequence[StateKind] = STATES,
    days_per_pass: int = DAYS_PER_PASS,
    dashboard: DashboardTree | None = None,
) -> list[date]:
    """Process all pending days up to ``day`` (default: yesterday) and return them.

    Any interrupted erasure or backfill is completed first. Each pending day is then cleaned,
    merged into the first-seen tables, aggregated into reports and, if ``dashboard`` is given,
    exported. A day is marked finished only after all steps succeed, so a rerun resumes an
    interrupted run and skips finished days. Days are processed in batches of up to
    ``days_per_pass``, which share each Spark job.

    Raises ``NoInputError`` if the target day has no files, after catching up on earlier days.
    """
    day = day or utc_now().date() - timedelta(days=1)
    finish_erasures(warehouse)
    _resume_repairs(warehouse, raw_logs, states, dashboard)
    finished_days = set(warehouse.finished_days.days())
    start_date = max(
        warehouse.adopted_days.days(), default=min(finished_days, default=date.min)
    )
    pending_days = raw_logs.days_between(start_date, day, skipped=finished_days)
    for days in batched(pending_days, days_per_pass):
        _process_days(
            warehouse, raw_logs, days, states, finished_days.union(days), dashboard
        )
        warehouse.finished_days.add(days)
        log.info("finished %s to %s", days[0], days[-1])
    if day not in (*pending_days, *finished_days) and day > warehouse.adopted_day():
        raise NoInputError(f"no due file of {day} matches {raw_logs.template}")
    return pending_days


def backfill(
    warehouse: Warehouse,
    raw_logs: RawLogs,
    day: date,
    states: Sequence[StateKind] = STATES,
    dashboard: DashboardTree | None = None,
) -> None:
    """Reprocess a past day after late files have arrived.

    Only that day's logs are cleaned again. State tables are rebuilt from that day onward, and the
    published daily, weekly and monthly reports that depend on either are recomputed. The result
    matches a run with no late data. The backfill is recorded before it starts, so the next daily
    run completes it if it is interrupted.
    """
    if not raw_logs.days([day]):
        raise NoInputError(f"no file of {day} matches {raw_logs.template}")
    if day <= warehouse.adopted_day():
        raise BadRequestError(
            f"{day} is already part of the adopted state and cannot be redone"
        )
    finish_erasures(warehouse)
    get_base_snapshot_date(warehouse, states, day)
    warehouse.days_to_repair.add([day])
    _resume_repairs(warehouse, raw_logs, states, dashboard)


def read_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the union of the log counts and all daily reports in long format."""
    counts_df = warehouse.log_counts.read()
    period_counts_df = counts_df.selectExpr(
        "string(log_date) AS period", "appkey", "log_count"
    )
    long_counts_df = to_long_format("log_count", period_counts_df, ["log_count"])
    return read_reports_long_format(warehouse, "day").unionByName(long_counts_df)


def read_all_metrics(warehouse: Warehouse) -> DataFrame:
    """Return ``read_daily_metrics`` plus weekly and monthly reports, with a ``grain`` column."""
    counts_df = warehouse.log_counts.read().selectExpr(
        "'day' AS grain", "string(log_date) AS period", "appkey", "log_count"
    )
    metric_dfs = [
        to_long_format("log_count", counts_df, ["log_count"], with_grain=True)
    ]
    for report in SCHEDULED_REPORTS:
        # All grains are stored in one table, so a single file listing and scan covers them.
        report_df = (
            warehouse.report_table(report)
            .read()
            .filter(F.col("grain").isin(*CALENDAR_GRAINS))
        )
        metric_dfs.append(
            to_long_format(
                report.name, report_df, report.metric.counts, with_grain=True
            )
        )
    return reduce(DataFrame.unionByName, metric_dfs)


def compare_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return two metric snapshots side by side, filling values missing from either with 0."""
    keys = [name for name in after.columns if name != "amount"]
    baseline_df = before.withColumnRenamed("amount", "amount_before")
    combined_df = baseline_df.unionByName(after, allowMissingColumns=True)
    amount_columns = ["amount_before", "amount"]
    return (
        combined_df.groupBy(*keys).agg(*sums(*amount_columns)).fillna(0, amount_columns)
    )


def _resume_repairs(
    warehouse: Warehouse,
    raw_logs: RawLogs,
    states: Sequence[StateKind],
    dashboard: DashboardTree | None,
) -> None:
    if not (days := warehouse.days_to_repair.days()):
        return
    # Also publish reports for days that earlier daily runs skipped because they had no files.
    finished_days = warehouse.finished_days.days()
    past_days = [day for day in days if day <= max(finished_days, default=date.min)]
    _process_days(
        warehouse, raw_logs, days, states, {*finished_days, *past_days}, dashboard
    )
    warehouse.finished_days.add(past_days)
    reports_by_stale_periods = defaultdict(list)
    for report in REPORTS.values():
        if not report.state or report.state.name in {kind.name for kind in states}:
            reports_by_stale_periods[
                _find_stale_periods(warehouse, report, days)
            ].append(report)
    for periods, reports in reports_by_stale_periods.items():
        run_periods(warehouse, periods, reports=reports, dashboard=dashboard)
    warehouse.days_to_repair.tick_off(days)


def _find_stale_periods(
    warehouse: Warehouse, report: Report, days: list[date]
) -> tuple[Period, ...]:
    """Return published periods affected by ``days``, except those ``_process_days`` recomputes."""
    finished_periods = get_overlapping_periods(warehouse.finished_days.days(), ["day"])
    recomputed_periods = set(finished_periods if report in SCHEDULED_REPORTS else ())
    affected_days = set(warehouse.event_days(first=min(days)) if report.state else days)
    table = warehouse.report_table(report)
    published_periods = (
        period for grain in CALENDAR_GRAINS for period in table.periods(grain)
    )
    return tuple(
        p
        for p in published_periods
        if p not in recomputed_periods and affected_days.intersection(p.log_days())
    )


def _process_days(
    warehouse: Warehouse,
    raw_logs: RawLogs,
    days: Sequence[date],
    states: Sequence[StateKind],
    reported: Collection[date],
    dashboard: DashboardTree | None,
) -> None:
    """Clean and merge ``days``, then refresh the affected reports for days in ``reported``."""
    clean_logs(warehouse, raw_logs, days)
    tasks = [partial(_merge_and_report, warehouse, states, days, reported)]
    if log_days := [day for day in days if day in reported]:
        events = warehouse.clean_log.read_days(log_days)
        reports = [report for report in SCHEDULED_REPORTS if not report.state]
        inputs = {None: Scope(events, get_overlapping_periods(log_days, ["day"]))}
        tasks.append(partial(publish_reports, warehouse, reports, ["day"], inputs))
        for job in (list_keys, summarize_users):
            tasks.append(partial(job, warehouse, events, log_days))
    changed_days, *_ = run_concurrently(warehouse.spark, tasks)
    if dashboard and changed_days:
        export_daily_outputs(warehouse, dashboard, changed_days)


def _merge_and_report(
    warehouse: Warehouse,
    states: Sequence[StateKind],
    days: Sequence[date],
    reported: Collection[date],
) -> list[date]:
    merged_days = [
        day for day in roll_forward(warehouse, states, days) if day in reported
    ]
    if merged_days:
        state_names = {kind.name for kind in states}
        reports = [
            r for r in SCHEDULED_REPORTS if r.state and r.state.name in state_names
        ]
        inputs = {
            r.state: _build_new_user_scope(warehouse, r.state, merged_days)
            for r in reports
        }
        publish_reports(warehouse, reports, ["day"], inputs)
    return merged_days


def _build_new_user_scope(
    warehouse: Warehouse, kind: StateKind, days: Sequence[date]
) -> Scope:
    """Select each day's new users from that day's snapshot, so later days never change them."""
    recent_df = (
        warehouse.snapshots(kind)
        .read_versions(days)
        .filter(F.col("first_date") >= min(days))
    )
    return Scope(
        recent_df.filter("first_date = snapshot_date"),
        get_overlapping_periods(days, ["day"]),
    )
