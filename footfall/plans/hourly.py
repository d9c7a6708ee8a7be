"""The hourly pipeline, which computes reports directly from raw logs, and its backfill."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import cache, partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadRequestError, NoInputError
from footfall.operators.bucketing import is_in_periods
from footfall.operators.cleaning import (
    keep_last_session_end,
    last_session_ends,
    extract_valid_events,
)
from footfall.operators.intraday import find_new_keys
from footfall.operators.log_lines import validate_lines
from footfall.operators.reports import SCHEDULED_REPORTS
from footfall.periods import Period, get_log_dates, utc_now
from footfall.plans.exports import export_reports
from footfall.plans.reporting import Scope, computed_reports, publish_reports
from footfall.runtime.actions import cached, cached_on_first_use, run_concurrently
from footfall.schema import DIMENSIONS, STATES, StateKind
from footfall.sources.dashboard import DashboardTree
from footfall.sources.publishing import publish
from footfall.sources.raw_logs import RawLogs
from footfall.sources.tables import ReportTable
from footfall.sources.warehouse import Warehouse


def run_hourly(
    warehouse: Warehouse,
    raw_logs: RawLogs,
    hours: Sequence[Period] = (),
    now: datetime | None = None,
    dashboard: DashboardTree | None = None,
) -> None:
    """Publish the twelve scheduled reports for the given UTC hours (default: the previous hour).

    Reads the raw logs for each hour's date and the adjacent dates. To identify new users, it also
    reads earlier days that the daily run has not merged yet. First-seen tables are not modified.
    """
    hours = hours or [Period.resolve("hour", None, now or utc_now())]
    if any(hour.grain != "hour" for hour in hours):
        raise BadRequestError("the hourly run takes only hours")
    with _open_inputs(warehouse, raw_logs, hours, hours) as inputs:
        publish_reports(warehouse, SCHEDULED_REPORTS, ["hour"], inputs, dashboard)


def backfill_hours(
    warehouse: Warehouse,
    raw_logs: RawLogs,
    day: date,
    dashboard: DashboardTree | None = None,
) -> list[Period]:
    """Recompute published hours after late files arrive for a day, and return the changed hours.

    Late records can belong to hours on that day or the adjacent days. For later hours they can
    only show that a user was not new, so only the new-user reports are recomputed there. A
    report's hour is overwritten only if its metrics differ, so the backfill is idempotent.

    Changed hours are checkpointed before they are published, so a restart completes an interrupted
    backfill and still returns and exports all of them. First-seen tables are not modified.
    """
    if not raw_logs.days([day]):
        raise NoInputError(f"no file of {day} matches {raw_logs.template}")
    checkpoint = warehouse.repaired_hours(day)
    published_hours = (
        warehouse.report_table(report).periods("hour") for report in SCHEDULED_REPORTS
    )
    hours = sorted(
        h
        for h in set(checkpoint.hours()).union(*published_hours)
        if h.log_days()[-1] >= day
    )
    cleaned_days = set(get_log_dates(hours)).intersection(warehouse.clean_log.days())
    if missing_days := cleaned_days.difference(raw_logs.days(cleaned_days)):
        raise NoInputError(
            f"repairing the hours needs the files of {min(missing_days)}, which are gone"
        )

    @cache
    def get_snapshot_dates_before(first_day: date) -> list[date]:
        return [warehouse.state_before(kind, first_day)[0] for kind in STATES]

    # Hours that use the same state snapshots to identify new users share one scan of the raw logs.
    for _, hour_batch in groupby(
        hours, key=lambda hour: get_snapshot_dates_before(hour.log_days()[0])
    ):
        _repair_hours(warehouse, raw_logs, list(hour_batch), day)
    changed_hours = checkpoint.hours()
    if dashboard and changed_hours:
        export_reports(warehouse, dashboard, changed_hours)
    checkpoint.close()
    return changed_hours


def _repair_hours(
    warehouse: Warehouse, raw_logs: RawLogs, hours: list[Period], late_day: date
) -> None:
    overlapping_hours = [hour for hour in hours if late_day in hour.log_days()]
    reports = [
        report for report in SCHEDULED_REPORTS if overlapping_hours or report.state
    ]
    with (
        _open_inputs(
            warehouse, raw_logs, overlapping_hours, hours, [late_day]
        ) as inputs,
        computed_reports(reports, ["hour"], inputs) as results,
        # The comparison materializes each report's cache, which is reused to write stale hours.
        cached_on_first_use(list(results.values())),
    ):
        tables = {report: warehouse.report_table(report) for report in reports}
        checks = [
            partial(_find_stale_hours, tables[r], results[r], inputs[r.state].periods)
            for r in reports
        ]
        pending_writes = []
        for report, stale_hours in zip(
            reports, run_concurrently(warehouse.spark, checks)
        ):
            if stale_hours:
                warehouse.repaired_hours(late_day).add(stale_hours)
                updated_df = results[report].filter(
                    F.col("period").isin([hour.label for hour in stale_hours])
                )
                pending_writes.append(
                    tables[report].with_periods(updated_df, stale_hours)
                )
        publish(*pending_writes)


def _find_stale_hours(
    table: ReportTable, fresh: DataFrame, hours: Collection[Period]
) -> set[Period]:
    """Return the hours that are unpublished or whose published rows differ from ``fresh``."""
    published_df = table.read_periods(hours)
    diff_df = (
        published_df.unionByName(fresh)
        .groupBy(*table.columns)
        .count()
        .filter("count = 1")
    )
    labels = diff_df.select("period").distinct().collect()
    changed_hours = {Period.parse("hour", label) for (label,) in labels}
    return changed_hours | set(hours).difference(table.periods("hour"))


@contextmanager
def _open_inputs(
    warehouse: Warehouse,
    raw_logs: RawLogs,
    log_hours: Sequence[Period],
    hours: Sequence[Period],
    late_days: Collection[date] = (),
) -> Iterator[dict[StateKind | None, Scope]]:
    """Yield the report inputs: events for ``log_hours`` and new users for all ``hours``.

    Raw logs for ``late_days`` are read even if a daily run has already merged those days, since
    that merge did not include the late files.
    """
    log_dates = get_log_dates(hours)
    if not (available_days := raw_logs.days({*log_dates, *late_days})):
        raise NoInputError(
            f"no file of {log_dates[0]} to {log_dates[-1]} matches {raw_logs.template}"
        )
    snapshots = {kind: warehouse.state_before(kind, log_dates[0]) for kind in STATES}
    merged_through = min(as_of for as_of, _ in snapshots.values())
    unmerged_days = raw_logs.days_between(
        merged_through, log_dates[-1], skipped=log_dates
    )

    parsed_df = extract_valid_events(
        validate_lines(raw_logs.read({*available_days, *unmerged_days}))
    )
    # Other days only identify new users, so null their detail columns to skip normalizing and
    # caching them.
    is_reported = F.col("log_date").isin(get_log_dates(log_hours))
    detail_columns = {
        name: F.when(is_reported, F.col(name)) for name in ("session_id", *DIMENSIONS)
    }
    with (
        cached(
            warehouse.erased.without_users(parsed_df.withColumns(detail_columns))
        ) as valid_df,
        # Cache the session ends so they are computed once for all passes over the events.
        cached(last_session_ends(valid_df.filter(is_reported))),
    ):
        inputs = {}
        if log_hours:
            events = keep_last_session_end(valid_df.filter(is_reported)).filter(
                is_in_periods(log_hours)
            )
            inputs[None] = Scope(events, log_hours)
        for kind, (_, state_df) in snapshots.items():
            new_keys_df = find_new_keys(valid_df, state_df, kind).filter(
                is_in_periods(hours, date_column="first_date")
            )
            inputs[kind] = Scope(new_keys_df, hours)
        yield inputs
