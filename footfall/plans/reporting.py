"""Jobs that compute reports for a set of periods and publish them by grain and period."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadRequestError, NoInputError
from footfall.operators import usage
from footfall.operators.bucketing import days_of, is_in_period, is_in_periods
from footfall.operators.intraday import find_new_keys
from footfall.operators.reports import (
    SCHEDULED_REPORTS,
    Report,
    to_long_format,
    get_report,
)
from footfall.operators.skew import ROWS_PER_TASK, gathered
from footfall.periods import (
    Period,
    validate_grain,
    get_log_dates,
    get_overlapping_periods,
    utc_now,
)
from footfall.plans.exports import export_reports
from footfall.runtime.actions import all_cached, run_concurrently
from footfall.schema import USER_KEYS, StateKind
from footfall.sources.dashboard import REPORT_FOLDERS, DashboardTree
from footfall.sources.publishing import publish
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ReportInput(Protocol):
    """The data source for reports: a ``Warehouse`` or a ``Dataset``."""

    def event_days(self, first: date = ..., last: date = ...) -> list[date]: ...

    def events(self, first: date = ..., last: date = ...) -> DataFrame: ...

    def first_seen(
        self, kind: StateKind, today: date = ..., since: date = ...
    ) -> DataFrame: ...

    def state_before(self, kind: StateKind, day: date) -> tuple[date, DataFrame]: ...


class Scope(NamedTuple):
    """The input rows of a run and the periods that its results overwrite."""

    rows: DataFrame
    periods: Collection[Period]


def run_report(
    warehouse: Warehouse,
    name: str,
    grain: str,
    target: str | None = None,
    now: datetime | None = None,
    source: ReportInput | None = None,
) -> Period:
    """Publish one report for one period and return that period. Intended for schedulers.

    ``target`` defaults to the previous hour, or to the day, week or month containing yesterday.
    """
    report = get_report(name)
    now = now or utc_now()
    period = Period.resolve(grain, target, now)
    run_reports(warehouse, [grain], now.date(), period.label, [report], source)
    return period


def run_reports(
    warehouse: Warehouse,
    grains: Sequence[str],
    today: date | None = None,
    target: str | None = None,
    reports: Sequence[Report] = SCHEDULED_REPORTS,
    source: ReportInput | None = None,
    dashboard: DashboardTree | None = None,
) -> None:
    """Recompute reports from the clean log and the first-seen tables, and publish them together.

    Used for the weekly and monthly runs. Overwrites the ``target`` period, or by default every
    period that the input covers, and leaves other periods unchanged. Events on or after ``today``
    are excluded and missing days are skipped. Raises if the target has no remaining days or is
    not covered by the first-seen tables. ``source`` defaults to the warehouse. If a ``dashboard``
    is given, the recomputed periods are exported to it at the end of the run.
    """
    for grain in grains:
        validate_grain(grain)
    if target is None:
        scope = partial(_build_full_scope, source or warehouse, grains, today)
        publish_reports(
            warehouse,
            reports,
            grains,
            _load_inputs(warehouse, reports, scope),
            dashboard,
        )
    elif len(grains) == 1:
        run_periods(
            warehouse,
            [Period.parse(grains[0], target)],
            today,
            reports,
            source,
            dashboard,
        )
    else:
        raise BadRequestError("a target period needs exactly one grain")


def run_periods(
    warehouse: Warehouse,
    periods: Collection[Period],
    today: date | None = None,
    reports: Sequence[Report] = SCHEDULED_REPORTS,
    source: ReportInput | None = None,
    dashboard: DashboardTree | None = None,
) -> None:
    """Like ``run_reports``, for multiple targets. Days, weeks and months share log aggregations."""
    source, inputs = source or warehouse, {}
    for grain, grain_group in groupby(sorted(periods), key=attrgetter("grain")):
        scope = partial(_build_period_scope, source, list(grain_group), today)
        inputs[grain] = _load_inputs(warehouse, reports, scope)
    if len(inputs) < 2 or "hour" in inputs:
        for grain, grain_group in inputs.items():
            publish_reports(warehouse, reports, [grain], grain_group, dashboard)
        return

    days = get_log_dates(periods, today)
    event_scope = Scope(
        source.events(days[0], days[-1]).filter(F.col("log_date").isin(days)), periods
    )
    # The days read for one grain's targets can overlap unrequested periods of another grain.
    is_target = F.concat("grain", "period").isin([p.grain + p.label for p in periods])
    event_reports = [report for report in reports if not report.state]
    with computed_reports(event_reports, list(inputs), {None: event_scope}) as computed:
        results = {report: df.filter(is_target) for report, df in computed.items()}
        for report in filter(attrgetter("state"), reports):
            grain_dfs = (
                report.compute(scopes[report.state].rows, [g])
                for g, scopes in inputs.items()
            )
            results[report] = reduce(DataFrame.union, grain_dfs)
        publish(
            *(
                warehouse.report_table(r).with_periods(results[r], periods)
                for r in results
            )
        )
    log.info(
        "published %s by %s", ", ".join(r.name for r in reports), ", ".join(inputs)
    )
    if dashboard:
        dashboard_reports = [
            report for report in reports if report.name in REPORT_FOLDERS
        ]
        export_reports(warehouse, dashboard, periods, dashboard_reports)


def publish_reports(
    warehouse: Warehouse,
    reports: Sequence[Report],
    grains: Sequence[str],
    inputs: dict[StateKind | None, Scope],
    dashboard: DashboardTree | None = None,
) -> None:
    """Compute reports from their inputs, keyed by ``Report.state``, and publish all or none."""
    with computed_reports(reports, grains, inputs) as results:
        publish(
            *(
                warehouse.report_table(report).with_periods(
                    df, inputs[report.state].periods
                )
                for report, df in results.items()
            )
        )
    log.info(
        "published %s by %s", ", ".join(r.name for r in reports), ", ".join(grains)
    )
    if dashboard:
        for kind, scope in inputs.items():
            dashboard_reports = [
                r for r in reports if r.state == kind and r.name in REPORT_FOLDERS
            ]
            export_reports(warehouse, dashboard, scope.periods, dashboard_reports)


@contextmanager
def computed_reports(
    reports: Sequence[Report],
    grains: Sequence[str],
    inputs: dict[StateKind | None, Scope],
    events_per_task: int = 2 * ROWS_PER_TASK,
) -> Iterator[dict[Report, DataFrame]]:
    """Yield a DataFrame per report, planned so that the log is shuffled at most twice in total.

    Reports that count users share a rollup partitioned by user, and the rest share one
    partitioned by session id. Each report aggregates within those partitions, and shuffles only
    its aggregates and the rows of hot keys.
    """
    units = dict.fromkeys(report.unit for report in reports)
    reports_by_unit = {
        unit: [r for r in reports if not r.state and r.unit == unit] for unit in units
    }
    results, shared_rollups = {}, []
    if reports_by_unit := {
        unit: group for unit, group in reports_by_unit.items() if len(group) > 1
    }:
        events = inputs[None].rows
        split_jobs = [
            partial(gathered, events, unit, events_per_task) for unit in reports_by_unit
        ]
        for unit, parts in zip(
            reports_by_unit, run_concurrently(events.sparkSession, split_jobs)
        ):
            detail_columns = list(
                dict.fromkeys(name for r in reports_by_unit[unit] for name in r.detail)
            )
            unused_columns = usage.MEASURES if unit == USER_KEYS else ()
            parts = [
                usage.pre_aggregate_activity(part, grains, detail_columns).drop(
                    *unused_columns
                )
                for part in parts
            ]
            shared_rollups += parts
            results |= {r: r.from_roll_up(parts, grains) for r in reports_by_unit[unit]}
    standalone_results = {
        r: r.compute(inputs[r.state].rows, grains) for r in reports if r not in results
    }
    with all_cached(shared_rollups):
        yield results | standalone_results


def read_reports_long_format(
    warehouse: Warehouse, grain: str, reports: Sequence[Report] = SCHEDULED_REPORTS
) -> DataFrame:
    """Union the published rows of the given reports at one grain into a long-format table."""
    report_dfs = [
        to_long_format(
            report.name,
            warehouse.report_table(report).read().filter(F.col("grain") == grain),
            report.metric.counts,
        )
        for report in reports
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def _load_inputs(
    warehouse: Warehouse,
    reports: Sequence[Report],
    scope: Callable[[StateKind | None], Scope],
) -> dict[StateKind | None, Scope]:
    kinds = list(dict.fromkeys(report.state for report in reports))
    return dict(
        zip(
            kinds,
            run_concurrently(warehouse.spark, [partial(scope, kind) for kind in kinds]),
        )
    )


def _build_full_scope(
    source: ReportInput,
    grains: Sequence[str],
    today: date | None,
    kind: StateKind | None,
) -> Scope:
    if kind:
        state = source.first_seen(kind, today or date.max)
        return Scope(
            state, get_overlapping_periods(days_of(state, "first_date"), grains)
        )
    last = today - timedelta(days=1) if today else date.max
    return Scope(
        source.events(last=last),
        get_overlapping_periods(source.event_days(last=last), grains),
    )


def _build_period_scope(
    source: ReportInput,
    periods: Sequence[Period],
    today: date | None,
    kind: StateKind | None,
) -> Scope:
    if kind and periods[0].grain != "hour":
        new_user_dfs = (
            _read_new_users(source, period, today, kind) for period in periods
        )
        return Scope(reduce(DataFrame.union, new_user_dfs), periods)
    days = get_log_dates(periods, today)
    available_days = set(source.event_days(days[0], days[-1]) if days else ())
    for period in periods:
        if available_days.isdisjoint(period.log_days(today)):
            raise NoInputError(f"the clean log has no finished day of {period}")
    if not kind:
        return Scope(
            source.events(days[0], days[-1]).filter(is_in_periods(periods, today)),
            periods,
        )
    # Hourly reports do not wait for the nightly merge: any key missing from the prior state is new.
    as_of, state = source.state_before(kind, days[0])
    new_keys = find_new_keys(source.events(as_of, days[-1]), state, kind)
    return Scope(
        new_keys.filter(is_in_periods(periods, date_column="first_date")), periods
    )


def _read_new_users(
    source: ReportInput, period: Period, today: date | None, kind: StateKind
) -> DataFrame:
    """Read a period's new users from its end-of-period state, so that reruns are reproducible."""
    if not (days := period.log_days(today)):
        raise NoInputError(f"{period} has no finished day")
    state = source.first_seen(kind, days[-1] + timedelta(days=1), since=days[0])
    return state.filter(is_in_period(period, date_column="first_date"))
