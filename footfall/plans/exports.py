"""Jobs that export the clean log and the reports as text files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from footfall.errors import NoInputError
from footfall.operators.log_lines import format_lines
from footfall.operators.reports import SCHEDULED_REPORTS, Report
from footfall.periods import Period, get_overlapping_periods
from footfall.runtime.location import Location
from footfall.sources.dashboard import DashboardTree
from footfall.sources.publishing import publish
from footfall.sources.tables import DailyTable
from footfall.sources.warehouse import Warehouse


def export_log_lines(
    events: DataFrame, folder: Location, days: Collection[date] = ()
) -> DailyTable:
    """Write events in the collector log format, partitioned by day.

    Overwrites the partitions present in ``events`` as well as those listed in ``days``.
    """
    table = DailyTable(folder, ("log_date", "line"), file_format="text")
    publish(table.with_bulk(format_lines(events), days))
    return table


def export_reports(
    warehouse: Warehouse,
    dashboard: DashboardTree,
    periods: Collection[Period],
    reports: Sequence[Report] = SCHEDULED_REPORTS,
) -> None:
    """Hand published reports to the dashboard, or none of them if one was never computed."""
    pending_writes = []
    for report in reports:
        table = warehouse.report_table(report)
        computed_periods = [
            p for grain in {p.grain for p in periods} for p in table.periods(grain)
        ]
        _require_computed(report.name, periods, computed_periods)
        pending_writes.append(
            dashboard.with_report(report.name, table.read_periods(periods), periods)
        )
    publish(*pending_writes)


def export_daily_outputs(
    warehouse: Warehouse, dashboard: DashboardTree, days: Collection[date]
) -> None:
    """Run ``export_reports`` for the given days and also export their log counts and key lists."""
    periods = get_overlapping_periods(days, ["day"])
    pending_writes = []
    for table in (warehouse.log_counts, warehouse.app_keys, warehouse.component_keys):
        _require_computed(
            table.root.name, periods, get_overlapping_periods(table.days(), ["day"])
        )
        df = table.read_days(days).selectExpr(
            "'day' AS grain", "string(log_date) AS period", "*"
        )
        pending_writes.append(
            dashboard.with_report(table.root.name, df.drop("log_date"), periods)
        )
    export_reports(warehouse, dashboard, periods)
    publish(*pending_writes)


def _require_computed(
    name: str, requested: Collection[Period], computed: Collection[Period]
) -> None:
    if missing := sorted(set(requested).difference(computed)):
        raise NoInputError(f"{name} was never computed for {missing[0]}")
