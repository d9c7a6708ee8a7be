"""Scheduled report runs over a dataset, each returning its published output."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import NoInputError
from footfall.operators.reports import get_report
from footfall.periods import CALENDAR_GRAINS, GRAINS, get_overlapping_periods
from footfall.plans.reporting import read_reports_long_format, run_report, run_reports
from footfall.runtime.scratch import create_scratch_folder
from footfall.sources.dashboard import DashboardTree
from footfall.sources.dataset import Dataset
from footfall.sources.publishing import publish
from footfall.sources.warehouse import Warehouse


def weekly_run(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2025, 3, 9),
    week: str | None = None,
) -> DataFrame:
    """Recompute and publish the twelve scheduled reports for one ISO week, or for all weeks."""
    return _run_scheduled_reports(spark, data_dir, "week", today, week)


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2025, 3, 9),
    month: str | None = None,
) -> DataFrame:
    """Recompute and publish the twelve scheduled reports for one month, or for all months."""
    return _run_scheduled_reports(spark, data_dir, "month", today, month)


def report_entry_point(
    spark: SparkSession,
    data_dir: str,
    name: str = "users_sessions",
    now: datetime = datetime(2025, 1, 4, 12, 30),
) -> DataFrame:
    """Run the named report at all four grains, deriving each period from ``now``.

    If a grain's period has no input, the other grains still run and ``NoInputError`` is raised
    at the end.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    failures = []
    for grain in GRAINS:
        try:
            run_report(warehouse, name, grain, now=now, source=dataset)
        except NoInputError as error:
            failures.append(f"at grain {grain}, {error}")
    if failures:
        raise NoInputError(f"{name} failed: {'; '.join(failures)}")
    return warehouse.report_table(get_report(name)).read()


def export_report_files(
    spark: SparkSession, data_dir: str, name: str = "device_distribution"
) -> DataFrame:
    """Export a report as text files to the dashboard's daily, weekly and monthly folders."""
    dataset = Dataset(spark, data_dir)
    dashboard = DashboardTree(spark, create_scratch_folder(spark, "dashboard"))
    periods = get_overlapping_periods(dataset.event_days(), CALENDAR_GRAINS)
    publish(
        dashboard.with_report(name, get_report(name).compute(dataset.events()), periods)
    )
    return dashboard.read([name], periods)


def _run_scheduled_reports(
    spark: SparkSession,
    data_dir: str,
    grain: str,
    today: date,
    target_period: str | None,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    run_reports(
        warehouse, [grain], today, target_period, source=Dataset(spark, data_dir)
    )
    return read_reports_long_format(warehouse, grain)
