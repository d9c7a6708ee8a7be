"""Period report queries, each aggregated by day, ISO week and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.reports import get_report
from footfall.periods import CALENDAR_GRAINS
from footfall.plans.reporting import run_reports
from footfall.sources.dataset import Dataset
from footfall.sources.warehouse import Warehouse


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    report = get_report(name)
    warehouse = Warehouse.temporary(spark)
    run_reports(
        warehouse, CALENDAR_GRAINS, reports=[report], source=Dataset(spark, data_dir)
    )
    return warehouse.report_table(report).read()


def _compute_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    report = get_report(name)
    dataset = Dataset(spark, data_dir)
    return report.compute(
        dataset.first_seen(report.state) if report.state else dataset.events()
    )


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users first seen in each period, per app."""
    return _publish_and_read_report(spark, data_dir, "new_users")


def users_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and sessions per app."""
    return _publish_and_read_report(spark, data_dir, "users_sessions")


def session_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of users by session count, per app."""
    return _publish_and_read_report(spark, data_dir, "session_frequency")


def sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per app and local start hour."""
    return _publish_and_read_report(spark, data_dir, "sessions_by_hour")


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of session duration in seconds, per app."""
    return _publish_and_read_report(spark, data_dir, "session_length_histogram")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per app; a session start counts as a view."""
    return _publish_and_read_report(spark, data_dir, "page_views")


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per app and device model."""
    return _publish_and_read_report(spark, data_dir, "device_distribution")


def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per app and country."""
    return _publish_and_read_report(spark, data_dir, "country_distribution")


def component_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time users per component."""
    return _publish_and_read_report(spark, data_dir, "component_new_users")


def component_users_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users and sessions per component."""
    return _publish_and_read_report(spark, data_dir, "component_users_sessions")


def component_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of users by session count, per component."""
    return _publish_and_read_report(spark, data_dir, "component_frequency")


def component_sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per component by the local hour of its first use in the session."""
    return _publish_and_read_report(spark, data_dir, "component_sessions_by_hour")


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per user."""
    return _compute_report(spark, data_dir, "sessions_per_user")


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration in seconds, using only events within the period."""
    return _compute_report(spark, data_dir, "session_durations")


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per app and language."""
    return _compute_report(spark, data_dir, "language_distribution")


def appversion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per app and app version."""
    return _compute_report(spark, data_dir, "appversion_distribution")


def osversion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per app and operating system version."""
    return _compute_report(spark, data_dir, "osversion_distribution")


def resolution_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per app and screen resolution."""
    return _compute_report(spark, data_dir, "resolution_distribution")


def country_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per app and first-seen country."""
    return _compute_report(spark, data_dir, "country_new_users")


def country_sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per app, country and local start hour."""
    return _compute_report(spark, data_dir, "country_sessions_by_hour")


def country_session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in seconds per session and country."""
    return _compute_report(spark, data_dir, "country_session_durations")


def country_session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of session duration in seconds, per app and country."""
    return _compute_report(spark, data_dir, "country_session_length_histogram")


def country_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per app and country."""
    return _compute_report(spark, data_dir, "country_page_views")


def component_sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per component and user."""
    return _compute_report(spark, data_dir, "component_sessions_per_user")


def component_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per component and device model."""
    return _compute_report(spark, data_dir, "component_device")


def component_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per component and country."""
    return _compute_report(spark, data_dir, "component_country")


def component_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per component and language."""
    return _compute_report(spark, data_dir, "component_language")


def component_appversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per component and app version."""
    return _compute_report(spark, data_dir, "component_appversion")


def component_osversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per component and operating system version."""
    return _compute_report(spark, data_dir, "component_osversion")


def component_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and sessions per component and screen resolution."""
    return _compute_report(spark, data_dir, "component_resolution")
