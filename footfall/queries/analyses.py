"""Exact analyses beyond the period reports: intraday, overviews, audience and navigation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import (
    audience,
    identity,
    importance,
    intraday,
    monitoring,
    navigation,
    overviews,
    sessions,
)
from footfall.operators.log_lines import validate_lines, is_valid
from footfall.schema import APP_STATE, COMPONENT_STATE
from footfall.sources.dataset import Dataset

PURCHASE_FUNNEL = ("home", "search", "detail", "checkout")


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, sessions and page views per app and UTC hour."""
    return intraday.hourly_usage(Dataset(spark, data_dir).events())


def hourly_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per app and hour, from raw lines and the state before the nightly merge."""
    dataset = Dataset(spark, data_dir)
    valid_df = validate_lines(dataset.log_lines()).filter(is_valid())
    return intraday.hourly_new_users(valid_df, dataset.first_seen(APP_STATE))


def today_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's daily running totals of users, sessions and page views every two hours."""
    return intraday.running_totals(Dataset(spark, data_dir).events())


def performance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's key weekly metrics and their week-over-week change."""
    dataset = Dataset(spark, data_dir)
    return overviews.performance_snapshot(
        dataset.events(), dataset.first_seen(APP_STATE)
    )


def distribution_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five values of each dimension per app and month."""
    return overviews.distribution_snapshot(Dataset(spark, data_dir).events())


def components_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each app's components by monthly users, with reach and new user counts."""
    dataset = Dataset(spark, data_dir)
    return overviews.components_snapshot(
        dataset.events(), dataset.first_seen(COMPONENT_STATE)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's distribution of record arrival delays, in days."""
    return monitoring.late_arrivals(Dataset(spark, data_dir).events())


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records per app and day, and the extra page views they cause."""
    return monitoring.count_duplicate_records(Dataset(spark, data_dir).events())


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each app's daily sessions against a trailing four-week baseline."""
    return monitoring.usage_anomalies(Dataset(spark, data_dir).events())


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its duration, activity, and entry and exit components."""
    return sessions.session_facts(Dataset(spark, data_dir).events())


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute timeout, since devices reuse session ids."""
    return sessions.visits(Dataset(spark, data_dir).events())


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per app and day, and when it occurred."""
    return sessions.peak_concurrency(Dataset(spark, data_dir).events())


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's first and last seen dates, activity and latest dimension values."""
    dataset = Dataset(spark, data_dir)
    return audience.user_profiles(dataset.events(), dataset.first_seen(APP_STATE))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users of each weekly new-user cohort who are active in each later week."""
    dataset = Dataset(spark, data_dir)
    return audience.cohort_retention(dataset.events(), dataset.first_seen(APP_STATE))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed users per app and week."""
    dataset = Dataset(spark, data_dir)
    return audience.user_lifecycle(dataset.events(), dataset.first_seen(APP_STATE))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active users over rolling 1-, 7- and 30-day windows, with stickiness."""
    return audience.rolling_active_users(Dataset(spark, data_dir).events())


def appversion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who switched from one app version to another on each day."""
    return audience.version_changes(Dataset(spark, data_dir).events())


def linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve tokens that share a session to a single identity."""
    return identity.resolve_identities(Dataset(spark, data_dir).events())


def component_group_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, users and sessions per owner-defined group of components."""
    dataset = Dataset(spark, data_dir)
    return navigation.group_usage(dataset.events(), dataset.component_groups())


def component_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive components within a session, with their shares."""
    counts = navigation.transition_counts(Dataset(spark, data_dir).events())
    return navigation.with_transition_shares(counts)


def component_funnel(
    spark: SparkSession, data_dir: str, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Compute funnel conversion through an ordered list of components within one session."""
    return navigation.funnel(Dataset(spark, data_dir).events(), steps)


def component_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each app's components by weighted PageRank over its navigation graph."""
    return importance.component_importance(Dataset(spark, data_dir).events())
