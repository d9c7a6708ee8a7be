"""Aggregations and metrics shared by all period reports.

An *activity* row summarizes one or more records with their time span and counts. Single events
and roll-ups of activity have the same measures, so a report gives the same result whether it is
computed from the log or from a much smaller pre-aggregated table shared by several reports.

Metrics take activity aggregated to one row per session and group. Distinct counts are therefore
computed as multi-stage aggregations, from session to user to group. Every stage uses map-side
partial aggregation, so no single task receives all rows of an app, a hot token or a hot session.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import padded, seconds_between
from footfall.functions.records import is_component_use, is_page_view, sums
from footfall.operators.bucketing import PERIOD_KEYS, assign_periods
from footfall.operators.skew import ROWS_PER_TASK, gathered, estimate_num_partitions

# Session counts are keyed by token and session ID; start hours and durations by session ID only.
USER_SESSION_KEYS = ("token", "session_id")
SESSION_ID_KEYS = ("session_id",)

MEASURES = ("first_utc", "last_utc", "first_local", "page_views", "records")

# Multiplier on rows_per_task for daily roll-ups, whose tasks hold one table with no exploded rows.
_DAILY_LOADS = 24


def to_activity(events: DataFrame) -> DataFrame:
    """Add the activity measure columns to each event."""
    utc_ts = F.col("utc_ts")
    return events.withColumns(
        {
            "first_utc": utc_ts,
            "last_utc": utc_ts,
            "first_local": F.col("local_ts"),
            "page_views": is_page_view().cast("long"),
            "records": F.lit(1),
        }
    )


def roll_up(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate activity to one row per key. Catalyst prunes unused measures."""
    return activity.groupBy(*keys).agg(
        F.expr("min(first_utc) AS first_utc"),
        F.expr("max(last_utc) AS last_utc"),
        F.expr("min(first_local) AS first_local"),
        F.expr("sum(page_views) AS page_views"),
        F.expr("sum(records) AS records"),
    )


def activity_by_period(
    events: DataFrame,
    grains: Sequence[str],
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Aggregate events to one activity row per key and period at the given grains.

    With multiple calendar grains, rows are first partitioned by key, so all periods are aggregated
    locally instead of being shuffled once per grain. This explodes the rows within each task;
    ``rows_per_task`` limits the row count after that expansion.
    """
    splits = [to_activity(events)]
    if _can_roll_up_from_daily(grains):
        splits = _partition_activity(
            splits[0], keys, max(rows_per_task // len(grains), 1)
        )
    aggregated_dfs = (
        roll_up(assign_periods(df, grains), [*PERIOD_KEYS, *keys]) for df in splits
    )
    return reduce(DataFrame.union, aggregated_dfs)


def _partition_activity(
    activity: DataFrame, keys: Sequence[str], rows_per_task: int
) -> list[DataFrame]:
    """Partition activity by key, pre-aggregating by day where that pays off.

    The daily roll-up must at least halve the row count and fit the per-task limit; otherwise this
    falls back to ``gathered``. It needs its own shuffle into the session's fixed partition count,
    so its task size grows with the log. The size estimate affects only partitioning, not results.
    """
    spark = activity.sparkSession
    daily_keys = ["log_date", *keys]
    row_count, daily_row_count = activity.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*daily_keys))
    ).first()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if daily_row_count > min(
        row_count / 2, shuffle_partitions * _DAILY_LOADS * rows_per_task
    ):
        return gathered(activity, keys, rows_per_task)
    return [
        roll_up(activity, daily_keys).repartition(
            estimate_num_partitions(spark, daily_row_count, rows_per_task), *keys
        )
    ]


def presence_by_period(
    events: DataFrame, grains: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return distinct keys per period, a cheaper ``activity_by_period`` without the measures.

    Weeks and months are deduplicated by keeping only each key's first active day in the period.
    """
    if not _can_roll_up_from_daily(grains):
        return assign_periods(events, grains).select(*PERIOD_KEYS, *keys).distinct()
    previous_day = F.lag("log_date").over(Window.partitionBy(*keys).orderBy("log_date"))
    active_days_df = (
        events.select("log_date", *keys)
        .distinct()
        .withColumn("previous_day", previous_day)
    )
    return (
        assign_periods(active_days_df, grains)
        .filter("previous_day IS NULL OR previous_day < period_start")
        .drop("log_date", "previous_day")
    )


def pre_aggregate_activity(
    events: DataFrame, grains: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate events for ``aggregate_by_period``.

    Groups by day when multiple grains can all be derived from daily rows, otherwise by period.
    ``componentkey`` is null for all records except component usage events.
    """
    component_key = F.when(is_component_use(), F.col("componentkey"))
    activity = to_activity(events).withColumn("componentkey", component_key)
    if _can_roll_up_from_daily(grains):
        return roll_up(activity, ["log_date", *keys])
    return roll_up(assign_periods(activity, grains), [*PERIOD_KEYS, *keys])


def aggregate_by_period(
    activity: DataFrame, grains: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Aggregate the output of ``pre_aggregate_activity`` to one row per key and period.

    Measures are included only if the input still has them.
    """
    if _can_roll_up_from_daily(grains):
        activity = assign_periods(activity, grains)
    if set(MEASURES).isdisjoint(activity.columns):
        return activity.select(*PERIOD_KEYS, *keys).distinct()
    return roll_up(activity, [*PERIOD_KEYS, *keys])


def _can_roll_up_from_daily(grains: Sequence[str]) -> bool:
    return len(grains) > 1 and "hour" not in grains


def sessions_per_user(
    sessions: DataFrame, keys: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Count ``sessions`` and sum the ``totals`` columns per group and token."""
    return sessions.groupBy(*keys, "token").agg(
        F.count("*").alias("sessions"), *sums(*totals)
    )


def users_sessions(
    sessions: DataFrame, keys: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Count ``users`` (distinct tokens) and ``sessions``, and sum ``totals``, per group."""
    return total_users(sessions_per_user(sessions, keys, totals), keys, totals)


def total_users(
    users: DataFrame, keys: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Compute ``users_sessions`` from the output of ``sessions_per_user``."""
    return users.groupBy(*keys).agg(
        F.count("*").alias("users"), *sums("sessions", *totals)
    )


def session_frequency(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``users`` by their number of ``sessions``."""
    return users_by_sessions(sessions_per_user(sessions, keys), keys)


def users_by_sessions(users: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``session_frequency`` from the output of ``sessions_per_user``."""
    return users.groupBy(*keys, "sessions").agg(F.count("*").alias("users"))


def sessions_by_hour(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``sessions`` by the ``local_hour`` of their earliest local timestamp."""
    local_hour = padded(F.hour("first_local")).alias("local_hour")
    return sessions.groupBy(*keys, local_hour).agg(F.count("*").alias("sessions"))


def session_durations(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the seconds between each session's first and last UTC timestamps, excluding zeros."""
    duration = seconds_between(F.col("first_utc"), F.col("last_utc"))
    return sessions.filter(duration > 0).select(
        *keys, "session_id", duration.alias("length_s")
    )


def session_length_histogram(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``sessions`` by duration in seconds."""
    durations_df = session_durations(sessions, keys)
    return durations_df.groupBy(*keys, "length_s").agg(F.count("*").alias("sessions"))


def page_views(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select non-zero page view totals, including repeat views, from one row per group."""
    return groups.filter("page_views > 0").select(*keys, "page_views")


def new_users(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows of a first-seen table per group."""
    return state.groupBy(*keys).agg(F.count("*").alias("new_users"))


def aggregate_usage(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count users, sessions and page views per group from activity at any granularity."""
    return users_sessions(
        roll_up(activity, [*keys, *USER_SESSION_KEYS]), keys, totals=["page_views"]
    )


def distinct_daily_keys(events: DataFrame) -> DataFrame:
    """Return distinct app and component keys per day.

    ``componentkey`` is null for all records except component usage events.
    """
    component_key = F.when(is_component_use(), F.col("componentkey")).alias(
        "componentkey"
    )
    return events.select("log_date", "appkey", component_key).distinct()
