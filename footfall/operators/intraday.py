"""Intraday metrics: hourly usage, new users and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.functions.calendar import delay_days, period_label
from footfall.functions.records import is_page_view, sums
from footfall.operators.bucketing import PERIOD_KEYS, assign_periods, label_periods
from footfall.operators.first_seen import to_first_seen_candidates
from footfall.operators.usage import to_activity, aggregate_usage
from footfall.schema import APP_STATE, SESSION_KEYS, USER_KEYS, StateKind


def hourly_usage(events: DataFrame) -> DataFrame:
    """Count users, sessions and page views per UTC hour and app, excluding late records."""
    activity = assign_periods(to_activity(events), ["hour"])
    return label_periods(
        aggregate_usage(activity, [*PERIOD_KEYS, "appkey"]), ["hour"]
    ).drop("grain")


def find_new_keys(events: DataFrame, state: DataFrame, kind: StateKind) -> DataFrame:
    """Return keys not in ``state``, with their ``first_date`` and earliest ``utc_ts`` on that date."""
    earliest = F.min(F.struct("first_date", "utc_ts")).alias("first")
    daily_groups = to_first_seen_candidates(events, kind).groupBy(
        *kind.keys, "first_date"
    )
    first_seen = (
        daily_groups.agg(F.min("utc_ts").alias("utc_ts"))
        .groupBy(*kind.keys)
        .agg(earliest)
    )
    return first_seen.join(state, list(kind.keys), "left_anti").select(
        *kind.keys, "first.*"
    )


def hourly_new_users(events: DataFrame, state: DataFrame) -> DataFrame:
    """Count users not in ``state``, by their first log date and earliest UTC hour on that date."""
    hour = period_label("hour", F.col("utc_ts")).alias("period")
    return (
        find_new_keys(events, state, APP_STATE)
        .groupBy(F.col("first_date").alias("log_date"), hour, "appkey")
        .agg(F.count("*").alias("new_users"))
    )


def running_totals(events: DataFrame, step_hours: int = 2) -> DataFrame:
    """Count users, sessions and page views since midnight UTC, at every ``until_hour`` of each day.

    A session or user is counted from the hour of its first record onward. Each cutoff hour is
    aggregated as a column and unpivoted last, so the log is not duplicated or rescanned per cutoff.
    """
    if step_hours < 1 or 24 % step_hours:
        raise BadRequestError(f"{step_hours} hours do not divide a day")
    cutoffs = range(step_hours, 25, step_hours)
    records = events.filter(delay_days() == 0).select(
        "log_date",
        *SESSION_KEYS,
        F.hour("utc_ts").alias("hour"),
        is_page_view().alias("is_view"),
    )
    first_hour = F.min("hour").alias("hour")
    view_sums = sums(*(f"views_{n}" for n in cutoffs))
    sessions = records.groupBy("log_date", *SESSION_KEYS).agg(
        first_hour,
        *(F.expr(f"count_if(is_view AND hour < {n}) AS views_{n}") for n in cutoffs),
    )
    users = sessions.groupBy("log_date", *USER_KEYS).agg(
        first_hour,
        *view_sums,
        *(F.expr(f"count_if(hour < {n}) AS sessions_{n}") for n in cutoffs),
    )
    apps = users.groupBy("log_date", "appkey").agg(
        *view_sums,
        *sums(*(f"sessions_{n}" for n in cutoffs)),
        *(F.expr(f"count_if(hour < {n}) AS users_{n}") for n in cutoffs),
    )
    stack_args = ", ".join(f"{n}, users_{n}, sessions_{n}, views_{n}" for n in cutoffs)
    stack_expr = f"stack({len(cutoffs)}, {stack_args}) AS (until_hour, users, sessions, page_views)"
    return apps.selectExpr("log_date", "appkey", stack_expr).filter("users > 0")
