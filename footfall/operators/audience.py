"""Audience metrics: user profiles, cohort retention, growth and rolling active users.

Window partitions hold the distinct days or weeks of one user or app, so their size is bounded by
the date range regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import delay_days, period_label
from footfall.periods import MAX_ON_TIME_LAG_DAYS
from footfall.schema import PLACEHOLDER_TOKEN, SESSION_KEYS, UNKNOWN, USER_KEYS

_PROFILE_DIMENSIONS = ("country", "device", "appversion")


def user_profiles(events: DataFrame, state: DataFrame) -> DataFrame:
    """Build one profile per user in the state or events, with their latest record's dimensions.

    The three partial profiles are unioned and aggregated, which takes one shuffle fewer than an
    outer join. Selecting the latest record requires a sort, so a hash aggregate first reduces the
    events to the latest timestamp per user, day and combination of dimensions.
    """
    latest = F.struct(
        "log_date", "utc_ts", F.struct(*_PROFILE_DIMENSIONS).alias("profile")
    )
    daily_profiles = (
        events.groupBy(*USER_KEYS, "log_date", *_PROFILE_DIMENSIONS)
        .agg(F.max("utc_ts").alias("utc_ts"))
        .select(
            *USER_KEYS,
            "log_date",
            latest.alias("latest"),
            F.col("log_date").alias("first_date"),
        )
    )
    sessions = events.select(*SESSION_KEYS).distinct()
    stored_profiles = state.select(
        *USER_KEYS, "first_date", F.struct(*_PROFILE_DIMENSIONS).alias("stored")
    )
    return (
        daily_profiles.unionByName(sessions, allowMissingColumns=True)
        .unionByName(stored_profiles, allowMissingColumns=True)
        .groupBy(*USER_KEYS)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
            F.size(F.collect_set("log_date")).cast("long").alias("active_days"),
            F.count("session_id").alias("sessions"),
            F.coalesce(F.max("latest")["profile"], F.max("stored")).alias("profile"),
        )
        .select("*", "profile.*")
        .drop("profile")
    )


def cohort_retention(events: DataFrame, state: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new users, from its first week onward."""
    user_weeks = _distinct_user_weeks(events).join(state, list(USER_KEYS), "left_anti")
    first_week = F.min("week").over(Window.partitionBy(*USER_KEYS))
    weeks_since = (
        (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_since")
    )
    counts = (
        user_weeks.withColumn("first_week", first_week)
        .groupBy("appkey", "first_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("appkey", "first_week"))
    return counts.select(
        "appkey",
        period_label("week", F.col("first_week")).alias("cohort"),
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def user_lifecycle(events: DataFrame, state: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed users per app for each week with activity."""
    known_users = state.select(*USER_KEYS, F.lit(True).alias("known"))
    user_window = Window.partitionBy(*USER_KEYS).orderBy("week")
    week = F.col("week")
    prev_week = F.lag(week).over(user_window)
    next_week = F.lead(week).over(user_window)
    status = (
        F.when(prev_week.isNull() & F.isnull("known"), "new")
        .when(prev_week == F.date_sub(week, 7), "retained")
        .otherwise("returned")
    )
    is_active_next_week = next_week.eqNullSafe(F.date_add(week, 7))
    user_weeks = _distinct_user_weeks(events).join(known_users, list(USER_KEYS), "left")
    # Emit each active week's status, plus "lapsed" for the next week if the user is inactive then.
    transitions = user_weeks.select(
        "appkey", week, status.alias("status"), is_active_next_week.alias("stays")
    ).selectExpr(
        "appkey",
        "stack(2, week, status, date_add(week, 7), if(stays, NULL, 'lapsed')) AS (week, status)",
    )
    status_names = ("new", "retained", "returned", "lapsed")
    return (
        transitions.groupBy("week", "appkey")
        .agg(
            *(
                F.expr(f"count_if(status = '{name}') AS {name}_users")
                for name in status_names
            )
        )
        .filter("new_users + retained_users + returned_users > 0")
        .select(period_label("week", week).alias("period"), "*")
        .drop("week")
    )


def rolling_active_users(
    events: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users over trailing windows of days, for every active day of an app.

    Each active day opens an interval that ends after the window length or on the user's next active
    day, whichever comes first. Emitting +1 at its start and -1 at its end turns the distinct count
    into a running sum, whose cost does not depend on the window length.
    ``stickiness`` is the ratio of the shortest window's count to the longest window's.
    """
    count_cols = [f"users_{days}d" for days in windows]
    next_active = F.lead("log_date").over(
        Window.partitionBy(*USER_KEYS).orderBy("log_date")
    )
    intervals = (
        events.select(*USER_KEYS, "log_date")
        .distinct()
        .select("appkey", "log_date", next_active.alias("next_active"))
    )
    end_exprs = [
        f"least(date_add(log_date, {days}), next_active), {days}" for days in windows
    ]
    boundaries = intervals.selectExpr(
        "appkey",
        f"stack({len(end_exprs) + 1}, log_date, 0, {', '.join(end_exprs)}) AS (log_date, ends)",
    )
    deltas = boundaries.groupBy("appkey", "log_date").agg(
        F.expr("count_if(ends = 0) AS started"),
        *(
            F.expr(f"count_if(ends = 0) - count_if(ends = {n}) AS users_{n}d")
            for n in windows
        ),
    )
    cumulative_window = Window.partitionBy("appkey").orderBy("log_date")
    return (
        deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_cols}
        )
        .filter("started > 0")
        .select("log_date", "appkey", *count_cols)
        .withColumn(
            "stickiness", F.expr(f"users_{min(windows)}d / users_{max(windows)}d")
        )
    )


def version_changes(events: DataFrame) -> DataFrame:
    """Count the users who changed from one app version to another on each day.

    A user's version on a day comes from their latest record with a known version. It is compared
    with their previous such day, so both upgrades and downgrades are counted.
    Days whose records are no newer than those already received are ignored, as are future-dated
    records and records with the placeholder token, which unrelated devices share.
    """
    is_eligible = (
        (F.col("appversion") != UNKNOWN.lower())
        & (F.col("token") != PLACEHOLDER_TOKEN)
        & (delay_days() >= -MAX_ON_TIME_LAG_DAYS)
    )
    user_window = Window.partitionBy(*USER_KEYS).orderBy("log_date")
    prev_max_ts = F.max("latest.utc_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_version = F.lag("to_version").over(user_window)
    return (
        events.filter(is_eligible)
        .groupBy(*USER_KEYS, "log_date")
        .agg(F.max(F.struct("utc_ts", "appversion")).alias("latest"))
        .withColumns(
            {"newest_before": prev_max_ts, "to_version": F.col("latest.appversion")}
        )
        .filter("newest_before IS NULL OR latest.utc_ts > newest_before")
        .withColumn("from_version", prev_version)
        .filter("from_version != to_version")
        .groupBy("log_date", "appkey", "from_version", "to_version")
        .agg(F.count("*").alias("users"))
    )


def _distinct_user_weeks(events: DataFrame) -> DataFrame:
    return events.select(
        *USER_KEYS, F.trunc("log_date", "week").alias("week")
    ).distinct()
