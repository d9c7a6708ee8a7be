"""Dashboard overview pages: weekly performance, top dimension values and component ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import period_label
from footfall.functions.records import is_component_use
from footfall.operators.skew import salted_join
from footfall.operators.usage import (
    to_activity,
    roll_up,
    session_durations,
    aggregate_usage,
)
from footfall.runtime.scratch import materialize
from footfall.schema import COMPONENT_STATE, DIMENSIONS, SESSION_KEYS, USER_KEYS

_APP_WEEK_KEYS = ["week", "appkey"]
_APP_MONTH_KEYS = ["month", "appkey"]


def performance_snapshot(events: DataFrame, state: DataFrame) -> DataFrame:
    """Return each app's key metrics per week, with their relative week-over-week change."""
    weekly = to_activity(events).withColumn("week", F.trunc("log_date", "week"))
    activity = materialize(roll_up(weekly, ["week", *SESSION_KEYS]), "weekly-sessions")
    avg_lengths = (
        session_durations(
            roll_up(activity, [*_APP_WEEK_KEYS, "session_id"]), _APP_WEEK_KEYS
        )
        .groupBy(*_APP_WEEK_KEYS)
        .agg(F.avg("length_s").alias("avg_length_s"))
    )
    new_users = (
        activity.groupBy(*USER_KEYS)
        .agg(F.min("week").alias("week"))
        .join(state, list(USER_KEYS), "left_anti")
        .groupBy(*_APP_WEEK_KEYS)
        .agg(F.count("*").alias("new_users"))
    )
    return (
        aggregate_usage(activity, _APP_WEEK_KEYS)
        .join(avg_lengths, _APP_WEEK_KEYS, "left")
        .join(new_users, _APP_WEEK_KEYS, "left")
        .select(
            period_label("week", F.col("week")).alias("period"),
            "appkey",
            "users",
            F.coalesce("new_users", F.lit(0)).alias("new_users"),
            "sessions",
            "page_views",
            "avg_length_s",
            *map(_week_over_week_change, ("users", "sessions", "page_views")),
        )
    )


def _week_over_week_change(name: str) -> Column:
    app_window = Window.partitionBy("appkey").orderBy("week")
    is_consecutive_week = F.lag("week").over(app_window) == F.date_sub("week", 7)
    change = F.try_divide(name, F.lag(name).over(app_window)) - 1
    return F.when(is_consecutive_week, change).alias(f"{name}_change")


def distribution_snapshot(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each dimension's ``top_n`` values by users, per month and app, with their user share.

    The app total is computed as an extra single-valued dimension, so only one scan is needed.
    Spark applies the rank limit both before and after the shuffle.
    """
    month = F.trunc("log_date", "month").alias("month")
    user_dims = (
        events.select(month, *USER_KEYS, *DIMENSIONS)
        .distinct()
        .withColumn("total", F.lit(""))
    )
    counts = (
        user_dims.unpivot(
            ["month", *USER_KEYS],
            [*DIMENSIONS, "total"],
            "dimension",
            "dimension_value",
        )
        .distinct()
        .groupBy(*_APP_MONTH_KEYS, "dimension", "dimension_value")
        .agg(F.count("*").alias("users"))
    )
    dimension_window = Window.partitionBy(*_APP_MONTH_KEYS, "dimension")
    rank = F.row_number().over(
        dimension_window.orderBy(F.desc("users"), "dimension_value")
    )
    top_values = counts.withColumn("users_rank", rank).filter(
        F.col("users_rank") <= top_n
    )
    share = F.col("users") / F.max("users").over(Window.partitionBy(*_APP_MONTH_KEYS))
    return top_values.select(
        period_label("month", F.col("month")).alias("period"),
        "appkey",
        "dimension",
        "users_rank",
        "dimension_value",
        "users",
        share.alias("share"),
    ).filter("dimension != 'total'")


def components_snapshot(events: DataFrame, state: DataFrame) -> DataFrame:
    """Return each component's monthly events, users, new users, reach and rank."""
    events = events.withColumn("month", F.trunc("log_date", "month"))
    user_keys = list(COMPONENT_STATE.keys)
    known_users = state.select(*user_keys, F.lit(True).alias("known"))
    first_month = F.min("month").over(Window.partitionBy(*user_keys))
    components = (
        events.filter(is_component_use())
        .groupBy("month", *user_keys)
        .count()
        .join(known_users, user_keys, "left")
        .withColumn("is_new", F.isnull("known") & (F.col("month") == first_month))
        .groupBy(*_APP_MONTH_KEYS, "componentkey")
        .agg(
            F.sum("count").alias("events"),
            F.count("*").alias("users"),
            F.count_if("is_new").alias("new_users"),
        )
    )
    components = materialize(components, "components")
    app_users = events.groupBy(*_APP_MONTH_KEYS).agg(
        F.count_distinct("token").alias("app_users")
    )
    # Rank the distinct user counts, which keeps the window partition small even for a huge app.
    rank_window = Window.partitionBy(*_APP_MONTH_KEYS).orderBy(F.desc("users"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    rank_lookup = (
        components.groupBy(*_APP_MONTH_KEYS, "users")
        .count()
        .join(app_users, _APP_MONTH_KEYS)
        .select(
            *_APP_MONTH_KEYS,
            "users",
            F.expr("users / app_users AS reach"),
            rank.cast("int").alias("users_rank"),
        )
    )
    return salted_join(
        components, rank_lookup, [*_APP_MONTH_KEYS, "users"], ["componentkey"]
    ).select(
        period_label("month", F.col("month")).alias("period"),
        *(
            "appkey",
            "componentkey",
            "events",
            "users",
            "new_users",
            "reach",
            "users_rank",
        ),
    )
