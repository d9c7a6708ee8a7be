"""Session analytics: per-session facts, gap-based sessionization and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import is_on_time
from footfall.functions.clock import seconds_between
from footfall.functions.records import (
    is_component_use,
    is_page_view,
    is_session_end,
    sums,
)
from footfall.operators.skew import salted_join
from footfall.operators.usage import to_activity, roll_up
from footfall.schema import SESSION_KEYS, SESSION_START, USER_KEYS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def session_facts(events: DataFrame) -> DataFrame:
    """Return one row per session with its time span, event counts and entry and exit components."""
    start, end = F.min("utc_ts"), F.max("utc_ts")
    component_event = F.when(is_component_use(), F.struct("utc_ts", "componentkey"))
    return events.groupBy(*SESSION_KEYS).agg(
        start.alias("start_ts"),
        end.alias("end_ts"),
        seconds_between(start, end).alias("length_s"),
        F.count_if(is_page_view()).alias("page_views"),
        F.count_if(is_component_use()).alias("component_events"),
        F.min(component_event)["componentkey"].alias("entry_component"),
        F.max(component_event)["componentkey"].alias("exit_component"),
        F.bool_or(F.col("cmd") == SESSION_START).alias("has_start"),
        F.bool_or(is_session_end()).alias("has_end"),
    )


def visits(events: DataFrame, max_pause_s: int = 1800) -> DataFrame:
    """Split each user's events into visits at gaps over ``max_pause_s``, regardless of session id.

    Time is bucketed into slots of ``max_pause_s`` seconds, so a slot never spans two visits. Only
    a user's slots are sorted, and their number is bounded by the time range, not by event volume.
    """
    slot = F.floor(seconds_between(F.expr(_EPOCH), F.col("utc_ts")) / max_pause_s)
    session_slots = roll_up(
        to_activity(events).withColumn("slot", slot), [*SESSION_KEYS, "slot"]
    )
    user_window = Window.partitionBy(*USER_KEYS).orderBy("slot")
    gap_s = seconds_between(F.lag("last_utc").over(user_window), F.col("first_utc"))
    visit_start = F.expr(
        f"if(pause_s <= {max_pause_s}, NULL, struct(first_utc, pause_s))"
    )
    user_slots = (
        roll_up(session_slots, [*USER_KEYS, "slot"])
        .withColumn("pause_s", gap_s)
        .select(*USER_KEYS, "slot", F.max(visit_start).over(user_window).alias("visit"))
    )
    sessionized = salted_join(
        session_slots, user_slots, [*USER_KEYS, "slot"], ["session_id"]
    )
    return (
        roll_up(sessionized, [*SESSION_KEYS, "visit"])
        .groupBy(*USER_KEYS, "visit")
        .agg(
            F.expr("max(last_utc) AS end_ts"),
            *sums("records"),
            F.count("*").alias("sessions"),
        )
        .selectExpr(
            *USER_KEYS,
            "visit.first_utc AS start_ts",
            "end_ts",
            "records",
            "sessions",
            "visit.pause_s",
        )
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each app's peak concurrent sessions per UTC day, and the first second at that peak.

    A session is open from its first to its last on-time record of the day. The +1/-1 deltas are
    pre-aggregated per second, so the running total covers at most one row per second of the day.
    """
    app_day_keys = ["utc_date", "appkey"]
    on_time_events = events.filter(is_on_time()).withColumn(
        "utc_date", F.col("utc_ts").cast("date")
    )
    deltas_expr = (
        "stack(2, first_utc, 1, last_utc + INTERVAL 1 SECOND, -1) AS (second, change)"
    )
    running_window = Window.partitionBy(*app_day_keys).orderBy("second")
    rank_window = Window.partitionBy(*app_day_keys).orderBy(F.desc("open"), "second")
    return (
        roll_up(to_activity(on_time_events), ["utc_date", *SESSION_KEYS])
        .selectExpr(*app_day_keys, deltas_expr)
        .groupBy(*app_day_keys, "second")
        .agg(*sums("change"))
        .withColumn("open", F.sum("change").over(running_window))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .selectExpr(*app_day_keys, "open AS peak_sessions", "second AS peak_ts")
    )
