"""Navigation analytics: component groups, screen flow and funnels.

A placeholder id or a kiosk can skew much of the log into one session. Computations that depend on
event order within a session therefore run per time bucket, and the partial results are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.functions.calendar import period_start
from footfall.functions.records import is_component_use
from footfall.operators.bucketing import PERIOD_KEYS, label_periods
from footfall.operators.skew import (
    BROADCAST_THRESHOLD_BYTES,
    join_lookup,
    with_group_totals,
)
from footfall.operators.usage import activity_by_period, users_sessions
from footfall.periods import CALENDAR_GRAINS
from footfall.schema import SESSION_KEYS, USER_KEYS

UNGROUPED = "(ungrouped)"


def group_usage(
    events: DataFrame,
    groups: DataFrame,
    grains: Sequence[str] = CALENDAR_GRAINS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Events, users and sessions per period and owner-defined group of components.

    A component counts once under each of its groups, or as ungrouped if it has none.
    """
    join_keys = ["appkey", "componentkey"]
    group_lookup = (
        groups.filter("group_name IS NOT NULL")
        .select(*join_keys, "group_name")
        .distinct()
    )
    component_events = events.filter(is_component_use())
    salt_cols = ["token", "session_id", "log_date"]
    joined = join_lookup(
        component_events, group_lookup, join_keys, salt_cols, "left", broadcast_bytes
    )
    joined = joined.fillna({"group_name": UNGROUPED})
    activity = activity_by_period(joined, grains, ["group_name", *SESSION_KEYS])
    metrics = users_sessions(
        activity, [*PERIOD_KEYS, "appkey", "group_name"], totals=["records"]
    )
    return label_periods(metrics, grains).selectExpr(
        "grain",
        "period",
        "appkey",
        "group_name",
        "records AS events",
        "users",
        "sessions",
    )


def transition_counts(events: DataFrame) -> DataFrame:
    """Count how often one component directly follows another within a session.

    Events are ordered by UTC time and then by component key, and repeats in the same second are
    deduplicated. Consecutive events are paired within each hour of a session; then only the first
    and last event of each hour are shuffled by session to add the pairs that cross hour boundaries.
    """
    deduped = (
        events.filter(is_component_use())
        .select(*SESSION_KEYS, "utc_ts", "componentkey")
        .distinct()
    )
    hour_window = Window.partitionBy(*SESSION_KEYS, "hour").orderBy(
        "utc_ts", "componentkey"
    )
    session_window = Window.partitionBy(*SESSION_KEYS).orderBy("utc_ts", "componentkey")
    paired = deduped.withColumn(
        "hour", period_start("hour", F.col("utc_ts"))
    ).withColumns(
        {
            "following": F.lead("componentkey").over(hour_window),
            "opens_hour": F.row_number().over(hour_window) == 1,
        }
    )
    intra_hour_pairs = paired.selectExpr("appkey", "componentkey", "following")
    cross_hour_pairs = (
        paired.filter("opens_hour OR following IS NULL")
        .withColumn("next_edge", F.lead("componentkey").over(session_window))
        .filter("following IS NULL")
        .selectExpr("appkey", "componentkey", "next_edge AS following")
    )
    return (
        intra_hour_pairs.unionByName(cross_hour_pairs)
        .filter("following IS NOT NULL")
        .toDF("appkey", "from_component", "to_component")
        .groupBy("appkey", "from_component", "to_component")
        .agg(F.count("*").alias("transitions"))
    )


def with_transition_shares(transitions: DataFrame) -> DataFrame:
    """Add each transition's ``share`` of all outgoing transitions from its source component."""
    outgoing_aggs = [F.sum("transitions").alias("leaving")]
    totals = with_group_totals(
        transitions, ["appkey", "from_component"], outgoing_aggs, ["to_component"]
    )
    return totals.withColumn("share", F.expr("transitions / leaving")).drop("leaving")


def funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the sessions and users that complete each step of an ordered list of components.

    Steps must have strictly increasing UTC timestamps; other events may occur between them.
    """
    if not steps:
        raise BadRequestError("a funnel needs at least one step")
    exploded_steps = F.posexplode(F.lit(list(steps))).alias("position", "componentkey")
    user_steps = (
        _compute_funnel_depths(events, steps)
        .filter("depth > 0")
        .select(*USER_KEYS, "depth", exploded_steps)
        .groupBy(*USER_KEYS, F.expr("position + 1 AS step"), "componentkey")
        .agg(
            F.expr("count_if(depth > position) AS sessions"),
            F.count("*").alias("entered"),
        )
    )
    return user_steps.groupBy("appkey", "step", "componentkey").agg(
        F.expr("sum(sessions) AS sessions"),
        F.expr("count_if(sessions > 0) AS users"),
        F.expr("sum(sessions) / sum(entered) AS conversion"),
    )


def _compute_funnel_depths(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return the number of funnel steps that each session completes.

    One UTC day of a session has at most 86,400 distinct timestamps per step. Each day is reduced
    to a mapping from starting depth to ending depth, and the mappings are applied in date order.
    """
    exploded_steps = F.posexplode(F.lit(list(steps))).alias("position", "step_name")
    step_events = (
        events.filter(is_component_use() & F.col("componentkey").isin(*steps))
        .select(*SESSION_KEYS, "utc_ts", "componentkey", exploded_steps)
        .filter("componentkey = step_name")
    )
    # Within a second, later steps sort first, so a session advances at most one step per second.
    sort_key = F.struct("utc_ts", (-F.col("position")).alias("minus_position"))
    session_days = step_events.groupBy(
        *SESSION_KEYS, F.col("utc_ts").cast("date").alias("day")
    ).agg(F.sort_array(F.collect_set(sort_key))["minus_position"].alias("hits"))

    def advance_depth(depth: Column, minus_position: Column) -> Column:
        return depth + (depth == -minus_position).cast("int")

    start_depths = F.sequence(F.lit(0), F.lit(len(steps)))
    end_depths = F.transform(
        start_depths, lambda depth: F.aggregate("hits", depth, advance_depth)
    )
    daily_mappings = F.sort_array(
        F.collect_list(F.struct("day", end_depths.alias("leads_to")))
    )
    final_depth = F.aggregate(
        daily_mappings, F.lit(0), lambda depth, day: F.get(day["leads_to"], depth)
    )
    return session_days.groupBy(*SESSION_KEYS).agg(final_depth.alias("depth"))
