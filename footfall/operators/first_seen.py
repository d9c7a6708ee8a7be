"""First-seen state: when each user first appeared in an app, or first used a component."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.records import is_component_use
from footfall.operators.bucketing import is_in_period
from footfall.operators.skew import ROWS_PER_TASK, gathered, estimate_num_partitions
from footfall.periods import Period
from footfall.schema import APP_STATE, DIMENSIONS, USER_KEYS, StateKind

# Sort order that determines the earliest record for a key.
FIRST_SEEN_ORDER = ("utc_ts", "first_date", "local_ts", *DIMENSIONS)

# Each task sorts its versions as full rows, at about 250 bytes each.
_VERSION_ROWS_PER_TASK = 2 * ROWS_PER_TASK


def to_first_seen_candidates(events: DataFrame, kind: StateKind) -> DataFrame:
    """Convert events to candidate first-seen rows, using the arrival date as ``first_date``."""
    if kind.per_component:
        events = events.filter(is_component_use())
    return events.withColumnRenamed("log_date", "first_date").select(*kind.columns)


def prune_candidates(candidates: DataFrame, kind: StateKind) -> DataFrame:
    """Deduplicate candidates that differ only in event time, keeping the earliest.

    This runs as a hash aggregate and leaves far fewer rows for ``earliest``, which requires a sort.
    """
    utc_offset = (F.col("local_ts") - F.col("utc_ts")).alias("zone")
    fallback_local_ts = F.when(F.isnull("utc_ts"), F.col("local_ts")).alias(
        "local_only"
    )
    return (
        candidates.groupBy(
            *kind.keys, "first_date", utc_offset, fallback_local_ts, *DIMENSIONS
        )
        .agg(F.min("utc_ts").alias("utc_ts"))
        .withColumn(
            "local_ts", F.coalesce(F.col("utc_ts") + F.col("zone"), "local_only")
        )
        .select(*kind.columns)
    )


def earliest(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full earliest row for each key. Hot keys are reduced before the shuffle."""
    return (
        candidates.groupBy(*keys)
        .agg(F.min(F.struct(*FIRST_SEEN_ORDER)).alias("first"))
        .select(
            *(name if name in keys else f"first.{name}" for name in candidates.columns)
        )
    )


def is_expired(first_date: Column, day: Column, keep_months: int) -> Column:
    """Return whether a row is past its retention period on ``day``. The cutoff date is retained."""
    return first_date < F.add_months(day, -keep_months)


def drop_expired(state: DataFrame, day: date, keep_months: int) -> DataFrame:
    """Drop rows first seen over ``keep_months`` before ``day``, regardless of later activity."""
    return state.filter(~is_expired(F.col("first_date"), F.lit(day), keep_months))


def merge(
    previous_state: DataFrame | None, events: DataFrame, kind: StateKind, day: date
) -> DataFrame:
    """Build the state for ``day`` by upserting events into the unexpired previous state.

    Expiry is applied first, so an expired user who is active counts as new. A late-arriving record
    with an earlier UTC time replaces the stored row and sets ``first_date`` to its arrival date.

    Events and state are shuffled together once, by user, because a user's rows compress well.
    """
    candidates = to_first_seen_candidates(events, kind)
    if previous_state is not None:
        candidates = candidates.unionByName(
            drop_expired(previous_state, day, kind.keep_months)
        )
    merged_dfs = (
        earliest(prune_candidates(df, kind), kind.keys)
        for df in gathered(candidates, USER_KEYS)
    )
    return reduce(DataFrame.union, merged_dfs)


def usage_counts(
    state: DataFrame, day: date, target_period: Period, keep_months: int
) -> DataFrame:
    """Count rows by status: ``EXPIRED`` on ``day``, ``USE`` if in the period, else ``USELESS``."""
    status = (
        F.when(is_expired(F.col("first_date"), F.lit(day), keep_months), "EXPIRED")
        .when(is_in_period(target_period, date_column="first_date"), "USE")
        .otherwise("USELESS")
    )
    return state.groupBy(status.alias("status")).agg(F.count("*").alias("row_count"))


def build_daily_snapshots(
    previous_state: DataFrame, events: DataFrame, kind: StateKind, days: Sequence[date]
) -> DataFrame:
    """Build each day's state, tagged with ``snapshot_date``, as if the days were merged in order.

    The previous state is shuffled only once, regardless of the number of days. Its keys must be
    unique, and the events must cover exactly ``days``. Rows are partitioned by user so that they
    compress well, with enough partitions for each task to sort all its versions in memory.
    """
    keys = (
        to_first_seen_candidates(events, kind)
        .select(*kind.keys)
        .union(previous_state.select(*kind.keys))
    )
    num_keys = keys.agg(F.approx_count_distinct(F.xxhash64(*kind.keys))).first()[0]
    # Allow one extra row per key: a task still holds the source row while sorting its versions.
    num_partitions = estimate_num_partitions(
        events.sparkSession, num_keys * (len(days) + 1), _VERSION_ROWS_PER_TASK
    )
    daily_earliest = earliest(
        prune_candidates(to_first_seen_candidates(events, kind), kind),
        [*kind.keys, "first_date"],
    )
    snapshot_date = F.col("snapshot_date")
    return (
        _build_validity_intervals(
            previous_state, daily_earliest, kind.keys, kind.keep_months, num_partitions
        )
        .withColumn("snapshot_date", F.explode(F.lit(list(days))))
        .filter("stored OR first_date <= snapshot_date")
        .filter("replaced_on IS NULL OR replaced_on > snapshot_date")
        .filter(~is_expired(F.col("first_date"), snapshot_date, kind.keep_months))
        .select(*kind.columns, snapshot_date)
    )


def replay_new_users(
    state: DataFrame, events: DataFrame, keep_months: int = APP_STATE.keep_months
) -> DataFrame:
    """Compute the new-user counts that daily merges would have published, without running them."""
    first_date = F.col("log_date").alias("first_date")
    daily_earliest = events.groupBy(*USER_KEYS, first_date).agg(
        F.min("utc_ts").alias("utc_ts")
    )
    return (
        _build_validity_intervals(state, daily_earliest, USER_KEYS, keep_months)
        .filter("replaced_on IS NULL OR replaced_on > first_date")
        .groupBy(F.col("first_date").alias("log_date"), "appkey")
        .agg(F.count("*").alias("new_users"))
        .join(events.select("log_date").distinct(), "log_date", "left_semi")
    )


def _build_validity_intervals(
    state: DataFrame,
    daily_earliest: DataFrame,
    keys: Sequence[str],
    keep_months: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return every row version that daily merges would produce, with its ``replaced_on`` date.

    ``daily_earliest`` has the earliest record per key and day, and ``stored`` flags the rows that
    come from the state instead. Keys are independent, so each key's days are folded in order rather
    than scanning the state once per day. The date range bounds the number of days per key.
    """
    record = F.struct(
        *(name for name in FIRST_SEEN_ORDER if name in daily_earliest.columns)
    )
    # A key containing a null identifies no user, so its stored row is never replaced.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    stored_df = state.select(
        *keys, has_null_key.alias("nameless"), record.alias("start")
    )
    incoming_df = daily_earliest.select(
        *keys, F.lit(False).alias("nameless"), record.alias("sighting")
    )
    combined_df = stored_df.unionByName(incoming_df, allowMissingColumns=True)
    partitioned_df = (
        combined_df.repartition(num_partitions, *USER_KEYS)
        if num_partitions
        else combined_df.repartition(*USER_KEYS)
    )
    dated_record = F.when(
        F.isnotnull("sighting"), F.struct("sighting.first_date", "sighting")
    )
    histories = partitioned_df.groupBy(*keys, "nameless").agg(
        F.collect_list("start").alias("starts"),
        F.sort_array(F.collect_list(dated_record))["sighting"].alias("visits"),
    )

    def merge_day(versions: Column, incoming: Column) -> Column:
        current = F.element_at(versions, -1)
        expired = is_expired(current["first_date"], incoming["first_date"], keep_months)
        should_replace = current.isNull() | expired | (incoming < current)
        return F.when(should_replace, F.array_append(versions, incoming)).otherwise(
            versions
        )

    return (
        histories.withColumn("start", F.explode_outer("starts"))
        .select(*keys, F.aggregate("visits", F.array("start"), merge_day).alias("held"))
        .selectExpr(*keys, "held.first_date AS days", "posexplode(held) AS (turn, row)")
        .filter("row IS NOT NULL")
        .selectExpr(
            *keys, "row.*", "turn = 0 AS stored", "get(days, turn + 1) AS replaced_on"
        )
    )
