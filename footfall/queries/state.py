"""Queries on the app and component first-seen tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import first_seen
from footfall.periods import Period
from footfall.plans import erasure
from footfall.plans.state import (
    bootstrap_states,
    export_states,
    exported_state,
    merge_state,
    merge_external_states,
)
from footfall.plans.state_audit import audit_merge, reconcile_state
from footfall.runtime.actions import run_concurrently
from footfall.runtime.scratch import materialize, create_scratch_folder
from footfall.schema import APP_STATE, COMPONENT_STATE, STATES, StateKind
from footfall.sources.dataset import Dataset
from footfall.sources.publishing import publish
from footfall.sources.warehouse import Warehouse


def merge_app_first_seen(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 3, 9),
    keep_months: int = 36,
) -> DataFrame:
    """Upsert the clean log into the app first-seen table and publish it."""
    return _merge_and_read_state(
        spark, data_dir, replace(APP_STATE, keep_months=keep_months), day
    )


def merge_component_first_seen(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 3, 9),
    keep_months: int = 36,
) -> DataFrame:
    """Upsert the clean log into the component first-seen table and publish it."""
    return _merge_and_read_state(
        spark, data_dir, replace(COMPONENT_STATE, keep_months=keep_months), day
    )


def expire_first_seen(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 9)
) -> DataFrame:
    """Return the rows within each table's retention period as of ``day``."""
    dataset = Dataset(spark, data_dir)
    return union_states(
        lambda kind: first_seen.drop_expired(
            dataset.first_seen(kind), day, kind.keep_months
        )
    )


def first_seen_usage_counts(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 12, 31),
    month: str = "2024-12",
) -> DataFrame:
    """Count each table's rows by status: expired as of ``day``, in ``month``, or outside it."""
    dataset = Dataset(spark, data_dir)
    period = Period.parse("month", month)
    return union_states(
        lambda kind: first_seen.usage_counts(
            dataset.first_seen(kind), day, period, kind.keep_months
        )
    )


def export_first_seen(
    spark: SparkSession, data_dir: str, day: date = date(2024, 12, 14)
) -> DataFrame:
    """Export both tables as tab-separated snapshots for ``day``."""
    dataset = Dataset(spark, data_dir)
    export_dir = create_scratch_folder(spark, "state-export")
    export_states({kind: dataset.first_seen(kind) for kind in STATES}, export_dir, day)
    return union_states(lambda kind: exported_state(export_dir, kind).read(day))


def combine_first_seen(
    spark: SparkSession, data_dir: str, day: date = date(2024, 12, 14)
) -> DataFrame:
    """Merge another installation's exported state into both tables and publish the result."""
    return union_states(_build_combined_warehouse(spark, data_dir, day).first_seen)


def merge_after_takeover(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 9)
) -> DataFrame:
    """Import another installation's state, then merge the clean log on the same day.

    The merge starts from the combined state, so unexpired users of both installations are retained.
    """
    warehouse = _build_combined_warehouse(spark, data_dir, day)
    events = Dataset(spark, data_dir).events()
    run_concurrently(
        spark, [partial(merge_state, warehouse, kind, events, day) for kind in STATES]
    )
    return union_states(warehouse.first_seen)


def first_seen_changes(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 9)
) -> DataFrame:
    """Merge the clean log into both tables and return each changed key with its change type."""
    warehouse = _bootstrap_warehouse(spark, data_dir, day - timedelta(days=1))
    events = Dataset(spark, data_dir).events()
    run_concurrently(
        spark, [partial(merge_state, warehouse, kind, events, day) for kind in STATES]
    )
    return union_states(audit_merge(warehouse, STATES, day).get)


def reconcile_states(
    spark: SparkSession, data_dir: str, day: date = date(2024, 12, 14)
) -> DataFrame:
    """Compare both tables with another installation's exported state and return mismatched keys."""
    warehouse = _bootstrap_warehouse(spark, data_dir, day)
    read_state_lines = Dataset(spark, data_dir).state_lines
    return union_states(
        lambda kind: reconcile_state(warehouse, kind, read_state_lines(kind), day)[0]
    )


def erase_users(
    spark: SparkSession,
    data_dir: str,
    component: str = "profile",
    since: date = date(2025, 3, 1),
) -> DataFrame:
    """Load the log and both state tables, erase users, and return erased and retained counts.

    Any use of ``component`` on or after ``since`` is treated as an erasure request.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    publish(warehouse.clean_log.with_bulk(dataset.events()))
    bootstrap_states(
        warehouse, {kind: dataset.first_seen(kind) for kind in STATES}, since
    )
    counts_before = materialize(erasure.count_stored(warehouse), "before-erasure")
    erasure.erase_users(
        warehouse, erasure.requests_by_component(dataset.events(since), component)
    )
    return erasure.account_for(counts_before, erasure.count_stored(warehouse))


def replay_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily new-user counts that nightly merges with expiry would have published."""
    dataset = Dataset(spark, data_dir)
    return first_seen.replay_new_users(dataset.first_seen(APP_STATE), dataset.events())


def union_states(get_df: Callable[[StateKind], DataFrame]) -> DataFrame:
    """Union the per-table results with a ``state`` label; app rows get an empty component key."""
    app_df, component_df = (
        get_df(kind).select(F.lit(kind.name).alias("state"), "*") for kind in STATES
    )
    if "componentkey" in component_df.columns:
        app_df = app_df.withColumn("componentkey", F.lit(""))
    return component_df.unionByName(app_df)


def _bootstrap_warehouse(spark: SparkSession, data_dir: str, day: date) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bootstrap_states(
        warehouse, {kind: dataset.first_seen(kind) for kind in STATES}, day
    )
    return warehouse


def _build_combined_warehouse(
    spark: SparkSession, data_dir: str, day: date
) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = _bootstrap_warehouse(spark, data_dir, day)
    merge_external_states(
        warehouse, {kind: dataset.state_lines(kind) for kind in STATES}, day
    )
    return warehouse


def _merge_and_read_state(
    spark: SparkSession, data_dir: str, kind: StateKind, day: date
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bootstrap_states(
        warehouse, {kind: dataset.first_seen(kind)}, day - timedelta(days=1)
    )
    merge_state(warehouse, kind, dataset.events(), day)
    return warehouse.snapshots(kind).read(day)
