"""Queries that run the streaming jobs until the entire dataset is processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import erasure
from footfall.queries.state import union_states
from footfall.runtime.actions import run_concurrently
from footfall.runtime.scratch import materialize, create_scratch_folder
from footfall.schema import APP_STATE, COMPONENT_STATE
from footfall.sources.dataset import Dataset
from footfall.sources.warehouse import Warehouse
from footfall.streaming.ingest import CleanLogStream, FirstSeenStream
from footfall.streaming.usage import (
    HourlyPageViewStream,
    SessionDurationStream,
    UsersSessionsStream,
)


def stream_clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines into the clean log and the quarantine, and return the clean log."""
    job = CleanLogStream(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).log_line_stream()).read()


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both first-seen tables from the raw log stream."""
    dataset = Dataset(spark, data_dir)
    job = FirstSeenStream(spark, create_scratch_folder(spark, "stream"))
    job.seed(dataset.first_seen(APP_STATE), dataset.first_seen(COMPONENT_STATE))
    return union_states(job.catch_up(dataset.log_line_stream()).read)


def erase_live_tables(
    spark: SparkSession, data_dir: str, component: str = "profile"
) -> DataFrame:
    """Erase a component's users from the streaming tables and return erased and retained counts.

    The counts use readers with no erasure filter, so they reflect the rows physically stored.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    log_job = CleanLogStream(spark, warehouse.root / "live/clean_log", warehouse.erased)
    state_job = FirstSeenStream(
        spark, warehouse.root / "live/first_seen", warehouse.erased
    )

    def count_stored_rows() -> DataFrame:
        events = CleanLogStream(spark, log_job.root).read()
        return erasure.count_rows(events, FirstSeenStream(spark, state_job.root).read)

    state_job.seed(dataset.first_seen(APP_STATE), dataset.first_seen(COMPONENT_STATE))
    run_concurrently(
        spark,
        [
            partial(job.catch_up, dataset.log_line_stream())
            for job in (log_job, state_job)
        ],
    )
    counts_before = materialize(count_stored_rows(), "before-erasure")
    erasure.erase_users(
        warehouse, erasure.requests_by_component(log_job.read(), component)
    )
    run_concurrently(spark, [log_job.carry_out_erasures, state_job.carry_out_erasures])
    return erasure.account_for(counts_before, count_stored_rows())


def stream_hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count page views per app and UTC hour, allowing records up to a day late."""
    job = HourlyPageViewStream(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).event_stream()).read()


def stream_users_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live exact counts of each app's users and sessions per day."""
    job = UsersSessionsStream(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).event_stream()).read()


def stream_session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each session's start, end and duration, with no late-data cutoff."""
    job = SessionDurationStream(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).event_stream()).read()
