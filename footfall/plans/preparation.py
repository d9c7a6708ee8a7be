"""Run or rerun a single step of the daily pipeline independently of the others."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadRequestError, NoInputError
from footfall.periods import Period, utc_now
from footfall.plans import ingest
from footfall.plans.erasure import finish_erasures
from footfall.plans.state import merge_state, find_unmerged_days
from footfall.schema import STATES, StateKind
from footfall.sources.raw_logs import RawLogs
from footfall.sources.warehouse import Warehouse

_RAW_LOG_JOBS = {"log_count": ingest.count_logs, "clean_logs": ingest.clean_logs}

# Listed in the daily pipeline's dependency order.
JOB_NAMES = (
    *_RAW_LOG_JOBS,
    *(f"merge_{kind.name}_first_seen" for kind in STATES),
    "base_keys",
)


def run_preparation(
    warehouse: Warehouse,
    job_name: str,
    target: str | None = None,
    raw_logs: RawLogs | None = None,
    now: datetime | None = None,
    states: Sequence[StateKind] = STATES,
) -> None:
    """Run one of ``JOB_NAMES`` for a day (default: yesterday), overwriting only its own output.

    The count and clean jobs read ``raw_logs``. The others read the stored clean log and fail if
    the day was never cleaned. A merge also fails if an earlier day is unmerged, except on the
    adopted day, where it starts from the adopted state and merges those earlier days too.
    """
    if job_name not in JOB_NAMES:
        raise BadRequestError(
            f"unknown job {job_name!r}; choose from {', '.join(JOB_NAMES)}"
        )
    period = Period.resolve("day", target, now or utc_now())
    day = period.start.date()
    finish_erasures(warehouse)
    if job_name in _RAW_LOG_JOBS:
        if raw_logs is None:
            raise BadRequestError(f"{job_name} needs the template of the log files")
        _RAW_LOG_JOBS[job_name](warehouse, raw_logs, raw_logs.days_of(period))
    elif job_name == "base_keys":
        ingest.list_keys(warehouse, warehouse.clean_log.read_period(period), [day])
    else:
        [kind] = [
            kind for kind in states if job_name == f"merge_{kind.name}_first_seen"
        ]
        merge_state(warehouse, kind, _read_events_to_merge(warehouse, kind, day), day)


def read_output_counts(warehouse: Warehouse) -> DataFrame:
    """Return each step's output counts as ``log_date, output, appkey, amount``.

    ``amount`` is a row count, except for the ``log_count`` output, where it is the stored value.
    """
    tables = [warehouse.clean_log, warehouse.app_keys, warehouse.component_keys]
    outputs = [(table.root.name, table.read()) for table in tables]
    for kind in STATES:
        snapshots_df = warehouse.snapshots(kind).read_versions(
            warehouse.clean_log.days()
        )
        first_seen_df = snapshots_df.withColumnRenamed("snapshot_date", "log_date")
        outputs.append((f"{kind.name}_first_seen", first_seen_df))
    row_count_dfs = (
        df.groupBy("log_date", F.lit(name).alias("output"), "appkey").count()
        for name, df in outputs
    )
    log_counts_df = warehouse.log_counts.read().selectExpr(
        "log_date", "'log_count' AS output", "appkey", "log_count AS amount"
    )
    return reduce(DataFrame.union, row_count_dfs, log_counts_df)


def _read_events_to_merge(
    warehouse: Warehouse, kind: StateKind, day: date
) -> DataFrame:
    unmerged_days = find_unmerged_days(warehouse, kind, day)
    if day not in unmerged_days:
        raise NoInputError(f"{day} was never cleaned")
    if len(unmerged_days) > 1 and day > warehouse.adopted_day():
        raise NoInputError(
            f"merging {day} needs the {kind.name} state of {unmerged_days[-2]}"
        )
    return warehouse.clean_log.read_days(unmerged_days)
