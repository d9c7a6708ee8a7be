"""Streaming jobs that build the live clean log and first-seen tables from raw log lines.

Both expect the columns ``source_file, log_date, line``, for example from a ``LogFeed``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.records import is_session_end
from footfall.operators.bucketing import days_of
from footfall.operators.cleaning import (
    SESSION_DAY,
    last_session_ends,
    filter_rejected_lines,
    extract_valid_events,
)
from footfall.operators.first_seen import earliest, to_first_seen_candidates
from footfall.operators.log_lines import validate_lines
from footfall.operators.skew import salted_join
from footfall.periods import utc_now
from footfall.runtime.actions import cached, run_concurrently
from footfall.schema import (
    APP_STATE,
    EVENT_COLUMNS,
    QUARANTINE_COLUMNS,
    STATES,
    USER_KEYS,
    StateKind,
)
from footfall.sources.erasure_list import ErasureList
from footfall.sources.live_table import SEED_VERSION, LiveTable
from footfall.sources.publishing import publish
from footfall.sources.purging import purge_days, purge_runs
from footfall.sources.tables import DailyTable
from footfall.streaming.job import StreamJob


class LogLineStreamJob(StreamJob):
    """Base job that tracks the latest session-end event per session and log date.

    Records of ``erased`` users are never written. Data written before an erasure request is
    filtered out on read immediately, and physically deleted by ``carry_out_erasures``.
    """

    def __init__(
        self, spark: SparkSession, path: object, erased: ErasureList | None
    ) -> None:
        super().__init__(spark, path)
        self._erased = erased or ErasureList(self.root / "_erasure_requests")
        self._ends = LiveTable(
            self.root / "session_ends", EVENT_COLUMNS, last_session_ends, by_day=True
        )

    def carry_out_erasures(self) -> None:
        """Purge erased users from the job's tables. Scans nothing unless there are new requests.

        Tables are single-writer, so the job calls this itself before each batch. Do not call it
        while a batch is running. An interrupted purge completes before the tables are updated again.
        """
        revision = self._erased.revision()
        if revision and not (marker := self.root / "_purged" / str(revision)).exists():
            run_concurrently(self.spark, self._purges())
            marker.write_text(f"{utc_now().isoformat()}\n")

    def _purges(self) -> Iterator[Callable[[], None]]:
        yield partial(purge_runs, self._ends, self._erased.marked_users)


class CleanLogStream(LogLineStreamJob):
    """Maintains the clean log and the quarantine table, both partitioned by log date.

    Only session ends can be superseded, so they are upserted into a separate table. Other rows are
    appended in ``batch_id`` partitions, which makes replaying a batch idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: object, erased: ErasureList | None = None
    ) -> None:
        super().__init__(spark, path, erased)
        self._records = self._appended("records", EVENT_COLUMNS)
        self._quarantine = self._appended("quarantine", QUARANTINE_COLUMNS)

    def read(self) -> DataFrame:
        """Read the current clean log."""
        events = self._records.read().drop("batch_id").unionByName(self._ends.read())
        return self._erased.without_users(events)

    def read_quarantine(self) -> DataFrame:
        """Read the lines rejected so far."""
        return self._erased.without_lines(self._quarantine.read().drop("batch_id"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_lines(stream).drop("utc_text", "local_text")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.carry_out_erasures()
        batch_id_col = F.lit(batch_id)
        with cached(batch):
            events = self._erased.without_users(extract_valid_events(batch))
            records = events.filter(~is_session_end()).withColumn(
                "batch_id", batch_id_col
            )
            rejected_lines = self._erased.without_lines(filter_rejected_lines(batch))
            rejected_lines = rejected_lines.withColumn("batch_id", batch_id_col)
            append = partial(
                publish,
                self._records.replacement(records, []),
                self._quarantine.replacement(
                    rejected_lines.hint("rebalance", "log_date"), []
                ),
            )
            run_concurrently(
                self.spark, [append, partial(self._ends.add, events, batch_id)]
            )

    def _purges(self) -> Iterator[Callable[[], None]]:
        yield from super()._purges()
        yield partial(purge_days, self._records, self._erased.marked_users)
        yield partial(purge_days, self._quarantine, self._erased.marked_lines)

    def _appended(self, name: str, columns: tuple[str, ...]) -> DailyTable:
        return DailyTable(
            self.root / name, (*columns, "batch_id"), ("log_date", "batch_id")
        )


class FirstSeenStream(LogLineStreamJob):
    """Maintains both first-seen tables. Expiring rows is left to the nightly merge.

    A user's earliest record can be a session end that a later one supersedes, in which case the
    next record becomes the earliest. Session ends are therefore stored separately and merged on read.

    A session end only matters while it is *leading*, i.e. no later than the user's other records.
    Ends only move later, so a non-leading end can never become leading. Once more than
    ``max_open_days`` log dates have new ends, those dates are compacted (*settled*): their few
    leading ends are copied to a separate table. Reads merge only the leading ends and the open
    (uncompacted) dates, regardless of how long the history is.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        erased: ErasureList | None = None,
        max_open_days: int = 3,
    ) -> None:
        super().__init__(spark, path, erased)
        self._max_open_days = max_open_days
        self._leading = LiveTable(
            self.root / "leading_ends", EVENT_COLUMNS, last_session_ends
        )
        # Per log date, the first ``_leading`` version that can include its latest session end.
        self._due = LiveTable(
            self.root / "days_due",
            ("log_date", "settling"),
            lambda df: df.groupBy("log_date").agg(F.max("settling").alias("settling")),
        )
        self._states = {
            kind: LiveTable(
                self.root / kind.name, kind.columns, partial(earliest, keys=kind.keys)
            )
            for kind in STATES
        }

    def seed(self, app_state: DataFrame, component_state: DataFrame) -> None:
        """Initialize state from existing tables. No-op if the job has been seeded or has run."""
        states = map(self._erased.without_users, (app_state, component_state))
        seeds = zip(self._states.values(), states)
        run_concurrently(self.spark, [partial(table.seed, df) for table, df in seeds])

    def read(self, kind: StateKind) -> DataFrame:
        """Read the latest complete version of a first-seen table."""
        return self._erased.without_users(self._with_ends(kind))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_valid_events(validate_lines(stream))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.carry_out_erasures()
        with cached(self._erased.without_users(batch)) as events:
            pending_ends = events.filter(is_session_end()).withColumn(
                "settling", self._next_settling()
            )
            immutable_events = events.filter(~is_session_end())
            # Write the state tables last, so all their versions also exist in the other tables.
            for updates_by_table in (
                {self._ends: events, self._due: pending_ends},
                {
                    table: to_first_seen_candidates(immutable_events, kind)
                    for kind, table in self._states.items()
                },
            ):
                writes = [
                    partial(t.add, df, batch_id) for t, df in updates_by_table.items()
                ]
                run_concurrently(self.spark, writes)
        self._settle_if_due(batch_id)

    def _purges(self) -> Iterator[Callable[[], None]]:
        yield from super()._purges()
        for table in (self._leading, *self._states.values()):
            yield partial(purge_runs, table, self._erased.marked_users)

    def _with_ends(self, kind: StateKind) -> DataFrame:
        table = self._states[kind]
        compacted_version = self._settled()
        version = table.version()
        if kind.per_component or version is None:
            return table.read()
        recent_ends = self._ends.read_version(
            version, self._open_days(version, compacted_version)
        )
        session_ends = last_session_ends(
            recent_ends.union(self._leading.read_version(compacted_version))
        )
        return earliest(
            table.read_version(version).unionByName(
                to_first_seen_candidates(session_ends, kind)
            ),
            kind.keys,
        )

    def _settle_if_due(self, version: int) -> None:
        compacted_version = self._settled()
        if (
            len(open_days := self._open_days(version, compacted_version))
            <= self._max_open_days
        ):
            return
        users = (
            self._states[APP_STATE]
            .read_version(version)
            .selectExpr(*USER_KEYS, "utc_ts AS other")
        )
        with cached(self._ends.read_version(version, open_days)) as session_ends:
            joined_df = salted_join(
                session_ends, users, USER_KEYS, ["session_id"], "left"
            )
            leading_ends = joined_df.filter("other IS NULL OR utc_ts <= other").select(
                *EVENT_COLUMNS
            )
            # Refresh previously leading session ends, which may have been superseded since.
            refreshed_ends = session_ends.join(
                self._leading.read_version(compacted_version),
                list(SESSION_DAY),
                "left_semi",
            )
            self._leading.add(
                leading_ends.unionByName(refreshed_ends), compacted_version + 1
            )

    def _settled(self) -> int:
        version = self._leading.version()
        return SEED_VERSION if version is None else version

    def _next_settling(self) -> Column:
        return F.lit(self._settled() + 1).cast("long")

    def _open_days(self, version: int, compacted_version: int) -> list[date]:
        return days_of(
            self._due.read_version(version).filter(
                F.col("settling") > compacted_version
            )
        )
