"""Layout of the warehouse folder, which stores all output of the scheduled jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import filterfalse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import NoInputError
from footfall.operators.reports import Report
from footfall.periods import Period, utc_now
from footfall.runtime.location import Location
from footfall.runtime.scratch import create_scratch_folder
from footfall.schema import EVENT_COLUMNS, QUARANTINE_COLUMNS, STATES, StateKind
from footfall.sources.erasure_list import ErasureList
from footfall.sources.landing import PROCESSED_MANIFESTS_FOLDER
from footfall.sources.live_table import ROWS_FOLDER, find_obsolete_paths
from footfall.sources.publishing import REPLACED_FOLDER, awaits_recovery
from footfall.sources.tables import DailyTable, ReportTable, SnapshotTable


@dataclass(frozen=True)
class DayMarkers:
    """A set of dates, persisted as one marker file per date."""

    root: Location

    def days(self) -> list[date]:
        return [date.fromisoformat(marker.name) for marker in self.root.children()]

    def add(self, days: Iterable[date]) -> None:
        for day in sorted(set(days).difference(self.days())):
            (self.root / day.isoformat()).write_text(f"{utc_now().isoformat()}\n")

    def tick_off(self, days: Iterable[date]) -> None:
        """Remove dates from the set, archiving their markers in ``_done``, which readers ignore."""
        for day in days:
            (self.root / day.isoformat()).move_to(
                self.root / "_done" / f"{day}-{uuid4().hex}"
            )


@dataclass(frozen=True)
class HourRepairJournal:
    """A journal of the hours a repair has changed so far, persisted to survive restarts."""

    root: Location

    def hours(self) -> list[Period]:
        labels = {
            label
            for entry in self.root.children()
            for label in entry.read_text().split()
        }
        return sorted(Period.parse("hour", label) for label in labels)

    def add(self, hours: Iterable[Period]) -> None:
        (self.root / uuid4().hex).write_text(
            "".join(f"{hour.label}\n" for hour in hours)
        )

    def close(self) -> None:
        """Clear the journal, archiving its entries in ``_done``, which readers ignore."""
        for entry in self.root.children():
            entry.move_to(self.root / "_done" / entry.name)


class Warehouse:
    """The clean log, state, reports and progress markers of a deployment, under one root."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.root = Location.of(spark, path)
        self.clean_log = DailyTable(self.root / "clean_log", EVENT_COLUMNS)
        self.quarantine = DailyTable(self.root / "quarantine", QUARANTINE_COLUMNS)
        self.quality_counts = self._daily(
            "quality_counts", "quality", "error", "line_count"
        )
        self.log_counts = self._daily("log_counts", "appkey", "log_count")
        self.app_keys = self._daily("app_keys", "appkey")
        self.component_keys = self._daily("component_keys", "appkey", "componentkey")
        self.user_sketches = self._daily("user_sketches", "appkey", "sketch")
        self.erased = ErasureList(self.root / "erasure_requests")
        self.finished_days = DayMarkers(self.root / "progress" / "finished")
        self.adopted_days = DayMarkers(self.root / "progress" / "adopted")
        self.days_to_repair = DayMarkers(self.root / "progress" / "repairs")
        self.erasures_to_finish = DayMarkers(self.root / "progress" / "erasures")
        self.loaded_days = DayMarkers(self.root / "progress" / "loaded")
        self.migrated_days = DayMarkers(self.root / "progress" / "migrated")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space for the life of the process."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def adopted_day(self) -> date:
        """Return the last date covered by imported state, or ``date.min`` if none was imported."""
        return max(self.adopted_days.days(), default=date.min)

    def snapshots(self, kind: StateKind) -> SnapshotTable:
        """Return the snapshots of a first-seen table."""
        return SnapshotTable(self.root / "first_seen" / kind.name, kind.columns)

    def adopted_snapshots(self, kind: StateKind) -> SnapshotTable:
        """Return the backups of imported first-seen snapshots that a merge has overwritten."""
        return SnapshotTable(self.root / "adopted" / kind.name, kind.columns)

    def imports(self, kind: StateKind) -> Location:
        """Return the folder of accepted and rejected state lines from another deployment."""
        return self.root / "imports" / kind.name

    def repaired_hours(self, day: date) -> HourRepairJournal:
        """Return the journal of hours changed by an unfinished repair for a late-arriving day."""
        return HourRepairJournal(
            self.root / "progress" / "hour_repairs" / day.isoformat()
        )

    def report_table(self, report: Report) -> ReportTable:
        """Return the output table for a report."""
        return ReportTable(self.root / "reports" / report.name, report.columns)

    def event_days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the clean log's partition dates within an inclusive range."""
        return [day for day in self.clean_log.days() if first <= day <= last]

    def events(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the clean log for an inclusive date range."""
        return self.clean_log.read_days(self.event_days(first, last))

    def first_seen(
        self, kind: StateKind, today: date = date.max, since: date = date.min
    ) -> DataFrame:
        """Read a first-seen table as of the start of ``today``.

        Raises unless the snapshot covers every earlier clean log date and is as recent as ``since``.
        """
        as_of, state = self.state_before(kind, today)
        if as_of == date.min:
            raise NoInputError(
                f"{self.snapshots(kind).root} has no version before {today}"
            )
        required_day = max(
            [since, *(day for day in self.clean_log.days() if day < today)]
        )
        if as_of < required_day:
            raise NoInputError(
                f"the {kind.name} state stands at {as_of} and lacks {required_day}"
            )
        return state

    def state_before(self, kind: StateKind, day: date) -> tuple[date, DataFrame]:
        """Return the date and contents of the latest first-seen snapshot before ``day``.

        State imported before the clean log began also applies to earlier dates. If there is no
        snapshot, returns ``date.min`` and an empty table.
        """
        snapshots = self.snapshots(kind)
        log_start = min(self.clean_log.days(), default=date.max)
        snapshot_days = snapshots.days()
        initial_import = [
            d
            for d in self.adopted_days.days()[:1]
            if d in snapshot_days and day <= log_start
        ]
        as_of = max(
            [d for d in snapshot_days if d < day] or initial_import, default=date.min
        )
        return as_of, (
            snapshots.read(as_of) if as_of > date.min else snapshots.latest(date.min)
        )

    def disposable(self) -> list[Location]:
        """List paths safe to delete: replaced output, expired snapshots and old streaming files."""
        run_globs = ("live/*/*/batch*", f"live/*/*/batch*/{ROWS_FOLDER}")
        table_globs = (
            "*",
            "*/*",
            "imports/*/*",
            "reconciliation/*/*",
            "live/*/*",
            *run_globs,
        )
        matches = (
            (self.root / pattern / REPLACED_FOLDER).matches() for pattern in table_globs
        )
        replaced = [filterfalse(awaits_recovery, folders) for folders in matches]
        expired = [self.snapshots(kind).surplus() for kind in STATES]
        jobs = (self.root / "live").children()
        obsolete = [
            find_obsolete_paths(table) for job in jobs for table in job.children()
        ]
        manifests = (self.root / "live/*" / PROCESSED_MANIFESTS_FOLDER).matches()
        return [
            folder
            for folders in (*replaced, *expired, *obsolete, manifests)
            for folder in folders
        ]

    def _daily(self, name: str, *columns: str) -> DailyTable:
        return DailyTable(self.root / name, ("log_date", *columns))
