"""A merge-on-read Parquet table with exactly-once, incremental writes from a stream.

Each micro-batch appends its rows as a *run* without reading existing data. Readers merge the runs,
for example to the earliest row or the sum per key. Runs of similar size are periodically compacted,
which keeps both the number of runs and the write amplification low.

Each batch commits by writing a small version file that lists the current runs. Readers use the
latest version, so they never see a partially written batch.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from footfall.errors import FootfallError
from footfall.runtime.location import Location, ManagedFolder
from footfall.sources.layout import rebalance_for_write, write_partitions
from footfall.sources.tables import (
    KEEP_PREVIOUS_VERSIONS,
    DailyTable,
    empty_table,
    read_folders,
)

# The version that holds a table's initial data, before the first micro-batch.
SEED_VERSION = -1
# The newest runs are compacted once their total size is this many times the largest of them.
MERGE_FACTOR = 4
ROWS_FOLDER = "rows"

_VERSIONS = "versions"

MergeFunction = Callable[[DataFrame], DataFrame]
# The size in bytes of each run, keyed by folder name and ordered from oldest to newest.
RunSizes = dict[str, int]


class LiveTable:
    """A table whose rows are combined by ``merge_fn``, which must be commutative and associative."""

    def __init__(
        self,
        root: Location,
        columns: Sequence[str],
        merge_fn: MergeFunction,
        by_day: bool = False,
    ) -> None:
        self.root = root
        self.columns = list(columns)
        self._fold = merge_fn
        self.by_day = by_day
        self._version: int | None = None
        self._own_folders: list[ManagedFolder] = []
        self._recent_versions: deque[RunSizes] = deque(
            maxlen=KEEP_PREVIOUS_VERSIONS + 1
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._folded(self._current_runs())

    def read_version(
        self, version: int, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a recent version, optionally pruned to some log dates if partitioned ``by_day``."""
        is_unseeded = (
            version == SEED_VERSION and not _version_file(self.root, version).exists()
        )
        return self._folded({} if is_unseeded else _read_runs(self.root, version), days)

    def version(self) -> int | None:
        """Return the id of the last committed micro-batch.

        Ids are consecutive, so the version files only need to be listed once.
        """
        if self._version is None:
            self._version = max(_list_versions(self.root), default=None)
        while (
            self._version is not None
            and _version_file(self.root, self._version + 1).exists()
        ):
            self._version += 1
        return self._version

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch replays the last commit; raise if it is out of order."""
        version = self.version()
        if batch_id not in (
            (SEED_VERSION, 0) if version is None else (version, version + 1)
        ):
            raise FootfallError(
                f"{self.root} does not belong to this stream's checkpoint"
            )
        return batch_id == version

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial data. This is a no-op if the table already has a version."""
        if self.version() is None:
            self.add(df, SEED_VERSION)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of a micro-batch, unless it is a replay."""
        if self.has_batch(batch_id):
            return
        runs = self._current_runs() | self._write(self._fold(df), batch_id)
        if to_compact := _select_runs_to_compact(runs):
            compacted = self._write(self._folded(to_compact), batch_id)
            runs = {
                name: size for name, size in runs.items() if name not in to_compact
            } | compacted
        _version_file(self.root, batch_id).write_text(json.dumps(runs))
        self._recent_versions.append(runs)
        self._remove_superseded_folders()

    def _write(self, df: DataFrame, batch_id: int) -> RunSizes:
        folder = ManagedFolder(self.root, f"batch{batch_id}")
        self._own_folders.append(folder)
        data_dir = folder.location / ROWS_FOLDER
        df = df.select(*self.columns)
        if self.by_day:
            write_partitions(
                data_dir, rebalance_for_write(df, ["log_date"]), "parquet", ["log_date"]
            )
        else:
            data_dir.save(df)
        return {folder.location.name: size} if (size := data_dir.size()) else {}

    def _folded(
        self, runs: Collection[str], days: Collection[date] | None = None
    ) -> DataFrame:
        def read_run(data_dir: Location) -> DataFrame:
            if days is None:
                return read_folders(data_dir, [data_dir], self.columns, "parquet")
            return DailyTable(data_dir, self.columns).read_days(days)

        run_dfs = (read_run(self.root / name / ROWS_FOLDER) for name in runs)
        empty_df = empty_table(self.root.spark, self.columns)
        return self._fold(reduce(DataFrame.union, run_dfs, empty_df))

    def _current_runs(self) -> RunSizes:
        version = self.version()
        return {} if version is None else _read_runs(self.root, version)

    def _remove_superseded_folders(self) -> None:
        """Delete the runs written by this process that no recent version references."""
        referenced = {name for runs in self._recent_versions for name in runs}
        for folder in [
            f for f in self._own_folders if f.location.name not in referenced
        ]:
            folder.remove()
            self._own_folders.remove(folder)


def get_recent_runs(root: Location) -> set[str]:
    """Return the runs referenced by a live table's latest version or a retained previous one."""
    recent = _list_versions(root)[-KEEP_PREVIOUS_VERSIONS - 1 :]
    return {name for version in recent for name in _read_runs(root, version)}


def find_obsolete_paths(root: Location) -> list[Location]:
    """Return expired version files and the runs of past batches that no recent version uses."""
    versions = _list_versions(root)
    expired = versions[: -KEEP_PREVIOUS_VERSIONS - 1]
    recent = versions[-KEEP_PREVIOUS_VERSIONS - 1 :]
    referenced = {name for version in recent for name in _read_runs(root, version)}
    unreferenced = [
        run
        for run in root.children()
        if run.name not in (*referenced, _VERSIONS) and recent
    ]
    obsolete_runs = [
        run
        for run in unreferenced
        if not run.name.startswith(f"batch{recent[-1] + 1}-")
    ]
    return [*(_version_file(root, version) for version in expired), *obsolete_runs]


def _list_versions(root: Location) -> list[int]:
    return sorted(int(file.name) for file in (root / _VERSIONS).children())


def _version_file(root: Location, version: int) -> Location:
    return root / _VERSIONS / str(version)


def _read_runs(root: Location, version: int) -> RunSizes:
    return json.loads(_version_file(root, version).read_text())


def _select_runs_to_compact(runs: RunSizes) -> list[str]:
    names, sizes = list(runs), list(runs.values())
    start_indices = (
        i for i in range(len(runs)) if sum(sizes[i:]) >= MERGE_FACTOR * max(sizes[i:])
    )
    return names[next(start_indices, len(runs)) :]
