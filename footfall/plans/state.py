"""Jobs that maintain the first-seen tables: bootstrap, merge, import and export."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import BadRequestError, NoInputError
from footfall.operators import first_seen
from footfall.operators.state_lines import (
    STATE_LINE_LAYOUT,
    parse_state_lines,
    render_state_lines,
)
from footfall.runtime.actions import cached
from footfall.runtime.location import Location, is_hidden
from footfall.schema import USER_KEYS, StateKind
from footfall.sources.erasure_list import ErasureList
from footfall.sources.publishing import FolderReplacement, publish, restore_interrupted
from footfall.sources.raw_logs import read_text_lines
from footfall.sources.tables import SnapshotTable
from footfall.sources.warehouse import Warehouse

# Maximum number of days batched into each Spark job when several days are pending.
DAYS_PER_PASS = 14


def bootstrap_states(
    warehouse: Warehouse, states: dict[StateKind, DataFrame], day: date
) -> None:
    """Initialize the state from tables that hold one row per key as of ``day``.

    Nightly runs start after that day. Erased users are excluded.
    """
    replacements = []
    for kind, state in states.items():
        state = warehouse.erased.without_users(state)
        bootstrap_snapshots = warehouse.adopted_snapshots(kind)
        restore_interrupted(bootstrap_snapshots.root)
        if day in bootstrap_snapshots.days():
            replacements.append(bootstrap_snapshots.with_version(state, day))
        replacements.append(warehouse.snapshots(kind).with_version(state, day))
    publish(*replacements)
    warehouse.adopted_days.add([day])


def merge_state(
    warehouse: Warehouse, kind: StateKind, events: DataFrame, day: date
) -> None:
    """Publish a day's snapshot: expire old base rows, upsert the events and drop erased users.

    The base is the state bootstrapped for that same day, or else the latest earlier snapshot, if
    any. It never includes a previous merge of the same day, so reruns are idempotent. Raises if
    ``day`` precedes the bootstrap date or its base snapshot is missing.
    """
    merged = first_seen.merge(
        prepare_merge_base(warehouse, kind, day), events, kind, day
    )
    # Sorting by user improves compression, both on disk and in the next merge's shuffle.
    sorted_df = warehouse.erased.without_users(merged).sortWithinPartitions(*USER_KEYS)
    publish(warehouse.snapshots(kind).with_version(sorted_df, day))


def find_unmerged_days(warehouse: Warehouse, kind: StateKind, day: date) -> list[date]:
    """Return the clean log dates through ``day`` that were never merged into an earlier snapshot."""
    snapshot_dates = warehouse.snapshots(kind).days()
    last_merged_date = _latest_date_before(
        [*snapshot_dates, *warehouse.finished_days.days()], day
    )
    return [
        log_date
        for log_date in warehouse.event_days(last=day)
        if log_date > last_merged_date
    ]


def roll_forward(
    warehouse: Warehouse, kinds: Collection[StateKind], days: Collection[date]
) -> list[date]:
    """Merge the given days of the clean log in order, publishing all state kinds together.

    Backfills earlier days that were cleaned but never merged, and recomputes later days that
    depend on them. Returns the dates of the snapshots written. Raises if the base snapshot is
    missing, since every user would then be counted as new.
    """
    if not days or not kinds:
        return []
    base_date = get_base_snapshot_date(warehouse, kinds, min(days))
    snapshot_dates = [warehouse.snapshots(kind).days() for kind in kinds]
    known_days = set(days).union(warehouse.clean_log.days(), *snapshot_dates)
    affected_days = sorted(day for day in known_days if day > base_date)
    for batch in batched(affected_days, DAYS_PER_PASS):
        publish(*(_build_next_snapshots(warehouse, kind, batch) for kind in kinds))
    return affected_days


def get_base_snapshot_date(
    warehouse: Warehouse, kinds: Collection[StateKind], day: date
) -> date:
    """Return the date of the base snapshots for merging ``day``, or raise if they are missing."""
    base_date = _latest_date_before(
        set.intersection(*(set(warehouse.snapshots(k).days()) for k in kinds)), day
    )
    required_date = _latest_date_before(
        [warehouse.adopted_day(), *warehouse.finished_days.days()], day
    )
    if base_date < required_date:
        raise NoInputError(
            f"merging {day} needs the first-seen versions of {required_date}"
        )
    return base_date


def prepare_merge_base(warehouse: Warehouse, kind: StateKind, day: date) -> DataFrame:
    """Return a merge's base state, first backing up a bootstrap snapshot it would overwrite."""
    snapshots = warehouse.snapshots(kind)
    bootstrap_snapshots = warehouse.adopted_snapshots(kind)
    bootstrap_date = warehouse.adopted_day()
    if day < bootstrap_date:
        raise BadRequestError(
            f"{day} is already part of the state adopted for {bootstrap_date}"
        )
    restore_interrupted(snapshots.root)
    if day == bootstrap_date and day in snapshots.days():
        restore_interrupted(bootstrap_snapshots.root)
        if day not in bootstrap_snapshots.days():
            publish(bootstrap_snapshots.with_version(snapshots.read(day), day))
        return bootstrap_snapshots.read(day)
    get_base_snapshot_date(warehouse, [kind], day)
    return snapshots.latest(before=day)


def _latest_date_before(days: Iterable[date], limit: date) -> date:
    return max((day for day in days if day < limit), default=date.min)


def _build_next_snapshots(
    warehouse: Warehouse, kind: StateKind, days: Sequence[date]
) -> FolderReplacement:
    snapshots = warehouse.snapshots(kind)
    events = warehouse.clean_log.read_days(days)
    daily_snapshots = first_seen.build_daily_snapshots(
        snapshots.latest(before=days[0]), events, kind, days
    )
    # Cluster rows by first_date so that new-user reports can skip the other rows when reading.
    sorted_df = daily_snapshots.sortWithinPartitions(
        "snapshot_date", "first_date", *USER_KEYS
    )
    return snapshots.with_versions(sorted_df, days)


def import_state(
    lines: DataFrame,
    kind: StateKind,
    folder: Location,
    day: date,
    erasure_list: ErasureList | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Import tab-separated state lines into a typed table, quarantining rejected lines unchanged.

    Both outputs keep the other columns of ``lines``. Returns the stored table and its quarantine.
    """
    accepted_table, rejected_table = get_import_tables(
        folder, kind, [c for c in lines.columns if c != "line"]
    )
    with cached(parse_state_lines(lines, kind)) as parsed:
        accepted_df, rejected_df = parsed.filter("accepted"), parsed.filter(
            "NOT accepted"
        )
        if erasure_list:
            accepted_df = erasure_list.without_users(accepted_df)
            rejected_df = erasure_list.without_lines(rejected_df, **STATE_LINE_LAYOUT)
        publish(
            accepted_table.with_version(accepted_df, day),
            rejected_table.with_version(rejected_df, day),
        )
    return accepted_table.read(day), rejected_table.read(day)


def get_import_tables(
    folder: Location, kind: StateKind, source_columns: Sequence[str] = ()
) -> tuple[SnapshotTable, SnapshotTable]:
    """Return the accepted and rejected tables under ``folder``, both with ``source_columns``."""
    accepted_table = SnapshotTable(
        folder / "accepted", (*source_columns, *kind.columns)
    )
    return accepted_table, SnapshotTable(folder / "refused", (*source_columns, "line"))


def validate_external_merge(
    warehouse: Warehouse, kinds: Iterable[StateKind], day: date
) -> None:
    """Raise unless each state has no snapshots or its latest snapshot is dated ``day``."""
    for kind in kinds:
        restore_interrupted(warehouse.snapshots(kind).root)
        if (snapshot_dates := warehouse.snapshots(kind).days()) and snapshot_dates[
            -1
        ] != day:
            raise BadRequestError(
                f"the {kind.name} state stands at {snapshot_dates[-1]}, not at {day}"
            )


def merge_external_states(
    warehouse: Warehouse, lines_by_kind: dict[StateKind, DataFrame], day: date
) -> None:
    """Merge another installation's tab-separated state lines into the warehouse as of ``day``.

    Rows are deduplicated by key, within and across both sources, keeping the earliest. Rejected
    lines are stored under ``imports``. If the warehouse already has state, its latest snapshot
    must be dated ``day``; otherwise nightly merges up to that day would be skipped, or later
    ones lost.
    """
    validate_external_merge(warehouse, lines_by_kind, day)
    states = {}
    for kind, lines in lines_by_kind.items():
        folder = warehouse.imports(kind)
        external_df, _ = import_state(
            lines.select("line"), kind, folder, day, warehouse.erased
        )
        combined_df = (
            warehouse.snapshots(kind)
            .latest()
            .unionByName(external_df.select(*kind.columns))
        )
        states[kind] = first_seen.earliest(combined_df, kind.keys)
    bootstrap_states(warehouse, states, day)


def merge_external_state_files(
    warehouse: Warehouse, paths: dict[StateKind, str], day: date
) -> None:
    """Run ``merge_external_states`` on lines read from text files or folders."""
    merge_external_states(warehouse, read_state_files(warehouse.spark, paths), day)


def read_state_files(
    spark: SparkSession, paths: dict[StateKind, str]
) -> dict[StateKind, DataFrame]:
    """Read lines from text files or folders. Hidden paths would read as empty and are rejected."""
    for path in paths.values():
        if all(
            is_hidden(location.name) for location in Location.of(spark, path).matches()
        ):
            raise NoInputError(f"no state file that is not hidden matches {path}")
    return {kind: read_text_lines(spark, path) for kind, path in paths.items()}


def export_states(
    states: dict[StateKind, DataFrame], folder: Location, day: date
) -> None:
    """Publish first-seen tables as tab-separated snapshots dated ``day``."""
    publish(
        *(
            exported_state(folder, kind).with_version(
                render_state_lines(state, kind), day
            )
            for kind, state in states.items()
        )
    )


def exported_state(folder: Location, kind: StateKind) -> SnapshotTable:
    """Return the text snapshot table for one state kind under an export folder."""
    return SnapshotTable(folder / kind.name, ["line"], "text")
