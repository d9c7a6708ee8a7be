"""The stage-then-commit protocol used to publish every batch output.

New output is written to a hidden staging folder and renamed into place only once all outputs of the
step are complete. Spark's own partition overwrite is not enough here: it cannot coordinate several
tables, it leaves a partition stale when the rerun has no rows for it, and it deletes the data it
replaces. Here replaced folders are backed up to ``_replaced/`` under the table, which readers
ignore and from which a bad rerun can be rolled back.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from uuid import uuid4

from footfall.periods import utc_now
from footfall.runtime.actions import run_concurrently
from footfall.runtime.location import Location, map_concurrently, temporary_folder

REPLACED_FOLDER = "_replaced"

# A commit's backup folder has this suffix until the commit completes.
_PENDING_SUFFIX = ".pending"


@dataclass(frozen=True)
class FolderReplacement:
    """A pending overwrite of some of the folders under ``root``.

    ``write`` receives a staging location and writes the new folders there, in the layout they will
    have under ``root``. Any ``owned`` folder that it does not write is published empty, so a
    folder exists if and only if its content has been computed.
    """

    root: Location
    write: Callable[[Location], None]
    owned: Collection[str] = ()


def publish(*replacements: FolderReplacement) -> None:
    """Run the writes concurrently and commit their output only if all of them succeed."""
    if not replacements:
        return
    with ExitStack() as stack:
        staged = [
            (
                replacement,
                stack.enter_context(temporary_folder(replacement.root, "_staging"))
                / "draft",
            )
            for replacement in replacements
        ]
        writes = [
            partial(replacement.write, staging_dir)
            for replacement, staging_dir in staged
        ]
        run_concurrently(replacements[0].root.spark, writes)
        for replacement, staging_dir in staged:
            _commit_replacement(replacement, staging_dir)


def restore_interrupted(root: Location) -> None:
    """Restore the folders of a table that an interrupted commit backed up but did not replace.

    A job that derives new folders from the existing ones must call this before it reruns. Backups
    from a completed commit are never restored, even if their replacement has since been dropped.
    """
    for backup_dir in reversed((root / REPLACED_FOLDER).children()):
        if backup_dir.name.endswith(_PENDING_SUFFIX):
            for folder, target in _find_unreplaced_backups(backup_dir, root):
                folder.move_to(target)
            _close(backup_dir)


def awaits_recovery(replaced: Location) -> bool:
    """Return whether an interrupted commit left the only copy of any data in ``_replaced``."""
    root = replaced.at(replaced.uri.rpartition("/")[0])
    pending = (
        backup
        for backup in replaced.children()
        if backup.name.endswith(_PENDING_SUFFIX)
    )
    return any(any(_find_unreplaced_backups(backup, root)) for backup in pending)


def _find_unreplaced_backups(
    backup_dir: Location, live_dir: Location
) -> Iterator[tuple[Location, Location]]:
    """Recursively yield ``(backup, target)`` for backed-up folders whose live path is missing."""
    for folder in takewhile(Location.is_folder, backup_dir.children()):
        if (target := live_dir / folder.name).exists():
            yield from _find_unreplaced_backups(folder, target)
        else:
            yield folder, target


def _commit_replacement(replacement: FolderReplacement, staging_dir: Location) -> None:
    backup_name = f"{utc_now():%Y%m%dT%H%M%S.%f}-{uuid4().hex[:8]}{_PENDING_SUFFIX}"
    backup_dir = replacement.root / REPLACED_FOLDER / backup_name
    written_uris = set()
    for parent in {folder.rpartition("/")[0] for folder in replacement.owned}:
        written_uris |= {
            child.uri
            for child in (staging_dir / parent if parent else staging_dir).children()
        }
    missing_dirs = [
        staging_dir / folder
        for folder in replacement.owned
        if (staging_dir / folder).uri not in written_uris
    ]
    map_concurrently(Location.make_folder, missing_dirs)
    for child in staging_dir.children():
        _move_into_place(child, replacement.root / child.name, backup_dir / child.name)
    _close(backup_dir)


def _close(backup_dir: Location) -> None:
    if backup_dir.exists():
        backup_dir.move_to(backup_dir.at(backup_dir.uri.removesuffix(_PENDING_SUFFIX)))


def _move_into_place(
    staged_dir: Location, live_dir: Location, backup_dir: Location
) -> None:
    """Move a staged tree into place with minimal renames; leaf folders are replaced whole."""
    children = staged_dir.children() if live_dir.exists() else []
    if children and children[0].is_folder():
        map_concurrently(
            lambda child: _move_into_place(
                child, live_dir / child.name, backup_dir / child.name
            ),
            children,
        )
    else:
        _move_to_backup(live_dir, backup_dir)
        staged_dir.move_to(live_dir)


def _move_to_backup(live_dir: Location, backup_dir: Location) -> None:
    if live_dir.exists():
        live_dir.move_to(backup_dir)
