"""Record of what each export run changed in ROOT, and the way back.

Every change of a slug is a folder ``<run>/<kind>/<slug>`` under the side folder
of ROOT, ``kind`` being ``created``, ``replaced`` or ``removed``. It moves by
rename as the change goes on:

* ``open/``: begun. Readers use the slug's old copy; after a stop the change is undone.
* ``runs/``: done. This is the lasting record, and the runs' names sort by time.
* ``undo/``: being withdrawn. A run gets here whole, by one rename, and is then undone like a stopped one.
* ``closed/``: undone.

The old copy of a replaced or removed slug lies in ``retired/<run>/<slug>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fanout.session import run_id as new_run_id
from fanout.sinks.file_merges import finish_merges
from fanout.sinks.hadoop_fs import Fs

CREATED, REPLACED, REMOVED = "created", "replaced", "removed"


@dataclass(frozen=True)
class Change:
    """One slug's change by one run; ``state`` is the folder that holds its note."""

    work: str
    state: str
    run: str
    kind: str
    slug: str

    @property
    def note(self) -> str:
        return f"{self.work}/{self.state}/{self.run}/{self.kind}/{self.slug}"

    @property
    def old_copy(self) -> str:
        return f"{self.work}/retired/{self.run}/{self.slug}"

    def begin(self, fs: Fs) -> None:
        fs.mkdirs(self.note)

    def move_to(self, fs: Fs, state: str) -> None:
        target = f"{self.work}/{state}/{self.run}/{self.kind}"
        fs.mkdirs(target)
        fs.rename(self.note, f"{target}/{self.slug}")


def side_dir(root: str) -> str:
    """Default folder beside ROOT for staging, old copies and the record: ``<parent>/.<name>.fanout``."""
    trimmed = root.rstrip("/")
    parent, _, name = trimmed.rpartition("/")
    if not name:
        raise ValueError(f"export root {root!r} has no name")
    return f"{parent}/.{name}.fanout"


def open_changes(fs: Fs, work: str) -> list[Change]:
    """Changes that have begun but not ended, and those being withdrawn."""
    notes = [path.rstrip("/").split("/")[-4:] for state in ("open", "undo") for path in fs.glob_dirs(f"{work}/{state}/*/*/*")]
    return [Change(work, *note) for note in notes]


def recorded_runs(fs: Fs, work: str) -> list[str]:
    """Runs that changed ROOT and were not withdrawn, oldest first."""
    return fs.list_dirs(f"{work}/runs")


def put_back(fs: Fs, root: str, change: Change) -> None:
    """Undo one change: the slug's old copy, if it was moved aside, becomes live again.

    What the run had put in its place, whole or not, moves to ``unfinished/``. Each
    step can be repeated, so a stop in between does no harm.
    """
    target = f"{root}/{change.slug}"
    has_old = change.kind != CREATED and fs.exists(change.old_copy)
    if (has_old or change.kind == CREATED) and fs.exists(target):
        unfinished = f"{change.work}/unfinished/{change.run}-{new_run_id()}"
        fs.mkdirs(unfinished)
        fs.rename(target, f"{unfinished}/{change.slug}")
    if has_old:
        fs.mkdirs(root)
        fs.rename(change.old_copy, target)
    change.move_to(fs, "closed")


def recover(fs: Fs, root: str, work: str) -> list[str]:
    """Undo the changes that a stopped run or a stopped withdrawal left open; returns their slugs.

    Slugs without an open change are left as they are, so one that was removed
    on purpose stays removed. File merges that stopped half-way are ended as well.
    """
    finish_merges(fs, root, work)
    changes = sorted(open_changes(fs, work), key=lambda change: change.slug)
    for change in changes:
        put_back(fs, root, change)
    return [change.slug for change in changes]


def _places(spark: SparkSession, root: str, work_dir: str | None) -> tuple[Fs, str, str]:
    fs = Fs(spark, root)
    root = fs.qualify(root)
    return fs, root, fs.qualify(work_dir) if work_dir else side_dir(root)


def repair(spark: SparkSession, root: str, work_dir: str | None = None) -> list[str]:
    """Restore the slugs that a stopped export or withdrawal left half changed, without a new export; returns their names."""
    return recover(*_places(spark, root, work_dir))


def undo_last_run(spark: SparkSession, root: str, work_dir: str | None = None) -> list[str]:
    """Withdraw the last run: slugs it replaced or removed return, slugs it created go. Returns their names.

    Works from the record alone, so the extracts need not be at hand. Repeated
    calls withdraw earlier runs. The run's own files, with whatever a stream has
    appended to them since, are kept beside ROOT. If it stops half-way,
    ``repair`` or the next export finishes it.
    """
    fs, root, work = _places(spark, root, work_dir)
    recover(fs, root, work)
    runs = recorded_runs(fs, work)
    if not runs:
        return []
    fs.mkdirs(f"{work}/undo")
    fs.rename(f"{work}/runs/{runs[-1]}", f"{work}/undo/{runs[-1]}")
    return recover(fs, root, work)
