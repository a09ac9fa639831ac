"""Notes of file merges in an export: what readers skip while files are being exchanged.

A merge puts new files beside the ones they replace, then moves those out. Its note
lists both. Until it is switched, readers skip the new files, and from then on
the replaced ones, so they see each row once at any time. Only the exchange's own
files are touched, so a stream may go on appending others.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor

from fanout.sinks.hadoop_fs import Fs

THREADS = 8
PENDING, SWITCHED, DONE = "pending", "switched", "done"


def _notes(fs: Fs, work: str, state: str) -> dict[str, dict[str, list[str]]]:
    folder = f"{work}/merges/{state}"
    return {name: json.loads(fs.read_text(f"{folder}/{name}")) for name in fs.list_files(folder)}


def _move(fs: Fs, moves: Iterable[tuple[str, str]]) -> None:
    """Rename files, several at a time; those no longer there were moved before a stop."""
    def move(source: str, target: str) -> None:
        if fs.exists(source):
            fs.rename(source, target)

    with ThreadPoolExecutor(THREADS) as pool:
        for done in [pool.submit(move, *names) for names in moves]:
            done.result()


def _move_out(fs: Fs, root: str, names: Collection[str], target: str) -> None:
    """Move files of ROOT to the same places under ``target``."""
    for folder in {name.rsplit("/", 1)[0] for name in names}:
        fs.mkdirs(f"{target}/{folder}")
    _move(fs, [(f"{root}/{name}", f"{target}/{name}") for name in names])


def _turn(fs: Fs, work: str, name: str, old: str, new: str) -> None:
    fs.mkdirs(f"{work}/merges/{new}")
    fs.rename(f"{work}/merges/{old}/{name}", f"{work}/merges/{new}/{name}")


def skipped_files(fs: Fs, work: str) -> list[str]:
    """Files that readers leave out, relative to ROOT."""
    return [name for state, kind in ((PENDING, "new"), (SWITCHED, "old"))
            for note in _notes(fs, work, state).values() for name in note[kind]]


def exchange(fs: Fs, root: str, work: str, merge: str, new: dict[str, str], old: list[str]) -> None:
    """Put the files ``new`` (place in ROOT: where it lies now) in the place of ``old``, which are kept under ``merged/``."""
    fs.mkdirs(f"{work}/merges/made")
    fs.write_text(f"{work}/merges/made/{merge}", json.dumps({"new": list(new), "old": old}))
    _turn(fs, work, merge, "made", PENDING)  # whole at once
    _move(fs, [(source, f"{root}/{place}") for place, source in new.items()])
    _turn(fs, work, merge, PENDING, SWITCHED)
    finish_merges(fs, root, work)


def finish_merges(fs: Fs, root: str, work: str) -> None:
    """End every exchange: one that was switched goes on, one that was not is taken back."""
    for state, kind, folder in ((PENDING, "new", "unfinished"), (SWITCHED, "old", "merged")):
        for name, note in _notes(fs, work, state).items():
            _move_out(fs, root, note[kind], f"{work}/{folder}/{name}")
            _turn(fs, work, name, state, DONE)
