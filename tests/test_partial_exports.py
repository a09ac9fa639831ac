"""Merges by id, withdrawn runs and reruns of changed slugs only: right rows, and other slugs' files untouched."""

import os

import pytest
from fanout.sinks.export import export_by_key
from fanout.sinks.hadoop_fs import Fs
from fanout.sinks.run_record import recorded_runs, repair, side_dir, undo_last_run
from fanout.sources.export_reader import read_export, retention

SCHEMA = "i int, v string, g string, h string"
FIRST = [(1, "x", "A", "a1"), (2, " y ", "A", ""), (3, "z", "B", "b1"), (4, "z", "C C", "c1"), (None, "n", "C C", "c1")]


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _content(spark, root):
    return sorted((tuple(r) for r in read_export(spark, root, SCHEMA).collect()), key=str)


def _files(root, slug):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_ino
            for d, _, names in os.walk(f"{root}/{slug}") for f in names if f.startswith("part-")}


@pytest.fixture
def root(spark, scratch):
    export_by_key(_rows(spark, FIRST), f"{scratch}/root", "g", ["g", "h"])
    return f"{scratch}/root"


def test_undo_withdraws_one_run_after_the_other(spark, root):
    first = _content(spark, root)
    export_by_key(_rows(spark, [(8, "p", "A", "a"), (9, "q", "N", "n")]), root, "g", ["g", "h"])
    second = _content(spark, root)
    export_by_key(_rows(spark, [(7, "r", "N", "n")]), root, "g", ["g", "h"])
    assert undo_last_run(spark, root) == ["n"] and _content(spark, root) == second
    assert undo_last_run(spark, root) == ["a", "n"] and _content(spark, root) == first
    assert undo_last_run(spark, root) == ["a", "b", "c_c"] and _content(spark, root) == []
    assert undo_last_run(spark, root) == []


@pytest.mark.parametrize("renames", range(1, 7))
def test_undo_stopped_anywhere_is_finished_by_repair(spark, root, monkeypatch, renames):
    first, rename, done = _content(spark, root), Fs.rename, []
    export_by_key(_rows(spark, [(8, "p", "A", "a"), (9, "q", "N", "n")]), root, "g", ["g", "h"])

    def stop(self, source, target):
        if len(done) == renames:
            raise RuntimeError("stopped while undoing")
        done.append(source)
        rename(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Fs, "rename", stop)
        try:
            undo_last_run(spark, root)
        except RuntimeError:
            assert _content(spark, root) == first  # readers see the earlier state from the first rename on
    repair(spark, root)
    assert _content(spark, root) == first and sorted(os.listdir(root)) == ["a", "b", "c_c"]


def test_half_made_note_changes_nothing(spark, root):
    fs, before = Fs(spark, root), _content(spark, root)
    for note in ("open/20990101-stopped", "open/20990101-stopped/replaced", "open/20990101-stopped/replaced/a"):
        fs.mkdirs(f"{side_dir(fs.qualify(root))}/{note}")
        repair(spark, root)
        assert _content(spark, root) == before and sorted(os.listdir(root)) == ["a", "b", "c_c"]


def test_retention_counts_the_rows_of_copies(spark, root):
    assert retention(spark, root, SCHEMA, ["g", "h"]).count() == 0
    export_by_key(_rows(spark, FIRST[:1]), root, "g", ["g", "h"])
    export_by_key(_rows(spark, FIRST[:3]), root, "g", ["g", "h"])
    got = {(r.run, r.slug): (r.n_rows, r.n_files > 0, r.n_bytes > 0) for r in retention(spark, root, SCHEMA, ["g", "h"]).collect()}
    assert got == {(2, "a"): (2, True, True), (3, "a"): (1, True, True), (3, "b"): (1, True, True)}
    assert len(recorded_runs(Fs(spark, root), side_dir(Fs(spark, root).qualify(root)))) == 3
