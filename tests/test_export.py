"""Fan-out export: layout, scoped reruns, refusals, empty input, stops and recovery."""

import os

import pytest

from fanout.sinks.export import UnsafeSlugError, export_by_key
from fanout.sinks.hadoop_fs import Fs
from fanout.sinks.run_record import repair, side_dir
from fanout.sources.export_reader import read_export

SCHEMA = "i int, g string, h string"
FIRST = [(1, "A", "a1"), (2, "A", "a2"), (3, "B", "b1")]


def _export(spark, root, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return export_by_key(df, root, "g", ["g", "h"], **kw)


def _content(spark, root):
    return sorted(tuple(r) for r in read_export(spark, root, SCHEMA).collect())


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_layout_and_markers(spark, scratch):
    root = f"{scratch}/root"
    result = _export(spark, root, FIRST)
    assert result.published == ["a", "b"]
    assert sorted(os.listdir(root)) == ["a", "b"]
    assert sorted(os.listdir(f"{root}/a")) == ["._SUCCESS.crc", "_SUCCESS", "g=A"]
    assert sorted(os.listdir(f"{root}/a/g=A")) == ["h=a1", "h=a2"]
    assert _content(spark, root) == sorted(FIRST)


def test_rerun_with_same_rows_is_unchanged(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    _export(spark, root, FIRST)
    assert _content(spark, root) == sorted(FIRST)


def test_rerun_replaces_present_keys_whole_and_keeps_others(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    result = _export(spark, root, [(9, "A", "a1")])
    assert result.published == ["a"]
    assert _content(spark, root) == [(3, "B", "b1"), (9, "A", "a1")]
    assert "_SUCCESS" in os.listdir(f"{root}/a")


def test_empty_input_writes_and_deletes_nothing(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    before = sorted(os.walk(root))
    result = _export(spark, root, [])
    assert result.published == []
    assert sorted(os.walk(root)) == before


@pytest.mark.parametrize("rows,problem", [
    ([(1, "A B", "x"), (2, "a_b", "y")], "collision"),
    ([(1, None, "x")], "null"),
    ([(1, "", "x")], "null"),
    ([(1, "../x", "x")], "hidden"),
    ([(1, "x/y", "x")], "escape"),
    ([(1, "_x", "x")], "hidden"),
])
def test_unsafe_slugs_stop_the_publish(spark, scratch, rows, problem):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    before = _content(spark, root)
    with pytest.raises(UnsafeSlugError) as err:
        _export(spark, root, rows + [(7, "A", "a9")])
    assert problem in str(err.value)
    assert _content(spark, root) == before


def test_key_must_lead_partition_columns(spark, scratch):
    df = spark.createDataFrame(FIRST, SCHEMA)
    with pytest.raises(ValueError):
        export_by_key(df, f"{scratch}/root", "g", ["h", "g"])


class Stop(Exception):
    pass


def test_stop_between_slugs_then_rerun_completes(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    second = [(8, "A", "a3"), (9, "B", "b2")]

    def stop(name):
        raise Stop(name)

    with pytest.raises(Stop):
        _export(spark, root, second, on_published=stop, publish_threads=1)
    # While stopped each slug is wholly old or wholly new.
    stopped = _content(spark, root)
    a_rows = [r for r in stopped if r[1] == "A"]
    b_rows = [r for r in stopped if r[1] == "B"]
    assert a_rows in ([(1, "A", "a1"), (2, "A", "a2")], [(8, "A", "a3")])
    assert b_rows in ([(3, "B", "b1")], [(9, "B", "b2")])
    _export(spark, root, second)
    assert _content(spark, root) == sorted(second)


def _stop_swap(spark, root, slug):
    """Leave ``slug`` as a run does that stops after moving the old copy aside."""
    fs = Fs(spark, root)
    qualified = fs.qualify(root)
    work, run = side_dir(qualified), "20990101T000000000000Z-stopped"
    fs.mkdirs(f"{work}/open/{run}/replaced/{slug}")
    fs.mkdirs(f"{work}/retired/{run}")
    fs.rename(f"{qualified}/{slug}", f"{work}/retired/{run}/{slug}")
    return fs, qualified


def test_stop_between_the_two_renames_is_repaired(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    _stop_swap(spark, root, "a")
    assert _content(spark, root) == sorted(FIRST)  # readers use the old copy meanwhile
    assert repair(spark, root) == ["a"]
    assert os.path.isdir(f"{root}/a") and _content(spark, root) == sorted(FIRST)
    assert repair(spark, root) == []


def test_half_copied_slug_is_restored(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    fs, qualified = _stop_swap(spark, root, "a")
    fs.touch(f"{qualified}/a/_SUCCESS")  # a partial copy can carry the marker
    assert _content(spark, root) == sorted(FIRST)
    _export(spark, root, [(9, "B", "b2")])
    assert _content(spark, root) == sorted([r for r in FIRST if r[1] != "B"] + [(9, "B", "b2")])


def test_slug_removed_on_purpose_stays_removed(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    _export(spark, root, [(8, "A", "a3")])
    os.rename(f"{root}/a", f"{scratch}/removed")
    _export(spark, root, [(9, "B", "b2")])
    assert [r for r in _content(spark, root) if r[1] == "A"] == []


def test_failed_rename_leaves_the_old_slug_live(spark, scratch, monkeypatch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    rename = Fs.rename

    def fail(self, source, target):
        if "/staging/" in source:
            raise Stop("an error that is no OSError, made up for the test")
        rename(self, source, target)

    monkeypatch.setattr(Fs, "rename", fail)
    with pytest.raises(Stop):
        _export(spark, root, [(8, "A", "a3")])
    assert sorted(os.listdir(root)) and os.path.isdir(f"{root}/a")
    assert _content(spark, root) == sorted(FIRST)


@pytest.mark.parametrize("dialect", ["plain", "strict"])
def test_rows_whose_only_file_column_is_null_are_kept(spark, scratch, dialect):
    from fanout.sources.export_reader import read_export
    rows = [("A", None), ("A", "x"), ("A", None)]
    root = f"{scratch}/root"
    result = export_by_key(spark.createDataFrame(rows, "g string, v string"), root, "g", ["g"], dialect=dialect)
    back = read_export(spark, root, "v string, g string", dialect)
    assert result.rows_written == 3
    assert sorted((r.g, r.v or "") for r in back.collect()) == [("A", ""), ("A", ""), ("A", "x")]


def test_failed_write_leaves_published_export_untouched(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    before = _content(spark, root)
    df = spark.createDataFrame([(1, "A", "a1")], SCHEMA)
    from pyspark.sql import functions as F
    failing = df.withColumn("i", F.raise_error(F.lit("stop while writing")).cast("int"))
    with pytest.raises(Exception):
        export_by_key(failing, root, "g", ["g", "h"])
    assert _content(spark, root) == before
    assert sorted(os.listdir(root)) == ["a", "b"]


def test_staging_and_retired_folders_sit_outside_the_root(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)
    _export(spark, root, FIRST)
    assert sorted(os.listdir(scratch)) == [".root.fanout", "root"]
    assert os.listdir(f"{scratch}/.root.fanout/retired")


def test_stop_after_writing_publishes_nothing(spark, scratch):
    root = f"{scratch}/root"
    _export(spark, root, FIRST)

    def stop(staging):
        raise Stop(staging)

    with pytest.raises(Stop):
        _export(spark, root, [(8, "A", "a3")], on_staged=stop)
    assert _content(spark, root) == sorted(FIRST)
    assert sorted(os.listdir(root)) == ["a", "b"]
    assert os.listdir(f"{scratch}/.root.fanout/staging") == []
    _export(spark, root, [(8, "A", "a3")])
    assert _content(spark, root) == [(3, "B", "b1"), (8, "A", "a3")]


def test_strict_export_has_a_header_in_every_file(spark, scratch):
    import glob
    root = f"{scratch}/root"
    rows = [(i, "A" if i % 2 else "B", f"h{i % 3}") for i in range(30)]
    _export(spark, root, rows, dialect="strict", max_records_per_file=4)
    files = glob.glob(f"{root}/*/g=*/h=*/part-*.csv")
    assert len(files) > 6
    assert all(open(f, encoding="utf-8").readline() == "i\n" for f in files)
    back = sorted(tuple(r) for r in read_export(spark, root, SCHEMA, "strict").collect())
    assert back == sorted(rows)


def test_retired_copies_list_replaced_slugs(spark, scratch):
    from fanout.sources.export_reader import retired_copies
    root = f"{scratch}/root"
    assert retired_copies(spark, root).count() == 0
    _export(spark, root, FIRST)
    result = _export(spark, root, [(9, "A", "a1")])
    got = {(r.run, r.slug): (r.n_files, r.n_bytes) for r in retired_copies(spark, root).collect()}
    retired = f"{scratch}/.root.fanout/retired/{result.run_id}/a"
    files = [os.path.join(d, f) for d, _, fs in os.walk(retired) for f in fs if not f.startswith(("_", "."))]
    assert got == {(result.run_id, "a"): (len(files), sum(os.path.getsize(f) for f in files))}
