"""Merging small files of an export: same rows, fewer files, whatever happens meanwhile."""

import os

import pytest
from fanout.sinks.csv import write_csv
from fanout.sinks.export import export_by_key
from fanout.sinks.run_record import repair
from fanout.sources.export_reader import read_export

SCHEMA = "i int, v string, g string, h string"
PARTITIONS = ("g", "h")


def _rows(start, stop):
    # Invented rows; values hold quotes and line breaks, and one partition's name needs escapes.
    return [(i, f'a "{i}"\nb' if i % 3 else None, "A", "x+y/1 %2B" if i % 2 else "") for i in range(start, stop)]


def _append(spark, root, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.mode("append").partitionBy("g", "h").csv(f"{root}/a")


def _files(root):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".csv"))


def _content(spark, root, dialect="plain"):
    return sorted((tuple(r) for r in read_export(spark, root, SCHEMA, dialect).collect()), key=str)


@pytest.fixture
def root(spark, scratch):
    root = f"{scratch}/root"
    export_by_key(spark.createDataFrame(_rows(0, 6), SCHEMA), root, "g", PARTITIONS)
    for start in range(6, 30, 6):
        _append(spark, root, _rows(start, start + 6))
    return root


def test_merged_files_are_written_by_a_task_each(spark, scratch):
    rows = spark.range(400).selectExpr("id", "CAST(id AS string) AS v", "CAST(id % 40 AS int) AS place")
    write_csv(rows, f"{scratch}/out", partition_by=["place"], one_file_each=40)
    assert len({os.path.basename(f).split("-")[1] for f in _files(f"{scratch}/out")}) == len(_files(f"{scratch}/out")) == 40
