"""CSV dialects: what each value reads back as, and partition directory names."""

import os

from fanout.sinks.csv import write_csv
from fanout.sources.export_reader import read_csv, read_export

# Values chosen to stress the writer and reader; made up for the test.
VALUES = [None, "", " pad ", "a,b", 'say "x"', "two\nlines", "two\r\nlines", "back\\slash", "é中", "\\N",
          "\tlead", "trail\t"]


def _roundtrip(spark, scratch, dialect_name):
    df = spark.createDataFrame(list(enumerate(VALUES)), "i int, v string")
    write_csv(df, f"{scratch}/out", dialect_name)
    back = read_csv(spark, f"{scratch}/out", "i int, v string", dialect_name)
    return {r.i: r.v for r in back.collect()}


def test_plain_dialect_losses(spark, scratch):
    got = _roundtrip(spark, scratch, "plain")
    expected = {}
    for i, v in enumerate(VALUES):
        if v is None:
            expected[i] = None
        else:
            t = v.strip("".join(chr(c) for c in range(0x21)))
            expected[i] = t if t else None
    assert got == expected


def test_strict_dialect_is_lossless_except_backslash_n(spark, scratch):
    got = _roundtrip(spark, scratch, "strict")
    for i, v in enumerate(VALUES):
        assert got[i] == (None if v == "\\N" else v), (i, v, got[i])


def test_plain_file_bytes(spark, scratch):
    df = spark.createDataFrame([("1", "Test")], "id string, value string").coalesce(1)
    write_csv(df, f"{scratch}/check", "plain")
    write_csv(df, f"{scratch}/check", "plain")
    parts = [f for f in os.listdir(f"{scratch}/check") if f.startswith("part-")]
    assert len(parts) == 1
    assert open(f"{scratch}/check/{parts[0]}", "rb").read() == b"1,Test\n"


def test_partition_directory_values(spark, scratch):
    values = [None, "", "A B", "x/y", "k=v", "007"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, h string")
    write_csv(df, f"{scratch}/parts", "plain", partition_by=["h"])
    names = sorted(os.listdir(f"{scratch}/parts"))
    assert "h=__HIVE_DEFAULT_PARTITION__" in names
    assert {"h=A B", "h=x%2Fy", "h=k%3Dv", "h=007"} <= set(names)
    back = read_csv(spark, f"{scratch}/parts", "i int, h string")
    got = {r.i: r.h for r in back.collect()}
    assert got == {0: None, 1: None, 2: "A B", 3: "x/y", 4: "k=v", 5: "007"}


def test_read_export_of_missing_root_is_empty(spark, scratch):
    df = read_export(spark, f"{scratch}/nothing", "a int, State string")
    assert df.count() == 0 and df.columns == ["a", "State"]
