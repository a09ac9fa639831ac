"""Range splits read every row exactly once, whatever the bounds and the number of parts."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fanout.sources.splits import RangeSplit, read_split


@settings(max_examples=12, deadline=None)
@given(lower=st.integers(-50, 50), width=st.integers(0, 200), parts=st.integers(1, 9))
def test_split_covers_every_row_once(spark, lower, width, parts):
    rows = [(None,), (-1000,), (0,), (7,), (7,), (99,), (10**12,)] + [(i,) for i in range(-5, 120, 13)]
    df = spark.createDataFrame(rows, "res_id bigint")
    split = RangeSplit("res_id", lower, lower + width, parts)
    got = sorted(read_split(df, split).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    expected = sorted(df.collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert got == expected


def test_predicates_follow_the_stride():
    assert RangeSplit("id", 0, 100, 4).predicates() == [
        "`id` < 25 OR `id` IS NULL", "`id` >= 25 AND `id` < 50", "`id` >= 50 AND `id` < 75", "`id` >= 75"]
    assert RangeSplit("id", 0, 2, 8).predicates() == ["`id` < 1 OR `id` IS NULL", "`id` >= 1"]
    assert RangeSplit("id", 5, 5, 3).predicates() == ["1 = 1"]


def test_all_splits_come_from_one_scan(spark, tables_root):
    from fanout.sources.tables import table
    df = read_split(table(spark, f"{tables_root}/sf0.001", "restaurants"), RangeSplit("res_id", 0, 100, 8))
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_spanning_split_follows_the_data(spark):
    df = spark.createDataFrame([(None,), (100,), (180,), (260,)], "res_id bigint")
    split = RangeSplit.spanning(df, "res_id", 4)
    assert (split.lower, split.upper, split.parts) == (100, 261, 4)
    assert len(split.predicates()) == 4
    assert sorted(read_split(df, split).collect(), key=str) == sorted(df.collect(), key=str)
    empty = spark.createDataFrame([(None,)], "res_id bigint")
    assert RangeSplit.spanning(empty, "res_id", 4).predicates() == ["1 = 1"]
