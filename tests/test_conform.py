"""Keeping, renaming and deriving columns, and the guards around them."""

import pytest
from pyspark.sql import functions as F

from fanout.operators.conform import conform, count_by, derive, distinct_keys, keep_equal, keep_in


@pytest.fixture
def df(spark):
    return spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (2, None, "y")], "id int, name string, city string")


def test_keep_and_rename_in_order(df):
    out = conform(df, {"city": "City", "id": "ID"})
    assert out.columns == ["City", "ID"]
    assert sorted(tuple(r) for r in out.collect()) == [("x", 1), ("y", 2), ("y", 2)]


def test_swap_of_two_names(df):
    out = conform(df, {"name": "city", "city": "name"})
    assert out.columns == ["city", "name"]
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([("a", "x"), (None, "y"), (None, "y")], key=str)


def test_missing_column_is_an_error(df):
    with pytest.raises(ValueError, match="not in the table"):
        conform(df, ["id", "nope"])


def test_targets_equal_up_to_case_are_rejected(df):
    with pytest.raises(ValueError, match="clash"):
        conform(df, {"id": "Name", "name": "name"})


def test_derive_appends_and_refuses_clashes(df):
    out = derive(df, {"upper": F.upper("city")})
    assert out.columns == ["id", "name", "city", "upper"]
    with pytest.raises(ValueError):
        derive(df, {"city": F.lit(1)})


def test_filters_and_keys(df):
    assert keep_in(df, "name", ["a", None]).count() == 1
    assert keep_equal(df, "id", 2).count() == 2
    assert sorted(r.id for r in distinct_keys(df, "id").collect()) == [1, 2]
    assert {r.id: r.n_rows for r in count_by(df, "id").collect()} == {1: 1, 2: 2}
