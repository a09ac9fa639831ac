"""The JDBC reader hands one predicate per split to Spark's JDBC source."""

from fanout.sources.jdbc import jdbc_bounds, read_table
from fanout.sources.splits import RangeSplit


class Frame:
    def __init__(self, row):
        self.row = row

    def first(self):
        return self.row


class RecordingReader:
    def __init__(self, row=None):
        self.calls = []
        self.row = row

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append((url, table, predicates, properties))
        return "frame" if self.row is None else Frame(self.row)


class StubSession:
    def __init__(self, row=None, context=None):
        self.read = RecordingReader(row)
        self.sparkContext = context


def test_split_read_passes_predicates_and_keeps_caller_properties(spark):
    session = StubSession(context=spark.sparkContext)
    props = {"user": "u", "driver": "org.example.Driver"}
    # Placeholder connection details, made up for the test.
    assert read_table(session, "jdbc:example://db/shop", "restaurants", props,
                      split=RangeSplit("res_id", 0, 100, 4)) == "frame"
    url, table, predicates, properties = session.read.calls[0]
    assert (url, table) == ("jdbc:example://db/shop", "restaurants")
    assert predicates == RangeSplit("res_id", 0, 100, 4).predicates('"res_id"')
    assert properties == {"user": "u", "driver": "org.example.Driver", "fetchsize": "10000"}
    assert props == {"user": "u", "driver": "org.example.Driver"}


def test_unsplit_read_is_one_task():
    session = StubSession()
    read_table(session, "jdbc:example://db/shop", "restaurants", {"fetchsize": "500"})
    assert session.read.calls[0][2] is None
    assert session.read.calls[0][3] == {"fetchsize": "500"}


def test_bounds_are_computed_in_the_database(spark):
    session = StubSession(row={"lo": 18_000_000, "hi": 18_069_999}, context=spark.sparkContext)
    split = jdbc_bounds(session, "jdbc:example://db/shop", "restaurants", "res_id", {}, 8)
    assert (split.lower, split.upper, split.parts) == (18_000_000, 18_070_000, 8)
    query = session.read.calls[0][1]
    assert query.startswith('(SELECT MIN("res_id") AS lo, MAX("res_id") AS hi FROM restaurants)')
    empty = jdbc_bounds(StubSession(row={"lo": None, "hi": None}, context=spark.sparkContext), "jdbc:example:t", "t", "c", {}, 8)
    assert empty.predicates() == ["1 = 1"]


def test_split_columns_are_quoted_for_the_database(spark):
    for url, start in (("jdbc:mysql://db/shop", "`res_id` < 25"), ("jdbc:postgresql://db/shop", '"res_id" < 25')):
        session = StubSession(context=spark.sparkContext)
        read_table(session, url, "restaurants", {}, split=RangeSplit("res_id", 0, 100, 4))
        assert session.read.calls[0][2][0].startswith(start)
