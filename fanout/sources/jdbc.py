"""Read a database table over JDBC, whole, optionally as parallel range splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fanout.sources.splits import RangeSplit


def quoted_name(spark: SparkSession, url: str, column: str) -> str:
    """A column name quoted as the database of ``url`` expects; makes no connection."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               split: RangeSplit | None = None, fetch_size: int | None = 10_000) -> DataFrame:
    """The whole table as one DataFrame: one task, or one task per range split.

    Credentials and the driver class come in ``properties`` from the caller;
    the driver jar is a deployment setting. Column pruning and filters on
    source columns reach the database as the query's select list and
    ``WHERE`` clause. Keep case-sensitive matching (such as city rules) in
    Spark: a database collation may compare case-insensitively. Split reads
    use one connection each, so they form one snapshot only while the table
    does not change; read a replica or a frozen copy when it might. Like any
    DataFrame, the result is read again by each action, so export it with a
    single write (as ``run_export`` does).
    """
    props = dict(properties)
    if fetch_size:
        props.setdefault("fetchsize", str(fetch_size))
    if split is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, predicates=split.predicates(quoted_name(spark, url, split.column)), properties=props)


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str],
                parts: int) -> RangeSplit:
    """A range split whose bounds the database computes: one ``min``/``max`` query.

    The aggregate runs inside the database as a subquery, so only one row
    crosses the connection; an empty or all-null column gives one split.
    """
    name = quoted_name(spark, url, column)
    bounds = f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) fanout_bounds"
    row = spark.read.jdbc(url, bounds, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return RangeSplit(column, 0, 0, 1)
    return RangeSplit(column, int(row["lo"]), int(row["hi"]) + 1, parts)
