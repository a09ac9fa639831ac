"""Shape a table: keep and rename columns, append derived ones, filter by value."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep the named columns in the given order, renaming them if a mapping is given.

    Unlike chained ``withColumnRenamed`` (which ignores a missing column and
    allows clashes), a missing source column is an error, and two targets equal
    up to letter case are rejected. It is one ``select``, so it collapses into
    the scan's projection and prunes the read schema.
    """
    pairs = list(columns.items()) if isinstance(columns, Mapping) else [(c, c) for c in columns]
    available = set(df.columns)
    missing = [src for src, _ in pairs if src not in available]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    folded: dict[str, str] = {}
    for _, target in pairs:
        key = target.lower()
        if key in folded:
            raise ValueError(f"output columns {folded[key]!r} and {target!r} clash")
        folded[key] = target
    return df.select(*[F.col(f"`{src}`").alias(target) for src, target in pairs])


def derive(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append computed columns after the existing ones."""
    clash = [name for name in columns if name in df.columns]
    if clash:
        raise ValueError(f"derived columns already exist: {clash}")
    return df.withColumns(dict(columns))


def keep_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Rows whose column equals one of ``values`` exactly; null never matches.

    On a file or JDBC source the ``IN`` list reaches the scan as a pushed filter.
    """
    return df.filter(F.col(column).isin(list(values)))


def keep_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose column equals ``value``."""
    return df.filter(F.col(column) == F.lit(value))


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of the columns, unordered (partial then final aggregate)."""
    return df.select(*columns).distinct()


def count_by(df: DataFrame, *columns: str, name: str = "n_rows") -> DataFrame:
    """Row count per key, duplicates counted; partial aggregation absorbs hot keys."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))
