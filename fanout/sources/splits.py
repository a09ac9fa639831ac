"""Read a table as parallel range splits of one numeric column.

The splits follow Spark's JDBC partitioning: the bounds only set the stride,
the first split also takes nulls and everything below, and the last split
takes everything above, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeSplit:
    column: str
    lower: int
    upper: int
    parts: int

    def __post_init__(self) -> None:
        if self.parts < 1:
            raise ValueError("parts must be at least 1")
        if self.upper < self.lower:
            raise ValueError("upper bound is below lower bound")

    @classmethod
    def spanning(cls, df: DataFrame, column: str, parts: int) -> "RangeSplit":
        """Bounds taken from the column's min and max: one aggregate over one column.

        On JDBC this is a single ``SELECT min, max`` in the database. An empty
        or all-null column gives a one-part split.
        """
        row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
        if row is None or row["lo"] is None:
            return cls(column, 0, 0, 1)
        return cls(column, int(row["lo"]), int(row["hi"]) + 1, parts)

    def boundaries(self) -> list[int]:
        """Inner cut points; at most ``upper - lower`` splits are made, as Spark does."""
        parts = min(self.parts, max(1, self.upper - self.lower))
        if parts == 1:
            return []
        stride = self.upper // parts - self.lower // parts
        return [self.lower + i * stride for i in range(1, parts)]

    def number(self) -> Column:
        """The number of the split that a row belongs to, from 0."""
        return sum((F.coalesce((F.col(self.column) >= cut).cast("int"), F.lit(0)) for cut in self.boundaries()), F.lit(0))

    def predicates(self, quoted: str | None = None) -> list[str]:
        """One SQL ``WHERE`` condition per split; together they cover every row once.

        ``quoted`` is the column's name as the database quotes it; by default it
        is quoted for Spark.
        """
        col = quoted or f"`{self.column}`"
        cuts = self.boundaries()
        if not cuts:
            return ["1 = 1"]
        preds = [f"{col} < {cuts[0]} OR {col} IS NULL"]
        preds += [f"{col} >= {lo} AND {col} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
        preds.append(f"{col} >= {cuts[-1]}")
        return preds


def read_split(df: DataFrame, split: RangeSplit) -> DataFrame:
    """The rows of ``df``, read in one scan and dealt out by the split they belong to.

    A split that is much larger than the others is spread over several tasks.
    For JDBC sources use :func:`fanout.sources.jdbc.read_table`, where each split
    is a query of its own.
    """
    dealt = df.withColumn("_split", split.number())
    return dealt.hint("rebalance", "_split").drop("_split")
