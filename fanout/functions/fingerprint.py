"""Row fingerprints for comparing multisets of rows without shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hashes(columns: Sequence[str | Column]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row, null-aware and order-aware.

    ``xxhash64`` skips null inputs, so each value is preceded by its null flag;
    (``a``, null) and (null, ``a``) then hash differently. Two different seed
    prefixes give a 128-bit fingerprint.
    """
    parts: list[Column] = []
    for column in columns:
        c = F.col(column) if isinstance(column, str) else column
        parts.extend([c.isNull(), c])
    return F.xxhash64(F.lit("fanout-a"), *parts), F.xxhash64(F.lit("fanout-b"), *parts)


def multiset_fingerprint(columns: Sequence[str | Column], prefix: str = "") -> list[Column]:
    """Aggregates that identify a multiset of rows: row count and two hash sums.

    Sums are exact ``decimal(38,0)`` so they never overflow under ANSI mode, and
    they combine in any order, so partial aggregation does the work map-side
    and only one small row per group is shuffled. Two different multisets agree
    on all three only by a 128-bit hash coincidence.
    """
    h1, h2 = row_hashes(columns)
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.sum(h1.cast("decimal(38,0)")).alias(f"{prefix}h1"),
        F.sum(h2.cast("decimal(38,0)")).alias(f"{prefix}h2"),
    ]
