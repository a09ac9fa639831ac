"""Predicates and normalisations for text values that cross a CSV boundary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's CSV writer (ignoreLeading/TrailingWhiteSpace) trims every character at
# or below U+0020 from both ends of a value; \z anchors at the true end of input.
_EDGE_CONTROL = r"^[\x00-\x20]|[\x00-\x20]\z"
_EDGE_CONTROL_RUN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_EDGE_WHITESPACE_RUN = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z"


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def has_edge_control(column: str | Column) -> Column:
    """True when a non-null value starts or ends with a character at or below U+0020."""
    return _c(column).rlike(_EDGE_CONTROL)


def trim_edges(column: str | Column) -> Column:
    """The value without characters at or below U+0020 at its edges."""
    return F.regexp_replace(_c(column), _EDGE_CONTROL_RUN, "")


def plain_csv_readback(column: str | Column) -> Column:
    """The value a plain-dialect CSV field reads back as: edges trimmed, empty to null."""
    trimmed = trim_edges(column)
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def partition_readback(column: str | Column) -> Column:
    """The value a partition directory reads back as: empty string becomes null."""
    c = _c(column)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def fold_case_and_space(column: str | Column) -> Column:
    """Lower-case a value after removing surrounding spaces, tabs and line breaks."""
    return F.lower(F.regexp_replace(_c(column), _EDGE_WHITESPACE_RUN, ""))


def decoded_path(column: str | Column) -> Column:
    """A path or partition value without its %XX escapes (a plus sign stands for itself)."""
    return F.url_decode(F.replace(_c(column), F.lit("+"), F.lit("%2B")))
