"""Directory slugs for fan-out keys, and the checks that make a slug safe to publish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Spark's partition-path writer escapes as %XX (besides U+0000-U+001F
# and U+007F): a slug holding one would not name its own directory.
PATH_ESCAPED_CHARS = "\"#%'*/:=?\\[]^{}"

_ESCAPE_CLASS = "[\\x00-\\x1F\\x7F" + "".join("\\" + ch for ch in PATH_ESCAPED_CHARS) + "]"


def slug(column: str | Column) -> Column:
    """Key lower-cased with each space replaced by ``_``; nothing else changes."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.translate(c, " ", "_"))


def slug_problem(key: str | Column, slug_col: str | Column, n_keys_with_slug: str | Column) -> Column:
    """First problem that stops a publish, or null when the slug is safe.

    ``null`` (key null), ``empty`` (slug empty), ``hidden`` (starts with ``_``
    or ``.``, so readers skip it), ``escape`` (holds a character partition paths
    escape), ``collision`` (more than one distinct key shares the slug).
    """
    k = F.col(key) if isinstance(key, str) else key
    s = F.col(slug_col) if isinstance(slug_col, str) else slug_col
    n = F.col(n_keys_with_slug) if isinstance(n_keys_with_slug, str) else n_keys_with_slug
    return (F.when(k.isNull(), F.lit("null"))
            .when(s == F.lit(""), F.lit("empty"))
            .when(s.startswith("_") | s.startswith("."), F.lit("hidden"))
            .when(s.rlike(_ESCAPE_CLASS), F.lit("escape"))
            .when(n > 1, F.lit("collision")))


def python_slug_problem(value: str | None) -> str | None:
    """Same checks as :func:`slug_problem` for one slug already computed by Spark."""
    if value is None:
        return "null"
    if value == "":
        return "empty"
    if value[0] in "_.":
        return "hidden"
    if any(ord(ch) < 0x20 or ord(ch) == 0x7F or ch in PATH_ESCAPED_CHARS for ch in value):
        return "escape"
    return None
