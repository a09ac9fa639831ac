"""Building blocks for the DuckDB statements that state what the restaurant jobs return.

The statements live beside each job in :mod:`fanout.plans.jobs`;
these helpers spell out the shared parts once: the built-in rules as a
``VALUES`` table, the mapped rows, and what a plain-CSV export reads back as.
"""

from __future__ import annotations

from fanout.functions.rules import BUILTIN_STATE_RULES, rule_rows
from fanout.plans.restaurants import RESTAURANT_COLUMNS


def _literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def builtin_rules_cte() -> str:
    rows = ", ".join(f"({p}, {_literal(c)}, {_literal(s)})" for p, c, s in rule_rows(BUILTIN_STATE_RULES))
    return f"builtin_rules(priority, city, state) AS (VALUES {rows})"


def mapped_cte(source: str = "restaurants", name: str = "mapped", rules: str = "builtin_rules") -> str:
    """Rows of ``source`` conformed and mapped to State by the lowest-priority matching rule."""
    cols = ", ".join(f"s.{src} AS {dst}" for src, dst in RESTAURANT_COLUMNS.items())
    return (f"{name} AS (SELECT {cols}, coalesce(l.state, 'Unknown') AS State FROM {source} s "
            f"LEFT JOIN (SELECT city, arg_min(state, priority) AS state FROM {rules} "
            f"WHERE city IS NOT NULL GROUP BY city) l ON s.city = l.city)")


def plain_readback(column: str) -> str:
    """A file field after a plain-CSV round trip: edge characters <= U+0020 trimmed, '' to null."""
    return f"nullif(regexp_replace({column}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS {column}"


def exported_rows(mapped: str = "mapped") -> str:
    """SELECT over a mapped CTE returning what a plain export of it reads back as."""
    return (f"SELECT Restaurant_ID, {plain_readback('Name')}, {plain_readback('Establishment')}, "
            f"{plain_readback('Address')}, nullif(City, '') AS City, {plain_readback('Locality')}, "
            f"{plain_readback('Cuisines')}, {plain_readback('Timing')}, {plain_readback('Ratings')}, "
            f"State FROM {mapped}")


def slug_sql(column: str) -> str:
    return f"lower(replace({column}, ' ', '_'))"
