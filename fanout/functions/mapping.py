"""Recode a column to a label by ordered exact-match rules, as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fanout.functions.rules import BUILTIN_STATE_RULES, DEFAULT_LABEL, RuleSet, first_match, validate


def map_values(column: str | Column, rules: RuleSet = BUILTIN_STATE_RULES,
               default: str = DEFAULT_LABEL) -> Column:
    """Label of the first rule whose value list holds ``column`` exactly, else ``default``.

    Matching is exact: case-sensitive and untrimmed; null and unlisted values
    get ``default``. The rules are resolved on the driver (they are code-sized
    literals) into disjoint value sets, one ``isin`` branch per label, so the
    result equals the ordered ``when`` chain while Catalyst can turn each large
    list into a hash-set lookup. One membership test over all listed values
    guards the branches, so an unlisted value costs a single hash lookup
    instead of a comparison with every literal. The expression stays JVM-side
    and codegen'd.
    """
    validate(rules)
    c = F.col(column) if isinstance(column, str) else column
    by_label: dict[str, list[str]] = {}
    for value, label in first_match(rules).items():
        by_label.setdefault(label, []).append(value)
    if not by_label:
        return F.lit(default)
    expr = None
    for label, values in by_label.items():
        cond = c.isin(values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    listed = [value for values in by_label.values() for value in values]
    return F.when(c.isin(listed), expr.otherwise(F.lit(default))).otherwise(F.lit(default))


def map_values_ordered(column: str | Column, rules: RuleSet = BUILTIN_STATE_RULES,
                       default: str = DEFAULT_LABEL) -> Column:
    """The literal first-match ``when`` chain, one branch per rule in order.

    Kept as the readable definition of rule semantics; :func:`map_values`
    must always agree with it.
    """
    validate(rules)
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for label, values in rules:
        cond = c.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
