"""What a table says about its rules: labels for values that none covers, misspellings, and what a new rule table changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanout.functions.text import trim_edges
from fanout.operators.lookup import map_by_table

MAX_EDITS = 2


def label_proposals(df: DataFrame, value: str, label: str, link: str, unlabelled: str) -> DataFrame:
    """Labels for values that have none, from labelled rows that share a ``link`` number with them.

    One row per such value and label: ``n_rows`` with that value, and ``n_support``
    rows with that label and any of the value's numbers, each row once. Null and
    empty values get no proposal. The table is first reduced to one row per
    value, label and number, so neither a frequent value nor a frequent number
    multiplies rows.
    """
    counts = df.groupBy(F.col(value).alias("value"), F.col(label).alias("label"), F.col(link).alias("link")).agg(F.count("*").alias("n"))
    without = counts.filter((F.col("label") == unlabelled) & (F.col("value") != ""))
    sizes = without.groupBy("value").agg(F.sum("n").alias("n_rows"))
    evidence = (counts.filter((F.col("label") != unlabelled) & F.col("link").isNotNull())
                .groupBy("link", "label").agg(F.sum("n").alias("n_support")))
    return (without.select("value", "link").join(evidence, "link")
            .groupBy("value", "label").agg(F.sum("n_support").alias("n_support")).join(sizes, "value")
            .select(F.col("value").alias(value), F.col("label").alias(label), "n_rows", "n_support"))


def _deletions(text: Column, edits: int) -> Column:
    """The text and all texts that are left when up to ``edits`` of its characters go."""
    found = F.array(text)
    for _ in range(edits):
        shorter = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))), lambda i: F.concat(
            F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, shorter))))
    return found


def misspellings(values: DataFrame, known: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of a ``value`` and a ``known`` text that are 1 to ``max_edits`` single-character edits apart.

    Texts are compared without edge characters at or below U+0020 and without
    case; ones then empty, and values then equal to a known text, are left out. Two texts so
    close have a text in common once each has lost up to ``max_edits`` characters,
    so an equijoin on those finds all pairs without comparing each with each.
    Edits are then counted exactly. Returns ``value, known, edits``. Known texts
    should be names: one of n characters has about n * n / 2 keys. Values longer
    than any of them could match are skipped.
    """
    value, known = (df.select(F.col(df.columns[0]).alias(name)).distinct().withColumn(f"{name}_text", F.lower(trim_edges(name)))
                    .filter(F.col(f"{name}_text") != "") for df, name in ((values, "value"), (known, "known")))
    longest = (known.agg(F.max(F.char_length("known_text"))).first()[0] or 0) + max_edits
    value = value.filter(F.char_length("value_text") <= longest).join(known, value.value_text == known.known_text, "left_anti")
    keys = lambda df, name: df.withColumn("key", F.explode(_deletions(F.col(f"{name}_text"), max_edits)))
    pairs = keys(value, "value").join(keys(known, "known"), "key").drop("key").distinct()
    return (pairs.withColumn("edits", F.levenshtein("value_text", "known_text"))
            .filter(F.col("edits").between(1, max_edits)).select("value", "known", "edits"))


def changed_labels(df: DataFrame, value: str, old: Column, rules: DataFrame, default: str) -> DataFrame:
    """Values whose label differs between an expression and a rule table: value, old_state, new_state, n_rows."""
    counts = df.groupBy(F.col(value).alias(value)).agg(F.count("*").alias("n_rows"))
    return map_by_table(counts.withColumn("old_state", old), value, rules, "new_state", default).filter("old_state <> new_state")
