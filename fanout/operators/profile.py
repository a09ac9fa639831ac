"""Profiles that guide rules and guard exports: unmapped values, near misses,
unsafe slugs, plain-CSV losses, repeated rows and list items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fanout.functions.fingerprint import row_hashes
from fanout.functions.literals import literal_table
from fanout.functions.rules import RuleSet, first_match
from fanout.functions.slug import slug, slug_problem
from fanout.functions.text import fold_case_and_space, has_edge_control, trim_edges


def unmatched(column: str | Column, rules: RuleSet) -> Column:
    """True for values no rule lists exactly (null included).

    Written on the source column rather than on the derived label, so the
    condition reaches the scan as a pushed filter.
    """
    c = F.col(column) if isinstance(column, str) else column
    values = list(first_match(rules))
    return c.isNull() | ~c.isin(values) if values else F.lit(True)


def unmapped_values(df: DataFrame, column: str, rules: RuleSet, id_column: str) -> DataFrame:
    """Values no rule matches, with their row count and distinct non-null ids.

    Null and the empty string are values of their own; nothing is trimmed or
    case-folded.
    """
    return (df.filter(unmatched(column, rules))
            .groupBy(F.col(column).alias(column))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.col(id_column)).alias("n_restaurants")))


def near_misses(df: DataFrame, column: str, rules: RuleSet) -> DataFrame:
    """Unmatched values equal to a rule value after trimming white space and lower-casing.

    The table is reduced to one row per distinct unmatched value first; only
    that result meets the rule values, a code-sized literal table that is safe
    to broadcast. The earliest rule wins among several matching rule values.
    """
    spark: SparkSession = df.sparkSession
    decided = first_match(rules)
    order = {value: i for i, value in enumerate(decided)}
    rows = [(value, label, order[value]) for value, label in decided.items()]
    rule_values = (literal_table(spark, rows, "rule_city string, state string, _order int")
                   .withColumn("_folded", fold_case_and_space("rule_city")))
    best = (rule_values.groupBy("_folded")
            .agg(F.min_by(F.struct("rule_city", "state"), "_order").alias("_r")))
    candidates = (df.filter(F.col(column).isNotNull() & unmatched(column, rules))
                  .groupBy(F.col(column).alias("city")).agg(F.count(F.lit(1)).alias("n_rows"))
                  .withColumn("_folded", fold_case_and_space("city")))
    return (candidates.join(F.broadcast(best), "_folded")
            .select("city", F.col("_r.rule_city").alias("rule_city"), F.col("_r.state").alias("state"),
                    "n_rows"))


def slug_guard(df: DataFrame, key: str) -> DataFrame:
    """Key values whose slug would stop a fan-out publish, with the first problem found.

    Works on the distinct keys only; collisions are counted per slug over
    those. A null key is one value with a null slug.
    """
    keys = df.select(F.col(key).alias("key")).distinct().withColumn("slug", slug("key"))
    sharing = F.count("slug").over(Window.partitionBy("slug"))
    return (keys.withColumn("_n", sharing).select("key", "slug", slug_problem("key", "slug", F.col("_n")).alias("problem"))
            .filter(F.col("problem").isNotNull()))


def csv_losses(df: DataFrame, file_columns: Sequence[str], directory_columns: Sequence[str]) -> DataFrame:
    """Values a plain-CSV export will not read back unchanged, counted per column and kind.

    ``edge_space``: a file value starting or ending with a character at or
    below U+0020 (trimmed by the writer). ``empty``: an empty string, in a
    file or directory column (read back as null). Non-string columns cannot
    lose anything and are skipped. One global aggregate computes every count
    in a single pass; the one-row result is then unpivoted.
    """
    types = dict(df.dtypes)
    checks: list[tuple[str, str, Column]] = []
    for name in file_columns:
        if types.get(name) != "string":
            continue
        checks.append((name, "edge_space", has_edge_control(F.col(name))))
        checks.append((name, "empty", F.col(name) == F.lit("")))
    for name in directory_columns:
        if types.get(name) == "string":
            checks.append((name, "empty", F.col(name) == F.lit("")))
    if not checks:
        return literal_table(df.sparkSession, [], "column string, kind string, n_rows bigint")
    counts = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).cast(StringType()).alias("column"), F.lit(kind).alias("kind"),
                 F.col(f"_{i}").cast("bigint").alias("n_rows"))
        for i, (name, kind, _) in enumerate(checks)]))
    return counts.select(stacked.alias("_r")).select("_r.*").filter(F.col("n_rows") > 0)


def repeated_rows(df: DataFrame, key: str, id_column: str, columns: Sequence[str]) -> DataFrame:
    """Per key: rows, distinct rows, rows repeating another exactly, and ids with several versions.

    Rows are compared on ``columns`` (null equal to null) through 128-bit
    fingerprints, so the shuffles carry hashes and counts, not rows. An id
    has versions when it appears with more than one distinct row under the
    same key; null ids are not counted.
    """
    h1, h2 = row_hashes(columns)
    per_row = (df.select(F.col(key), F.col(id_column).alias("_id"), h1.alias("_h1"), h2.alias("_h2"))
               .groupBy(key, "_id", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")))
    per_id = per_row.groupBy(key, "_id").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return per_id.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_versions").cast("bigint").alias("n_distinct_rows"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("n_repeated_rows"),
        F.count_if(F.col("_id").isNotNull() & (F.col("_versions") > 1)).cast("bigint").alias("n_ids_with_versions"))


def carriers_per_item(df: DataFrame, group: str, items: str, carrier: str) -> DataFrame:
    """Distinct non-null ``carrier`` ids per group and item of a comma-separated list: ``n_carriers``.

    Items lose edge characters at or below U+0020; ones then empty don't count.
    The distinct (group, item, carrier) rows are found first, so a large group is
    counted in parts.
    """
    rows = df.filter(F.col(carrier).isNotNull()).select(group, carrier, F.explode(F.split(items, ",")).alias("item"))
    rows = rows.withColumn("item", trim_edges("item")).filter("item <> ''").distinct()
    return rows.groupBy(group, "item").agg(F.count("*").alias("n_carriers"))
