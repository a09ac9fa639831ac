"""Rules held as a table: lookups, classification by join, and rule diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.functions.literals import literal_table
from fanout.functions.rules import DEFAULT_LABEL, RuleSet, rule_rows

RULES_SCHEMA = "priority int, city string, state string"


def rules_frame(spark: SparkSession, rules: RuleSet, step: int = 1) -> DataFrame:
    """A code-form rule set as a ``(priority, city, state)`` table, one row per city."""
    return literal_table(spark, rule_rows(rules, step), RULES_SCHEMA)


def rule_lookup(rules: DataFrame, key: str = "city", label: str = "state",
                priority: str = "priority") -> DataFrame:
    """One row per distinct non-null key: the deciding rule and whether rules conflict.

    Columns: key, label, priority (lowest among the key's rules), rules_for_city,
    is_conflicting (more than one distinct label among those rules).
    """
    return (rules.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min_by(label, priority).alias(label),
                 F.min(priority).alias(priority),
                 F.count(F.lit(1)).alias("rules_for_city"),
                 (F.count_distinct(label) > 1).alias("is_conflicting")))


def map_by_table(df: DataFrame, column: str, rules: DataFrame, output: str,
                 default: str = DEFAULT_LABEL, key: str = "city", label: str = "state",
                 priority: str = "priority") -> DataFrame:
    """Append ``output``: the label of the lowest-priority rule whose key equals ``column``.

    Rules are reduced to one row per key first, so a key listed several times
    never multiplies rows; rules with a null key match nothing. Spark broadcasts
    the lookup while its bytes are under ``spark.sql.autoBroadcastJoinThreshold``. Row count and order of columns are
    kept; ``output`` comes last.
    """
    lookup = (rules.filter(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_rule_key"))
              .agg(F.min_by(label, priority).alias("_rule_label")))
    joined = df.join(lookup, F.col(column) == F.col("_rule_key"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         F.coalesce(F.col("_rule_label"), F.lit(default)).alias(output))


def rule_shadowing(rules: DataFrame, key: str = "city", label: str = "state",
                   priority: str = "priority") -> DataFrame:
    """Rules that can never decide: null key, or a lower-priority rule has the same key.

    Columns: priority, city, state, shadowed_by (the deciding priority, null for
    a null key), same_state (whether the deciding rule gives the same label).
    """
    deciding = (rules.filter(F.col(key).isNotNull())
                .groupBy(F.col(key).alias("_k"))
                .agg(F.min(priority).alias("shadowed_by"),
                     F.min_by(label, priority).alias("_deciding_label")))
    joined = rules.join(deciding, F.col(key) == F.col("_k"), "left")
    dead = joined.filter(F.col(key).isNull() | (F.col(priority) > F.col("shadowed_by")))
    return dead.select(
        F.col(priority).alias("priority"), F.col(key).alias("city"), F.col(label).alias("state"),
        F.col("shadowed_by"),
        F.when(F.col(key).isNull(), F.lit(None).cast("boolean"))
         .otherwise(F.col(label) == F.col("_deciding_label")).alias("same_state"))


def rule_hits(df: DataFrame, column: str, rules: DataFrame, key: str = "city",
              label: str = "state", priority: str = "priority") -> DataFrame:
    """Rows each rule decides, plus one all-null row for rows no rule decides.

    The large table is read once and first reduced to one count per distinct
    value (partial aggregation absorbs hot values), so only that small result
    meets the rules.
    """
    per_value = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    lookup = (rules.filter(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_rule_key"))
              .agg(F.min(priority).alias("_p")))
    decided = (per_value.join(lookup, F.col("_v") == F.col("_rule_key"), "left")
               .groupBy("_p").agg(F.sum("_n").alias("_hits")))
    listed = rules.select(F.col(priority).cast("int").alias("priority"), F.col(key).alias("city"), F.col(label).alias("state"))
    none = literal_table(df.sparkSession, [(None, None, None)], RULES_SCHEMA)  # stands for rows that no rule decides
    return (listed.unionByName(none).join(decided, F.col("priority").eqNullSafe(F.col("_p")), "left")
            .select("priority", "city", "state", F.coalesce(F.col("_hits"), F.lit(0)).cast("bigint").alias("hits")))
