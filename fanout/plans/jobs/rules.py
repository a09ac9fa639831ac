"""Jobs over the rule table: classification by join, lookup, dead rules and hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.functions.mapping import map_values
from fanout.functions.rules import DEFAULT_LABEL
from fanout.operators.lookup import (
    map_by_table, rule_hits as rule_hits_of, rule_lookup as rule_lookup_of, rule_shadowing as
    rule_shadowing_of
)
from fanout.operators.proposals import changed_labels, label_proposals, misspellings
from fanout.plans.jobs.common import CUSTOM_PRELUDE, PRELUDE, RESTAURANTS, STATE_RULES
from fanout.plans.restaurants import KEY
from fanout.sources.tables import table

VALUE_MAP_LOOKUP_SQL = f"{CUSTOM_PRELUDE} SELECT Restaurant_ID, City, State FROM mapped"


def value_map_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each restaurant's city by the rule table (lowest priority wins), rows kept once."""
    src = table(spark, tables_dir, RESTAURANTS).select(F.col("res_id").alias("Restaurant_ID"),
                                                       F.col("city").alias("City"))
    return map_by_table(src, "City", table(spark, tables_dir, STATE_RULES), KEY)


RULE_LOOKUP_SQL = (
    "SELECT city, arg_min(state, priority) AS state, min(priority) AS priority, count(*) AS rules_for_city, "
    "count(DISTINCT state) > 1 AS is_conflicting FROM state_rules WHERE city IS NOT NULL GROUP BY city")


def rule_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table as one row per city text: deciding rule, rule count, conflict flag."""
    return rule_lookup_of(table(spark, tables_dir, STATE_RULES)).select(
        "city", "state", "priority", "rules_for_city", "is_conflicting")


RULE_SHADOWING_SQL = (
    "WITH d AS (SELECT city, min(priority) AS p, arg_min(state, priority) AS s FROM state_rules "
    "WHERE city IS NOT NULL GROUP BY city) "
    "SELECT r.priority, r.city, r.state, d.p AS shadowed_by, "
    "CASE WHEN r.city IS NULL THEN NULL ELSE r.state = d.s END AS same_state "
    "FROM state_rules r LEFT JOIN d ON r.city = d.city WHERE r.city IS NULL OR r.priority > d.p")


def rule_shadowing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that can never decide a row: null city, or shadowed by a lower priority."""
    return rule_shadowing_of(table(spark, tables_dir, STATE_RULES))


RULE_HITS_SQL = (
    "WITH d AS (SELECT city, min(priority) AS p FROM state_rules WHERE city IS NOT NULL GROUP BY city), "
    "h AS (SELECT d.p, count(*) AS n FROM restaurants r LEFT JOIN d ON r.city = d.city GROUP BY d.p) "
    "SELECT s.priority, s.city, s.state, coalesce(h.n, 0) AS hits FROM state_rules s LEFT JOIN h ON s.priority = h.p "
    "UNION ALL SELECT NULL, NULL, NULL, coalesce((SELECT n FROM h WHERE p IS NULL), 0)")


def rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each rule of the rule table decides, and one row for rows no rule decides."""
    return rule_hits_of(table(spark, tables_dir, RESTAURANTS), "city", table(spark, tables_dir, STATE_RULES))


_MAPPED_CITIES = f"{PRELUDE}, c AS (SELECT r.city, r.city_id, coalesce(b.state, 'Unknown') AS state FROM restaurants r LEFT JOIN (" \
    "SELECT city, arg_min(state, priority) AS state FROM builtin_rules GROUP BY city) b ON r.city = b.city)"

RULE_PROPOSALS_SQL = (
    f"{_MAPPED_CITIES}, u AS (SELECT DISTINCT city, city_id FROM c WHERE state = 'Unknown' AND city <> '' AND city_id IS NOT NULL) "
    "SELECT u.city, c.state, (SELECT count(*) FROM restaurants r WHERE r.city = u.city) AS n_rows, count(*) AS n_support "
    "FROM u JOIN c ON u.city_id = c.city_id WHERE c.state <> 'Unknown' GROUP BY u.city, c.state")


def rule_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States for cities that no built-in rule covers, from restaurants with the same city number."""
    rows = table(spark, tables_dir, RESTAURANTS).select("city", "city_id", map_values("city").alias("state"))
    return label_proposals(rows, "city", "state", "city_id", DEFAULT_LABEL)


_FOLDED = "lower(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"

CITY_MISSPELLINGS_SQL = (
    f"WITH c AS (SELECT city, count(*) AS n_rows, {_FOLDED.format(c='city')} AS t FROM restaurants WHERE city IS NOT NULL "
    "AND city NOT IN (SELECT city FROM state_rules WHERE city IS NOT NULL) GROUP BY city), "
    f"r AS (SELECT city AS rule_city, arg_min(state, priority) AS state, {_FOLDED.format(c='city')} AS t FROM state_rules "
    "WHERE city IS NOT NULL GROUP BY city), "
    "p AS (SELECT * EXCLUDE (t), regexp_replace(c.t, '[^\\x00-\\x7F]', chr(1), 'g') AS a, r.t AS b FROM c, r "
    "WHERE c.t <> '' AND r.t <> '' AND c.t NOT IN (SELECT t FROM r)) "  # levenshtein counts bytes here, and rule cities are ASCII
    "SELECT city, rule_city, state, levenshtein(a, b) AS edits, n_rows FROM p WHERE edits BETWEEN 1 AND 2")


def city_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities without a rule that are one or two letters off a city that has one, with that rule's state."""
    rules = rule_lookup_of(table(spark, tables_dir, STATE_RULES))
    counts = (table(spark, tables_dir, RESTAURANTS).filter("city IS NOT NULL").groupBy("city").agg(F.count("*").alias("n_rows"))
              .join(rules.select("city"), "city", "left_anti"))
    pairs = misspellings(counts.select("city"), rules.select("city")).withColumnsRenamed({"value": "city", "known": "rule_city"})
    return (pairs.join(counts, "city").join(rules.select(F.col("city").alias("rule_city"), "state"), "rule_city")
            .select("city", "rule_city", "state", "edits", "n_rows"))


RULE_CHANGE_IMPACT_SQL = (
    f"{_MAPPED_CITIES}, t AS (SELECT city, arg_min(state, priority) AS state FROM state_rules WHERE city IS NOT NULL GROUP BY city) "
    "SELECT c.city, c.state AS old_state, coalesce(t.state, 'Unknown') AS new_state, count(*) AS n_rows FROM c LEFT JOIN t ON c.city = t.city "
    "GROUP BY ALL HAVING old_state <> new_state")


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose state would change if the export took the rule table instead of the built-in rules."""
    changed = changed_labels(table(spark, tables_dir, RESTAURANTS), "city", map_values("city"), table(spark, tables_dir, STATE_RULES), DEFAULT_LABEL)
    return changed.select("city", "old_state", "new_state", "n_rows")
