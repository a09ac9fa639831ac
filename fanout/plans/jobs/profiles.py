"""Profiles of the restaurant table that guide rules and guard an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanout.functions.rules import BUILTIN_STATE_RULES
from fanout.functions.slug import slug
from fanout.operators.conform import count_by
from fanout.operators.profile import (
    carriers_per_item, csv_losses, near_misses, repeated_rows, slug_guard as slug_guard_of, unmapped_values
)
from fanout.plans import sql
from fanout.plans.jobs.common import mapped_restaurants, PRELUDE, RESTAURANTS
from fanout.plans.restaurants import EXPORT_COLUMNS, FILE_COLUMNS, KEY, RESTAURANT_COLUMNS
from fanout.sources.tables import table

_ROW_NO_STATE = ", ".join(c for c in EXPORT_COLUMNS if c not in ("State", "Restaurant_ID"))

UNMAPPED_CITY_REPORT_SQL = (
    f"{PRELUDE} SELECT City AS city, count(*) AS n_rows, count(DISTINCT Restaurant_ID) AS n_restaurants "
    "FROM mapped WHERE State = 'Unknown' GROUP BY City")


def unmapped_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City values no built-in rule matches, with rows and distinct restaurants each."""
    return unmapped_values(table(spark, tables_dir, RESTAURANTS), "city", BUILTIN_STATE_RULES, "res_id")


_FOLD = "lower(regexp_replace({c}, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g'))"

CITY_NEAR_MISSES_SQL = (
    f"WITH {sql.builtin_rules_cte()}, "
    "first AS (SELECT city, arg_min(state, priority) AS state, min(priority) AS p FROM builtin_rules GROUP BY city), "
    f"folded AS (SELECT {_FOLD.format(c='city')} AS f, arg_min(city, p) AS rule_city, arg_min(state, p) AS state "
    "FROM first GROUP BY 1), "
    "c AS (SELECT city, count(*) AS n_rows FROM restaurants WHERE city IS NOT NULL "
    "AND city NOT IN (SELECT city FROM builtin_rules) GROUP BY city) "
    f"SELECT c.city, folded.rule_city, folded.state, c.n_rows FROM c JOIN folded ON {_FOLD.format(c='c.city')} = folded.f")


def city_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmapped city spellings equal to a rule city up to letter case and surrounding white space."""
    return near_misses(table(spark, tables_dir, RESTAURANTS), "city", BUILTIN_STATE_RULES)


SLUG_GUARD_SQL = (
    "WITH k AS (SELECT DISTINCT city AS key FROM restaurants), "
    f"s AS (SELECT key, {sql.slug_sql('key')} AS slug FROM k), "
    "n AS (SELECT slug, count(*) AS n FROM s WHERE slug IS NOT NULL GROUP BY slug), "
    "p AS (SELECT s.key, s.slug, CASE WHEN s.key IS NULL THEN 'null' WHEN s.slug = '' THEN 'empty' "
    "WHEN starts_with(s.slug, '_') OR starts_with(s.slug, '.') THEN 'hidden' "
    "WHEN regexp_matches(s.slug, '[\\x00-\\x1F\\x7F\"#%''*/:=?\\\\\\[\\]^{}]') THEN 'escape' "
    "WHEN n.n > 1 THEN 'collision' END AS problem FROM s LEFT JOIN n ON s.slug = n.slug) "
    "SELECT * FROM p WHERE problem IS NOT NULL")


def slug_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City values whose directory slug is unsafe or shared with another value."""
    return slug_guard_of(table(spark, tables_dir, RESTAURANTS), "city")


DISTINCT_STATES_SQL = f"{PRELUDE} SELECT State, {sql.slug_sql('State')} AS slug, count(*) AS n_rows FROM mapped GROUP BY State"


def distinct_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States present after mapping, with their directory slug and row count."""
    return count_by(mapped_restaurants(spark, tables_dir).select(KEY), KEY).select(
        KEY, slug(KEY).alias("slug"), "n_rows")


DUPLICATE_LISTINGS_SQL = (
    f"{PRELUDE}, r AS (SELECT State, Restaurant_ID, {_ROW_NO_STATE}, count(*) AS n FROM mapped GROUP BY ALL), "
    "i AS (SELECT State, Restaurant_ID, sum(n) AS rows, count(*) AS versions FROM r GROUP BY ALL) "
    "SELECT State, sum(rows) AS n_rows, sum(versions) AS n_distinct_rows, sum(rows) - sum(versions) AS n_repeated_rows, "
    "count(*) FILTER (WHERE Restaurant_ID IS NOT NULL AND versions > 1) AS n_ids_with_versions FROM i GROUP BY State")


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: exported rows repeating another exactly, and ids exported with several rows.

    The export keeps every row as the source holds it; this shows what that
    means per state before anyone decides to de-duplicate upstream.
    """
    return repeated_rows(mapped_restaurants(spark, tables_dir), KEY, "Restaurant_ID", list(EXPORT_COLUMNS))


PLAIN_CSV_LOSSES_SQL = "WITH " + ", ".join(
    f"{c}_l AS (SELECT '{c}' AS \"column\", 'edge_space' AS kind, count(*) AS n_rows FROM restaurants "
    f"WHERE regexp_matches({c}, '^[\\x00-\\x20]|[\\x00-\\x20]$') "
    f"UNION ALL SELECT '{c}', 'empty', count(*) FROM restaurants WHERE {c} = '')"
    for c in ("name", "establishment", "address", "locality", "cuisines", "timings", "rating_text")) + (
    ", city_l AS (SELECT 'city' AS \"column\", 'empty' AS kind, count(*) AS n_rows FROM restaurants WHERE city = '') "
    "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT * FROM {c}_l" for c in ("name", "establishment", "address", "locality", "cuisines",
                                          "timings", "rating_text", "city")) + ") WHERE n_rows > 0")


def plain_csv_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant column and kind, values a plain-CSV export will not read back unchanged."""
    src = table(spark, tables_dir, RESTAURANTS)
    file_sources = [src_name for src_name, out in RESTAURANT_COLUMNS.items() if out in FILE_COLUMNS]
    return csv_losses(src, file_sources, ["city"])


CUISINES_BY_STATE_SQL = (
    f"{PRELUDE}, i AS (SELECT State, Restaurant_ID, regexp_replace(unnest(string_split(Cuisines, ',')), "
    "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS cuisine FROM mapped WHERE Restaurant_ID IS NOT NULL) "
    "SELECT State, cuisine, count(DISTINCT Restaurant_ID) AS n_restaurants FROM i WHERE cuisine <> '' GROUP BY ALL")


def cuisines_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct restaurants that serve each cuisine in each state."""
    found = carriers_per_item(mapped_restaurants(spark, tables_dir), KEY, "Cuisines", "Restaurant_ID")
    return found.withColumnsRenamed({"item": "cuisine", "n_carriers": "n_restaurants"})
