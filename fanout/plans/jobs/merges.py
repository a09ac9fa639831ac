"""Jobs over successive extracts: merge, withdraw, look at what was set aside, and keep all versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanout.functions.rules import BUILTIN_STATE_RULES
from fanout.operators.history import build_history, extend_history, observations
from fanout.plans import sql
from fanout.plans.jobs.common import export_struct, NEXT_PRELUDE, RESTAURANTS, RESTAURANTS_NEXT
from fanout.plans.restaurants import (
    classify, EXPORT_COLUMNS, merge_restaurants, PARTITION_BY, read_restaurant_export, RESTAURANT_COLUMNS, run_export
)
from fanout.session import fresh_dir
from fanout.sinks.run_record import undo_last_run
from fanout.sources.export_reader import retention
from fanout.sources.tables import table

REGIONAL_EXPORT_MERGE_SQL = (
    f"{NEXT_PRELUDE}, final AS (SELECT * FROM mapped_next UNION ALL SELECT * FROM mapped WHERE Restaurant_ID IS NULL "
    "OR Restaurant_ID NOT IN (SELECT Restaurant_ID FROM mapped_next WHERE Restaurant_ID IS NOT NULL)) "
    f"{sql.exported_rows('final')}")


def regional_export_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export restaurants, then merge the later extract into the same root by restaurant id; return it read back.

    A restaurant's later rows replace its earlier ones, also where it moved to
    another state. States whose rows don't change keep their files.
    """
    root = fresh_dir(spark, "regional_export_merge")
    run_export(table(spark, tables_dir, RESTAURANTS), BUILTIN_STATE_RULES, root)
    merge_restaurants(table(spark, tables_dir, RESTAURANTS_NEXT), BUILTIN_STATE_RULES, root)
    return read_restaurant_export(spark, root)


REGIONAL_EXPORT_UNDO_SQL = f"{NEXT_PRELUDE} {sql.exported_rows('mapped_next')}"


def regional_export_undo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the later extract, then restaurants over it, and withdraw that second run; return the root read back."""
    root = fresh_dir(spark, "regional_export_undo")
    for extract in (RESTAURANTS_NEXT, RESTAURANTS):
        run_export(table(spark, tables_dir, extract), BUILTIN_STATE_RULES, root)
    undo_last_run(spark, root)
    return read_restaurant_export(spark, root)


_SLUG = sql.slug_sql("State")

EXPORT_RETENTION_SQL = (
    f"{NEXT_PRELUDE}, a AS (SELECT {_SLUG} AS slug, count(*) AS n FROM mapped GROUP BY 1), "
    f"b AS (SELECT {_SLUG} AS slug, count(*) AS n FROM mapped_next GROUP BY 1) "
    "SELECT 2 AS run, slug, a.n AS n_rows FROM a JOIN b USING (slug) "
    "UNION ALL SELECT 3, slug, coalesce(b.n, a.n) FROM a LEFT JOIN b USING (slug)")


def export_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export three extracts into one root, then list the state copies set aside, with their rows, files and bytes."""
    root = fresh_dir(spark, "export_retention")
    for extract in (RESTAURANTS, RESTAURANTS_NEXT, RESTAURANTS):
        run_export(table(spark, tables_dir, extract), BUILTIN_STATE_RULES, root)
    return retention(spark, root, export_struct(), PARTITION_BY)


_ROW = ", ".join(EXPORT_COLUMNS)

RESTAURANT_HISTORY_SQL = (
    f"WITH {sql.builtin_rules_cte()}, l AS (SELECT city, arg_min(state, priority) AS state FROM builtin_rules GROUP BY city), "
    "r AS (SELECT * FROM restaurants UNION ALL BY NAME SELECT * FROM restaurants_next), "
    "o AS (SELECT DISTINCT " + ", ".join(f"r.{source} AS {name}" for source, name in RESTAURANT_COLUMNS.items())
    + ", coalesce(l.state, 'Unknown') AS State, updated_at AS stamp FROM r LEFT JOIN l ON r.city = l.city "
    "WHERE res_id IS NOT NULL AND updated_at IS NOT NULL), "
    "t AS (SELECT Restaurant_ID, stamp, row_number() OVER w AS place, lead(stamp) OVER w AS next_stamp "
    "FROM (SELECT DISTINCT Restaurant_ID, stamp FROM o) WINDOW w AS (PARTITION BY Restaurant_ID ORDER BY stamp)), "
    f"g AS (SELECT o.*, next_stamp, place - row_number() OVER (PARTITION BY {_ROW.replace('Restaurant_ID', 'o.Restaurant_ID')} ORDER BY o.stamp) AS run "
    "FROM o JOIN t ON o.Restaurant_ID = t.Restaurant_ID AND o.stamp = t.stamp) "
    f"SELECT {_ROW}, min(stamp) AS valid_from, CASE WHEN bool_or(next_stamp IS NULL) THEN NULL ELSE max(next_stamp) END AS valid_to "
    f"FROM g GROUP BY {_ROW}, run")


def restaurant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the versions of all restaurants as a table, extend it with the later extract, and return it.

    Rows without id or date are written to a table of their own beside it.
    """
    work = fresh_dir(spark, "restaurant_history")
    history = None
    for extract in (RESTAURANTS, RESTAURANTS_NEXT):
        source = table(spark, tables_dir, extract)
        rows = classify(source, keep=["updated_at"])
        observed, undated = observations(rows, "Restaurant_ID", "updated_at")
        undated.write.mode("append").parquet(f"{work}/undated")
        history = build_history(observed, "Restaurant_ID") if history is None else extend_history(history, observed, "Restaurant_ID")
        history.write.parquet(f"{work}/after_{extract}")
        history = spark.read.schema(history.schema).parquet(f"{work}/after_{extract}")
    return history.drop("stamps")
