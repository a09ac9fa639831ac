"""Jobs that plan and explain a rerun with the later extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanout.functions.slug import slug
from fanout.operators.reconcile import change_summary, rerun_scope as rerun_scope_of, split_after_rerun
from fanout.plans import sql
from fanout.plans.jobs.common import mapped_restaurants, NEXT_PRELUDE, RESTAURANTS_NEXT
from fanout.plans.restaurants import EXPORT_COLUMNS, KEY

RERUN_SCOPE_SQL = (
    f"{NEXT_PRELUDE}, b AS (SELECT {sql.slug_sql('State')} AS slug, count(*) AS n FROM mapped GROUP BY 1), "
    f"a AS (SELECT {sql.slug_sql('State')} AS slug, count(*) AS n FROM mapped_next GROUP BY 1) "
    f"SELECT coalesce(b.slug, a.slug) AS slug, CASE WHEN a.n IS NOT NULL THEN 'replace' ELSE 'keep' END AS action, "
    f"coalesce(b.n, 0) AS rows_before, coalesce(a.n, b.n) AS rows_after FROM b FULL OUTER JOIN a ON b.slug = a.slug")


def rerun_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state slug of either extract: whether a rerun replaces or keeps it, rows before and after."""
    before = mapped_restaurants(spark, tables_dir).select(slug(KEY).alias("slug"))
    after = mapped_restaurants(spark, tables_dir, RESTAURANTS_NEXT).select(slug(KEY).alias("slug"))
    return rerun_scope_of(before, after, "slug")


_ROW = ", ".join(EXPORT_COLUMNS)

RERUN_CHANGE_SUMMARY_SQL = (
    f"{NEXT_PRELUDE}, "
    f"b AS (SELECT {sql.slug_sql('State')} AS slug, {_ROW}, count(*) AS n FROM mapped GROUP BY ALL), "
    f"a AS (SELECT {sql.slug_sql('State')} AS slug, {_ROW}, count(*) AS n FROM mapped_next GROUP BY ALL), "
    f"j AS (SELECT coalesce(b.slug, a.slug) AS slug, coalesce(b.n, 0) AS nb, coalesce(a.n, 0) AS na FROM b FULL OUTER JOIN a "
    f"ON b.slug = a.slug AND " + " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in EXPORT_COLUMNS) + "), "
    f"s AS (SELECT slug, sum(nb) AS rb, sum(na) AS ra, sum(least(nb, na)) AS k FROM j GROUP BY slug) "
    f"SELECT slug, rb AS rows_before, CASE WHEN ra > 0 THEN ra ELSE rb END AS rows_after, "
    f"CASE WHEN ra > 0 THEN k ELSE rb END AS rows_kept, rb - CASE WHEN ra > 0 THEN k ELSE rb END AS rows_removed, "
    f"CASE WHEN ra > 0 THEN ra - k ELSE 0 END AS rows_added FROM s")


def rerun_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state slug: whole rows a rerun with the later extract removes, adds and keeps."""
    before = mapped_restaurants(spark, tables_dir).withColumn("slug", slug(KEY))
    after = mapped_restaurants(spark, tables_dir, RESTAURANTS_NEXT).withColumn("slug", slug(KEY))
    return change_summary(before, after, "slug", list(EXPORT_COLUMNS))


_SLUG_STATE = sql.slug_sql("State")

RERUN_SPLIT_RESTAURANTS_SQL = (
    f"{NEXT_PRELUDE}, n AS (SELECT DISTINCT {_SLUG_STATE} AS slug FROM mapped_next), "
    f"k AS (SELECT Restaurant_ID, string_agg(DISTINCT {_SLUG_STATE}, ',' ORDER BY {_SLUG_STATE}) AS kept_slugs "
    f"FROM mapped WHERE Restaurant_ID IS NOT NULL AND {_SLUG_STATE} NOT IN (SELECT slug FROM n) GROUP BY 1), "
    f"r AS (SELECT Restaurant_ID, string_agg(DISTINCT {_SLUG_STATE}, ',' ORDER BY {_SLUG_STATE}) AS replaced_slugs "
    "FROM mapped_next WHERE Restaurant_ID IS NOT NULL GROUP BY 1) "
    "SELECT k.Restaurant_ID, kept_slugs, replaced_slugs FROM k JOIN r ON k.Restaurant_ID = r.Restaurant_ID")


def rerun_split_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants a rerun leaves listed twice: old row in a kept slug, new row in a replaced one."""
    before = mapped_restaurants(spark, tables_dir).select("Restaurant_ID", slug(KEY).alias("slug"))
    after = mapped_restaurants(spark, tables_dir, RESTAURANTS_NEXT).select("Restaurant_ID", slug(KEY).alias("slug"))
    return split_after_rerun(before, after, "slug", "Restaurant_ID")
