"""Jobs over a bucket inventory of export objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanout.plans.jobs.common import EXPORT_ROOTS, OBJECT_LISTING
from fanout.sources.listing import (
    incomplete_exports as incomplete_exports_of, listing_manifest as listing_manifest_of
)
from fanout.sources.tables import table

_LIVE = (
    "live AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY generation DESC, "
    "metageneration DESC, updated DESC) AS rn FROM (SELECT DISTINCT * FROM object_listing)) WHERE rn = 1)")

_DECODE = ("CASE WHEN {v} = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE url_decode({v}) END")

LISTING_MANIFEST_SQL = (
    f"WITH {_LIVE}, p AS (SELECT name, size, updated, string_split(name, '/') AS parts FROM live), "
    "f AS (SELECT *, len(parts) AS n, array_to_string(parts[1:len(parts) - 4], '/') AS root FROM p) "
    "SELECT root, parts[n - 3] AS slug, " + _DECODE.format(v="parts[n - 2][7:]") + " AS State, "
    + _DECODE.format(v="parts[n - 1][6:]") + " AS City, count(DISTINCT name) AS n_files, "
    "sum(size) AS n_bytes, max(updated) AS last_updated FROM f "
    "WHERE n >= 5 AND root <> '' AND starts_with(parts[n - 2], 'State=') AND starts_with(parts[n - 1], 'City=') "
    "AND parts[n] <> '' AND NOT starts_with(parts[n], '_') AND NOT starts_with(parts[n], '.') "
    "AND len(list_filter(parts, lambda x: starts_with(x, '_'))) = 0 GROUP BY ALL")


def listing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live export data files and bytes per export root, slug, State and City."""
    return listing_manifest_of(table(spark, tables_dir, OBJECT_LISTING))


_ROOT_CASE = "CASE " + " ".join(
    f"WHEN starts_with(name, '{r}/') THEN '{r}'" for r in sorted(EXPORT_ROOTS, key=len, reverse=True)) + " END"

INCOMPLETE_EXPORTS_SQL = (
    f"WITH {_LIVE}, r AS (SELECT name, {_ROOT_CASE} AS root FROM live), "
    "s AS (SELECT root, substr(name, length(root) + 2) AS rest_all FROM r WHERE root IS NOT NULL), "
    "t AS (SELECT root, split_part(rest_all, '/', 1) AS slug, substr(rest_all, strpos(rest_all, '/') + 1) AS rest "
    "FROM s WHERE strpos(rest_all, '/') > 0 AND split_part(rest_all, '/', 1) <> ''), "
    "g AS (SELECT root, slug, "
    "count(*) FILTER (WHERE regexp_matches(rest, '^State=[^/]*/City=[^/]*/[^_./][^/]*$')) AS n_data_files, "
    "bool_or(rest = '_SUCCESS') AS has_success, "
    "count(*) FILTER (WHERE starts_with(rest, '_temporary/')) AS n_temporary FROM t GROUP BY root, slug) "
    "SELECT *, has_success AND n_temporary = 0 AND n_data_files > 0 AS is_complete FROM g")


def incomplete_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export slug directories left unfinished: no success marker, or temporary leftovers."""
    return incomplete_exports_of(table(spark, tables_dir, OBJECT_LISTING), EXPORT_ROOTS)
