"""Jobs that export the restaurant table and return what landed in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanout.functions.rules import BUILTIN_STATE_RULES, first_match
from fanout.operators.conform import keep_equal, keep_in
from fanout.plans import sql
from fanout.plans.jobs.common import (
    CUSTOM_PRELUDE, DOCUMENTS, export_struct, EXPORTED, ExportStopped, mapped_restaurants,
    NEXT_PRELUDE, PRELUDE, RESTAURANTS, RESTAURANTS_NEXT, SINGLE_STATE, STATE_RULES
)
from fanout.plans.restaurants import (
    classify, EXPORT_COLUMNS, KEY, PARTITION_BY, read_restaurant_export, restaurant_manifest, run_export,
    verify_export
)
from fanout.session import fresh_dir
from fanout.sinks.csv import write_csv
from fanout.sinks.export import export_by_key
from fanout.sinks.hadoop_fs import Fs
from fanout.sources.export_reader import read_csv, read_export_with_slug
from fanout.sources.tables import table
from fanout.streaming.export_stream import start_export_stream

REGIONAL_EXPORT_SQL = f"{PRELUDE} {EXPORTED}"


def regional_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export restaurants in one pass to a CSV dataset per state slug; return it read back."""
    root = fresh_dir(spark, "regional_export")
    run_export(table(spark, tables_dir, RESTAURANTS), BUILTIN_STATE_RULES, root)
    return read_restaurant_export(spark, root)


REGIONAL_EXPORT_CUSTOM_RULES_SQL = f"{CUSTOM_PRELUDE} {EXPORTED}"


def regional_export_custom_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regional export with city-to-state rules read from the rule table."""
    root = fresh_dir(spark, "regional_export_custom_rules")
    run_export(table(spark, tables_dir, RESTAURANTS), table(spark, tables_dir, STATE_RULES), root)
    return read_restaurant_export(spark, root)


REGIONAL_EXPORT_RERUN_SQL = (
    f"{NEXT_PRELUDE}, new_slugs AS (SELECT DISTINCT {sql.slug_sql('State')} AS slug FROM mapped_next), "
    f"final AS (SELECT * FROM mapped_next UNION ALL SELECT * FROM mapped "
    f"WHERE {sql.slug_sql('State')} NOT IN (SELECT slug FROM new_slugs)) "
    f"{sql.exported_rows('final')}")


def regional_export_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export restaurants, then rerun on the later extract into the same root.

    Slugs present in the later extract are replaced whole; the others keep
    the first run's files.
    """
    root = fresh_dir(spark, "regional_export_rerun")
    run_export(table(spark, tables_dir, RESTAURANTS), BUILTIN_STATE_RULES, root)
    run_export(table(spark, tables_dir, RESTAURANTS_NEXT), BUILTIN_STATE_RULES, root)
    return read_restaurant_export(spark, root)


REGIONAL_EXPORT_RESTART_SQL = REGIONAL_EXPORT_RERUN_SQL


def regional_export_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rerun stopped twice, then run to the end.

    The first attempt stops once its write has finished, before anything is
    published; the second stops after publishing its first slug. While
    stopped, each slug holds its whole old or whole new rows; a stopped run
    removes its own staging folder (a killed one leaves it outside ROOT, out
    of readers' sight). The last attempt finishes the job, and the root equals
    that of an uninterrupted rerun.
    """
    root = fresh_dir(spark, "regional_export_restart")
    run_export(table(spark, tables_dir, RESTAURANTS), BUILTIN_STATE_RULES, root)
    later = table(spark, tables_dir, RESTAURANTS_NEXT)

    def stop(where: str) -> None:
        raise ExportStopped(f"stopped at {where}")

    for stops in ({"on_staged": stop}, {"on_published": stop, "publish_threads": 1}):
        try:
            run_export(later, BUILTIN_STATE_RULES, root, **stops)
        except ExportStopped:
            pass
    run_export(later, BUILTIN_STATE_RULES, root)
    return read_restaurant_export(spark, root)


BATCH_BYTES = 1 << 30  # of arriving files, so that many small ones don't each take a batch
REGIONAL_EXPORT_STREAM_SQL = REGIONAL_EXPORT_SQL


def regional_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the restaurant files into per-slug datasets by appending; return them read back."""
    work = fresh_dir(spark, "regional_export_stream")
    source = f"{tables_dir.rstrip('/')}/{RESTAURANTS}.parquet"
    is_dir = Fs(spark, source).is_dir(source)
    schema = table(spark, tables_dir, RESTAURANTS).schema
    query = start_export_stream(
        spark, source if is_dir else tables_dir.rstrip("/"), schema, f"{work}/root", f"{work}/checkpoint",
        file_glob=None if is_dir else f"{RESTAURANTS}.parquet", max_bytes_per_trigger=BATCH_BYTES)
    query.awaitTermination()
    return read_restaurant_export(spark, f"{work}/root")


SINGLE_STATE_EXPORT_SQL = f"{PRELUDE} {EXPORTED} WHERE State = '{SINGLE_STATE}'"


def single_state_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all states, then one state again into its slug directory only; return that slug read back.

    The state's cities are derived from the rules, so the filter reaches the
    Parquet scan as an ``IN`` list instead of reading every row.
    """
    cities = [c for c, label in first_match(BUILTIN_STATE_RULES).items() if label == SINGLE_STATE]
    source = keep_in(table(spark, tables_dir, RESTAURANTS), "city", cities)
    rows = keep_equal(classify(source), KEY, SINGLE_STATE)
    root = fresh_dir(spark, "single_state_export")
    run_export(table(spark, tables_dir, RESTAURANTS), BUILTIN_STATE_RULES, root)
    result = export_by_key(rows, root, KEY, PARTITION_BY)
    return read_restaurant_export(spark, root, slugs=result.published)


STRICT_CSV_EXPORT_SQL = (
    f"{PRELUDE} SELECT Restaurant_ID, CASE WHEN Name = '\\N' THEN NULL ELSE Name END AS Name, "
    + ", ".join(f"CASE WHEN {c} = '\\N' THEN NULL ELSE {c} END AS {c}" if c != "City" else "nullif(City, '') AS City"
                for c in EXPORT_COLUMNS[2:-1])
    + ", State FROM mapped")


def strict_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regional export in the lossless dialect (header, \\N for null, no trimming)."""
    root = fresh_dir(spark, "strict_csv_export")
    run_export(table(spark, tables_dir, RESTAURANTS), BUILTIN_STATE_RULES, root, dialect="strict")
    return read_restaurant_export(spark, root, dialect="strict")


VERIFIED_EXPORT_SQL = f"{PRELUDE} SELECT State, count(*) AS expected_rows, count(*) AS actual_rows, true AS is_match FROM mapped GROUP BY State"


def verified_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export, read back, and reconcile per state with the input after known CSV losses."""
    source = table(spark, tables_dir, RESTAURANTS)
    root = fresh_dir(spark, "verified_export")
    run_export(source, BUILTIN_STATE_RULES, root)
    return verify_export(source, BUILTIN_STATE_RULES, root)


EXPORT_MANIFEST_SQL = f"{PRELUDE} SELECT State, nullif(City, '') AS City, count(*) AS n_rows FROM mapped GROUP BY 1, 2"


def export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export, then list each written partition with its rows, data files and bytes."""
    root = fresh_dir(spark, "export_manifest")
    run_export(table(spark, tables_dir, RESTAURANTS), BUILTIN_STATE_RULES, root)
    return restaurant_manifest(spark, root)


PLAIN_CSV_OVERWRITE_SQL = (
    "SELECT doc_id, " + ", ".join(sql.plain_readback(c) for c in ("text", "lang", "source"))
    + ", n_chars FROM documents")


def plain_csv_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump documents as headerless plain CSV over a path and read it back."""
    docs = table(spark, tables_dir, DOCUMENTS).select("doc_id", "text", "lang", "source", "n_chars")
    path = fresh_dir(spark, "plain_csv_overwrite")
    write_csv(docs, path, "plain", mode="overwrite")
    return read_csv(spark, path, docs.schema, "plain")


CSV_PARTITIONED_SQL = f"{PRELUDE} {EXPORTED}"


def csv_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write mapped rows as one CSV dataset partitioned by State and City, and read it back."""
    path = fresh_dir(spark, "csv_partitioned")
    write_csv(mapped_restaurants(spark, tables_dir), path, "plain", partition_by=PARTITION_BY)
    return read_csv(spark, path, export_struct(), "plain").select(*EXPORT_COLUMNS)


FANOUT_EXPORT_SQL = f"{PRELUDE} SELECT Restaurant_ID, State, nullif(City, '') AS City, {sql.slug_sql('State')} AS slug FROM mapped"


def fanout_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export by state slug; return each row with the slug taken from its file's path."""
    root = fresh_dir(spark, "fanout_export")
    run_export(table(spark, tables_dir, RESTAURANTS), BUILTIN_STATE_RULES, root)
    back = read_export_with_slug(spark, root, export_struct(), PARTITION_BY)
    return back.select("Restaurant_ID", KEY, "City", "slug")


SCOPED_OVERWRITE_SQL = (
    f"{PRELUDE}, final AS (SELECT * FROM mapped WHERE State <> 'Karnataka' OR City = 'Mysore') "
    f"{sql.exported_rows('final')}")


def scoped_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all, then only the Mysore rows: Karnataka is replaced whole, other states kept."""
    root = fresh_dir(spark, "scoped_overwrite")
    src = table(spark, tables_dir, RESTAURANTS)
    run_export(src, BUILTIN_STATE_RULES, root)
    run_export(keep_equal(src, "city", "Mysore"), BUILTIN_STATE_RULES, root)
    return read_restaurant_export(spark, root)
