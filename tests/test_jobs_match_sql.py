"""Every job with a DuckDB statement returns the same rows as DuckDB over the same tables."""

import pytest

from fanout.plans import jobs
from tests.helpers import duckdb_rows, rows_of

JOBS_WITH_SQL = [
    ("regional_export", jobs.REGIONAL_EXPORT_SQL),
    ("regional_export_rerun", jobs.REGIONAL_EXPORT_RERUN_SQL),
    ("regional_export_restart", jobs.REGIONAL_EXPORT_RESTART_SQL),
    ("regional_export_stream", jobs.REGIONAL_EXPORT_STREAM_SQL),
    ("regional_export_custom_rules", jobs.REGIONAL_EXPORT_CUSTOM_RULES_SQL),
    ("single_state_export", jobs.SINGLE_STATE_EXPORT_SQL),
    ("strict_csv_export", jobs.STRICT_CSV_EXPORT_SQL),
    ("verified_export", jobs.VERIFIED_EXPORT_SQL),
    ("rerun_scope", jobs.RERUN_SCOPE_SQL),
    ("rerun_change_summary", jobs.RERUN_CHANGE_SUMMARY_SQL),
    ("rerun_split_restaurants", jobs.RERUN_SPLIT_RESTAURANTS_SQL),
    ("value_map_lookup", jobs.VALUE_MAP_LOOKUP_SQL),
    ("rule_lookup", jobs.RULE_LOOKUP_SQL),
    ("rule_shadowing", jobs.RULE_SHADOWING_SQL),
    ("rule_hits", jobs.RULE_HITS_SQL),
    ("unmapped_city_report", jobs.UNMAPPED_CITY_REPORT_SQL),
    ("city_near_misses", jobs.CITY_NEAR_MISSES_SQL),
    ("slug_guard", jobs.SLUG_GUARD_SQL),
    ("distinct_states", jobs.DISTINCT_STATES_SQL),
    ("duplicate_listings", jobs.DUPLICATE_LISTINGS_SQL),
    ("restaurants_in_cities", jobs.RESTAURANTS_IN_CITIES_SQL),
    ("plain_csv_overwrite", jobs.PLAIN_CSV_OVERWRITE_SQL),
    ("plain_csv_losses", jobs.PLAIN_CSV_LOSSES_SQL),
    ("source_snapshot", jobs.SOURCE_SNAPSHOT_SQL),
    ("listing_manifest", jobs.LISTING_MANIFEST_SQL),
    ("incomplete_exports", jobs.INCOMPLETE_EXPORTS_SQL),
    ("project_columns", jobs.PROJECT_COLUMNS_SQL),
    ("rename_columns", jobs.RENAME_COLUMNS_SQL),
    ("derive_column", jobs.DERIVE_COLUMN_SQL),
    ("value_map", jobs.VALUE_MAP_SQL),
    ("filter_equals", jobs.FILTER_EQUALS_SQL),
    ("slugify", jobs.SLUGIFY_SQL),
    ("distinct_state_keys", jobs.DISTINCT_KEYS_SQL),
    ("csv_partitioned", jobs.CSV_PARTITIONED_SQL),
    ("fanout_export", jobs.FANOUT_EXPORT_SQL),
    ("scoped_overwrite", jobs.SCOPED_OVERWRITE_SQL),
    ("regional_export_merge", jobs.REGIONAL_EXPORT_MERGE_SQL),
    ("regional_export_undo", jobs.REGIONAL_EXPORT_UNDO_SQL),
    ("rule_proposals", jobs.RULE_PROPOSALS_SQL),
    ("cuisines_by_state", jobs.CUISINES_BY_STATE_SQL),
    ("city_misspellings", jobs.CITY_MISSPELLINGS_SQL),
    ("rule_change_impact", jobs.RULE_CHANGE_IMPACT_SQL),
    ("restaurant_history", jobs.RESTAURANT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", JOBS_WITH_SQL, ids=[n for n, _ in JOBS_WITH_SQL])
def test_job_matches_duckdb_statement(spark, tables_root, folder, name, statement):
    tables_dir = f"{tables_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, statement)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert rows_of(df) == expected


def test_export_manifest_counts_rows_per_partition(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    df = jobs.export_manifest(spark, tables_dir)
    assert df.columns == ["State", "City", "n_rows", "n_files", "n_bytes"]
    got = rows_of(df)
    _, expected = duckdb_rows(tables_dir, jobs.EXPORT_MANIFEST_SQL)
    assert [r[:3] for r in got] == expected
    assert all(r[3] >= 1 and r[4] > 0 for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_retention_counts_rows_per_copy(spark, tables_root, folder):
    got = rows_of(jobs.export_retention(spark, f"{tables_root}/{folder}"))
    _, expected = duckdb_rows(f"{tables_root}/{folder}", jobs.EXPORT_RETENTION_SQL)
    assert [r[:3] for r in got] == expected and all(r[3] >= 1 and r[4] > 0 for r in got)
