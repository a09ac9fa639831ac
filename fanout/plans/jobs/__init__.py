"""Named jobs over a folder of Parquet tables (``<dir>/<table>.parquet``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
export write under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back from
storage. Where SQL can state a job's result, the DuckDB statement over the
same tables sits beside the job as ``<JOB>_SQL``; tests compare the two.
"""

from __future__ import annotations

from fanout.plans.jobs.exports import (
    REGIONAL_EXPORT_SQL, regional_export, REGIONAL_EXPORT_CUSTOM_RULES_SQL,
    regional_export_custom_rules, REGIONAL_EXPORT_RERUN_SQL, regional_export_rerun,
    REGIONAL_EXPORT_RESTART_SQL, regional_export_restart, REGIONAL_EXPORT_STREAM_SQL,
    regional_export_stream, SINGLE_STATE_EXPORT_SQL, single_state_export, STRICT_CSV_EXPORT_SQL,
    strict_csv_export, VERIFIED_EXPORT_SQL, verified_export, EXPORT_MANIFEST_SQL, export_manifest,
    PLAIN_CSV_OVERWRITE_SQL, plain_csv_overwrite, CSV_PARTITIONED_SQL, csv_partitioned,
    FANOUT_EXPORT_SQL, fanout_export, SCOPED_OVERWRITE_SQL, scoped_overwrite
)
from fanout.plans.jobs.merges import (
    EXPORT_RETENTION_SQL, export_retention, REGIONAL_EXPORT_MERGE_SQL, regional_export_merge, REGIONAL_EXPORT_UNDO_SQL,
    regional_export_undo, RESTAURANT_HISTORY_SQL, restaurant_history
)
from fanout.plans.jobs.reruns import (
    RERUN_SCOPE_SQL, rerun_scope, RERUN_CHANGE_SUMMARY_SQL, rerun_change_summary,
    RERUN_SPLIT_RESTAURANTS_SQL, rerun_split_restaurants
)
from fanout.plans.jobs.rules import (
    VALUE_MAP_LOOKUP_SQL, value_map_lookup, RULE_LOOKUP_SQL, rule_lookup, RULE_SHADOWING_SQL,
    rule_shadowing, RULE_HITS_SQL, rule_hits, CITY_MISSPELLINGS_SQL, city_misspellings, RULE_CHANGE_IMPACT_SQL,
    rule_change_impact, RULE_PROPOSALS_SQL, rule_proposals
)
from fanout.plans.jobs.profiles import (
    UNMAPPED_CITY_REPORT_SQL, unmapped_city_report, CITY_NEAR_MISSES_SQL, city_near_misses,
    SLUG_GUARD_SQL, slug_guard, DISTINCT_STATES_SQL, distinct_states, DUPLICATE_LISTINGS_SQL,
    duplicate_listings, PLAIN_CSV_LOSSES_SQL, plain_csv_losses, CUISINES_BY_STATE_SQL, cuisines_by_state
)
from fanout.plans.jobs.tables import (
    RESTAURANTS_IN_CITIES_SQL, restaurants_in_cities, SOURCE_SNAPSHOT_SQL, source_snapshot,
    PROJECT_COLUMNS_SQL, project_columns, RENAME_COLUMNS_SQL, rename_columns, DERIVE_COLUMN_SQL,
    derive_column, VALUE_MAP_SQL, value_map, FILTER_EQUALS_SQL, filter_equals, SLUGIFY_SQL, slugify,
    DISTINCT_KEYS_SQL, distinct_state_keys
)
from fanout.plans.jobs.inventory import (
    LISTING_MANIFEST_SQL, listing_manifest, INCOMPLETE_EXPORTS_SQL, incomplete_exports
)
from fanout.plans.jobs.common import ExportStopped

__all__ = [
    "REGIONAL_EXPORT_SQL", "regional_export", "REGIONAL_EXPORT_CUSTOM_RULES_SQL",
    "regional_export_custom_rules", "REGIONAL_EXPORT_RERUN_SQL", "regional_export_rerun",
    "REGIONAL_EXPORT_RESTART_SQL", "regional_export_restart", "REGIONAL_EXPORT_STREAM_SQL",
    "regional_export_stream", "SINGLE_STATE_EXPORT_SQL", "single_state_export", "STRICT_CSV_EXPORT_SQL",
    "strict_csv_export", "VERIFIED_EXPORT_SQL", "verified_export", "EXPORT_MANIFEST_SQL",
    "export_manifest", "PLAIN_CSV_OVERWRITE_SQL", "plain_csv_overwrite", "CSV_PARTITIONED_SQL",
    "csv_partitioned", "FANOUT_EXPORT_SQL", "fanout_export", "SCOPED_OVERWRITE_SQL", "scoped_overwrite",
    "RERUN_SCOPE_SQL", "rerun_scope", "RERUN_CHANGE_SUMMARY_SQL", "rerun_change_summary",
    "RERUN_SPLIT_RESTAURANTS_SQL", "rerun_split_restaurants", "VALUE_MAP_LOOKUP_SQL",
    "value_map_lookup", "RULE_LOOKUP_SQL", "rule_lookup", "RULE_SHADOWING_SQL", "rule_shadowing",
    "RULE_HITS_SQL", "rule_hits", "UNMAPPED_CITY_REPORT_SQL", "unmapped_city_report",
    "CITY_NEAR_MISSES_SQL", "city_near_misses", "SLUG_GUARD_SQL", "slug_guard", "DISTINCT_STATES_SQL",
    "distinct_states", "DUPLICATE_LISTINGS_SQL", "duplicate_listings", "PLAIN_CSV_LOSSES_SQL",
    "plain_csv_losses", "RESTAURANTS_IN_CITIES_SQL", "restaurants_in_cities", "SOURCE_SNAPSHOT_SQL",
    "source_snapshot", "PROJECT_COLUMNS_SQL", "project_columns", "RENAME_COLUMNS_SQL", "rename_columns",
    "DERIVE_COLUMN_SQL", "derive_column", "VALUE_MAP_SQL", "value_map", "FILTER_EQUALS_SQL",
    "filter_equals", "SLUGIFY_SQL", "slugify", "DISTINCT_KEYS_SQL", "distinct_state_keys",
    "LISTING_MANIFEST_SQL", "listing_manifest", "INCOMPLETE_EXPORTS_SQL", "incomplete_exports",
    "EXPORT_RETENTION_SQL", "export_retention", "REGIONAL_EXPORT_MERGE_SQL", "regional_export_merge",
    "REGIONAL_EXPORT_UNDO_SQL", "regional_export_undo", "CITY_MISSPELLINGS_SQL", "city_misspellings",
    "CUISINES_BY_STATE_SQL", "cuisines_by_state", "RULE_CHANGE_IMPACT_SQL", "rule_change_impact",
    "RULE_PROPOSALS_SQL", "rule_proposals", "RESTAURANT_HISTORY_SQL", "restaurant_history", "ExportStopped"
]
