"""fanout: extract, conform, classify and export relational tables with Spark.

Reads a table (JDBC or files) in parallel, keeps and renames columns,
classifies rows by ordered rules or a rule table, and exports one partitioned
CSV dataset per key slug in a single pass, replacing only the slugs present on
a rerun and reconciling what it wrote against the input.
"""

from fanout.functions.mapping import map_values
from fanout.functions.rules import BUILTIN_STATE_RULES, DEFAULT_LABEL
from fanout.functions.slug import slug
from fanout.operators.conform import conform, derive, distinct_keys, keep_equal, keep_in
from fanout.operators.lookup import map_by_table, rule_hits, rule_lookup, rule_shadowing
from fanout.operators.profile import csv_losses, near_misses, repeated_rows, slug_guard, unmapped_values
from fanout.operators.reconcile import change_summary, reconcile, rerun_scope, split_after_rerun
from fanout.plans.restaurants import classify, expected_readback, read_restaurant_export, run_export, verify_export
from fanout.sinks.csv import PLAIN, STRICT, write_csv
from fanout.sinks.export import ExportResult, UnsafeSlugError, export_by_key
from fanout.sources.export_reader import manifest, read_csv, read_export, retired_copies
from fanout.sources.jdbc import jdbc_bounds, read_table
from fanout.sources.listing import incomplete_exports, listing_manifest, live_objects
from fanout.sources.splits import RangeSplit, read_split

__all__ = [
    "BUILTIN_STATE_RULES", "DEFAULT_LABEL", "PLAIN", "STRICT", "ExportResult", "RangeSplit",
    "UnsafeSlugError", "change_summary", "jdbc_bounds", "classify", "conform", "csv_losses", "derive", "distinct_keys",
    "export_by_key", "incomplete_exports", "keep_equal", "keep_in", "listing_manifest", "live_objects",
    "manifest", "map_by_table", "map_values", "near_misses", "read_csv", "read_export",
    "read_restaurant_export", "read_split", "read_table", "reconcile", "repeated_rows", "rerun_scope",
    "retired_copies",
    "rule_hits", "rule_lookup", "rule_shadowing", "run_export", "slug", "slug_guard", "split_after_rerun",
    "unmapped_values", "verify_export", "expected_readback", "write_csv",
]
