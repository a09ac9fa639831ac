"""Table names, parameters and shared pieces of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fanout.plans import sql
from fanout.plans.restaurants import EXPORT_SCHEMA, classify
from fanout.sources.tables import table

RESTAURANTS = "restaurants"
RESTAURANTS_NEXT = "restaurants_next"
STATE_RULES = "state_rules"
OBJECT_LISTING = "object_listing"
DOCUMENTS = "documents"

# Cities kept by the city filter job, matched exactly.
SELECTED_CITIES = ("Noida", "Agra", "Mumbai", "Bangalore")
# State re-exported by the single-state job.
SINGLE_STATE = "Karnataka"
# Export roots looked at by the incomplete-export report.
EXPORT_ROOTS = ("restaurant_exports", "staging/restaurant_exports")
# Parallel reads of the source snapshot; the res_id bounds come from the table.
SNAPSHOT_PARTS = 8

# Shared heads of the DuckDB statements: built-in rules, mapped rows of each
# extract, rows mapped by the rule table, and the plain-CSV read-back of them.
PRELUDE = "WITH " + sql.builtin_rules_cte() + ", " + sql.mapped_cte()
NEXT_PRELUDE = PRELUDE + ", " + sql.mapped_cte(RESTAURANTS_NEXT, "mapped_next")
CUSTOM_PRELUDE = "WITH " + sql.mapped_cte(rules=STATE_RULES)
EXPORTED = sql.exported_rows()


class ExportStopped(RuntimeError):
    """Raised to stop an export part-way, as an operator or a failure would."""


def mapped_restaurants(spark: SparkSession, tables_dir: str, name: str = RESTAURANTS) -> DataFrame:
    """An extract conformed and mapped to State by the built-in rules."""
    return classify(table(spark, tables_dir, name))


def export_struct() -> StructType:
    """The schema of a restaurant export read back."""
    return StructType.fromDDL(EXPORT_SCHEMA)
