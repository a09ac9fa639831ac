"""The regional restaurant export: source table to per-state CSV datasets.

``run_export`` is the whole job as one lazy plan with one write: read the
source once, keep and rename nine columns, derive ``State`` from ``City`` by
ordered rules (code-form or a rule table), and fan out by state slug,
partitioned by State and City.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.functions.mapping import map_values
from fanout.functions.rules import BUILTIN_STATE_RULES, DEFAULT_LABEL, RuleSet
from fanout.operators.conform import conform, derive
from fanout.operators.lookup import map_by_table
from fanout.operators.reconcile import reconcile
from fanout.sinks.csv import CsvDialect, as_read_back
from fanout.sinks.export import ExportResult, export_by_key
from fanout.sinks.partial import SlugOutcome, export_changed, merge_by_id
from fanout.sources.export_reader import manifest, read_export

# Source columns the export keeps, in order, and their published names.
RESTAURANT_COLUMNS = {
    "res_id": "Restaurant_ID",
    "name": "Name",
    "establishment": "Establishment",
    "address": "Address",
    "city": "City",
    "locality": "Locality",
    "cuisines": "Cuisines",
    "timings": "Timing",
    "rating_text": "Ratings",
}

KEY = "State"
PARTITION_BY = ("State", "City")
EXPORT_COLUMNS = (*RESTAURANT_COLUMNS.values(), KEY)
FILE_COLUMNS = tuple(c for c in EXPORT_COLUMNS if c not in PARTITION_BY)
EXPORT_SCHEMA = (
    "Restaurant_ID bigint, Name string, Establishment string, Address string, City string, "
    "Locality string, Cuisines string, Timing string, Ratings string, State string"
)

Rules = RuleSet | DataFrame


def classify(source: DataFrame, rules: Rules = BUILTIN_STATE_RULES,
             default: str = DEFAULT_LABEL, keep: Sequence[str] = ()) -> DataFrame:
    """Conformed restaurant rows with ``State`` appended, and the source columns ``keep`` before it.

    Code-form rules become one CASE expression; a rule table
    ``(priority, city, state)`` is applied by a join, which Spark broadcasts while the rules are small.
    Either way every source row is kept exactly once.
    """
    conformed = conform(source, {**RESTAURANT_COLUMNS, **{name: name for name in keep}})
    if isinstance(rules, DataFrame):
        return map_by_table(conformed, "City", rules, KEY, default)
    return derive(conformed, {KEY: map_values("City", rules, default)})


def run_export(source: DataFrame, rules: Rules, root: str, dialect: str | CsvDialect = "plain",
               **export_options) -> ExportResult:
    """Export the restaurant table to ``ROOT/<slug>/State=/City=/`` in one scan and one write."""
    return export_by_key(classify(source, rules), root, KEY, PARTITION_BY, dialect, **export_options)


def merge_restaurants(source: DataFrame, rules: Rules, root: str, dialect: str | CsvDialect = "plain",
                      **export_options) -> ExportResult:
    """Merge an extract into a published export by restaurant id, rewriting only the states whose rows change."""
    return merge_by_id(classify(source, rules), root, "Restaurant_ID", KEY, PARTITION_BY, dialect, **export_options)


def export_changed_restaurants(source: DataFrame, rules: Rules, root: str, dialect: str | CsvDialect = "plain",
                               **export_options) -> list[SlugOutcome]:
    """Export a full extract again, rewriting only the states whose rows changed."""
    return export_changed(classify(source, rules), root, KEY, PARTITION_BY, dialect, **export_options)


def read_restaurant_export(spark: SparkSession, root: str, dialect: str | CsvDialect = "plain",
                           slugs=None) -> DataFrame:
    """A restaurant export read back with its explicit schema."""
    return read_export(spark, root, EXPORT_SCHEMA, dialect, slugs)


def restaurant_manifest(spark: SparkSession, root: str, dialect: str | CsvDialect = "plain") -> DataFrame:
    """Rows, files and bytes per (State, City) directory of a restaurant export."""
    return manifest(spark, root, EXPORT_SCHEMA, PARTITION_BY, dialect)


def expected_readback(mapped: DataFrame, dialect: str | CsvDialect = "plain") -> DataFrame:
    """Mapped rows as the export reads them back, with the dialect's known losses applied."""
    return as_read_back(mapped, PARTITION_BY, dialect)


def verify_export(source: DataFrame, rules: Rules, root: str, dialect: str | CsvDialect = "plain") -> DataFrame:
    """Per state: rows expected from ``source`` against rows read back from ``root``, and a match flag.

    Reads the source once more and the export once; both sides are reduced
    to per-state counts and row fingerprints before they meet.
    """
    expected = expected_readback(classify(source, rules), dialect)
    actual = read_restaurant_export(source.sparkSession, root, dialect)
    return reconcile(expected, actual, KEY, list(EXPORT_COLUMNS))

