"""Single steps of the export on the restaurant table, and its range-split read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.functions.slug import slug
from fanout.operators.conform import conform, derive, distinct_keys, keep_equal, keep_in
from fanout.plans import sql
from fanout.plans.jobs.common import mapped_restaurants, PRELUDE, RESTAURANTS, SELECTED_CITIES, SNAPSHOT_PARTS
from fanout.plans.restaurants import KEY, RESTAURANT_COLUMNS
from fanout.sources.splits import RangeSplit, read_split
from fanout.sources.tables import table

RESTAURANTS_IN_CITIES_SQL = "SELECT * FROM restaurants WHERE city IN (" + ", ".join(
    f"'{c}'" for c in SELECTED_CITIES) + ")"


def restaurants_in_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant rows whose city is one of the selected cities, matched exactly."""
    return keep_in(table(spark, tables_dir, RESTAURANTS), "city", SELECTED_CITIES)


SOURCE_SNAPSHOT_SQL = "SELECT * FROM restaurants"


def source_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole restaurant source read as parallel res_id range splits, every row once.

    The stride comes from the column's min and max; rows outside those
    bounds or with a null id still land in the first or last split.
    """
    source = table(spark, tables_dir, RESTAURANTS)
    return read_split(source, RangeSplit.spanning(source, "res_id", SNAPSHOT_PARTS))


PROJECT_COLUMNS_SQL = "SELECT " + ", ".join(RESTAURANT_COLUMNS) + " FROM restaurants"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine source columns the export keeps, in order."""
    return conform(table(spark, tables_dir, RESTAURANTS), list(RESTAURANT_COLUMNS))


RENAME_COLUMNS_SQL = "SELECT " + ", ".join(f"{s} AS {t}" for s, t in RESTAURANT_COLUMNS.items()) + " FROM restaurants"


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine kept columns under their published names."""
    return conform(table(spark, tables_dir, RESTAURANTS), RESTAURANT_COLUMNS)


DERIVE_COLUMN_SQL = f"{RENAME_COLUMNS_SQL.replace(' FROM restaurants', '')}, concat_ws(', ', locality, city) AS Area FROM restaurants"


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed rows with one appended expression column (locality and city joined)."""
    renamed = conform(table(spark, tables_dir, RESTAURANTS), RESTAURANT_COLUMNS)
    return derive(renamed, {"Area": F.concat_ws(", ", "Locality", "City")})


VALUE_MAP_SQL = f"{PRELUDE} SELECT Restaurant_ID, City, State FROM mapped"


def value_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City mapped to State by the built-in rules as one column expression."""
    return mapped_restaurants(spark, tables_dir).select("Restaurant_ID", "City", KEY)


FILTER_EQUALS_SQL = f"{PRELUDE} SELECT * FROM mapped WHERE State = 'Unknown'"


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped rows whose derived State equals 'Unknown'."""
    return keep_equal(mapped_restaurants(spark, tables_dir), KEY, "Unknown")


SLUGIFY_SQL = f"{PRELUDE} SELECT Restaurant_ID, {sql.slug_sql('State')} AS slug FROM mapped"


def slugify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory slug of each row's state."""
    return mapped_restaurants(spark, tables_dir).select("Restaurant_ID", slug(KEY).alias("slug"))


DISTINCT_KEYS_SQL = f"{PRELUDE} SELECT DISTINCT State FROM mapped"


def distinct_state_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct mapped states, unordered."""
    return distinct_keys(mapped_restaurants(spark, tables_dir), KEY)
