"""Read a storage inventory (one row per object version) as export metadata.

Object names look like ``<root>/<slug>/State=<s>/City=<c>/<file>``, with Hive
escaping in partition values. These functions keep the live version of each
name and classify names into data files, success markers and leftovers, all
with column expressions, so the inventory can be as large as the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def live_objects(listing: DataFrame) -> DataFrame:
    """Name, size and update time of each name's live version (its highest generation).

    Versions are ordered by generation, then metadata version, folded into
    one exact decimal key, so the per-name ``max_by`` aggregates keep
    fixed-width buffers and run as a hash aggregate with map-side combining
    (a struct-valued ``max_by`` would plan a sort aggregate). Repeated listing
    rows are absorbed by the same aggregate; no separate de-duplication
    shuffle is needed.
    """
    version = (F.col("generation").cast("decimal(38,0)") * F.lit(10**12).cast("decimal(38,0)")
               + F.col("metageneration").cast("decimal(38,0)")).cast("decimal(38,0)")
    return listing.groupBy("name").agg(
        F.max_by("size", version).alias("size"),
        F.max_by("updated", version).alias("updated"))


def decode_partition_value(raw: Column) -> Column:
    """Undo Hive path escaping: %XX as UTF-8, the default partition as null.

    ``+`` is literal in these paths, so it is protected before URL decoding;
    a malformed escape keeps the raw text.
    """
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return F.when(raw == F.lit(HIVE_DEFAULT_PARTITION), F.lit(None).cast("string")).otherwise(
        F.coalesce(decoded, raw))


def data_files(live: DataFrame) -> DataFrame:
    """Live export data files with root, slug, decoded State and City.

    A data file's last four segments are <slug>, State=<s>, City=<c> and a
    non-empty file name not starting with ``_`` or ``.``, after a non-empty
    root; no segment may start with ``_`` (temporary output, markers).
    """
    parts = F.split(F.col("name"), "/", -1)
    n = F.size(parts)

    def from_end(i: int) -> Column:
        return F.try_element_at(parts, (n - F.lit(i - 1)).cast("int"))

    root = F.array_join(F.slice(parts, F.lit(1), n - F.lit(4)), "/")
    file_name, city_seg, state_seg, slug_seg = from_end(1), from_end(2), from_end(3), from_end(4)
    no_hidden_segment = ~F.exists(parts, lambda s: s.startswith("_"))
    is_data = ((n >= 5) & (F.length(root) > 0)
               & state_seg.startswith("State=") & city_seg.startswith("City=")
               & (F.length(file_name) > 0) & ~file_name.startswith("_") & ~file_name.startswith(".")
               & no_hidden_segment)
    return (live.filter(is_data)
            .select(root.alias("root"), slug_seg.alias("slug"),
                    decode_partition_value(F.substring(state_seg, 7, 1 << 30)).alias("State"),
                    decode_partition_value(F.substring(city_seg, 6, 1 << 30)).alias("City"),
                    "name", "size", "updated"))


def listing_manifest(listing: DataFrame) -> DataFrame:
    """Live data files and bytes per (root, slug, State, City), with the latest update."""
    files = data_files(live_objects(listing))
    return files.groupBy("root", "slug", "State", "City").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size").cast("bigint").alias("n_bytes"),
        F.max("updated").alias("last_updated"))


def incomplete_exports(listing: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Slug directories under the given roots, with their completeness.

    Only which names exist matters here, so the live set is the distinct
    names. For each (root, slug) having at least one name below it: data files
    (``State=/City=/<file>``), whether ``_SUCCESS`` exists, and how many names
    sit under ``_temporary/``. Complete means marker present, no temporary
    leftovers and at least one data file. Roots are matched longest first, so
    a root nested in another is told apart.
    """
    live = listing.select("name").distinct()
    ordered = sorted(roots, key=len, reverse=True)
    root_expr = None
    for r in ordered:
        cond = F.col("name").startswith(r + "/")
        root_expr = F.when(cond, F.lit(r)) if root_expr is None else root_expr.when(cond, F.lit(r))
    with_root = live.withColumn("root", root_expr).filter(F.col("root").isNotNull())
    rest_all = F.expr("substring(name, length(root) + 2)")
    slug_name = F.substring_index(rest_all, "/", 1)
    rest = F.expr("substring(substring(name, length(root) + 2), instr(substring(name, length(root) + 2), '/') + 1)")
    has_slash = F.instr(rest_all, "/") > 0
    scoped = (with_root.filter(has_slash & (F.length(slug_name) > 0))
              .select("root", slug_name.alias("slug"), rest.alias("rest")))
    rest_parts = F.split(F.col("rest"), "/", -1)
    file_seg = F.try_element_at(rest_parts, F.lit(3))
    is_data = ((F.size(rest_parts) == 3)
               & F.try_element_at(rest_parts, F.lit(1)).startswith("State=")
               & F.try_element_at(rest_parts, F.lit(2)).startswith("City=")
               & (F.length(file_seg) > 0) & ~file_seg.startswith("_") & ~file_seg.startswith("."))
    per_slug = scoped.groupBy("root", "slug").agg(
        F.count_if(is_data).cast("bigint").alias("n_data_files"),
        F.bool_or(F.col("rest") == F.lit("_SUCCESS")).alias("has_success"),
        F.count_if(F.col("rest").startswith("_temporary/")).cast("bigint").alias("n_temporary"))
    return per_slug.withColumn(
        "is_complete",
        F.col("has_success") & (F.col("n_temporary") == 0) & (F.col("n_data_files") > 0))
