"""Read a fan-out export back, and inventory what it holds in storage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fanout.functions.literals import literal_table
from fanout.functions.text import decoded_path
from fanout.sinks.csv import CsvDialect, dialect as resolve_dialect
from fanout.sinks.file_merges import skipped_files
from fanout.sinks.hadoop_fs import Fs
from fanout.sinks.run_record import CREATED, open_changes, recorded_runs, side_dir


def _schema(spark: SparkSession, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str,
             dialect: str | CsvDialect = "plain") -> DataFrame:
    """CSV files read with an explicit schema in the given dialect (partition columns included)."""
    d = resolve_dialect(dialect)
    return spark.read.schema(_schema(spark, schema)).options(**d.read_options).csv(path)


def slug_dirs(spark: SparkSession, root: str) -> list[str]:
    """Published slugs of ROOT (hidden names skipped)."""
    return sorted(slug_paths(spark, root))


def slug_paths(spark: SparkSession, root: str, work_dir: str | None = None) -> dict[str, str]:
    """Where each published slug lies: in ROOT, or in its old copy while a change of it is open.

    A slug that is only being created is not there yet.
    """
    fs = Fs(spark, root)
    root = fs.qualify(root)
    paths = {name: f"{root}/{name}" for name in fs.list_dirs(root) if not name.startswith(("_", "."))}
    for change in open_changes(fs, fs.qualify(work_dir) if work_dir else side_dir(root)):
        if change.kind == CREATED:
            paths.pop(change.slug, None)
        elif fs.exists(change.old_copy):
            paths[change.slug] = change.old_copy
    return paths


def scan_export(spark: SparkSession, root: str, schema: StructType | str,
                dialect: str | CsvDialect = "plain", slugs: Iterable[str] | None = None,
                work_dir: str | None = None) -> DataFrame:
    """The raw file scan of an export, with partition columns typed by ``schema``.

    Keeping the partition columns in the explicit schema stops ``007`` from
    coming back as the integer 7. Reading the slug directories as several
    paths needs ``ignoreInvalidPartitionPaths``; partition pruning still
    applies to filters on the partition columns.
    """
    st = _schema(spark, schema)
    wanted = None if slugs is None else set(slugs)
    paths = [path for name, path in sorted(slug_paths(spark, root, work_dir).items()) if wanted is None or name in wanted]
    if not paths:
        return literal_table(spark, [], st)
    d = resolve_dialect(dialect)
    scan = spark.read.schema(st).options(**d.read_options).option("ignoreInvalidPartitionPaths", "true").csv(paths)
    fs = Fs(spark, root)
    skipped = skipped_files(fs, fs.qualify(work_dir) if work_dir else side_dir(fs.qualify(root)))
    if skipped:  # while small files are being merged
        scan = scan.filter(~decoded_path("_metadata.file_path").isin([f"{fs.qualify(root)}/{name}" for name in skipped]))
    return scan


def read_export(spark: SparkSession, root: str, schema: StructType | str,
                dialect: str | CsvDialect = "plain", slugs: Iterable[str] | None = None,
                work_dir: str | None = None) -> DataFrame:
    """An export read back, columns in ``schema`` order (partition columns included)."""
    st = _schema(spark, schema)
    return scan_export(spark, root, st, dialect, slugs, work_dir).select(*[F.col(f"`{n}`") for n in st.fieldNames()])


def read_export_with_slug(spark: SparkSession, root: str, schema: StructType | str,
                          partition_by: Sequence[str], dialect: str | CsvDialect = "plain",
                          slugs: Iterable[str] | None = None, work_dir: str | None = None,
                          slug_column: str = "slug") -> DataFrame:
    """An export read back with a ``slug`` column: the slug directory each row's file sits in.

    The slug is the path segment above the ``partition_by`` directories of
    the row's file, taken from ``_metadata.file_path`` in the same scan.
    """
    st = _schema(spark, schema)
    columns = [F.col(f"`{n}`") for n in st.fieldNames()]
    if not set(slug_paths(spark, root, work_dir)).intersection(slug_dirs(spark, root) if slugs is None else slugs):
        return literal_table(spark, [], StructType([*st.fields]).add(slug_column, "string"))
    path = F.split(F.col("_metadata.file_path"), "/")
    return scan_export(spark, root, st, dialect, slugs, work_dir).select(
        *columns, F.element_at(path, -(len(partition_by) + 2)).alias(slug_column))


def manifest(spark: SparkSession, root: str, schema: StructType | str,
             partition_by: Sequence[str], dialect: str | CsvDialect = "plain") -> DataFrame:
    """Rows, data files and bytes per partition directory, as found in storage.

    One scan: rows are counted per file through ``_metadata``, then files are
    rolled up per partition. Markers and hidden files are not data files.
    """
    st = _schema(spark, schema)
    if not slug_dirs(spark, root):
        keys = ", ".join(f"`{c}` {st[c].dataType.simpleString()}" for c in partition_by)
        return literal_table(spark, [], f"{keys}, n_rows bigint, n_files bigint, n_bytes bigint")
    scan = scan_export(spark, root, st, dialect)
    per_file = (scan.select(*partition_by, F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.file_size").alias("_size"))
                .groupBy(*partition_by, "_file")
                .agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size")))
    return per_file.groupBy(*partition_by).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("_size").cast("bigint").alias("n_bytes"))


def retired_copies(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replaced slug copies kept beside ROOT: run, slug, data files and bytes.

    Exports never delete a replaced slug; this shows what has accumulated so
    an operator can decide what to prune. One ``binaryFile`` scan lists the
    files with their sizes and reads no file content.
    """
    fs = Fs(spark, root)
    work = fs.qualify(work_dir) if work_dir else side_dir(fs.qualify(root))
    retired = f"{work}/retired"
    if not fs.glob_dirs(f"{retired}/*/*"):
        return literal_table(spark, [], "run string, slug string, n_files bigint, n_bytes bigint")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(retired)
             .select("path", "length"))
    relative = F.split(F.substring_index(F.col("path"), "/retired/", -1), "/")
    return (files.groupBy(F.element_at(relative, 1).alias("run"), F.element_at(relative, 2).alias("slug"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("n_bytes")))


def retention(spark: SparkSession, root: str, schema: StructType | str, partition_by: Sequence[str],
              dialect: str | CsvDialect = "plain", work_dir: str | None = None) -> DataFrame:
    """Old copies kept beside ROOT, read as data: ``run, slug, n_rows, n_files, n_bytes``.

    ``run`` numbers the runs on record from 1; withdrawn runs don't count, and
    the copies they had set aside are live again. One scan counts the rows per file.
    """
    fs = Fs(spark, root)
    work = fs.qualify(work_dir) if work_dir else side_dir(fs.qualify(root))
    numbers = [(run, number) for number, run in enumerate(recorded_runs(fs, work), 1)]
    paths = [f"{work}/retired/{run}" for run, _ in numbers if fs.list_dirs(f"{work}/retired/{run}")]
    if not paths:
        return literal_table(spark, [], "run bigint, slug string, n_rows bigint, n_files bigint, n_bytes bigint")
    in_files = StructType([field for field in _schema(spark, schema) if field.name not in partition_by])
    scan = spark.read.schema(in_files).options(**resolve_dialect(dialect).read_options).option("recursiveFileLookup", "true").csv(paths)
    per_file = (scan.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
                .groupBy("file").agg(F.count("*").alias("rows"), F.max("size").alias("size")))
    place = F.split(F.substring_index("file", "/retired/", -1), "/")
    return (per_file.select(F.element_at(place, 1).alias("run_id"), F.element_at(place, 2).alias("slug"), "rows", "size")
            .join(literal_table(spark, numbers, "run_id string, run bigint"), "run_id")  # one row per run
            .groupBy("run", "slug").agg(F.sum("rows").alias("n_rows"), F.count("*").alias("n_files"), F.sum("size").alias("n_bytes")))
