"""CSV dialects and the plain CSV sink."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fanout.functions.text import partition_readback, plain_csv_readback


@dataclass(frozen=True)
class CsvDialect:
    """Writer and reader options that together define one CSV flavour."""

    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


# Spark's defaults, unchanged: no header, comma, backslash escapes an inner quote,
# nothing for null, "" for an empty string. Writing trims every character at or
# below U+0020 from value edges, and an empty field reads back as null. Records
# may span lines, so reading needs multiLine. The reader's line separator is
# pinned to "\n": left to auto-detection, a CRLF inside the first quoted value
# of a file becomes the separator, and later records merge or vanish.
PLAIN = CsvDialect("plain", {"lineSep": "\n"}, {"multiLine": "true", "lineSep": "\n"})

# Lossless apart from the literal text \N: a header line, doubled quotes, \N for
# null, "" for the empty string and no trimming on either side.
STRICT = CsvDialect(
    "strict",
    {"header": "true", "escape": '"', "nullValue": "\\N", "emptyValue": '""',
     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"},
    {"header": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "",
     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
     "multiLine": "true", "lineSep": "\n"},
)

DIALECTS = {d.name: d for d in (PLAIN, STRICT)}


def dialect(name_or_dialect: str | CsvDialect) -> CsvDialect:
    if isinstance(name_or_dialect, CsvDialect):
        return name_or_dialect
    try:
        return DIALECTS[name_or_dialect]
    except KeyError:
        raise ValueError(f"unknown CSV dialect {name_or_dialect!r}; use one of {sorted(DIALECTS)}") from None


def write_csv(df: DataFrame, path: str, dialect_name: str | CsvDialect = "plain",
              partition_by: tuple[str, ...] | list[str] = (), mode: str = "overwrite",
              max_records_per_file: int | None = None, rebalance_partitions: int | None = None,
              observation: tuple[Observation, list[Column]] | None = None, one_file_each: int | None = None) -> None:
    """Write ``df`` as CSV at ``path``, replacing what was there by default.

    With ``partition_by`` the rows go into nested ``column=value`` directories
    and those columns leave the files. The rows are rebalanced on the partition
    columns first, so each directory gets few files, while AQE splits a hot
    directory over several tasks instead of one. ``rebalance_partitions`` fixes
    the width of that shuffle; by default it is ``spark.sql.shuffle.partitions``.
    ``observation`` attaches metrics to the rows as they are written: after
    the shuffle, in the write's own tasks, so a re-run map stage never counts
    rows twice. ``one_file_each``, the number of directories, writes each by a
    task of its own instead; its rows must be few enough for that, and the one
    partition column must number the directories from 0.
    """
    d = dialect(dialect_name)
    in_files = [c for c in df.columns if c not in partition_by]
    if d is DIALECTS["plain"] and len(in_files) == 1:
        # A lone null would be a blank line, which readers skip; an empty string is quoted and reads back as null.
        df = df.withColumn(in_files[0], F.coalesce(F.col(f"`{in_files[0]}`").cast("string"), F.lit("")))
    if one_file_each:
        writer_df = df.repartitionById(one_file_each, *partition_by)
    elif partition_by:
        hint_args = ([rebalance_partitions] if rebalance_partitions else []) + list(partition_by)
        writer_df = df.hint("rebalance", *hint_args)
    else:
        writer_df = df
    if observation is not None:
        writer_df = writer_df.observe(observation[0], *observation[1])
    writer = writer_df.write.mode(mode).options(**d.write_options)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def as_read_back(df: DataFrame, partition_by: tuple[str, ...] | list[str], dialect_name: str | CsvDialect = "plain") -> DataFrame:
    """The rows as they read back once written, with the dialect's known losses applied.

    plain: strings in files lose edge characters at or below U+0020, and empty
    ones become null. strict: a string ``\\N`` in a file becomes null. In both,
    an empty partition value becomes null (it shares the null directory).
    """
    strings = [name for name, kind in df.dtypes if kind == "string"]
    if dialect(dialect_name).name == "plain":
        in_file = plain_csv_readback
    else:
        in_file = lambda c: F.when(F.col(c) != F.lit("\\N"), F.col(c))
    return df.withColumns({c: partition_readback(c) if c in partition_by else in_file(c) for c in strings})
