"""Versions of records over successive extracts, each with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = ("valid_from", "valid_to", "stamps")


def observations(rows: DataFrame, id_column: str, stamp: str) -> tuple[DataFrame, DataFrame]:
    """Rows that can be placed in time, and those that can't, having no id or no stamp."""
    placed = F.col(id_column).isNotNull() & F.col(stamp).isNotNull()
    return rows.filter(placed).withColumnRenamed(stamp, "stamp").distinct(), rows.filter(~placed)


def build_history(observed: DataFrame, id_column: str) -> DataFrame:
    """One row per version and unbroken run of its record's stamps: the version, ``valid_from``, ``valid_to``, ``stamps``.

    ``observed`` has distinct rows of a version's columns and ``stamp``. A version
    is all columns but the stamp, null equal to null. ``valid_to`` is the record's
    next stamp after the run, null if there is none. ``stamps`` keeps the run's
    stamps, so that rows which come late can still split it.
    """
    version = [c for c in observed.columns if c != "stamp"]
    in_time = Window.partitionBy(id_column).orderBy("stamp")
    stamps = observed.select(id_column, "stamp").distinct().withColumns(
        {"place": F.row_number().over(in_time), "next_stamp": F.lead("stamp").over(in_time)})
    run = F.col("place") - F.row_number().over(Window.partitionBy(version).orderBy("stamp"))
    return (observed.join(stamps, [id_column, "stamp"]).withColumn("run", run).groupBy(*version, "run")
            .agg(F.min("stamp").alias("valid_from"), F.max_by("next_stamp", "stamp").alias("valid_to"),
                 F.array_sort(F.collect_list("stamp")).alias("stamps")).select(*version, *PERIOD))


def extend_history(history: DataFrame, observed: DataFrame, id_column: str) -> DataFrame:
    """The history with further observations, in any order and as often as they come; other records' rows stay as they are."""
    ids = observed.select(id_column).distinct()
    earlier = (history.join(ids, id_column, "left_semi").withColumn("stamp", F.explode("stamps")).drop(*PERIOD))
    rebuilt = build_history(earlier.unionByName(observed).distinct(), id_column)
    return history.join(ids, id_column, "left_anti").unionByName(rebuilt)
