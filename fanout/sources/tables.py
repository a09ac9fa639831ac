"""Open the named tables of a folder of Parquet tables (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``; scans stay lazy and prunable."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
