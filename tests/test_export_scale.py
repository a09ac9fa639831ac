"""The export under skew: a hot directory is written by several tasks, files stay bounded."""

import glob

from pyspark.sql import functions as F

from fanout.sinks.export import export_by_key


def _skewed(spark, n):
    # A third of the rows share one directory; the payload does not compress away.
    return spark.range(0, n).select(
        F.col("id").alias("i"),
        F.when(F.col("id") % 3 == 0, "Hot").otherwise(F.concat(F.lit("C"), (F.col("id") % 50).cast("string"))).alias("h"),
        F.lit("G").alias("g"),
        F.concat(F.sha2(F.col("id").cast("string"), 256), F.sha2(F.col("id").cast("string"), 512)).alias("pad"))


def test_hot_directory_is_split_over_tasks(spark, scratch):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(2 * 1024 * 1024))
    try:
        result = export_by_key(_skewed(spark, 300_000), f"{scratch}/root", "g", ["g", "h"])
    finally:
        spark.conf.set(key, previous)
    assert result.rows_written == 300_000
    assert len(glob.glob(f"{scratch}/root/g/g=G/h=Hot/part-*.csv")) >= 4


def test_files_are_capped_by_record_count(spark, scratch):
    result = export_by_key(_skewed(spark, 30_000), f"{scratch}/root", "g", ["g", "h"], max_records_per_file=2_000)
    assert result.rows_written == 30_000
    assert len(glob.glob(f"{scratch}/root/g/g=G/h=Hot/part-*.csv")) >= 5


def test_rebalance_width_can_be_fixed(spark, scratch):
    df = _skewed(spark, 3_000).hint("rebalance", 3, "g", "h")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    result = export_by_key(_skewed(spark, 3_000), f"{scratch}/root", "g", ["g", "h"], rebalance_partitions=3)
    assert result.rows_written == 3_000


def test_written_rows_are_counted_after_the_shuffle(spark):
    from pyspark.sql import Observation
    df = _skewed(spark, 100).hint("rebalance", "g", "h").observe(Observation("probe"), F.count(F.lit(1)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("CollectMetrics") < plan.index("Exchange")
