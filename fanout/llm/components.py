"""Connected components of links between values, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanout.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """Map every value of ``links(a, b)`` to the smallest value it is linked to: ``node, root``.

    Alternates two steps until nothing changes: hang each value's larger
    neighbours, then its smaller ones, on the smallest. The result holds one row
    per value that has a link to another value.
    """
    links = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .filter("node <> root").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.filter("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        # Each value now has smaller neighbours only; the smallest becomes the root of all of them.
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        links = saved(smaller.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                      .filter("node <> root").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == state:
            return links
        state = now
