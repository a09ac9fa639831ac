"""Compare what an export should hold with what it holds, per key, without
moving whole rows through a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanout.functions.fingerprint import multiset_fingerprint, row_hashes


def reconcile(expected: DataFrame, actual: DataFrame, key: str,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Per key: expected and landed row counts, and whether the rows agree as multisets.

    Each side is reduced to (count, two 64-bit hash sums) per key with partial
    aggregation, so only one row per key and task is shuffled. ``is_match`` is
    true when counts and both sums agree; distinct multisets agree only by a
    128-bit hash coincidence. A key missing on one side counts 0 there.
    """
    cols = list(columns) if columns is not None else list(expected.columns)
    e = expected.groupBy(key).agg(*multiset_fingerprint(cols, "e_"))
    a = actual.groupBy(key).agg(*multiset_fingerprint(cols, "a_"))
    joined = e.join(a, on=key, how="full_outer")
    erows = F.coalesce(F.col("e_rows"), F.lit(0)).cast("bigint")
    arows = F.coalesce(F.col("a_rows"), F.lit(0)).cast("bigint")
    same = ((erows == arows)
            & F.col("e_h1").eqNullSafe(F.col("a_h1"))
            & F.col("e_h2").eqNullSafe(F.col("a_h2")))
    return joined.select(F.col(key), erows.alias("expected_rows"), arows.alias("actual_rows"),
                         same.alias("is_match"))


def rerun_scope(before: DataFrame, after: DataFrame, key: str = "slug") -> DataFrame:
    """Per key of either input: 'replace' when the new input has it, else 'keep', with row counts."""
    b = before.groupBy(key).agg(F.count(F.lit(1)).alias("_b"))
    n = after.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    j = b.join(n, on=key, how="full_outer")
    replace = F.col("_n").isNotNull()
    rows_before = F.coalesce(F.col("_b"), F.lit(0)).cast("bigint")
    return j.select(F.col(key),
                    F.when(replace, F.lit("replace")).otherwise(F.lit("keep")).alias("action"),
                    rows_before.alias("rows_before"),
                    F.when(replace, F.col("_n")).otherwise(rows_before).cast("bigint").alias("rows_after"))


def change_summary(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """What a keyed rerun changes per key: rows before and after, kept, removed and added.

    Keys present in ``after`` are replaced by its rows; other keys keep theirs.
    ``rows_kept`` is the multiset intersection of full rows (null equal to
    null), computed on 128-bit row fingerprints. Only rows of replaced keys
    are fingerprinted: the distinct keys of ``after`` (one row per export
    directory) are broadcast to flag them, so rows of kept keys collapse map-side
    into one group per key and task. The shuffle carries fingerprints and
    counts, not rows, and a hot key spreads over its many fingerprints.
    """
    h1, h2 = row_hashes(columns)
    replaced_keys = F.broadcast(after.select(key).distinct().withColumn("_replaced", F.lit(True)))
    flagged = before.join(replaced_keys, on=key, how="left")
    is_replaced = F.col("_replaced").isNotNull()
    gb = (flagged.select(F.col(key), F.when(is_replaced, h1).alias("_h1"), F.when(is_replaced, h2).alias("_h2"))
          .groupBy(key, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_cb")))
    ga = (after.select(F.col(key), h1.alias("_h1"), h2.alias("_h2"))
          .groupBy(key, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_ca")))
    cb, ca = F.coalesce(F.col("_cb"), F.lit(0)), F.coalesce(F.col("_ca"), F.lit(0))
    per_key = (gb.join(ga, on=[key, "_h1", "_h2"], how="full_outer")
               .groupBy(key)
               .agg(F.sum(cb).alias("_before"), F.sum(ca).alias("_after"), F.sum(F.least(cb, ca)).alias("_both")))
    replaced = F.col("_after") > 0
    rows_before = F.col("_before").cast("bigint")
    rows_after = F.when(replaced, F.col("_after")).otherwise(F.col("_before")).cast("bigint")
    rows_kept = F.when(replaced, F.col("_both")).otherwise(F.col("_before")).cast("bigint")
    return per_key.select(F.col(key), rows_before.alias("rows_before"), rows_after.alias("rows_after"),
                          rows_kept.alias("rows_kept"), (rows_before - rows_kept).alias("rows_removed"),
                          (rows_after - rows_kept).alias("rows_added"))


def split_after_rerun(before: DataFrame, after: DataFrame, key: str, id_column: str) -> DataFrame:
    """Ids that a keyed rerun leaves under both a kept key (old rows) and a replaced key (new rows).

    Keys present in ``after`` are replaced; old rows of other keys stay. An id
    whose old row sits in a kept key and whose new row sits in a replaced key
    is then listed twice. The replaced keys, one per export directory, are
    broadcast. The per-id key lists are bounded by the number of
    keys; null ids are skipped.
    """
    replaced = F.broadcast(after.select(key).distinct())
    kept_rows = before.join(replaced, on=key, how="left_anti")

    def keys_per_id(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col(id_column).isNotNull())
                .groupBy(id_column)
                .agg(F.array_join(F.sort_array(F.collect_set(key)), ",").alias(name)))

    return keys_per_id(kept_rows, f"kept_{key}s").join(keys_per_id(after, f"replaced_{key}s"), on=id_column)
