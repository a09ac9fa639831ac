"""Merkle trees over a dataset: one per group, joined under one root.

Rows are leaves, numbered in order within their group. Every ``ARITY`` neighbouring
nodes have the digest of their digests as parent, up to the group's own root;
the groups' roots are the leaves of a last tree. Each level joins its nodes with
their siblings, whose numbers follow from a node's own, and the first node of
each run emits the parent. A digest is the lowercase hex SHA-256 of its parts, one
after another.

With the siblings on its way to the root, a row can be checked without the rest
of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanout.llm.common import saved

ARITY = 3


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text; null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each row's ``tree`` (a number per group, in order of the groups), its ``place`` there and the tree's ``size``.

    The rows are sorted into ranges, so a large group spreads over many tasks;
    only one count per group and range goes through a window.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    # Row numbers hold because the ranges are written once.
    ordered = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ordered")
    whole, earlier = Window.partitionBy("of"), Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy(F.col(group).alias("of"), F.col("task").alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select("of", "part", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                    (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (ordered.join(runs, (F.col("task") == F.col("part")) & F.col(group).eqNullSafe(F.col("of")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("of", "part", "task", "at", "shift"))


def _levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """The levels of the trees of ``nodes(tree, place, size, digest, row)``, from the leaves up.

    Each node has the digests of its siblings ``before`` and ``after`` it; a tree's root, with size 1, has neither.
    """
    size, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    slot = F.col("place") % arity
    steps = range(1, arity)
    while size > 1:
        level = nodes.filter("size > 1")
        for step in steps:
            sibling = nodes.select("tree", F.col("place").alias(f"place_{step}"), F.col("digest").alias(f"digest_{step}"))
            level = (level.withColumn(f"place_{step}", F.col("place") - slot + (slot + step) % arity)
                     .join(sibling, ["tree", f"place_{step}"], "left"))
        side = lambda is_after: F.concat(*[F.when((slot + step < arity) == is_after, F.col(f"digest_{step}"))
                                           .otherwise("") for step in steps])
        level = level.fillna("", [f"digest_{step}" for step in steps]).withColumns(
            {"before": side(F.lit(False)), "after": side(F.lit(True))}).drop(
                *[f"{name}_{step}" for name in ("place", "digest") for step in steps])
        level = saved(level.unionByName(nodes.filter("size = 1"), allowMissingColumns=True), "tree-level")
        levels.append(level)
        nodes = level.filter((F.col("size") > 1) & (slot == 0)).select(
            "tree", F.expr(f"place div {arity}").alias("place"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        size = -(-size // arity)
    return [*levels, nodes]


def _paths(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``above``'s columns for their tree, its ``path`` preceded by their own steps up to the tree's root."""
    paths = None
    for level in reversed(levels):
        roots = level.filter("size = 1").join(above, "tree")
        if paths is not None:
            parents = paths.select("tree", F.col("place").alias("parent"), *[c for c in above.columns if c != "tree"])
            inner = level.filter("size > 1").withColumn("parent", F.expr(f"place div {arity}")).join(parents, ["tree", "parent"])
            roots = roots.unionByName(inner.withColumn("path", F.concat(F.array(F.struct("before", "after")), "path"))
                                      .drop("parent"))
        paths = roots
    return paths


def with_proofs(rows: DataFrame, group: str, order: Sequence[str], digest: str, arity: int = ARITY) -> DataFrame:
    """Build the trees of all groups and the one above them; add ``subroot``, ``root`` and ``path`` to every row.

    ``digest`` names the column with the row's own digest. Within a group, rows
    stand in order of ``order``, null first, then of their digest; groups stand in
    order of their value, null first, text bytewise. ``path`` has a step for each
    level up to the root: the digests of the siblings before and after the node,
    joined, both empty for a node alone in its run. Existing columns of the
    three names are replaced. An empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = saved(rows.select(F.col(group).alias("group"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
                               F.col(digest).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")), "leaves")
    leaves = _numbered(leaves, "group", [*[f"order_{i}" for i in range(len(order))], "digest"])
    levels = _levels(leaves.select("tree", "place", "size", "digest", "row"), arity)
    subroots = reduce(DataFrame.unionByName, [
        level.filter("size = 1").select(F.lit(0).alias("all"), F.col("tree").alias("group_tree"), "digest") for level in levels])
    top = _levels(_numbered(subroots, "all", ["group_tree"]).select(
        "tree", "place", "size", "digest", F.struct("group_tree", F.col("digest").alias("subroot")).alias("row")), arity)
    root = top[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    above = saved(_paths(top, root, arity).select(F.col("row.group_tree").alias("tree"), "row.subroot", "root", "path"), "subroots")
    return _paths(levels, above, arity).select("row.*", "subroot", "root", "path")


def folded_root(digest: str | Column, path: str | Column) -> Column:
    """The root that a row's digest leads to along its path; equal to the dataset's root only if the row is unchanged."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest,
                       lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))
