"""Prefix trie of conversations: how many share each opening, and what sharing it saves.

A turn is two 64-bit hashes of its role and text, and a conversation a row of
them. Conversations are sorted into ranges, and each range is handled as padded
matrices: a lexsort puts equal openings side by side, and column by column the
places where neighbouring rows begin to differ mark where nodes start. Sums over
runs of rows then give every depth's nodes. Nodes that reach over the edge of a
range are put together from their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fanout.functions.fingerprint import row_hashes
from fanout.llm.common import saved

TURNS_PER_RANGE = 500_000
WIDTH = 16  # columns of a matrix; longer conversations continue in the next one
_PAD = np.iinfo(np.int64).min
_SUMS = ("n_convs", "n_children", "n_leaves", "saved")
_PART = (f"range int, depth bigint, conv_id bigint, parent_conv_id bigint, {', '.join(f'{name} bigint' for name in _SUMS)}, "
         "key binary, parent_key binary, conv_ids array<bigint>")


@dataclass
class Trie:
    """``nodes``: one row per distinct opening. ``endings``: conversations that end at a node, in ascending parts.

    ``nodes`` has ``conv_id`` (the node's smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved``
    (characters saved in the subtree if each node's last text is kept once).
    ``endings`` has ``conv_id, depth, part, conv_ids``; a part holds at most one
    range's conversations.
    """

    nodes: DataFrame
    endings: DataFrame


class _Range:
    """Conversations of one range, sorted: ids, turn hashes (two per turn), text lengths and shared turns."""

    def __init__(self, rows: pa.Table):
        lists = rows.column("turns").combine_chunks()
        self.lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) // 2
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.turns = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        sizes = rows.column("sizes").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.sizes = np.concatenate([[0], np.cumsum(sizes)])
        self.conv = rows.column("conv_id").to_numpy()
        order = self._order()
        self.conv, self.lengths, self.starts = self.conv[order], self.lengths[order], self.starts[order]
        shared = self._shared()
        own = np.flatnonzero(~rows.column("is_guest").to_numpy()[order])  # guests come first and last
        self.shared, self.shared_after = shared[own], int(np.append(shared, -1)[own[-1] + 1])
        self.conv, self.lengths, self.starts = self.conv[own], self.lengths[own], self.starts[own]

    def _matrix(self, rows: np.ndarray, first: int) -> np.ndarray:
        """Turns ``first`` to ``first + WIDTH`` of the rows, padded; two columns per turn."""
        at = first + np.arange(min(WIDTH, int((self.lengths[rows] - first).max())))
        inside = at < self.lengths[rows][:, None]
        cells = self.turns[np.where(inside, self.starts[rows][:, None] + at, 0)]
        return np.where(inside[:, :, None], cells, _PAD).reshape(len(rows), -1)

    def _order(self) -> np.ndarray:
        """Rows by their turns, a shorter one before those that continue it, then by id."""
        rank = np.empty(len(self.conv), np.int64)
        rank[np.argsort(self.conv, kind="stable")] = np.arange(len(rank))
        for first in range((int(self.lengths.max()) - 1) // WIDTH * WIDTH, -1, -WIDTH):
            rows = np.flatnonzero(self.lengths > first)
            rank[rows[np.lexsort((rank[rows], *self._matrix(rows, first).T[::-1]))]] = len(rank) + np.arange(len(rows))
        return np.argsort(rank)

    def _shared(self) -> np.ndarray:
        """How many turns each row has in common with the row before; -1 for the first."""
        most = np.minimum(self.lengths[1:], self.lengths[:-1])
        shared, pairs, first = np.zeros(len(most), np.int64), np.flatnonzero(most), 0
        while len(pairs):
            differs = (self._matrix(np.concatenate([pairs, pairs + 1]), first).reshape(2, len(pairs), -1, 2))
            changed = np.logical_or.accumulate((differs[0] != differs[1]).any(axis=2), axis=1)
            shared[pairs] += (~changed).sum(axis=1)
            first += WIDTH
            pairs = pairs[~changed[:, -1] & (most[pairs] > first)]
        return np.concatenate([[-1], np.minimum(shared, most)])

    def _length_before(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Text length of the rows' turns before the one at ``depth``."""
        return self.sizes[self.starts[rows] + max(0, depth - 1)] - self.sizes[self.starts[rows]]

    def nodes(self) -> Iterator[dict[str, np.ndarray | list]]:
        """The range's part of every node, depth by depth."""
        everyone = np.arange(len(self.conv))
        total = self.sizes[self.starts + self.lengths] - self.sizes[self.starts]
        new = total - (self.sizes[self.starts + np.maximum(self.shared, 0)] - self.sizes[self.starts])
        is_leaf = np.append(self.shared[1:], self.shared_after) < self.lengths  # no later row continues it
        edges = {0: hashlib.md5(), len(everyone) - 1: hashlib.md5()}
        parents = parent_ids = parent_keys = None
        for depth in range(int(self.lengths.max()) + 1):
            rows = everyone = everyone[self.lengths[everyone] >= depth]
            is_new = self.shared[rows] < depth
            begins = np.flatnonzero(is_new | (np.arange(len(rows)) == 0))
            first = rows[begins]
            sums = lambda values: np.add.reduceat(values[rows].astype(np.int64), begins)
            members, before = np.diff(np.append(begins, len(rows))), self._length_before(first, depth)
            kept_once = sums(new) + np.where(is_new[begins], total[first] - before - new[first], 0)
            ids = np.minimum.reduceat(self.conv[rows], begins)
            keys: list[bytes | None] = [None] * len(first)
            for row, digest in edges.items():
                if depth and self.lengths[row] >= depth:
                    digest.update(self.turns[self.starts[row] + depth - 1].tobytes())
            if self.shared[0] >= depth:
                keys[0] = edges[0].digest()
            if self.shared_after >= depth:
                keys[-1] = edges[len(self.conv) - 1].digest()
            at = np.searchsorted(parents, first, side="right") - 1 if depth else None
            ends = self.lengths[rows] == depth
            yield {"depth": np.full(len(first), depth), "conv_id": ids,
                   "parent_conv_id": parent_ids[at] if depth else [None] * len(first), "n_convs": members,
                   "n_children": sums((self.lengths > depth) & (self.shared <= depth)), "n_leaves": sums(is_leaf),
                   "saved": sums(total) - members * before - kept_once, "key": keys,
                   "parent_key": [parent_keys[i] for i in at] if depth else [None] * len(first),
                   "conv_ids": pa.ListArray.from_arrays(
                       pa.array(np.append(0, np.cumsum(np.add.reduceat(ends.astype(np.int32), begins))), pa.int32()),
                       pa.array(self.conv[rows[ends]]))}
            parents, parent_ids, parent_keys = first, ids, keys


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turns, sizes``: each conversation's turn hashes, two per turn, and text lengths, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    first, second = row_hashes([role, text])
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").isNotNull().alias("is_numbered"), F.col("turn"), first.alias("a"), second.alias("b"),
        F.length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t.a, t.b))).alias("turns"),
                       F.transform("turns", lambda t: t.size).alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns(conv_id, turn, role, text)``.

    Turns stand in order of ``turn``, null first; ties in a fixed order of their
    hashes. A null role or text is empty. ``conversations(conv_id)`` adds those
    without turns, which end at the root. Rows without ``conv_id`` are left out. An
    empty table has no nodes. A conversation's hashes (24 bytes a turn) have to fit
    into a task's memory; its texts don't meet.
    """
    chats = saved(_conversations(turns, conversations), "conversations")
    ranges = 1 + (chats.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0) // TURNS_PER_RANGE
    # Range numbers hold because the ranges are written once.
    dealt = saved(chats.repartitionByRange(ranges, "turns", "conv_id").withColumn("range", F.spark_partition_id()), "ranges")
    row, by_range = F.struct("turns", "conv_id", "sizes"), Window.orderBy("range")  # one row per range
    guests = (dealt.groupBy("range").agg(F.min(row).alias("first"), F.max(row).alias("last"))
              .select("range", F.array(F.lag("last").over(by_range), F.lead("first").over(by_range)).alias("guests"))
              .select("range", F.explode("guests").alias("guest"))
              .filter("guest IS NOT NULL").select("range", "guest.*"))
    rows = dealt.withColumn("is_guest", F.lit(False)).unionByName(guests.withColumn("is_guest", F.lit(True)))
    schema = to_arrow_schema(StructType.fromDDL(_PART))

    def parts(rows: pa.Table) -> pa.Table:
        tables = [pa.table({"range": np.full(len(part["depth"]), rows.column("range")[0].as_py()), **part}).select(
            schema.names).cast(schema) for part in _Range(rows).nodes()]
        return pa.concat_tables(tables)

    found = saved(rows.groupBy("range").applyInArrow(parts, _PART), "trie-parts")
    closed, open_parts = found.filter("key IS NULL"), found.filter("key IS NOT NULL")
    whole = saved(open_parts.groupBy("key").agg(F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                                F.first("parent_key").alias("parent_key"),
                                                *[F.sum(name).alias(name) for name in _SUMS]), "trie-edges")
    names = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    in_range = open_parts.select("range", F.col("key").alias("parent_key")).join(names, "parent_key")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    nodes = (closed.join(in_range, ["range", "parent_key"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent", "parent_conv_id")).select(columns)
             .unionByName(whole.join(names, "parent_key", "left").withColumnRenamed("parent", "parent_conv_id").select(columns)))
    endings = (closed.select("conv_id", "depth", "range", "conv_ids")
               .unionByName(open_parts.select("key", "range", "conv_ids").join(whole, "key")
                            .select("conv_id", "depth", "range", "conv_ids"))
               .filter(F.size("conv_ids") > 0).withColumnRenamed("range", "part"))
    return Trie(nodes, endings)


def ending_digests(endings: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_ids`` as decimal numbers joined by commas: ``conv_id, depth, ends_sha256``.

    The parts of a node pass through one task in order; only one of them is in memory.
    """
    parts = (endings.select("conv_id", "depth", "part", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
             .repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if node == (conv_id, depth):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, digest.hexdigest())])

    return parts.mapInArrow(run, "conv_id bigint, depth bigint, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv_ids, depths, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(conv_ids, pa.int64()), pa.array(depths, pa.int64()),
                                       pa.array(digests, pa.string())], ["conv_id", "depth", "ends_sha256"])
