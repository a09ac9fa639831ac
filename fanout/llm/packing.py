"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan depends only on how many pieces there are of each length, so it is
made from at most ``capacity`` counts and then applied to all rows in parallel.
Longest pieces come first. A gap is filled by one, two or three lengths that
complete it exactly, found through sums of available lengths; where none does,
the longest piece that fits goes in and the rest of the gap is tried again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fanout.llm.common import blocks, saved, utf8
from fanout.llm.storage import read_folder
from fanout.llm.tokens import END_OF_DOCUMENT, broadcast_tokenizer, default_tokenizer_file, encoder
from fanout.session import fresh_dir
from fanout.sources.tables import table

CAPACITY = 2048
_RANKS = 1 << 44


class _Ranks:
    """Numbers a task's pieces among those of the same length, batch by batch."""

    def __init__(self, capacity: int):
        self._seen = np.zeros(capacity + 1, np.int64)

    def columns(self, lengths: np.ndarray) -> list[pa.Array]:
        """The task's number and each piece's rank."""
        order = np.argsort(lengths, kind="stable")
        values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths)) + np.repeat(self._seen[values] - first, counts)
        self._seen[values] += counts
        return [pa.array(np.full(len(rank), TaskContext.get().partitionId(), np.int64)), pa.array(rank)]


_RANK_COLUMNS = "task bigint, rank bigint"


def _document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, doc_id: str = "doc_id", text: str = "text",
                     end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document with ``end_id`` appended, cut where longer than ``capacity``, and ranked.

    Returns ``doc_id, piece, start, length, ids, task, rank``. Ids take 16 bits
    each in a piece without larger ones, else 32.
    """
    vocabulary = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _Ranks(capacity)
        for batch in blocks(batches, "text"):
            ids, bounds = encoder(vocabulary.value).encode([t.decode() for t in utf8(batch.column("text"))])
            ids = np.insert(ids, bounds[1:], end_id)
            ids = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = sizes[row] - (pieces[row] - 1 - piece) * capacity
            start = np.where(piece == 0, 0, end - capacity)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(end - start),
                 pa.array([ids[a:b].tobytes() for a, b in zip(bounds[row] + start, bounds[row] + end)], pa.binary()),
                 *ranks.columns(end - start)], ["doc_id", "piece", "start", "length", "ids", "task", "rank"])

    return source.mapInArrow(run, f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary, {_RANK_COLUMNS}")


def _widened(ids: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Ids of all pieces as 32-bit numbers."""
    return pa.array([value if len(value) == 4 * n else np.frombuffer(value, "<u2").astype("<u4").tobytes()
                     for value, n in zip(ids.to_pylist(), lengths.tolist())], pa.binary())


class _Stock:
    """How many pieces of each length are left, and which lengths complete a gap."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self._pair_sums: np.ndarray | None = None

    def take(self, length: int, copies: int = 1) -> None:
        self.left[length] -= copies
        if self.left[length] < 2:
            self._pair_sums = None

    def _pair(self, gap: int) -> tuple[int, ...]:
        """Two available lengths that sum to ``gap``, as equal as possible."""
        small = np.arange(1, gap // 2 + 1)
        fits = (self.left[small] > 0) & (self.left[gap - small] > (small == gap - small))
        found = small[fits]
        return (gap - int(found[-1]), int(found[-1])) if len(found) else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One to three available lengths that sum to ``gap``, or none."""
        if self.left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        if self._pair_sums is None:
            present = (self.left > 0).astype(float)
            size = 2 * len(present)
            self._pair_sums = np.fft.irfft(np.fft.rfft(present, size) ** 2, size) > 0.5
        first = np.arange(gap - 2, 0, -1)
        for length in first[(self.left[first] > 0) & self._pair_sums[gap - first]].tolist():
            self.left[length] -= 1
            pair = self._pair(gap - length)
            self.left[length] += 1
            if pair:
                return (length, *pair)
        return ()

    def longest(self, gap: int) -> int:
        found = np.flatnonzero(self.left[:gap + 1])
        return int(found[-1]) if len(found) else 0


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, with the number of such sequences.

    ``counts[n]`` is the number of pieces of length n; the last index is the
    capacity. Every piece is placed once.
    """
    capacity, stock, plan = len(counts) - 1, _Stock(counts), []
    while longest := stock.longest(capacity):
        members = [longest]
        stock.take(longest)
        while gap := capacity - sum(members):
            found = stock.exact(gap) or (stock.longest(gap),)
            if found == (0,):
                break
            for length in found:
                members.append(length)
                stock.take(length)
        more = min(int(stock.left[length]) // times for length, times in Counter(members).items())
        for length in members:
            stock.take(length, more)
        plan.append((tuple(members), 1 + more))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Columns: first (length, rank) of a run of pieces, the sequence of its first piece, their offset."""
    used, rows, sequence = defaultdict(int), [], 0
    for members, copies in plan:
        offset = 0
        for length in members:
            rows.append((length * _RANKS + used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 3).T


def _placed(numbered: DataFrame, capacity: int) -> DataFrame:
    """Replace ``task, rank`` of written rows by ``sequence_id, offset``; 16-bit ``ids``, if any, are widened.

    Where a task's pieces begin among all of their length is saved by task. The
    readers of its rows look that up, so the pieces themselves need not move.
    """
    per_task = saved(numbered.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row.length] = row.n
    keys, sequences, offsets = _places(packing_plan(counts))
    names = [c for c in numbered.columns if c not in ("task", "rank")]

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    folder = fresh_dir(numbered.sparkSession, "first-ranks")
    (per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
     .repartition("task").write.partitionBy("task").parquet(folder))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = None, np.zeros(capacity + 1, np.int64)
        for batch in blocks(batches, "ids") if "ids" in names else batches:
            lengths, tasks = batch.column("length").to_numpy(), batch.column("task").to_numpy()
            key = lengths * _RANKS + batch.column("rank").to_numpy()
            starts = np.flatnonzero(np.diff(tasks, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(tasks)]):
                if tasks[start] != known:
                    known = tasks[start]
                    ranks = read_folder(f"{folder}/task={known}", ["length", "first"])
                    first[ranks["length"].to_numpy()] = ranks["first"].to_numpy()
                key[start:end] += first[lengths[start:end]]
            at = np.searchsorted(keys, key, side="right") - 1
            columns = [_widened(batch.column(c), lengths) if c == "ids" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                                             [*names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, StructType([*numbered.select(names).schema]).add("sequence_id", "long").add("offset", "long"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: each piece's sequence and its place there, gapless from 0.

    Lengths are 1 to ``capacity``. Existing columns of the two names are
    replaced; other columns may have any name. An empty table stays empty.
    """
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")])
                         .alias("row"), F.col(length).cast("long").alias("length"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _Ranks(capacity)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *ranks.columns(batch.column("length").to_numpy())],
                                             ["row", "length", "task", "rank"])

    # Ranks count within a task; they hold because the table is written once.
    numbered = saved(rows.mapInArrow(number, StructType([*rows.schema]).add("task", "long").add("rank", "long")), "pieces")
    return _placed(numbered, capacity).select("row.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each document in its place: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Every document gets an end id. All pieces of a cut document but the first are
    full. ``ids`` are unsigned 32-bit little-endian. A null or empty text is one piece
    that holds only the end id; repeated rows are separate documents.
    """
    return _placed(saved(_document_pieces(docs, tokenizer_file, capacity), "document-pieces"), capacity)


def document_packing(spark, tables_dir: str) -> DataFrame:
    """All documents of a table folder packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packed_documents(table(spark, tables_dir, "documents"), default_tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
