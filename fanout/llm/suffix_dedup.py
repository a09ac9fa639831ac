"""Byte strings that occur more than once in a corpus, found with suffix arrays and removed.

Where a string of ``length`` bytes starts twice, the smallest hash among its
short substrings is the same in both places. Neighbouring starts that share this
hash form a segment, and segments are dealt out by it, so equal strings meet in
one shard. Only hashes that occur twice need a look. Each shard's segments are
then sorted into one suffix array, whose common prefixes tell which starts repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.llm.common import blocks, mixed, saved, sliding, utf8
from fanout.llm.suffix_array import permuted_common_prefixes, suffix_array
from fanout.sources.tables import table

MATCH_BYTES = 400
ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 20
NO_UTF8 = b"\xff"  # a byte that no UTF-8 text has
_CLASS = ["key", "digest", "n"]
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    both = np.full((2, size), 1, np.uint64)
    both[0, 1:], both[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(both, axis=1))


def segments(data: bytes, length: int) -> np.ndarray:
    """Rows: first start, number of starts, shared hash, hash of all bytes covered, whether the shared hash recurs.

    The segments cover every start of a string of ``length`` bytes once.
    """
    if len(data) < length:
        return np.empty((5, 0), np.uint64)
    up, down = _powers(1 << max(17, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)])
    width = min(ANCHOR_BYTES, length)
    hashes = mixed((sums[width:] - sums[:-width]) * down[:len(data) - width + 1])
    least = sliding(hashes, length - width + 1, np.minimum)
    first = np.concatenate([[0], 1 + np.flatnonzero(least[1:] != least[:-1])])
    last = np.concatenate([first[1:], [len(least)]])
    end = last + length - 1
    recurs = np.array([np.count_nonzero(hashes[a:b] == value) > 1
                       for a, b, value in zip(first, end - width + 1, least[first])], np.uint64)
    return np.stack([first.astype(np.uint64), (last - first).astype(np.uint64), least[first],
                     mixed((sums[end] - sums[first]) * down[first]), recurs])


def _spans(flags: np.ndarray) -> np.ndarray:
    """Begin and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).reshape(-1, 2)


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each of the texts, the ranges of starts whose string of ``length`` bytes starts elsewhere in them too."""
    text = np.concatenate([np.frombuffer(part + NO_UTF8, np.uint8) for part in parts])
    before, common = permuted_common_prefixes(text, suffix_array(text))
    repeats = np.zeros(len(text), bool)
    same = np.flatnonzero(common >= length)
    repeats[same] = repeats[before[same]] = True
    ends = np.cumsum([len(part) + 1 for part in parts])
    # A string that runs over the end of its text is no match.
    return [_spans(repeats[end - len(part) - 1:max(end - length, end - len(part) - 1)]) for part, end in zip(parts, ends)]


_SPAN_LIST = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _span_array(values: list) -> pa.Array:
    return pa.array([[{"begin": int(a), "end": int(b)} for a, b in spans] for spans in values], _SPAN_LIST)


def _shard_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated starts in segments sorted by class; a shard is closed after SHARD_BYTES, once its last key is complete."""
    rows, size = [], 0

    def found() -> pa.RecordBatch:
        spans = repeated_starts([row[3] for row in rows], length)
        return pa.RecordBatch.from_arrays([*(pa.array([row[i] for row in rows], pa.int64()) for i in range(3)),
                                           _span_array(spans)], [*_CLASS, "spans"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in (*_CLASS, "part"))):
            if rows and row[:3] == rows[-1][:3]:
                continue
            if size > SHARD_BYTES and row[0] != rows[-1][0]:
                yield found()
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield found()


def without_repeated_bytes(docs: DataFrame, length: int = MATCH_BYTES, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings are bytes of the UTF-8 text, don't cross documents, and are judged
    on the input, so no copy stays. Returns ``doc_id, n_bytes, removed, kept``:
    the removed runs as ``begin`` and ``end``, and the remaining bytes. Null is
    empty. Repeated rows are copies of each other.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(doc_id, text).alias("doc"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = [segments(data, length) for data in utf8(batch.column("text"))]
            columns = np.concatenate(found, axis=1).view(np.int64)
            row = np.repeat(np.arange(len(found)), [f.shape[1] for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), *map(pa.array, columns[:4]), pa.array(columns[4] > 0)],
                ["doc", "first", "n", "key", "digest", "recurs"])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows = [(w["key"], w["digest"], w["n"], data[w["first"]:w["first"] + w["n"] + length - 1])
                    for data, wanted in zip(utf8(batch.column("text")), batch.column("wanted").to_pylist()) for w in wanted]
            yield pa.RecordBatch.from_pylist([dict(zip((*_CLASS, "part"), row)) for row in rows], pa.schema(
                [*((c, pa.int64()) for c in _CLASS), ("part", pa.binary())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            removed, kept, sizes = [], [], []
            for data, starts in zip(utf8(batch.column("text")), batch.column("starts").to_pylist()):
                change = np.zeros(len(data) + 1, np.int64)
                for part in starts or ():
                    for span in part["spans"]:
                        change[part["first"] + span["begin"]] += 1
                        change[part["first"] + span["end"] + length - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed.append(_spans(gone))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if starts else data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), _span_array(removed),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    found = saved(docs.mapInArrow(cut, "doc bigint, first bigint, n bigint, key bigint, digest bigint, recurs boolean")
                  .withColumn("row", F.monotonically_increasing_id()), "segments")
    # Equal segments form a class; suffix arrays compare one of each where classes share a key or a text repeats itself.
    classes = found.groupBy(*_CLASS).agg(F.count("*").alias("copies"), F.min("row").alias("row"),
                                         F.max("recurs").alias("recurs"))
    keys = (classes.groupBy("key").agg(F.count("*").alias("classes"), F.max("recurs").alias("recurs"))
            .filter("classes > 1 OR recurs").select("key"))
    wanted = (found.select("row", "doc", "first").join(classes.join(keys, "key", "left_semi"), "row")
              .groupBy("doc").agg(F.collect_list(F.struct(*_CLASS, "first")).alias("wanted")))
    # The same columns as in the last join, so that Spark moves the texts once for both.
    parts = docs.join(wanted, "doc").select("doc_id", "text", "wanted").mapInArrow(
        take, "key bigint, digest bigint, n bigint, part binary")
    repeats = (parts.repartition("key").sortWithinPartitions(*_CLASS)
               .mapInArrow(lambda batches: _shard_repeats(batches, length),
                           "key bigint, digest bigint, n bigint, spans array<struct<begin: bigint, end: bigint>>"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("n").alias("end")))
    spans = (classes.select(*_CLASS, "copies").join(repeats, _CLASS, "left")
             .withColumn("spans", F.when(F.col("copies") > 1, whole).otherwise(F.col("spans")))
             .filter(F.size("spans") > 0).select(*_CLASS, "spans"))
    starts = found.join(spans, _CLASS).groupBy("doc").agg(F.collect_list(F.struct("first", "spans")).alias("starts"))
    return docs.join(starts, "doc", "left").select("doc_id", "text", "starts").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes bigint, removed array<struct<begin: bigint, end: bigint>>, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document of a table folder without its repeated strings of 400 bytes."""
    sizes = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return without_repeated_bytes(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", sizes.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
