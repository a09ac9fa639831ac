"""Near duplicates by SimHash, found through Golay-code fuzzy hashing.

Two 64-bit fingerprints with at most ``distance`` differing bits agree in two of
``distance + 2`` blocks. The other bits form two segments, one of which holds at
most half of the differences, so at most two. The binary Golay code maps a
23-bit segment to the codewords near it: a segment and its one-bit neighbours
decode to one or six codewords, and segments at most two bits apart share one.
The agreeing blocks and a shared codeword make the key on which fingerprints
meet; the bit distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.llm.common import blocks, mixed, saved, utf8
from fanout.llm.components import components
from fanout.sources.tables import table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CROWD_ROWS = 20_000
CROWD_SHARE = 0.001
_GOLAY = 0b101011100011  # generator polynomial of the (23, 12) code
_HASHES_AT_ONCE = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 if it has no words.

    Words are split at ASCII white space, with A-Z as a-z; fewer than ``width``
    words form one shingle. A bit is 1 if it is set in over half of the hashes.
    """
    line = b" ".join(text.lower().split())
    if not line:
        return 0
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(line)][width - 1:] or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for part in np.split(hashes, range(_HASHES_AT_ONCE, len(hashes), _HASHES_AT_ONCE)))
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


@lru_cache(maxsize=1)
def _codeword_table() -> np.ndarray:
    """The 12 data bits of the codeword nearest to each 23-bit value (three bits off at most)."""
    def remainders(values: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            values = values ^ (values >> np.uint32(bit) & np.uint32(1)) * np.uint32(_GOLAY << bit - 11)
        return values

    near = np.array([sum(1 << b for b in bits) for count in range(4) for bits in combinations(range(23), count)], np.uint32)
    errors = np.zeros(1 << 11, np.uint32)
    errors[remainders(near)] = near
    table = np.empty(1 << 23, np.uint16)
    for start in range(0, len(table), 1 << 18):  # in parts, to need little memory
        values = np.arange(start, start + (1 << 18), dtype=np.uint32)
        table[values] = (values ^ errors[remainders(values)]) >> 11
    return table


def _codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices into ``segments`` and the codewords of each segment and its one-bit neighbours, without repeats."""
    near = segments[:, None] ^ np.array([0, *(1 << b for b in range(23))], np.uint32)
    found = np.sort(_codeword_table()[near], axis=1)
    first = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
    return np.nonzero(first)[0], found[first]


def _bits(values: np.ndarray, positions: list[int]) -> np.ndarray:
    out = np.zeros(len(values), np.uint64)
    for i, position in enumerate(positions):
        out |= (values >> np.uint64(position) & np.uint64(1)) << np.uint64(i)
    return out


def _blocks(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each choice of two agreeing blocks: their bits with the choice's number, and the two segments."""
    parts = np.array_split(np.arange(64), distance + 2)
    for choice, agreeing in enumerate(combinations(range(distance + 2), 2)):
        exact = _bits(values, [int(p) for i in agreeing for p in parts[i]])
        rest = [int(p) for i in range(distance + 2) if i not in agreeing for p in parts[i]]
        yield (exact | np.uint64(choice) << np.uint64(56),
               [_bits(values, side[:23]).astype(np.uint32) for side in (rest[:len(rest) // 2], rest[len(rest) // 2:])])


def _forest(values: np.ndarray, distance: int) -> list[np.ndarray]:
    """Pairs that connect all values which chains of close values connect, one per value at most.

    A value once reached is never compared again but with those not yet reached.
    """
    links, reached = [], []
    while len(values):
        if not reached:
            reached, values = [values[0]], values[1:]
        value = reached.pop()
        close = np.bitwise_count(values ^ value) <= distance
        if close.any():
            new, values = values[close], values[~close]
            links.append(np.stack([np.full(len(new), value), new]))
            reached.extend(new)
    return links


def _crowded(fingerprints: DataFrame, distance: int) -> dict[int, int]:
    """Blocks that hold over CROWD_SHARE of all fingerprints, with the number of parts to cut them into.

    There are at most ``1 / CROWD_SHARE`` of them for each choice of blocks.
    """
    total = fingerprints.count()
    limit = max(CROWD_ROWS, int(total * CROWD_SHARE))
    if total <= limit:
        return {}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in _blocks(batch.column("fingerprint").to_numpy().view(np.uint64), distance):
                yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64))], ["block"])

    counts = fingerprints.mapInArrow(spread, "block bigint").groupBy("block").agg(F.count("*").alias("n"))
    return {row.block: -(-row.n // limit) for row in counts.filter(F.col("n") > limit).collect()}


def _cells(keys: np.ndarray, values: np.ndarray, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each value in one cell with each part, its own included, so that every two values share a cell."""
    own = mixed(values) % np.uint64(parts)
    for other in range(parts):
        low, high = np.minimum(own, np.uint64(other)), np.maximum(own, np.uint64(other))
        yield mixed(keys + mixed(low * np.uint64(parts) + high + np.uint64(1))), values


def fingerprint_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` between distinct values of ``fingerprint`` (64-bit) at most ``distance`` bits apart.

    Not every close pair is returned, but all that chains of close pairs
    connect stays connected. Crowded keys are cut into cells, such that each two
    of their fingerprints still meet in one.
    """
    if not 0 <= distance <= 5:
        raise ValueError("the code covers distances of 0 to 5 bits")
    fingerprints = fingerprints.select("fingerprint").distinct()
    crowded = _crowded(fingerprints, distance)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for block, segments in _blocks(values, distance):
                parts = np.array([crowded.get(b, 1) for b in block.view(np.int64).tolist()]) if crowded else None
                for side, segment in enumerate(segments):
                    row, codewords = _codewords(segment)
                    keys = mixed(block[row] ^ (codewords.astype(np.uint64) << np.uint64(1) | np.uint64(side)) * _ODD)
                    split = parts[row] if crowded else np.ones(len(row), int)
                    for count in np.unique(split).tolist():
                        at = split == count
                        cells = [(keys[at], values[row][at])] if count == 1 else _cells(keys[at], values[row][at], count)
                        for key, value in cells:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(key.view(np.int64)), pa.array(value.view(np.int64))], ["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, [batch.column(c).to_numpy() for c in ("key", "fingerprint")]], axis=1)
            edges = np.concatenate([[0], 1 + np.flatnonzero(held[0, 1:] != held[0, :-1]), [held.shape[1]]])
            if batch is not None:  # the last key may go on in the next batch
                edges = edges[:-1]
            starts, ends, values = edges[:-1], edges[1:], held[1].view(np.uint64)
            pairs = starts[ends - starts == 2]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            found = [np.stack([values[pairs], values[pairs + 1]])]
            for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                found += _forest(values[start:end], distance)
            held = held[:, edges[-1]:]
            a, b = np.unique(np.concatenate(found, axis=1).view(np.int64), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (fingerprints.mapInArrow(spread, "key bigint, fingerprint bigint").repartition("key")
            .sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id that chains of fingerprints at most
    ``distance`` bits apart reach. Null texts and texts without words have
    fingerprint 0 and link like any other. Repeated rows are kept.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            values = np.array([fingerprint(t, width) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    marked = saved(source.mapInArrow(run, f"doc_id {id_type}, fingerprint bigint"), "fingerprints")
    linked = components(fingerprint_links(marked, distance)).withColumnRenamed("node", "fingerprint")
    values = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(linked, "fingerprint", "left")
                   .withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    # Saved, so that Spark can split the join below where one group is very large.
    smallest = saved(values.groupBy("root").agg(F.min("least").alias("component_id")), "groups")
    return marked.join(values.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, columns unchanged, with one of each near-duplicate group: that of the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs, width, distance)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a table folder; fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
