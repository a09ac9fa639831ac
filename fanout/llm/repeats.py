"""Repeated lines and passages across documents, removed but for their earliest occurrence.

A line is compared whole. For passages that stand in different lines, each text
is also cut into chunks of about ten words at places that only the nearest words
decide, so that equal passages give equal chunks wherever they stand.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.llm.common import blocks, free_name, mixed, saved, sliding, utf8
from fanout.llm.words import split_words
from fanout.sources.tables import table

MIN_CHARS = 9
MIN_PASSAGE_WORDS = 16
LINE = r"\n"
PARAGRAPH = r"\n\s*\n"
_REACH = 4
_LONGEST = 32
_WEIGHTS = mixed(np.arange(1, 2 * _LONGEST + 1, dtype=np.uint64)).reshape(2, -1) | np.uint64(1)


def _units(text: str, separator: re.Pattern, min_chars: int) -> list[tuple[int, int, bytes]]:
    """Start, end and digest of each unit with enough characters; the end includes the separator."""
    found, start = [], 0
    ends = [(m.start(), m.end()) for m in separator.finditer(text)]
    for end, following in [*ends, (len(text), len(text))]:
        unit = " ".join(text[start:end].lower().split())
        if len(unit) >= min_chars:
            found.append((start, following, hashlib.blake2b(unit.encode("utf-8"), digest_size=16).digest()))
        start = following
    return found


@dataclass
class _Chunks:
    """One text's chunks: 16-byte digests, numbers of words, and first and last character with the end of the text."""

    digests: list[bytes]
    words: list[int]
    starts: list[int]
    ends: list[int]


def _chunks(texts: Sequence[bytes]) -> Iterator[_Chunks]:
    """Each text cut before every word that ranks lowest among its neighbours, and in runs without such a word."""
    words = split_words(texts, unspaced=True)
    count, sizes = len(words.hashes), np.diff(words.bounds)
    first = words.bounds[:-1][sizes > 0]
    following = np.append(words.hashes, np.uint64(0))[1:]
    following[first[1:] - 1] = 0
    # Neighbours are those of the same text: others are out of reach.
    ranks = np.full(count + _REACH * (len(texts) + 1), np.iinfo(np.uint64).max)
    at = np.arange(count) + _REACH * (np.repeat(np.arange(len(texts)), sizes) + 1)
    ranks[at] = own = mixed(words.hashes + np.uint64(3) * following)
    lowest = sliding(ranks, _REACH, np.minimum)
    cut = (own < lowest[at - _REACH]) & (own <= lowest[at + 1])
    cut[first] = True
    place = np.arange(count) - np.flatnonzero(cut)[np.cumsum(cut) - 1]
    place %= _LONGEST
    start = np.flatnonzero(place == 0)
    end = np.append(start[1:], count)[:len(start)]
    digests = np.empty((len(start), 2), np.uint64)
    for i in (0, 1):
        digests[:, i] = mixed(np.add.reduceat(words.hashes * _WEIGHTS[i, place], start)) if count else 0
    raw = digests.tobytes()
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(b" ".join([*texts, b""]), np.uint8) & 0xC0) != 0x80)])
    origin = characters[np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])]
    begins, stops = characters[words.starts[start]], characters[words.ends[end - 1]]
    bounds = np.searchsorted(start, words.bounds)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        yield _Chunks([raw[j:j + 16] for j in range(16 * a, 16 * b, 16)], (end - start)[a:b].tolist(),
                      (begins[a:b] - origin[i]).tolist(), (stops[a:b] - origin[i]).tolist())


def _passages(text: str, chunks: _Chunks, elsewhere: set[bytes], min_words: int) -> Iterator[tuple[int, int]]:
    """Start and end of each run of chunks that occurred before and has enough words."""
    seen, begin, words = set(elsewhere), 0, 0
    for i, digest in enumerate([*chunks.digests, None]):
        if digest in seen:
            words += chunks.words[i]
            continue
        if words >= min_words:
            start, end = chunks.starts[begin], len(text) if digest is None else chunks.starts[i]
            if start and text[start - 1] != "\n":  # the rest of its line stays apart from the next line
                line_end = text.find("\n", chunks.ends[i - 1], end)
                end = end if line_end < 0 else line_end
            yield start, end
        seen.add(digest)
        begin, words = i + 1, 0


def without_repeats(docs: DataFrame, separator: str = LINE, min_chars: int = MIN_CHARS, doc_id: str = "doc_id",
                    text: str = "text", removed: str = "removed", min_passage: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """The documents with repeated units and passages taken out of ``text``, and the spans taken in column ``removed``.

    Units are equal if they differ only in letter case and white space, passages
    also if they differ in ASCII punctuation. The first occurrence in the document
    with the smallest ``doc_id`` stays, as do units of fewer than ``min_chars``
    characters. Passages are found in whole chunks, at least ``min_passage`` words
    of them in a row, so some words at either end of a passage stay. Spans are start and length in characters of
    the original text. Rows without ``doc_id`` lose only what repeats inside
    them; rows that share a ``doc_id`` count as one document, so each keeps what
    it has first. Null and empty texts stay as they are.
    """
    docs = docs.drop(removed)
    names, pattern = docs.columns, re.compile(separator)
    owner, listed = (free_name(name, [*names, removed]) for name in ("repeated_in", "repeated"))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            kept = [{*chunks.digests, *(unit[2] for unit in _units(t or "", pattern, min_chars))}
                    for t, chunks in zip(batch.column("text").to_pylist(), _chunks(utf8(batch.column("text"))))]
            row = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)),
                                              pa.array([d for k in kept for d in k], pa.binary())], ["id", "digest"])

    units = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
             .mapInArrow(digest, f"id {id_type}, digest binary"))
    # Saved, so that Spark can split the join below where one unit is very frequent.
    first = saved(units.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .filter("first < last"), "repeated-units")
    repeated = (units.join(first, "digest").filter("id > first").groupBy(F.col("id").alias(owner))
                .agg(F.collect_set("digest").alias(listed)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            texts, spans = [], []
            for value, chunks, repeated_in in zip(batch.column(text).to_pylist(), _chunks(utf8(batch.column(text))),
                                                  batch.column(listed).to_pylist()):
                elsewhere = set(repeated_in or ())
                found, seen = list(_passages(value or "", chunks, elsewhere, min_passage)), set(elsewhere)
                for start, end, unit in _units(value or "", pattern, min_chars):
                    if unit in seen:
                        found.append((start, end))
                    seen.add(unit)
                parts, gone, at = [], [], 0
                for start, end in sorted(found):
                    if end > at:
                        start = max(start, at)
                        parts.append(value[at:start])
                        gone.append({"start": start, "length": end - start})
                        at = end
                texts.append("".join([*parts, value[at:]]) if gone else value)
                spans.append(gone)
            columns = {name: batch.column(name) for name in names}
            columns[text] = pa.array(texts, pa.string())
            columns[removed] = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = docs.withColumn(removed, F.expr("array(struct(0L AS start, 0L AS length))")).schema
    return docs.join(repeated, F.col(doc_id) == F.col(owner), "left").drop(owner).mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of a table folder without repeated lines and passages, with the removed spans."""
    return without_repeats(table(spark, tables_dir, "documents")).select("doc_id", "text", "removed")
