"""Benchmark passages in training documents, found by winnowing.

Of every run of neighbouring word shingles, winnowing keeps the one with the
smallest hash. Two texts that share a span of ``window`` words keep a common
shingle inside it, so documents and benchmark items first meet on these few
hashes. All spans of ``window`` words around such a meeting are then joined with
the items' spans, so a phrase that many texts hold brings no pair together unless
a whole span is shared.

Every task holds the items' hashes and the texts stay where they are stored, so
the items, unlike the documents, have to be few enough to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.llm.common import blocks, saved, sliding, utf8
from fanout.llm.words import shingles, split_words
from fanout.sources.tables import table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATED_ONE_IN = 20


def winnow(words: np.ndarray, width: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the ``width``-word shingles that are smallest in some span of ``window`` words."""
    hashes = shingles(words, width)
    run = min(window - width + 1, len(hashes))
    if run < 2:
        return np.arange(len(hashes)), hashes
    least = sliding(hashes, run, np.minimum)
    edge = np.zeros(run - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), run, np.maximum) == hashes)
    return chosen, hashes[chosen]


def _grid(length: int, window: int) -> tuple[int, int]:
    """Shingle width and span at which an item of ``length`` words is sure to meet its copies."""
    if length >= window:
        return min(SHINGLE_WORDS, window), window
    width = SHINGLE_WORDS if length >= SHINGLE_WORDS else 1
    return width, width  # a shorter item is found by any one of its shingles, so documents keep all of that width


def _anchors(words: np.ndarray, window: int) -> tuple[int, int, np.ndarray]:
    """Width, span and hashes of the shingles by which an item is found."""
    width, span = _grid(len(words), window)
    hashes = winnow(words, width, span)[1]
    return width, span, hashes if len(words) >= window else hashes.min(keepdims=True)  # any one will do for a short item


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    return known.take(np.searchsorted(known, values), mode="clip") == values


def _near(words: np.ndarray, met: np.ndarray, sizes: list[int], window: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, the distinct spans of so many words that hold a shingle of ``met``."""
    for size in sizes:
        width = _grid(size, window)[0]
        spans, inside = shingles(words, size), np.concatenate([[0], np.cumsum(np.isin(shingles(words, width), met))])
        first = np.arange(len(spans))
        yield size, np.unique(spans[inside[first + size - width + 1] > inside[first]])


def _span_rows(keys: pa.Array, found: list[list[tuple[int, np.ndarray]]], name: str) -> pa.RecordBatch:
    """One row per text and span: the text's key, the span's size and hash."""
    flat = [(row, size, hashes) for row, spans in enumerate(found) for size, hashes in spans]
    counts = [len(hashes) for _, _, hashes in flat]
    hashes = np.concatenate([np.empty(0, np.uint64), *[hashes for _, _, hashes in flat]])
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(np.repeat([row for row, _, _ in flat], counts).astype(np.int64))),
         pa.array(np.repeat([size for _, size, _ in flat], counts).astype(np.int32)), pa.array(hashes.view(np.int64))],
        [name, "size", "span"])


def shared_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Spans of items that occur in documents, ``doc_id, size, span``, and the items' spans, ``item_id, size, span``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. A span is the
    hash of ``window`` neighbouring words, or of all words of a shorter item.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def item_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(utf8(batch.column("text")))
            own = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
            yield _span_rows(batch.column("item_id"), [[(min(window, len(w)), np.unique(shingles(w, min(window, len(w)))))]
                                                       if len(w) else [] for w in own], "item_id")

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(utf8(batch.column("text")))
            rows = [(width, span, value) for a, b in zip(words.bounds, words.bounds[1:]) if b > a
                    for width, span, hashes in [_anchors(words.hashes[a:b], window)] for value in hashes.view(np.int64).tolist()]
            widths, spans, values = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(widths, pa.int32()), pa.array(spans, pa.int32()), pa.array(values, pa.int64())],
                                             ["width", "span", "hash"])

    owned = saved(items.mapInArrow(item_spans, "item_id string, size int, span bigint"), "item-spans")
    anchors = items.mapInArrow(anchor, "width int, span int, hash bigint").distinct().toArrow()
    grids = [(row["width"], row["span"]) for row in anchors.group_by(["width", "span"]).aggregate([]).to_pylist()]  # three at most
    sizes = [row.size for row in owned.select("size").distinct().collect()]  # at most ``window``
    known = docs.sparkSession.sparkContext.broadcast(np.unique(anchors["hash"].to_numpy().view(np.uint64)))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(utf8(batch.column("text")))
            kept = [[winnow(words.hashes[a:b], *grid)[1] for grid in grids] for a, b in zip(words.bounds, words.bounds[1:])]
            row = np.repeat(np.arange(len(kept)), [sum(map(len, hashes)) for hashes in kept])
            hashes = np.concatenate([np.empty(0, np.uint64), *chain.from_iterable(kept)])
            met = _among(hashes, known.value)
            row, hashes = row[met], hashes[met]
            rows = np.unique(row)
            found = [list(_near(words.hashes[words.bounds[i]:words.bounds[i + 1]], own, sizes, window))
                     for i, own in zip(rows, np.split(hashes, 1 + np.flatnonzero(np.diff(row))))]
            yield _span_rows(batch.column("doc_id").take(pa.array(rows)), found, "doc_id")

    spans = docs.mapInArrow(around, f"doc_id {id_type}, size int, span bigint")
    return saved(spans.join(owned.select("size", "span").distinct(), ["size", "span"], "left_semi")
                 .select("doc_id", "size", "span").distinct(), "shared-spans"), owned


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id",
                      item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, items`` of every document.

    Words are runs of letters or digits, with A-Z as a-z. A word is hit if it
    lies in an occurrence of ``window`` consecutive words of an item, or of a
    whole shorter item. ``items`` holds the distinct ids, as strings, of the
    items that occur. Null and wordless texts match nothing; repeated rows are
    each reported.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared, owned = shared_spans(docs, items, window)
    names = (shared.join(owned, ["size", "span"]).select(F.col("doc_id").alias("owner"), "item_id").distinct()
             .groupBy("owner").agg(F.collect_list("item_id").alias("items")))
    found = shared.select("size", "span").distinct().toArrow()  # no more than the items have
    by_size = {size: np.sort(found.filter(pc.equal(found["size"], size))["span"].to_numpy().view(np.uint64))
               for size in found["size"].unique().to_pylist()}
    spans = docs.sparkSession.sparkContext.broadcast(by_size)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(utf8(batch.column("text")))
            ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
            edges = np.zeros(len(ends) + 1, np.int64)
            for size, hashes in spans.value.items():
                at = np.flatnonzero(_among(shingles(words.hashes, size), hashes))
                at = at[at + size <= ends[at]]  # not across two texts
                edges[at] += 1
                edges[at + size] -= 1
            hit = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds), pa.int64()),
                                              pa.array(np.diff(hit[words.bounds]), pa.int64())], ["doc_id", "n_words", "n_hit"])

    marked = docs.mapInArrow(mark, f"doc_id {id_type}, n_words bigint, n_hit bigint")
    return (marked.join(names, F.col("doc_id").eqNullSafe(F.col("owner")), "left")
            .select("doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contamination(docs: DataFrame, items: DataFrame, one_in: int = CONTAMINATED_ONE_IN) -> DataFrame:
    """``benchmark_overlap`` with ``contaminated``: one word in ``one_in`` is hit, and at least one."""
    return benchmark_overlap(docs, items).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, one_in: int = CONTAMINATED_ONE_IN) -> DataFrame:
    """The documents that are not contaminated, columns unchanged."""
    dropped = contamination(docs, items, one_in).filter("contaminated").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of the items' ids."""
    report = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")
