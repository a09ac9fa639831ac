"""Document quality by the perplexity of an n-gram model trained on trusted text.

The n-grams of trusted texts are counted and become a table of probabilities. The
documents are taken in blocks of neighbouring rows. Each block's distinct n-grams
are joined with that table, and what the model knows of them is saved by block,
so a task scores its documents with just the part of the model that they need.
Which rows are trusted is saved by block as well, so texts never move. A document
is rejected if its perplexity is above a quantile of the trusted documents in its
language.

There are two models, each trained on half of the trusted documents. A document
is scored by the model of the half that its id doesn't belong to, so none is
scored by a model that has seen it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.llm.char_lm import BITS, ORDER, costs, discounts, ending, grams, needed, summed
from fanout.llm.common import blocks, saved, utf8
from fanout.llm.storage import read_folder
from fanout.session import fresh_dir
from fanout.sources.tables import table

QUANTILE = 0.99
PRIOR_SYMBOLS = 300
BLOCK_ROWS = 16_384
_PARTS = ["share_0", "left_0", "share_1", "left_1"]
_Pick = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def count_grams(texts: DataFrame, pick: _Pick = iter) -> DataFrame:
    """``half, gram, n``: how often each n-gram of ORDER symbols occurs in ``texts(text, half)``, by half (0 or 1).

    ``pick`` takes a task's rows and returns ``text, half`` of those that count. It runs in
    the Python worker that counts, since a second one for each task would need as much memory again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in blocks(pick(batches), "text"):
                numbers, (first, last) = grams(utf8(batch.column("text")))
                for half in (0, 1):
                    own = batch.column("half").to_numpy() == half
                    inside = np.zeros(len(numbers) + 1, np.int64)
                    np.add.at(inside, first[own], 1)
                    np.add.at(inside, last[own], -1)
                    found, n = np.unique(numbers[np.cumsum(inside[:-1]) > 0], return_counts=True)
                    yield found << 1 | half, n

        for keys, n in summed(parts()):
            yield pa.RecordBatch.from_arrays([pa.array(keys & 1), pa.array(keys >> 1), pa.array(n)], ["half", "gram", "n"])

    return (texts.mapInArrow(count, "half bigint, gram bigint, n bigint")
            .groupBy("half", "gram").agg(F.sum("n").alias("n")))


def gram_model(texts: DataFrame, pick: _Pick = iter) -> DataFrame:
    """Interpolated modified Kneser-Ney models of ``texts(text, half)``, one for each half; ``pick`` as in ``count_grams``.

    Returns ``gram, share_0, left_0, share_1, left_1`` of every n-gram and
    context seen, with shares and remainders as ``char_lm.costs`` takes them. N-grams shorter
    than ORDER count the different symbols seen before them. Each length has its
    own discounts for counts of one, two and more.
    """
    longest = saved(count_grams(texts, pick), "gram-counts")
    endings = F.explode(F.array(*(F.struct(F.lit(k - 1).alias("order"), ending(F.col("gram"), k).alias("longer"),
                                           ending(F.col("gram"), k - 1).alias("gram")) for k in range(2, ORDER + 1))))
    shorter = (longest.select("half", endings.alias("e")).select("half", "e.*").distinct()
               .groupBy("half", "order", "gram").agg(F.count("*").alias("n")))
    counts = saved(shorter.unionByName(longest.withColumn("order", F.lit(ORDER))), "gram-levels")
    few = {(r.half, r.order, r.n): r["count"] for r in  # at most four rows for each half and length
           counts.filter("n <= 4").groupBy("half", "order", "n").count().collect()}
    cuts = [cut for half in (0, 1) for order in range(1, ORDER + 1)
            for cut in discounts(*(few.get((half, order, n), 0) for n in range(1, 5)))]
    place = (F.col("half") * ORDER + F.col("order") - 1) * 3 + F.least("n", F.lit(3)) - 1
    counts = (counts.withColumn("cut", F.get(F.array(*map(F.lit, cuts)), place.cast("int")))
              .withColumn("context", F.shiftright("gram", BITS)))
    contexts = counts.groupBy("half", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cuts"))
    shares = counts.join(contexts, ["half", "context"]).select(
        "half", "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"), F.lit(None).cast("double").alias("left"))
    rest = contexts.select("half", F.col("context").alias("gram"), F.lit(None).cast("double").alias("share"),
                           (F.col("cuts") / F.col("total")).alias("left"))
    of = lambda half, name, default: F.coalesce(F.max(F.when(F.col("half") == half, F.col(name))), F.lit(default)).cast("float")
    return shares.unionByName(rest).groupBy("gram").agg(
        *(of(int(part[-1]), part[:-2], 0.0 if part.startswith("share") else 1.0).alias(part) for part in _PARTS))


def _from_files(docs: DataFrame) -> DataFrame:
    """``docs``, whose rows have a place in a file; rows that don't come from files are saved first."""
    if docs._jdf.queryExecution().analyzed().metadataOutput().size() == 1:
        return docs
    return saved(docs.select("doc_id", "lang", "text"), "texts")


def _in_blocks(docs: DataFrame, rows: int) -> DataFrame:
    """``doc_id, lang, text, half, block, row`` of documents from files. Blocks are runs of rows in a file."""
    row = F.col("_metadata.row_index")
    return docs.select("doc_id", "lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"),
                       F.xxhash64("_metadata.file_path", F.floor(row / rows)).alias("block"), row.alias("row"))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in blocks(batches, "text"):
        block = batch.column("block").to_numpy()
        starts = [0, *(1 + np.flatnonzero(block[1:] != block[:-1])), len(block)]
        for start, end in zip(starts, starts[1:]):
            yield int(block[start]), batch.slice(start, end - start)


def _trusted_rows(docs: DataFrame, trusted: DataFrame, rows: int = BLOCK_ROWS) -> tuple[DataFrame, _Pick]:
    """All documents in blocks, and what picks ``text, half`` of the trusted ones from a task's rows."""
    docs = _in_blocks(_from_files(docs), rows)
    folder = fresh_dir(docs.sparkSession, "trusted-by-block")
    (docs.select("doc_id", "block", "row").join(trusted, "doc_id", "left_semi").select("block", "row")
     .repartition("block").write.partitionBy("block").parquet(folder))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, pieces in groupby(_by_block(batches), lambda piece: piece[0]):
            found = read_folder(f"{folder}/block={block}", ["row"])
            if found:
                for _, piece in pieces:
                    good = np.isin(piece.column("row").to_numpy(), found["row"].to_numpy())
                    yield piece.select(["text", "half"]).filter(pa.array(good))

    return docs.select("text", "half", "block", "row"), pick


def trusted_texts(docs: DataFrame, trusted: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """``text, half`` of every document whose ``doc_id`` is in ``trusted``.

    ``docs`` has to return the same rows each time it is read.
    """
    source, pick = _trusted_rows(docs, trusted, rows)
    return source.mapInArrow(pick, "text string, half bigint")


def text_costs(docs: DataFrame, model: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id, lang, cost, n_symbols``: each text's negative log probability under the other half's model.

    ``docs`` has to return the same rows each time it is read.
    """
    docs = _in_blocks(_from_files(docs), rows)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, pieces in groupby(_by_block(batches), lambda piece: piece[0]):
            seen = (np.unique(grams(utf8(piece.column("text")))[0], return_counts=True) for _, piece in pieces)
            for numbers, _ in summed(seen):
                wanted = needed(numbers)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(wanted), block)), pa.array(wanted)], ["block", "gram"])

    folder = fresh_dir(docs.sparkSession, "model-by-block")
    # Merged at every size, so that the model never has to fit into one task.
    (docs.select("text", "block").mapInArrow(ask, "block bigint, gram bigint").join(model.hint("merge"), "gram")
     .repartition("block").write.partitionBy("block").parquet(folder))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, pieces in groupby(_by_block(batches), lambda piece: piece[0]):
            part = read_folder(f"{folder}/block={block}", ["gram", *_PARTS])
            known, at = np.unique(part["gram"].to_numpy(), return_index=True) if part else (np.empty(0, np.int64), [])
            models = [part[name].to_numpy()[at] if part else np.empty(0) for name in _PARTS]
            for _, piece in pieces:
                numbers, (first, last) = grams(utf8(piece.column("text")))
                distinct, place = np.unique(numbers, return_inverse=True)
                sums = [np.concatenate([[0], np.cumsum(costs(distinct, known, *models[i:i + 2])[place])]) for i in (0, 2)]
                under_0, under_1 = (s[last] - s[first] for s in sums)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("lang"),
                     pa.array(np.where(piece.column("half").to_numpy() == 0, under_1, under_0)), pa.array(last - first)],
                    ["doc_id", "lang", "cost", "n_symbols"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, lang string, cost double, n_symbols bigint")


def quality_scores(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, prior: int = PRIOR_SYMBOLS) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, is_rejected`` of every document.

    ``trusted`` lists the ``doc_id`` of documents known to be good; models and
    thresholds come from all of them. The perplexity of a text is that after
    ``prior`` symbols of average trusted text, which keeps a few odd characters
    from deciding about a short text; null and empty texts get the average.
    ``threshold`` is the quantile of the trusted documents in the document's
    language (null is a language of its own), or in all languages where this one
    has none. Without trusted documents nothing is rejected. Repeated rows are
    each scored.
    """
    docs, trusted = _from_files(docs), saved(trusted.select("doc_id").distinct(), "trusted")
    model = saved(gram_model(*_trusted_rows(docs, trusted)), "gram-model")
    scored = saved(text_costs(docs, model), "costs")
    average = scored.join(trusted, "doc_id", "left_semi").agg(
        F.coalesce(F.sum("cost") / F.nullif(F.sum("n_symbols"), F.lit(0)), F.lit(0.0)).alias("average"))
    scored = scored.crossJoin(F.broadcast(average)).select("doc_id", "lang", F.exp(  # one row
        (F.col("cost") + prior * F.col("average")) / (F.col("n_symbols") + prior)).alias("perplexity"))
    good = scored.join(trusted, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    by_language = good.groupBy(F.col("lang").alias("of")).agg(limit.alias("own"))
    return (scored.join(by_language, F.col("lang").eqNullSafe(F.col("of")), "left")
            .crossJoin(F.broadcast(good.agg(limit.alias("overall"))))  # one row
            .withColumn("threshold", F.coalesce("own", "overall"))
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") > F.col("threshold"), F.lit(False)).alias("is_rejected")))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that ``labels(doc_id, quality, toxic)`` call good and not toxic."""
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def without_poor_text(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The documents that the classifier does not reject, columns unchanged."""
    rejected = quality_scores(docs, trusted_documents(labels), quantile).filter("is_rejected").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document of a table folder."""
    return quality_scores(table(spark, tables_dir, "documents"), trusted_documents(table(spark, tables_dir, "labels")))
