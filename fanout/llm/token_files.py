"""Token ids of a corpus in binary files, packed with Simple-8b.

A file is a row of sections. Each has six counts (64-bit: documents, documents
without id, ids, words, blocks, escapes) and then, as 64-bit little-endian
numbers: the documents' ids, their token counts, the blocks' offsets, the words,
the escapes' positions and the escapes. Documents stand in ascending order of
id, within a file and from file to file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanout.llm.common import blocks, saved, utf8
from fanout.llm.simple8b import Packed, decode, encode
from fanout.llm.storage import new_file, one_task_each, open_file
from fanout.llm.tokens import END_OF_DOCUMENT, broadcast_tokenizer, default_tokenizer_file, encoder
from fanout.session import fresh_dir
from fanout.sources.tables import table


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode all documents, append ``end_id`` to each, and write the files.

    Returns the list of files: ``file, first_doc_id, n_tokens, start``, the last
    being the number of ids in all earlier files. Ids are integers; documents
    without one come first. A null text has only ``end_id``.
    """
    vocabulary = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = (b for b in blocks(batches, "text") if b.num_rows)
        section = next(sections, None)
        if section is None:
            return
        first, total = section.column("doc_id")[:1], 0
        with new_file(folder, ".s8b") as (uri, out):
            while section is not None:
                texts = [t.decode() for t in utf8(section.column("text"))]
                ids, bounds = encoder(vocabulary.value).encode(texts)
                packed = encode(np.insert(ids, bounds[1:], end_id))
                names = section.column("doc_id")
                total += packed.count
                for part in ([len(texts), names.null_count, packed.count, len(packed.words), len(packed.offsets),
                              len(packed.escapes)], names.fill_null(0).to_numpy(), np.diff(bounds) + 1, packed.offsets,
                             packed.words, packed.escape_at, packed.escapes):
                    out.write(np.asarray(part).astype("<u8").tobytes())
                section = next(sections, None)
        yield pa.RecordBatch.from_arrays([pa.array([uri]), first, pa.array([total])],
                                         ["file", "first_doc_id", "n_tokens"])

    files = saved(ordered.mapInArrow(write, "file string, first_doc_id bigint, n_tokens bigint"), "token-files")
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # one row per file


def _sections(uri: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, the bounds of each document's tokens, and the tokens, section by section."""
    with open_file(uri) as stream:
        while head := stream.read(48):
            n_docs, n_null, count, n_words, n_blocks, n_escapes = np.frombuffer(head, "<u8").astype(int).tolist()
            sizes = [n_docs, n_docs, n_blocks, n_words, n_escapes, n_escapes]
            body = np.frombuffer(stream.read(8 * sum(sizes)), "<u8")
            names, lengths, offsets, words, escape_at, escapes = np.split(body, np.cumsum(sizes)[:-1])
            ids = decode(Packed(count, words, offsets.astype(np.int64), escape_at.astype(np.int64), escapes))
            yield (pa.array(names.view(np.int64), mask=np.arange(n_docs) < n_null),
                   np.concatenate([[0], np.cumsum(lengths.astype(np.int64))]), ids.astype("<u4"))


def _read(files: DataFrame, column: str, kind: str, of_tokens) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for names, bounds, ids in _sections(row["file"]):
                    values = [of_tokens(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [names, pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(values)],
                        ["doc_id", "start", "n_tokens", column])
                    start += int(bounds[-1])

    return one_task_each(files).mapInArrow(read, f"doc_id bigint, start bigint, n_tokens bigint, {column} {kind}")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from files listed by ``write_token_files``; ids as unsigned 32-bit numbers."""
    return _read(files, "ids", "binary", lambda ids: ids.tobytes())


def read_token_checksums(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` from the files, to check them without moving the ids."""
    return _read(files, "ids_crc32", "bigint", zlib.crc32)


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents of a table folder as token files and read back each one's place and checksum."""
    files = write_token_files(table(spark, tables_dir, "documents"), fresh_dir(spark, "tokens"),
                              default_tokenizer_file())
    return read_token_checksums(files)
