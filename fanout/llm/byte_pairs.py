"""Token ids of texts and texts of token ids, by byte-pair merges in numpy.

A vocabulary file of the tokenizers library gives the merges. The symbols of many
words lie in one flat array. Each round finds the rank of every neighbouring
pair by binary search over the sorted pair keys, and merges the lowest-ranked
pair of each word wherever it occurs there. Words that have no pair left to merge
leave the array.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.llm.common import blocks
from fanout.llm.tokens import broadcast_tokenizer, default_tokenizer_file
from fanout.sources.tables import table

WORDS_KEPT = 500_000
IDS_AT_ONCE = 500_000
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class BytePairs:
    """Encodes and decodes with one byte-level vocabulary, given as the JSON text of its file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        if parts["model"]["type"] != "BPE" or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary")
        vocabulary, of_byte = parts["model"]["vocab"], _byte_characters()
        self._special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._byte_ids = np.zeros(256, np.int64)
        for character, byte in of_byte.items():
            self._byte_ids[byte] = vocabulary[character]
        self._size = max([*vocabulary.values(), *self._special.values()]) + 1
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in parts["model"]["merges"]]
        keys = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in pairs], np.int64)
        self._rank = np.argsort(keys)
        self._keys = keys[self._rank]
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        tokens = [b""] * self._size
        for token, number in vocabulary.items():
            tokens[number] = bytes(of_byte[c] for c in token)
        for token, number in self._special.items():
            tokens[number] = token.encode()
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_lengths = np.fromiter(map(len, tokens), np.int64, self._size)
        self._token_starts = np.cumsum(self._token_lengths) - self._token_lengths
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = dict.fromkeys(self._special)
        self._known.update((token, i) for i, token in enumerate(self._special))
        self._ids = np.array(list(self._special.values()), np.int64)
        self._lengths = np.ones(len(self._special), np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of symbols; _NO_RANK where the vocabulary has no such merge."""
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._rank[at], _NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words that are not empty, one word after another, and each word's number of ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols, owner = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(symbols), _NO_RANK)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])  # of each symbol with the next one of its word
        done_ids, done_owner = [], []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            open_words = lowest < _NO_RANK
            if not open_words.all():
                going = np.repeat(open_words, sizes)
                done_ids.append(symbols[~going])
                done_owner.append(owner[~going])
                symbols, owner, ranks, sizes, lowest = symbols[going], owner[going], ranks[going], sizes[open_words], lowest[open_words]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of pairs that overlap, as in a run of one letter, every second one is merged, from the left.
            follows = np.concatenate([[False], chosen[1:] == chosen[:-1] + 1])
            if follows.any():
                place = np.arange(len(chosen))
                chosen = chosen[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            symbols[chosen] = self._merged[ranks[chosen]]
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            at = chosen - np.arange(len(chosen))  # each merged symbol's place once the others are gone
            symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
            near = np.concatenate([at, at[at > 0] - 1])
            ranks[near] = _NO_RANK
            near = near[near < len(symbols) - 1]
            near = near[owner[near] == owner[near + 1]]
            ranks[near] = self._ranks(symbols[near], symbols[near + 1])
        if not done_ids:
            return np.empty(0, np.int64), lengths
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _words(self, text: str) -> list[str]:
        if self._special_pattern is None or not self._special_pattern.search(text):
            return _WORD.findall(text)
        parts = self._special_pattern.split(text)
        return list(chain.from_iterable([part] if i % 2 else _WORD.findall(part) for i, part in enumerate(parts)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the bounds of each text in it. A null text has none."""
        if len(self._known) > WORDS_KEPT:
            self._forget()
        known, numbers, counts, new = self._known, [np.empty(0, np.int64)], np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            if text:
                words = self._words(text)
                for word in set(words).difference(known):
                    known[word] = len(known)
                    new.append(word.encode())
                numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                counts[i] = len(words)
        ids, lengths = self.merge(new)
        self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, lengths])
        numbers = np.concatenate(numbers)
        lengths = self._lengths[numbers]
        return (_runs(self._ids, (np.cumsum(self._lengths) - self._lengths)[numbers], lengths),
                np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts whose ids lie between the bounds. Unknown ids are skipped; bytes that are not UTF-8 become U+FFFD."""
        known = (ids >= 0) & (ids < self._size)
        ids = np.where(known, ids, 0)
        lengths = np.where(known, self._token_lengths[ids], 0)
        joined = _runs(self._token_bytes, self._token_starts[ids], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()
        return [joined[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _byte_pairs(definition: str) -> BytePairs:
    """One vocabulary's tables and known words, kept for the next batch or task of the same Python worker."""
    return BytePairs(definition)


def _id_lists(texts: pa.Array, pairs: BytePairs) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The token ids of a block of texts as lists, and the same as one array with bounds."""
    ids, bounds = pairs.encode(texts.to_pylist())
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))), ids, bounds


def token_ids(text: str | Column, vocabulary: Broadcast) -> Column:
    """The token ids of a text, as ``array<int>``; of a null text, an empty array.

    ``vocabulary`` is a broadcast vocabulary file (``tokens.broadcast_tokenizer``).
    Strings of special tokens in a text become those tokens; nothing is added,
    cut or padded. Letters and digits are told by the Unicode tables of the
    regex package.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        done = [pa.array([], pa.list_(pa.int32()))]
        for block in blocks([pa.record_batch([texts], ["text"])], "text"):
            done.append(_id_lists(block.column("text"), _byte_pairs(vocabulary.value))[0])
        return pa.concat_arrays(done)

    return encode(text)


def token_text(ids: str | Column, vocabulary: Broadcast) -> Column:
    """The text of token ids, special tokens included; of a null array, an empty text."""
    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        bounds = np.concatenate([[0], np.cumsum(arrays.value_lengths().to_numpy(zero_copy_only=False))])
        ids, texts, first = arrays.flatten().fill_null(-1), [pa.array([], pa.string())], 0
        while first < len(arrays):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + IDS_AT_ONCE)) - 1)
            some = ids[bounds[first]:bounds[last]].to_numpy().astype(np.int64)
            texts.append(pa.array(_byte_pairs(vocabulary.value).decode(some, bounds[first:last + 1] - bounds[first]), pa.string()))
            first = last
        return pa.concat_arrays(texts)

    # Spark would compute ids that come from a Python function twice, if they went straight into the next one.
    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def token_round_trips(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of every document's ``text``, and the text that they decode to.

    As ``token_ids`` and ``token_text`` return them, but block by block in one
    Python worker a task, so that memory doesn't grow with the rows of a batch.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            pairs = _byte_pairs(vocabulary.value)
            lists, ids, bounds = _id_lists(block.column("text"), pairs)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists, pa.array(pairs.decode(ids, bounds), pa.string())],
                                             ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(both, f"doc_id {kind}, ids array<int>, decoded string")


def document_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents of a table folder, decode the ids again, and return digests of both per document."""
    done = token_round_trips(table(spark, tables_dir, "documents"), broadcast_tokenizer(spark, default_tokenizer_file()))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
