"""Token ids of texts, by a byte-level BPE vocabulary file of the tokenizers library.

A space that follows a character other than white space always starts a new
token, and a single line break is a token of its own. A text is cut there, and
every distinct piece is encoded once. The ids equal those of encoding the whole
text; most pieces repeat, which makes this several times faster. Strings of
special tokens in a text become those tokens, as by the library's own settings.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import compress

import numpy as np
from pyspark.sql import SparkSession

END_OF_DOCUMENT = 0
PIECES_KEPT = 700_000
PIECES_AT_ONCE = 1000
_LINE_BREAK = "\n",
_TWO_SPACES = re.compile(r"\s\s")
_PIECE_START = re.compile(r"(?<=\S) ")


def _pieces(text: str) -> list[str | tuple[str]]:
    """The text's pieces. One that follows a space is given without it, any other as a tuple."""
    if _TWO_SPACES.search(text):
        first, *rest = _PIECE_START.split(text)
        return [(first,), *rest]
    pieces = []
    for line in text.split("\n"):
        start = len(pieces)
        pieces += line.split(" ")
        pieces[start] = pieces[start],
        pieces.append(_LINE_BREAK)
    return pieces[:-1]


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str):
    """The vocabulary file's content as a broadcast value (one file of a few MB, whatever the input)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class _PieceIds(dict):
    """Numbers text pieces in order of first use and remembers those not yet encoded."""

    def __init__(self, pieces: Iterable[str | tuple[str]] = ()):
        super().__init__((piece, number) for number, piece in enumerate(pieces))
        self.new: list[str | tuple[str]] = []

    def __missing__(self, piece: str | tuple[str]) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())]


class Encoder:
    """Encodes texts with one vocabulary; keeps the ids of about PIECES_KEPT pieces, those used again first."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._known = _PieceIds()
        self._ids = np.empty(0, np.uint32)
        self._starts = np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Drop pieces used once so far; all, if that leaves too many."""
        kept = self._uses > 1
        if kept.sum() > PIECES_KEPT // 2:
            kept[:] = False
        lengths = np.diff(self._starts)[kept]
        self._ids = _gather(self._ids, self._starts[:-1][kept], lengths)
        self._starts = np.concatenate([[0], np.cumsum(lengths)])
        pieces = list(compress(self._known, kept.tolist()))
        self._known.clear()  # before the new one takes memory
        self._known = _PieceIds(pieces)
        self._uses = np.zeros(len(lengths), np.int64)

    def _learn(self) -> None:
        new, self._known.new = self._known.new, []
        ids, lengths = [self._ids], []
        for i in range(0, len(new), PIECES_AT_ONCE):
            pieces = [p[0] if isinstance(p, tuple) else " " + p for p in new[i:i + PIECES_AT_ONCE]]
            encoded = self._tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
            lengths.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces)))
        if new:
            self._ids = np.concatenate(ids)
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the bounds of each text in it (null: no ids)."""
        if len(self._known) > PIECES_KEPT:
            self._forget()
        numbers, counts = [np.empty(0, np.int64)], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                pieces = _pieces(text)
                numbers.append(np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces)))
                counts[i] = len(pieces)
        self._learn()
        numbers = np.concatenate(numbers)
        uses = np.bincount(numbers, minlength=len(self._known))
        uses[:len(self._uses)] += self._uses
        self._uses = uses
        lengths = np.diff(self._starts)[numbers]
        return (_gather(self._ids, self._starts[numbers], lengths),
                np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])])


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary, kept for the next batch or task of the same Python worker."""
    return Encoder(vocabulary)
