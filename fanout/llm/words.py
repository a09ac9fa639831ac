"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of letters or digits: a byte range of the UTF-8 text without
ASCII punctuation, control characters or white space. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from fanout.llm.common import mixed

_SPACE = 0x20
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else _SPACE
              for b in range(256))
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    both = np.full((2, count), 1, np.uint64)
    both[0, 1:], both[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(both, axis=1))


@dataclass
class Words:
    """``hashes`` of all words; text i has those from ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``ends`` are their places in the texts joined by one byte.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _split_unspaced(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words cut so that each character of Chinese, Japanese, Thai, Lao, Khmer and Burmese is one of its own."""
    lead = np.flatnonzero((buffer >= 0xE0) & (buffer <= 0xE9))
    first, second = buffer[lead], buffer[np.minimum(lead + 1, len(buffer) - 1)]
    alone = lead[(first >= 0xE3) | (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
                 | (first == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))]
    if not len(alone):
        return starts, ends
    cut = np.union1d(starts, np.setdiff1d(np.concatenate([alone, alone + 3]), ends))
    return cut, np.minimum(ends[np.searchsorted(ends, cut, side="right")], np.append(cut[1:], len(buffer)))


def split_words(texts: Sequence[bytes], unspaced: bool = False) -> Words:
    """The texts' words; with ``unspaced``, scripts written without spaces are cut into characters."""
    buffer = np.frombuffer(b" ".join([*texts, b""]).translate(_FOLD), np.uint8)
    inside = np.concatenate([[False], buffer != _SPACE, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if unspaced:
        starts, ends = _split_unspaced(buffer, starts, ends)
    size = 1 << max(20, int(len(buffer)).bit_length())
    up, down = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(buffer * up[:len(buffer)], dtype=np.uint64)])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return Words(mixed((sums[ends] - sums[starts]) * down[starts]),
                 np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])), starts, ends)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring words; none if there are fewer."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i:i + count]
    return mixed(total)
