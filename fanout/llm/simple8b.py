"""Simple-8b: integers packed into 64-bit words, encoded and decoded with numpy.

The top four bits of a word select how many integers it holds and how wide they
are. Integers are coded in blocks, each starting at a word of its own, so blocks
can be decoded alone or all at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
#: Integers per word and bits per integer, by selector, as the format defines them.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_LIMITS = np.array([1 << int(w) for w in WIDTHS[1:]], np.uint64)
_ROW = BLOCK + int(COUNTS[0])


@dataclass
class Packed:
    """``words`` of all blocks; block i starts at ``offsets[i]``. Values of 2**60 or more are kept as escapes."""

    count: int
    words: np.ndarray
    offsets: np.ndarray
    escape_at: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> Packed:
    """Pack unsigned integers, as many as fit into each word."""
    values = values.astype(np.uint64)
    escape_at = np.flatnonzero(values >= _LIMITS[-1])
    escapes = values[escape_at]
    values[escape_at] = 0
    blocks = -(-len(values) // BLOCK)
    rows = np.zeros((blocks, _ROW), np.uint64)
    rows[:, :BLOCK] = np.concatenate([values, np.zeros(blocks * BLOCK - len(values), np.uint64)]).reshape(-1, BLOCK)
    rows = rows.reshape(-1)
    wide = np.searchsorted(_LIMITS, rows, side="right").astype(np.uint8)  # 0: zero, else by selector from 2 up
    choice = np.full(len(rows), 15, np.uint8)
    for selector in range(14, -1, -1):  # from the widest of 2 integers on to that of 240
        more = int(COUNTS[selector] - COUNTS[selector + 1])
        wide = np.maximum(wide[:-more], wide[more:])
        choice[:len(wide)][wide <= max(0, selector - 1)] = selector
    at, start = np.arange(blocks) * _ROW, np.arange(blocks) * _ROW
    taken = []
    while len(at):  # the next word of every unfinished block
        taken.append(at)
        at = at + COUNTS[choice[at]]
        going = at - start < BLOCK
        at, start = at[going], start[going]
    first = np.sort(np.concatenate(taken)) if taken else np.empty(0, np.int64)
    selectors = choice[first]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in range(2, 16):
        chosen = np.flatnonzero(selectors == selector)
        for i in range(COUNTS[selector]):
            words[chosen] |= rows[first[chosen] + i] << np.uint64(i * WIDTHS[selector])
    return Packed(len(values), words, np.searchsorted(first, np.arange(blocks) * _ROW), escape_at, escapes)


def decode(packed: Packed) -> np.ndarray:
    """The packed integers, as unsigned 64-bit numbers."""
    blocks = len(packed.offsets)
    selectors = (packed.words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    before = ends - COUNTS[selectors]
    sizes = np.diff(np.concatenate([packed.offsets, [len(packed.words)]]))
    first = before - np.repeat(before[packed.offsets] - np.arange(blocks) * _ROW, sizes)
    rows = np.zeros(blocks * _ROW, np.uint64)
    for selector in range(2, 16):
        chosen = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for i in range(COUNTS[selector]):
            rows[first[chosen] + i] = packed.words[chosen] >> np.uint64(i * WIDTHS[selector]) & mask
    values = rows.reshape(blocks, _ROW)[:, :BLOCK].reshape(-1)[:packed.count]
    values[packed.escape_at] = packed.escapes
    return values
