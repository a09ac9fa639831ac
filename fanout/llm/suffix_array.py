"""Suffix arrays by induced sorting, and permuted common prefixes, with numpy.

A suffix is small if it sorts before the one that starts a symbol later, else
large. Once the leftmost small suffix of every run is in order, all others
follow from it: symbol by symbol, each sorted suffix puts the one that starts a
symbol earlier into the next free place of its first symbol.
"""

from __future__ import annotations

import numpy as np


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, pair by pair, up to ``most`` if given.

    Eight symbols are compared at a time.
    """
    padded = np.append(text, np.zeros(8, np.uint8))
    eights = np.zeros(len(text) + 1, np.uint64)
    for i in range(8):
        eights |= padded[i:i + len(eights)].astype(np.uint64) << np.uint64(8 * i)
    limits = len(text) - np.maximum(a, b)
    limits = limits if most is None else np.minimum(limits, most)
    lengths, pairs, at = limits.copy(), np.arange(len(a)), 0
    while len(pairs):
        differs = eights[a[pairs] + at] ^ eights[b[pairs] + at]
        equal = np.bitwise_count((differs & -differs) - np.uint64(1)).astype(int) >> 3  # symbols before the first that differs
        ended = differs != 0
        lengths[pairs[ended]] = np.minimum(at + equal[ended], limits[pairs[ended]])
        at += 8
        pairs = pairs[~ended & (limits[pairs] > at)]
    return lengths


def _group(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A stable order by symbol, each one's place among its equals, and the symbols present with their counts."""
    order = np.argsort(symbols, kind="stable")
    present, first, counts = np.unique(symbols[order], return_index=True, return_counts=True)
    return order, np.arange(len(order)) - np.repeat(first, counts), present, counts


def _induce(text: np.ndarray, starts: np.ndarray, small: np.ndarray) -> np.ndarray:
    """All suffixes in order, from ``starts``, the leftmost small ones, in order within each first symbol."""
    counts = np.bincount(text)
    tails = np.cumsum(counts)
    heads = tails - counts
    order = np.full(len(text), -1, np.int64)
    seeds = np.bincount(text[starts], minlength=len(counts))
    by_symbol, place, _, _ = _group(text[starts])
    symbols = text[starts][by_symbol]
    order[tails[symbols] - seeds[symbols] + place] = starts[by_symbol]

    def earlier(sorted_suffixes: np.ndarray, kind: bool) -> tuple[np.ndarray, ...]:
        found = sorted_suffixes[sorted_suffixes > 0] - 1
        found = found[small[found] == kind]
        by_symbol, place, present, number = _group(text[found])
        found = found[by_symbol]
        return found, text[found], place, present, number

    free = heads.copy()
    order[free[text[-1]]] = len(text) - 1
    free[text[-1]] += 1
    for symbol in np.flatnonzero(counts).tolist():
        at = heads[symbol]
        while True:
            done = at == free[symbol]
            part = order[tails[symbol] - seeds[symbol]:tails[symbol]] if done else order[at:free[symbol]]
            at = free[symbol]
            found, symbols, place, present, number = earlier(part, False)
            order[free[symbols] + place] = found
            free[present] += number
            if done:
                break
    end = tails.copy()
    for symbol in np.flatnonzero(counts)[::-1].tolist():
        at = tails[symbol]
        while True:
            done = at == end[symbol]
            part = order[heads[symbol]:free[symbol]] if done else order[end[symbol]:at]
            at = end[symbol]
            found, symbols, place, present, number = earlier(part[::-1], True)
            order[end[symbols] - 1 - place] = found
            end[present] -= number
            if done:
                break
    return order


def _sorted_by_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names: ranks of ever longer prefixes, each from two of half the length."""
    size, width = len(names), 1
    while True:
        following = np.zeros(size, np.int64)
        following[:-width] = names[width:] + 1
        keys = names * (size + 1) + following
        order = np.argsort(keys, kind="stable")
        changes = np.concatenate([[0], np.cumsum(keys[order][1:] != keys[order][:-1])])
        names = np.empty(size, np.int64)
        names[order] = changes
        if changes[-1] == size - 1:
            return order
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text``, an array of bytes, in ascending order."""
    if len(text) < 2:
        return np.arange(len(text))
    changes = np.concatenate([np.flatnonzero(text[1:] != text[:-1]), [len(text) - 1]])
    rises = np.concatenate([text[changes[:-1]] < text[changes[:-1] + 1], [False]])
    small = np.repeat(rises, np.diff(np.concatenate([[-1], changes])))
    starts = 1 + np.flatnonzero(small[1:] & ~small[:-1])
    order = _induce(text, starts, small)
    if len(starts) < 2:
        return order
    # Equal substrings from one start to the next get equal names; the sequence of names then orders the starts.
    number = np.full(len(text), -1, np.int64)
    number[starts] = np.arange(len(starts))
    ranked = order[number[order] >= 0]
    lengths = np.append(np.diff(starts) + 1, len(text))[number[ranked]]
    a, b = ranked[:-1], ranked[1:]
    same = np.flatnonzero(lengths[:-1] == lengths[1:])
    equal = np.zeros(len(a), bool)
    equal[same] = common_prefixes(text, a[same], b[same], lengths[1:][same]) == lengths[1:][same]
    names = np.empty(len(starts), np.int64)
    names[number[ranked]] = np.concatenate([[0], np.cumsum(~equal)])
    return _induce(text, starts[_sorted_by_names(names)] if equal.any() else ranked, small)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix sorted before its own (-1: none) and the length of their common prefix.

    Where both suffixes are preceded by the same symbol, the length is one less
    than that of the position before; only the others are compared.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(len(text))
    compared = (before < 1) | (at == 0) | (text[at - 1] != text[np.maximum(before, 1) - 1])
    first = np.flatnonzero(compared)
    lengths = np.zeros(len(first), np.int64)
    pairs = before[first] >= 0
    lengths[pairs] = common_prefixes(text, first[pairs], before[first[pairs]])
    source = np.cumsum(compared) - 1
    return before, lengths[source] - (at - first[source])
