"""Character n-grams and their probabilities under an interpolated modified Kneser-Ney model.

Texts are folded to an alphabet of 32 symbols. An n-gram is a number: a leading 1,
then five bits a symbol, so n-grams of different lengths differ as well. Without
its last symbol it is the context of that symbol.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

ORDER = 5
BITS = 5
_CAPITAL, _DIGIT, _STOP, _MARK, _LINE = 27, 28, 29, 30, 31


def _fold() -> np.ndarray:
    """Symbol of each byte: 0 white space, 1-26 letters, then digits, stops, other marks and line ends."""
    table = np.full(256, _MARK, np.uint8)
    table[[9, 11, 12, 13, 32]] = 0
    table[10] = _LINE
    table[48:58] = _DIGIT
    table[[ord(c) for c in ".,;:?"]] = _STOP
    for first in (65, 97):
        table[first:first + 26] = np.arange(1, 27)
    table[128:] = 1 + np.arange(128) % 26  # bytes of letters beyond ASCII count as some letter
    return table


_FOLD = _fold()


def grams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of ORDER symbols, and the bounds of each text's. A capital is a mark followed by its letter.

    Each text is preceded by white space, so it has as many n-grams as symbols.
    """
    lead = b" " * (ORDER - 1)
    data = np.frombuffer(lead + lead.join([*texts, b""]), np.uint8)
    capital = (data >= 65) & (data <= 90)
    at = np.arange(len(data)) + np.cumsum(capital)
    symbols = np.full(len(data) + int(capital.sum()), _CAPITAL, np.uint8)
    symbols[at] = _FOLD[data]
    numbers = np.ones(max(0, len(symbols) - ORDER + 1), np.int64)
    for i in range(ORDER):
        numbers = numbers << BITS | symbols[i:i + len(numbers)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes + len(lead)) - sizes - len(lead)
    bounds = np.stack([first, first + sizes])
    shift = np.concatenate([[0], np.cumsum(capital)])
    return numbers, bounds + shift[np.minimum(bounds + np.array([[0], [len(lead)]]), len(data))]


def ending(numbers, order: int):
    """The last ``order`` symbols of n-grams that have at least as many; takes arrays, numbers and Spark columns."""
    return numbers % (1 << BITS * order) + (1 << BITS * order)


def summed(parts: Iterable[tuple[np.ndarray, np.ndarray]], most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers with their counts added up, in few large parts. Holds about ``most`` numbers at a time."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > most:
            held = [_sum(held)]
            size = len(held[0][0])
            if size > most // 2:
                yield held.pop()
                size = 0
    if held:
        yield _sum(held)


def _sum(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    numbers, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return numbers, np.bincount(at, np.concatenate([p[1] for p in parts]), len(numbers)).astype(np.int64)


def needed(numbers: np.ndarray) -> np.ndarray:
    """The distinct n-grams and contexts of all lengths that the probabilities of ``numbers`` depend on."""
    found = [np.unique(numbers)]
    for order in range(ORDER - 1, 0, -1):
        found.append(np.unique(ending(found[-1], order)))
    return np.unique(np.concatenate([*found, *(f >> BITS for f in found)]))


def discounts(singles: int, doubles: int, triples: int, fours: int) -> tuple[float, float, float]:
    """What n-grams seen once, twice and more often give up, from how many n-grams are seen one to four times."""
    n = [max(1, k) for k in (singles, doubles, triples, fours)]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) for k in (1, 2, 3))


def costs(numbers: np.ndarray, known: np.ndarray, share: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Negative log probability of each n-gram's last symbol after the symbols before.

    ``known`` are the model's n-grams in ascending order. ``share`` is what an
    n-gram has of its context's probability, ``left`` what it leaves, as a
    context, to the shorter one. Unknown n-grams have no share, and unknown
    contexts leave everything.
    """
    def look(values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
        if not len(known):
            return np.full(len(wanted), default)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, values[at], default)

    p = np.full(len(numbers), 1 / (1 << BITS))
    for order in range(1, ORDER + 1):
        gram = ending(numbers, order)
        p = look(share, gram, 0.0) + look(left, gram >> BITS, 1.0) * p
    return -np.log(np.maximum(p, 1e-12))
