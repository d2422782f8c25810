"""Run-length index of a text collection: where do long strings occur again?

The index is built over the Burrows-Wheeler transform of the collection.  In
repetitive text the transform has few runs of equal letters.  The length of
the longest match of a suffix with its neighbour in suffix order needs to be
known only where a run begins or ends: from any other position it is the one
of the position before it, less one.  So only the run ends are sampled, and
the matching statistics of the whole collection against itself are streamed
from these samples in text order.
"""

from __future__ import annotations

import numpy as np

_SYMBOL_BITS = 9  # a byte plus one, as 0 ends each string
_FIRST = 7  # symbols in the first sort key


def suffix_order(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes sorted by their first ``depth`` symbols or more.

    Also returns, per prefix length, ranks that are equal for equal prefixes.
    """
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_FIRST, symbols.dtype)])
    key = np.zeros(n, np.uint64)
    for k in range(_FIRST):
        key = (key << np.uint64(_SYMBOL_BITS)) | padded[k:k + n]
    order = np.argsort(key)
    fresh = np.ones(n, bool)
    fresh[1:] = key[order][1:] != key[order][:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    length, levels = _FIRST, [(_FIRST, rank.astype(np.int32))]
    while length < depth:
        alone = fresh & np.append(fresh[1:], True)
        place = np.flatnonzero(~alone)
        if not len(place):
            break
        suffix = order[place]
        key = (rank[suffix] << 32) | rank[np.minimum(suffix + length, n - 1)]
        by = np.argsort(key)
        key, suffix = key[by], suffix[by]
        order[place] = suffix
        begins = np.ones(len(key), bool)
        begins[1:] = key[1:] != key[:-1]
        fresh[place] = begins
        rank[suffix] = np.maximum.accumulate(np.where(begins, place, 0))
        length *= 2
        levels.append((length, rank.astype(np.int32)))
    return order, levels


def _common(symbols: np.ndarray, levels, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes ``a`` and ``b``."""
    a, b, last = a.copy(), b.copy(), len(symbols) - 1
    total = np.zeros(len(a), np.int64)
    for length, rank in reversed(levels):
        same = (rank[a] == rank[b]) & (a != b)
        for x in (a, b):
            x[same] = np.minimum(x[same] + length, last)
        total[same] += length
    same = np.arange(len(a))
    for _ in range(_FIRST - 1):
        x, y = a[same], b[same]
        same = same[(symbols[x] == symbols[y]) & (x != y)]
        total[same] += 1
        a[same] = np.minimum(a[same] + 1, last)
        b[same] = np.minimum(b[same] + 1, last)
    return total


def occurs_again(symbols: np.ndarray, longest: int, length: int) -> np.ndarray:
    """For every position, whether the ``length`` symbols from it on start elsewhere too.

    ``symbols`` are bytes plus one, with a 0 after each string; no string is
    longer than ``longest``.  Strings that run into a 0 are never reported for
    positions with ``length`` symbols left.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, bool)
    order, levels = suffix_order(symbols, longest + 1)
    before = np.where(order > 0, symbols[order - 1], 0)  # the transform
    ranked = levels[-1][1][order]
    # A run breaks where the letter changes, at the start of a string, and between suffixes
    # whose order is undecided.
    breaks = (before[1:] != before[:-1]) | (before[1:] == 0) | (ranked[1:] == ranked[:-1])
    gap = np.flatnonzero(breaks)  # between rows gap and gap + 1
    shared = _common(symbols, levels, order[gap], order[gap + 1])
    again = np.zeros(n, bool)
    place = np.arange(n)
    for rows, edge in ((gap + 1, order[0]), (gap, order[-1])):  # run heads, then run ends
        sample = np.full(n, -1, np.int64)
        sample[order[rows]] = shared
        sample[edge] = 0
        last = np.maximum.accumulate(np.where(sample >= 0, place, 0))
        again |= sample[last] - (place - last) >= length
    return again
