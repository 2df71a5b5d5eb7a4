"""Repeated strings of a text, by interval expansion on its Burrows-Wheeler transform.

Suffixes that begin with one string are neighbours in sorted order.  Putting a letter
in front of the string leads, by the transform, to the interval of the longer string.
Breadth-first, strings of growing length so reveal the common prefixes of neighbouring
suffixes in increasing order, each once.  The search ends at the length asked for:
whatever has no value by then shares at least that much.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of at least their first ``depth`` symbols, which are small and not negative."""
    n, known = len(symbols), 1
    rank = np.cumsum(np.bincount(symbols) > 0)[symbols]  # from 1; 0 is beyond the end
    while True:
        ahead = lambda by: np.concatenate([rank[by:], np.zeros(min(by, n), np.int64)])
        if n < 1 << 21:
            key, known = (rank << 42) | (ahead(known) << 21) | ahead(2 * known), 3 * known
        else:
            key, known = (rank << 32) | ahead(known), 2 * known
        order = np.argsort(key)
        key = key[order]
        new = np.concatenate([[1], np.cumsum(key[1:] != key[:-1]) + 1])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if known >= depth or new[-1] == n:
            return order


def sorted_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted values, equal ones in the order of their places, and those places; both are below 2 ** 31.

    One number holds both, as sorting numbers is several times faster than sorting places by them.
    """
    both = np.sort(values << 32 | np.arange(len(values)))
    return both >> 32, both & 0xFFFFFFFF


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether the ``length`` symbols from there also start elsewhere.

    The last symbol must stand nowhere else; such symbols also keep strings from crossing
    from one part of the text into the next.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, bool)
    suffixes = sorted_suffixes(symbols, length)
    transform = symbols[suffixes - 1]
    longer = np.empty(n, np.int64)
    longer[sorted_places(transform)[1]] = np.arange(n)
    unequal = np.zeros(n + 1, bool)  # at i: suffixes i - 1 and i differ within what has been tried
    unequal[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        which = np.repeat(np.arange(len(low)), size)
        member = np.arange(size.sum()) + (low - np.cumsum(size) + size)[which]
        place, order = sorted_places(longer[member])
        which, letter = which[order], transform[member[order]]
        first = np.flatnonzero(np.concatenate([[True], (which[1:] != which[:-1]) | (letter[1:] != letter[:-1])]))
        low, high = place[first], place[np.append(first[1:], len(place)) - 1] + 1
        fresh = ~unequal[high]
        unequal[high] = True
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
    repeated = np.zeros(n, bool)
    repeated[suffixes] = ~(unequal[:-1] & unequal[1:])
    return repeated
