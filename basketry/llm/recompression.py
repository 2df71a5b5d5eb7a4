"""Grammars by recompression, and longest common extensions that they answer.

A sequence is compressed in rounds.  One round makes each block of equal symbols one
symbol; the next splits all symbols into left and right ones and makes each left one that
a right one follows one symbol with it.  What happens to a symbol depends only on its
neighbours, so equal stretches are compressed alike but for their edges.  To find how far
two stretches agree, climb from level to level while the symbols agree, then descend to
the place where they differ.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Level:
    """A compressed sequence over the one below."""

    symbols: np.ndarray
    #: Where each symbol's part starts below, and the end.
    first: np.ndarray
    #: For each symbol below, which symbol here holds it.
    holder: np.ndarray
    is_blocks: bool

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.holder) - self.first[::-1],
                     len(self.symbols) - 1 - self.holder[::-1], self.is_blocks)


def _level(below: np.ndarray, starts: np.ndarray, second: np.ndarray, is_blocks: bool, fresh: int) -> tuple[Level, int]:
    """Join ``below`` from each start to the next; parts of several symbols are named by their first and ``second``."""
    first = np.append(starts, len(below))
    symbols, several = below[starts], np.flatnonzero(np.diff(first) > 1)
    named, name = np.unique(symbols[several] * (second.max(initial=0) + 1) + second[several], return_inverse=True)
    symbols[several] = fresh + name
    holder = np.repeat(np.arange(len(starts)), np.diff(first))
    return Level(symbols, first, holder, is_blocks), fresh + len(named)


class Grammar:
    """A run-length grammar of ``text``, whole numbers from 0.

    The first and the last number must stand nowhere else.  ``longest`` bounds the stretches
    between numbers that stand only once; beyond it queries get slower, not wrong.
    """

    def __init__(self, text: np.ndarray, longest: int):
        self.text, self.levels = text, []
        below, fresh = text, int(text.max()) + 1
        for turn in range(math.ceil(math.log(max(longest, 2), 4 / 3))):
            starts = np.flatnonzero(np.append(True, below[1:] != below[:-1]))
            if len(starts) < len(below):
                level, fresh = _level(below, starts, np.diff(np.append(starts, len(below))), True, fresh)
                self.levels.append(level)
                below = level.symbols
            is_left = ((below.astype(np.uint64) + np.uint64(turn + 1)) * _MIX >> np.uint64(40)) & np.uint64(1) == 1
            starts = np.flatnonzero(np.append(True, ~(is_left[:-1] & ~is_left[1:])))
            level, fresh = _level(below, starts, below[np.minimum(starts + 1, len(below) - 1)], False, fresh)
            self.levels.append(level)
            below = level.symbols

    def mirrored(self) -> Grammar:
        """The grammar of the reversed text."""
        other = object.__new__(Grammar)
        other.text, other.levels = self.text[::-1], [level.mirrored() for level in self.levels]
        return other

    def extensions(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For how many symbols the text from each ``i`` agrees with that from ``j``, another place."""
        x, y = i.copy(), j.copy()
        height = np.zeros(len(x), np.int64)
        climbing, symbols = np.arange(len(x)), self.text
        for h, level in enumerate(self.levels):
            climbing = climbing[symbols[x[climbing]] == symbols[y[climbing]]]
            if not len(climbing):
                break
            at, to = x[climbing], y[climbing]
            over, under = level.holder[at], level.holder[to]
            # Inside a part, go on to its end; blocks that end apart show where the difference is.
            left, right = level.first[over + 1] - at, level.first[under + 1] - to
            inside = (level.first[over] != at) | (level.first[under] != to)
            step = np.where(inside, np.minimum(left, right), 0)
            ended = inside & (left != right)
            x[climbing[ended]] += step[ended]
            y[climbing[ended]] += step[ended]
            climbing, at, to = climbing[~ended], (at + step)[~ended], (to + step)[~ended]
            x[climbing], y[climbing], height[climbing] = level.holder[at], level.holder[to], h + 1
            symbols = level.symbols
        else:
            while len(climbing := climbing[symbols[x[climbing]] == symbols[y[climbing]]]):
                x[climbing] += 1
                y[climbing] += 1
        for h in range(len(self.levels), 0, -1):
            level, below = self.levels[h - 1], self.levels[h - 2].symbols if h > 1 else self.text
            falling = np.flatnonzero(height >= h)
            over, under = x[falling], y[falling]
            at, to = level.first[over], level.first[under]
            alike = np.minimum(level.first[over + 1] - at, level.first[under + 1] - to) if level.is_blocks else 1
            step = np.where(below[at] == below[to], alike, 0)
            x[falling], y[falling] = at + step, to + step
        return x - i
