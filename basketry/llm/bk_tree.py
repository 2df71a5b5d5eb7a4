"""Burkhard-Keller trees over 64-bit fingerprints, many trees at a time.

A child hangs from its parent by the integer Hamming distance between the two.
If a sought fingerprint lies at distance d from a node, everything within
radius r of it hangs from edges d - r to d + r, so only those are followed.
The trees are arrays, and NumPy takes one level of all trees per step.
"""

from __future__ import annotations

import numpy as np

_SLOTS = 65


class BKForest:
    """One tree for each run of equal values in ``tree``; prints are distinct within it."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        self.prints = prints
        self.sizes = np.diff(np.append(np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]][:len(tree)]), len(tree)))
        self.root = np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        waiting = np.flatnonzero(self.root != np.arange(len(prints)))
        at = self.root[waiting]
        keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(waiting):
            slot = at * _SLOTS + np.bitwise_count(prints[waiting] ^ prints[at])
            found, first, which = np.unique(slot, return_index=True, return_inverse=True)
            keys.append(found)
            children.append(waiting[first])
            at = waiting[first][which]
            below = at != waiting
            waiting, at = waiting[below], at[below]
        keys, children = np.concatenate(keys), np.concatenate(children)
        order = np.argsort(keys)
        self.edges, self.children = keys[order], children[order]

    def links(self, radius: int, pairs_at_once: int = 4_000_000):
        """Yield arrays of positions (a, b), a > b, of one tree within ``radius``."""
        n = len(self.prints)
        blocks = np.cumsum(np.repeat(self.sizes, self.sizes)) // pairs_at_once
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), n]
        for start, end in zip(cuts, cuts[1:]):
            sought = np.arange(start, end)
            node = self.root[start:end]
            while len(sought):
                distance = np.bitwise_count(self.prints[sought] ^ self.prints[node]).astype(np.int64)
                near = (distance <= radius) & (node < sought)
                if near.any():
                    yield sought[near], node[near]
                low = np.searchsorted(self.edges, node * _SLOTS + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.edges, node * _SLOTS + np.minimum(distance + radius, _SLOTS - 1), "right")
                fan = high - low
                edge = np.repeat(low - (np.cumsum(fan) - fan), fan) + np.arange(fan.sum())
                sought, node = np.repeat(sought, fan), self.children[edge]


def smallest_reachable(n: int, pairs) -> np.ndarray:
    """For positions 0 to n - 1, the smallest that linked ``pairs`` of arrays lead to."""
    label = np.arange(n)
    pairs = list(pairs)
    if not pairs:
        return label
    a, b = (np.concatenate(side) for side in zip(*pairs))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for side in (a, b):
            np.minimum.at(after, label[side], low)
            np.minimum.at(after, side, low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after
