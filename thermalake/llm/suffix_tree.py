"""Longest common extensions of a sequence's positions, in constant time each.

Ukkonen's suffix tree is walked once (an Euler tour). Two suffixes agree as far down as their lowest common ancestor,
which is the shallowest node that the tour meets between their leaves; a sparse table of minima finds it.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``values``, integers of 1 or more, with an end sign 0 that sorts before all others."""

    def __init__(self, values: list[int]):
        text = [*values, 0]
        n, width = len(text), max(text) + 1
        start, end, link, suffix, child = [0], [0], [0], [-1], {}
        node = edge = length = waiting = 0
        for i, sign in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[below]
                    reach = end[below] - first
                    if length >= reach:
                        node = below
                        edge += reach
                        length -= reach
                        continue
                    if text[first + length] == sign:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # The edge splits: a node in the middle takes the old rest and the new leaf.
                    middle = len(start)
                    start.append(first)
                    end.append(first + length)
                    link.append(0)
                    suffix.append(-1)
                    start[below] = first + length
                    child[key] = middle
                    child[middle * width + text[first + length]] = below
                    child[middle * width + sign] = middle + 1
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                start.append(i)
                end.append(n)
                link.append(0)
                suffix.append(i - waiting + 1)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        self._below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        self._first = np.searchsorted(keys[order], np.arange(len(start) + 1, dtype=np.int64) * width).tolist()
        self._ends_here = set((keys[keys % width == 0] // width).tolist())
        self._lengths, self._suffix = [e - s for s, e in zip(start, end)], suffix
        leaves, between = self.tour()
        self.rank = _places(leaves)
        self._minima = [np.array(between, np.int32)]
        while 2 << (len(self._minima) - 1) <= len(between):
            half, last = 1 << (len(self._minima) - 1), self._minima[-1]
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def tour(self, end_last: bool = False) -> tuple[list[int], list[int]]:
        """The suffixes in order, and between each two the depth of their lowest common ancestor.

        With ``end_last`` the end sign sorts after all others.
        """
        leaves, between, depth, open_nodes = [], [], {0: 0}, [0]
        while open_nodes:
            node = open_nodes.pop()
            if node < 0:
                between.append(~node)
            elif self._suffix[node] >= 0:
                leaves.append(self._suffix[node])
            else:
                here = depth.pop(node)
                below = self._below[self._first[node] : self._first[node + 1]]
                if end_last and node in self._ends_here:
                    below = below[1:] + below[:1]
                for i in range(len(below) - 1, -1, -1):
                    if self._suffix[below[i]] < 0:
                        depth[below[i]] = here + self._lengths[below[i]]
                    open_nodes.append(below[i])
                    if i:
                        open_nodes.append(~here)
        return leaves, between

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How far the sequence reads alike from each ``i`` and ``j``, which differ."""
        low, high = np.minimum(self.rank[i], self.rank[j]), np.maximum(self.rank[i], self.rank[j])
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self._minima[k][low[at]], self._minima[k][high[at] - (1 << k)])
        return found


def _places(leaves: list[int]) -> np.ndarray:
    rank = np.empty(len(leaves), np.int64)
    rank[leaves] = np.arange(len(leaves))
    return rank


def next_greater(ranks: list[int]) -> list[int]:
    """For every position but the last, the next one with a greater rank (one exists)."""
    found, waiting = [0] * len(ranks), []
    for j, r in enumerate(ranks):
        while waiting and ranks[waiting[-1]] < r:
            found[waiting.pop()] = j
        waiting.append(j)
    return found[:-1]


def maximal_repetitions(values: list[int], least: int, times: int) -> np.ndarray:
    """``start, length, period`` of every run of at least ``least`` values and ``times`` periods, in order.

    A run cannot be extended with its smallest period. Its root has a rotation that is the longest Lyndon word of its
    place, in one of two orders: that of the values or the reverse. Such a word ends where the next smaller suffix
    starts. Each is a candidate, extended to both sides as far as its period holds.
    """
    n = len(values)
    forth, back = SuffixTree(values), SuffixTree(values[::-1])
    orders = [(n - forth.rank).tolist(), _places(forth.tour(end_last=True)[0]).tolist()]
    i = np.tile(np.arange(n), 2)
    j = np.array([e for ranks in orders for e in next_greater(ranks)], np.int64)
    start = i - back.common(n - i, n - j)
    end = j + forth.common(i, j)
    found = np.stack([start, end - start, j - i], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least, times * found[:, 2])], axis=0)
