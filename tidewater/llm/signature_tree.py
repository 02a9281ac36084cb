"""Trees over token bitmaps that find the pairs of sets which may still be similar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Children per node, and node pairs looked at in one step.
FANOUT = 8
STEP = 50_000


def leaves(sizes: np.ndarray, signatures: np.ndarray, groups: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """One node per set. Sets of one group, if ``groups`` are given, are never paired."""
    extra = sizes - np.bitwise_count(signatures).sum(axis=1, dtype=np.int64)
    if groups is None:
        return signatures, sizes, sizes, extra, np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    return signatures, sizes, sizes, extra, groups, groups


class SignatureTree:
    """Levels of nodes, leaves first; a node covers ``FANOUT`` neighbours of the level below.

    A node holds the OR of its sets' bitmaps, the smallest and largest set size, the most
    elements that a set has beyond its set bits, and the smallest and largest group. Large
    groups lie together, so that most of their nodes hold nothing else.
    """

    def __init__(self, sizes: np.ndarray, signatures: np.ndarray, groups: np.ndarray | None = None) -> None:
        if groups is None:
            self.order = np.argsort(sizes, kind="stable")
        else:
            self.order = np.lexsort((sizes, np.where(np.bincount(groups)[groups] > FANOUT, groups, -1)))
            groups = groups[self.order]
        self.levels = [leaves(sizes[self.order], signatures[self.order], groups)]
        while len(self.levels[-1][1]) > 1:
            bits, low, high, more, first, last = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, at, axis=0),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(more, at),
                    np.minimum.reduceat(first, at),
                    np.maximum.reduceat(last, at),
                )
            )

    def level(self, number: int) -> tuple[np.ndarray, ...]:
        """Nodes of a level; above the root, the root itself."""
        return self.levels[min(number, len(self.levels) - 1)]


def possible(one: tuple, other: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below node ``i`` can reach the similarity with one of another group below ``j``.

    Common elements set common bits, so there are at most as many as common bits plus the
    elements that share a bit with others of their own set.
    """
    (bits, low, high, more, first, last), (bits2, low2, high2, more2, first2, last2) = one, other
    apart = (first[i] < last[i]) | (first2[j] < last2[j]) | (first[i] != first2[j])
    i, j = i[apart], j[apart]
    fits = (percent * low[i] <= 100 * high2[j]) & (percent * low2[j] <= 100 * high[i])
    common = np.bitwise_count(bits[i] & bits2[j]).sum(axis=1, dtype=np.int64)
    most = common + np.minimum(more[i], more2[j])
    apart[apart] = fits & (most * (100 + percent) >= percent * (low[i] + low2[j]))
    return apart


def similar_pairs(
    one: SignatureTree, other: SignatureTree, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk both trees at once and yield the index pairs of sets that may be similar.

    Node pairs whose largest possible overlap is too small are left out with all below
    them. Walking a tree against itself gives each pair once and no set with itself.
    """
    top = max(len(one.levels), len(other.levels)) - 1
    start = np.zeros(1, dtype=np.int64)
    stack = [(top, start, start)]
    while stack:
        number, i, j = stack.pop()
        keep = possible(one.level(number), other.level(number), i, j, percent)
        i, j = i[keep], j[keep]
        if number == 0:
            if one is other:
                i, j = i[i != j], j[i != j]
            if len(i):
                yield one.order[i], other.order[j]
            continue
        grown = [np.arange(FANOUT), np.arange(FANOUT)]
        for side, tree in enumerate((one, other)):
            if number >= len(tree.levels):
                grown[side] = np.zeros(1, dtype=np.int64)
        a, b = (x.ravel() for x in np.meshgrid(*grown, indexing="ij"))
        scale = [FANOUT if number < len(tree.levels) else 1 for tree in (one, other)]
        i = (i[:, None] * scale[0] + a).ravel()
        j = (j[:, None] * scale[1] + b).ravel()
        inside = (i < len(one.level(number - 1)[1])) & (j < len(other.level(number - 1)[1]))
        if one is other:
            inside &= i <= j
        i, j = i[inside], j[inside]
        for at in range(0, len(i), STEP):
            stack.append((number - 1, i[at : at + STEP], j[at : at + STEP]))
