"""R-trees over vectors, packed by sorting them into tiles, for searches by inner product.

The minimum bounding box of a node bounds each coordinate, and so the share that this
coordinate can add to the inner product with a query. Summed up, these intervals bound the
scores of all vectors below the node.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

#: Vectors of a leaf and children of an inner node.
LEAF, FANOUT = 256, 16


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers without rounding, the fast way where doubles hold them."""
    reach = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[-1]
    if reach < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left.astype(object) @ right.astype(object)


def tile(vectors: np.ndarray, size: int, axes: np.ndarray) -> list[np.ndarray]:
    """Sort-tile-recursive packing: cut into slabs along the first axis, and each slab along the next ones."""
    pages = -(-len(vectors) // size)
    if pages <= 1:
        return [np.arange(len(vectors))]
    order = np.argsort(vectors[:, axes[0]], kind="stable")
    slabs = pages if len(axes) == 1 else int(np.ceil(pages ** (1 / len(axes))))
    width = -(-pages // slabs) * size
    tiles = []
    for start in range(0, len(order), width):
        slab = order[start : start + width]
        tiles += [slab[part] for part in tile(vectors[slab], size, axes[1:] if len(axes) > 1 else axes)]
    return tiles


@dataclass
class BoxTree:
    """The tree's levels from the leaves up; a level lists its nodes' boxes and children."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, list[np.ndarray]]] = field(default_factory=list)

    @classmethod
    def pack(cls, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> BoxTree:
        """Pack vectors of whole numbers, one row each. The axes of widest spread part the tiles."""
        tree = cls(vectors, ids, labels)
        axes = np.argsort(-vectors.astype(float).std(axis=0), kind="stable")[:3]
        low = high = vectors
        while not tree.levels or len(low) > 1:
            children = tile((low + high) / 2, FANOUT if tree.levels else LEAF, axes)
            low = np.stack([low[own].min(axis=0) for own in children])
            high = np.stack([high[own].max(axis=0) for own in children])
            tree.levels.append((low, high, children))
        return tree

    def searcher(self, query: np.ndarray) -> Search:
        """Prepare searches for the scores with one query vector."""
        return Search(self, query)


class Search:
    """Searches of one tree for one query vector; leaves are scored when first reached, once."""

    def __init__(self, tree: BoxTree, query: np.ndarray):
        self.tree, self.query, self.scores = tree, query, {}
        rising, falling = np.maximum(query, 0), np.minimum(query, 0)
        self.bounds = [
            (
                exact_product(low, rising) + exact_product(high, falling),
                exact_product(high, rising) + exact_product(low, falling),
            )
            for low, high, _ in tree.levels
        ]

    def best(self, count: int, wanted, least: float = -np.inf, most: float = np.inf) -> list[tuple[int, int]]:
        """The ``count`` largest scores from ``least`` to ``most`` as (score, id), ties by smaller id.

        ``wanted`` tells from a leaf's ids and labels which vectors take part. Nodes wait in a queue
        by their largest possible score. One whose scores all lie outside the window is left out,
        and the search ends once the next one lies strictly below the last score kept.
        """
        top = len(self.tree.levels) - 1
        queue = [(-int(self.bounds[top][1][0]), top, 0)]
        found: list[tuple[int, int]] = []
        while queue:
            bound, level, node = heapq.heappop(queue)
            if len(found) == count and -bound < found[-1][0]:
                break
            children = self.tree.levels[level][2][node]
            if level:
                lowest, highest = (side[children] for side in self.bounds[level - 1])
                for at in np.flatnonzero((highest >= least) & (lowest <= most)):
                    heapq.heappush(queue, (-int(highest[at]), level - 1, int(children[at])))
                continue
            if node not in self.scores:
                self.scores[node] = exact_product(self.tree.vectors[children], self.query)
            scores, ids = self.scores[node], self.tree.ids[children]
            floor = max(least, found[-1][0]) if len(found) == count else least
            fit = np.flatnonzero((scores >= floor) & (scores <= most) & wanted(ids, self.tree.labels[children]))
            if len(fit):
                found += zip(scores[fit].tolist(), ids[fit].tolist(), strict=True)
                found = sorted(found, key=lambda pair: (-pair[0], pair[1]))[:count]
        return found
