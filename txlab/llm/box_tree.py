"""A packed R-tree over vectors, searched by inner product."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np


def tile_order(vectors: np.ndarray, leaf: int, cuts: int = 3) -> np.ndarray:
    """Sort-tile-recursive order: slabs along the widest coordinate, each cut again along its own widest."""
    pages = ceil(len(vectors) / leaf)
    if pages <= 1 or not vectors.shape[1]:
        return np.arange(len(vectors))
    order = np.argsort(vectors[:, np.ptp(vectors, axis=0).argmax()], kind="stable")
    if cuts == 1:
        return order
    slab = ceil(pages / ceil(pages ** (1 / cuts))) * leaf
    parts = [order[i : i + slab] for i in range(0, len(order), slab)]
    return np.concatenate([part[tile_order(vectors[part], leaf, cuts - 1)] for part in parts])


class BoxTree:
    """Vectors in leaves of near ones; every node knows the least and greatest value of each coordinate below it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = 256, fan: int = 8):
        order = tile_order(vectors, leaf)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.leaf, self.fan = leaf, fan
        starts = range(0, len(order), leaf)
        low = np.stack([self.vectors[i : i + leaf].min(axis=0) for i in starts])
        high = np.stack([self.vectors[i : i + leaf].max(axis=0) for i in starts])
        self.levels = [(low, high)]
        while len(low) > 1:
            nodes = np.arange(0, len(low), fan)
            low, high = np.minimum.reduceat(low, nodes), np.maximum.reduceat(high, nodes)
            self.levels.append((low, high))

    def bounds(self, asked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every level the least and greatest inner product of each row of ``asked`` with each node's box.

        A coordinate adds its value times the box's near or far side, depending on its sign.
        """
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def best_first(self, bounds: list, asker: int, wanted: Callable[[float, float], bool]) -> Iterator[slice]:
        """Leaves that ``wanted(least, greatest)`` may need, highest possible score first.

        A box is asked about when its turn comes, so what was found meanwhile can rule it out.
        """
        top = len(bounds) - 1
        queue = [(-high, top, node) for node, high in enumerate(bounds[top][1][asker])]
        heapify(queue)
        while queue:
            high, level, node = heappop(queue)
            if not wanted(bounds[level][0][asker, node], -high):
                continue
            if level == 0:
                yield slice(node * self.leaf, (node + 1) * self.leaf)
                continue
            below = bounds[level - 1][1][asker]
            for child in range(node * self.fan, min((node + 1) * self.fan, len(below))):
                heappush(queue, (-below[child], level - 1, child))
