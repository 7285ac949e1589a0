"""An R-tree over count vectors that finds pairs of sets whose overlap may be large enough.

Every set is a point: how many of its members fall into each hash group.  Two sets share at most the
sum of the smaller counts of each group.  The same bound on the upper corners of two boxes holds for
all points within them, so whole boxes are left out together.
"""

from __future__ import annotations

import numpy as np

#: Points in a leaf, and boxes in a box.
FANOUT = 16


def enough(shared: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether ``shared`` members are at least ``percent`` of the union of sets of the two sizes."""
    return 100 * shared >= percent * (one + other - shared)


def bound(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Most members that the sets of two arrays of points can share, row by row."""
    return np.minimum(one, other).sum(-1, dtype=np.int64)


class CountTree:
    """Points packed into boxes of boxes, ordered by size and then by their largest groups."""

    def __init__(self, points: np.ndarray):
        self.sizes = points.sum(1, dtype=np.int64)
        busiest = np.argsort(-points.sum(0, dtype=np.int64))[:3]
        self.order = np.lexsort([*points[:, busiest].T, self.sizes])
        top, low = points[self.order], self.sizes[self.order]
        self.levels = [(top, low)]
        while len(top) > FANOUT:
            cuts = np.arange(0, len(top), FANOUT)
            top, low = np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts)
            self.levels.append((top, low))

    def pairs(self, percent: int) -> np.ndarray:
        """Indexes of all pairs of points that the bound allows, first below second in the tree's order."""
        top, low = self.levels[-1]
        i, j = np.triu_indices(len(top))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low = self.levels[depth]
            keep = np.zeros(len(i), bool)
            for at in range(0, len(i), 1 << 16):
                a, b = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                keep[at : at + len(a)] = enough(bound(top[a], top[b]), low[a], low[b], percent)
            i, j = i[keep], j[keep]
            if depth:
                step = np.arange(FANOUT)
                size = len(self.levels[depth - 1][1])
                a = (i[:, None, None] * FANOUT + step[:, None] + 0 * step).reshape(-1)
                b = (j[:, None, None] * FANOUT + 0 * step[:, None] + step).reshape(-1)
                fits = (a <= b) & (b < size)
                i, j = a[fits], b[fits]
        i, j = i[i < j], j[i < j]
        return np.stack([self.order[i], self.order[j]], 1)
