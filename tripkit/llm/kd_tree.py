"""A k-d tree over small integer vectors, searched with boxes in the sum of absolute differences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FAR = 30_000

#: Pairs of a question and a box that are compared at once.
_AT_ONCE = 1 << 18


@dataclass
class Tree:
    """Boxes from ``low`` to ``high``, the first around all others.

    ``halves`` are the numbers of the two boxes that a box is cut into, or -1 for a leaf.
    ``members`` has the numbers of the vectors in each leaf, and nothing for other boxes.
    """

    low: np.ndarray
    high: np.ndarray
    halves: np.ndarray
    members: list[np.ndarray | None]

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.halves[:, 0] < 0)

    def near(self, low: np.ndarray, high: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a given box and a leaf whose distance is ``reach`` at most, as two arrays of numbers.

        All pairs of one given box come together.
        """
        step = max(1, _AT_ONCE // 256)
        for start in range(0, len(low), step):
            asked = np.arange(start, min(start + step, len(low)))
            boxes, found = np.zeros(len(asked), np.int64), []
            while len(asked):
                close = np.concatenate([
                    (np.maximum(self.low[b] - high[a], 0) + np.maximum(low[a] - self.high[b], 0)).sum(1) <= reach
                    for a, b in ((asked[k:k + _AT_ONCE], boxes[k:k + _AT_ONCE]) for k in range(0, len(asked), _AT_ONCE))
                ])
                asked, boxes = asked[close], boxes[close]
                at_leaf = self.halves[boxes, 0] < 0
                found.append((asked[at_leaf], boxes[at_leaf]))
                asked, boxes = np.repeat(asked[~at_leaf], 2), self.halves[boxes[~at_leaf]].ravel()
            asked, boxes = (np.concatenate(column) for column in zip(*found, strict=True))
            order = np.argsort(asked, kind="stable")
            yield asked[order], boxes[order]


def grow(vectors: np.ndarray, leaf_size: int, tight: bool = True) -> Tree:
    """A tree over the rows of ``vectors`` (int16).

    Boxes are halved near the median of their widest-spread dimension, so leaves hold up
    to ``leaf_size`` vectors, or more where these are all equal. ``tight`` boxes just hold
    their vectors; others leave no gaps between them, so any vector lies in exactly one leaf.
    """
    everywhere = np.full(vectors.shape[1], _FAR, np.int16)
    low, high, halves, members = [-everywhere], [everywhere], [(-1, -1)], [np.arange(len(vectors))]
    box = 0
    while box < len(low):
        held = vectors[members[box]]
        if tight and len(held):
            low[box], high[box] = held.min(0), held.max(0)
        spread = held.var(0, dtype=np.float32) if len(held) > leaf_size else np.zeros(1)
        if spread.max() > 0:
            widest = int(spread.argmax())
            values = held[:, widest]
            middle = int(np.median(values))
            # Of the two cuts beside the median, the one that halves better.
            cut = min((middle, middle - 1), key=lambda c: abs(np.count_nonzero(values <= c) * 2 - len(values)))
            below = values <= cut
            halves[box] = len(low), len(low) + 1
            low += [low[box], low[box].copy()]
            high += [high[box].copy(), high[box]]
            high[-2][widest], low[-1][widest] = cut, cut + 1
            halves += [(-1, -1)] * 2
            members += [members[box][below], members[box][~below]]
            members[box] = None
        box += 1
    return Tree(np.array(low), np.array(high), np.array(halves), members)
