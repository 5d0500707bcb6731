"""An R-tree over count vectors for finding sets that may meet a Jaccard threshold with a query set.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. Within a
bucket, two sets share at most the smaller of their counts, so the sum of the element-wise minima is an
upper bound on their overlap. Using a bounding box's upper corner extends the bound to every set in the
box (Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

TOKEN_BUCKETS = 256
FAN_OUT = 16


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count the hashed tokens in each bucket."""
    return np.bincount(tokens % TOKEN_BUCKETS, minlength=TOKEN_BUCKETS).astype(np.int32)


class CountTree:
    """A packed R-tree over items with a `size` and sorted `shingles`.

    `shingles` may omit tokens that appear in no other set, which tightens the bound.
    """

    def __init__(self, items: Sequence[tuple], threshold: Fraction) -> None:
        self.threshold = threshold
        points = np.stack([count_vector(item.shingles) for item in items])
        self.order = _bulk_load_order(points, np.arange(len(items)))
        # Levels are ordered bottom-up and store each bounding box's upper corner and minimum set size.
        self.levels = [
            (points[self.order], np.array([item.size for item in items])[self.order])
        ]
        while len(self.levels[-1][0]) > FAN_OUT:
            corners, sizes = self.levels[-1]
            starts = np.arange(0, len(sizes), FAN_OUT)
            self.levels.append(
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(sizes, starts),
                )
            )

    def candidates(self, query: tuple) -> np.ndarray:
        """Return the indices of the items whose similarity upper bound meets the threshold."""
        point = count_vector(query.shingles)
        nodes = np.zeros(1, int)
        for corners, sizes in reversed(self.levels):
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(sizes)]
            max_overlaps = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[self._similar(max_overlaps, sizes[nodes] + query.size)]
        return self.order[nodes]

    def verify(self, query: tuple, item: tuple) -> bool:
        """Return whether the exact Jaccard similarity of the two sets meets the threshold."""
        overlap = len(np.intersect1d(query.shingles, item.shingles, assume_unique=True))
        return self._similar(overlap, query.size + item.size)

    def _similar(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points into full, compact leaves by recursively bisecting along the widest dimension."""
    if len(indices) <= FAN_OUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    mid = (len(indices) + FAN_OUT - 1) // FAN_OUT // 2 * FAN_OUT
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:mid]),
            _bulk_load_order(points, indices[mid:]),
        ]
    )
