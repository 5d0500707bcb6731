"""A small gradient-boosted classifier that tasks can apply with a few array operations.

Its trees are oblivious: all nodes of a level test the same feature, so the tests' outcomes, read as
bits, number the leaf. It is fitted on a bounded sample.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32
_L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The probabilities that have these log odds."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class BoostedTrees(NamedTuple):
    """Per tree: the `features` and `cuts` of its levels, and its `leaves`, which add up to log odds."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of each row."""
        margins = np.zeros(len(rows))
        bits = 1 << np.arange(self.features.shape[1])
        for features, cuts, leaves in zip(*self):
            margins += leaves[(rows[:, features] > cuts) @ bits]
        return margins

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """The trees, scaled and shifted so that their probabilities fit held-out rows (Platt, 1999)."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([self.margins(rows), np.ones(len(rows))])
        fit = np.zeros(2)
        for _ in range(30):
            chances = sigmoid(inputs @ fit)
            curvature = inputs.T * (chances * (1 - chances)) @ inputs + 1e-6 * np.eye(2)
            fit += np.linalg.solve(curvature, inputs.T @ (targets - chances))
        return self._replace(leaves=self.leaves * fit[0] + fit[1] / len(self.leaves))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    rate: float = 0.3,
) -> BoostedTrees:
    """Boost under logistic loss, with a Newton step in every leaf."""
    cuts = np.quantile(rows, np.arange(1, _BINS) / _BINS, axis=0, method="lower").T
    for feature, values in enumerate(map(np.unique, rows.T)):
        if len(values) < _BINS:
            cuts[feature] = np.pad(values, (0, _BINS - 1 - len(values)), "edge")
    bins = (rows[:, :, None] > cuts).sum(axis=2)
    width = rows.shape[1] * _BINS
    cells = bins + np.arange(0, width, _BINS)

    model = BoostedTrees(
        np.zeros((trees, depth), int),
        np.zeros((trees, depth)),
        np.zeros((trees, 1 << depth)),
    )
    margins = np.zeros(len(rows))
    for tree in range(trees):
        chances = sigmoid(margins)
        derivatives, leaf = (labels - chances, chances * (1 - chances)), np.zeros(
            len(rows), int
        )
        for level in range(depth):
            places = (cells + leaf[:, None] * width).ravel()
            sums = [
                np.bincount(places, np.repeat(values, rows.shape[1]), width << level)
                for values in derivatives
            ]
            feature, cut = _find_best_split(
                *(
                    values.reshape(1 << level, -1, _BINS).cumsum(axis=2)
                    for values in sums
                )
            )
            model.features[tree, level], model.cuts[tree, level] = (
                feature,
                cuts[feature, cut],
            )
            leaf += (bins[:, feature] > cut) * (1 << level)
        slope, curvature = (
            np.bincount(leaf, values, 1 << depth) for values in derivatives
        )
        model.leaves[tree] = rate * slope / (curvature + _L2_REGULARIZATION)
        margins += model.leaves[tree, leaf]
    return model


def _find_best_split(slopes: np.ndarray, curvatures: np.ndarray) -> tuple[int, int]:
    """The feature and cut that gain most over all leaves, from running sums by leaf, feature and bin."""
    below = slopes**2 / (curvatures + _L2_REGULARIZATION)
    above = (slopes[..., -1:] - slopes) ** 2 / (
        curvatures[..., -1:] - curvatures + _L2_REGULARIZATION
    )
    gains = (below + above).sum(axis=0)[:, :-1]
    return np.unravel_index(gains.argmax(), gains.shape)
