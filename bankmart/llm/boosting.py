"""Gradient-boosted trees with isotonic calibration, for a dense feature matrix that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NUM_TREES = 40
TREE_DEPTH = 3
NUM_BINS = 32
LEARNING_RATE = 0.25
L2_LEAF_REG = 1.0
# Minimum gain to split a level. The best of a few hundred candidate splits gains nearly this much by chance alone.
MIN_GAIN = 9.0


class Tree(NamedTuple):
    """A symmetric (oblivious) tree: all nodes at a level share one split, whose outcome is one bit of the leaf index."""

    questions: list[tuple[int, float]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        leaf_indices = np.zeros(len(features), np.int64)
        for feature, threshold in self.questions:
            leaf_indices = 2 * leaf_indices + (features[:, feature] > threshold)
        return self.leaves[leaf_indices]


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble whose margin is mapped to a probability by a non-decreasing, piecewise linear curve."""

    trees: list[Tree]
    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> CalibratedTrees:
        """Fit the trees and calibrate on out-of-fold margins. With fewer than two classes, the model is constant."""
        if len(np.unique(labels)) < 2:
            return cls([], np.zeros(1), np.array([labels.max(initial=0.0)]))
        oof_margins = np.zeros(len(labels))
        for fold in np.unique(folds):
            holdout_mask = folds == fold
            oof_margins[holdout_mask] = _predict_margins(
                fit_boosted_trees(features[~holdout_mask], labels[~holdout_mask]),
                features[holdout_mask],
            )
        return cls(
            fit_boosted_trees(features, labels), *fit_isotonic(oof_margins, labels)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.interp(
            _predict_margins(self.trees, features), self.margins, self.probabilities
        )


def fit_boosted_trees(features: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees on binned features using Newton boosting with logistic loss. The first tree is the prior log-odds."""
    trees = [Tree([], np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]))]
    if not len(labels):
        return trees
    thresholds = [_compute_bin_thresholds(column) for column in features.T]
    binned = [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(thresholds, features.T)
    ]
    margins = trees[0].predict(features)
    for _ in range(NUM_TREES):
        probabilities = 1 / (1 + np.exp(-margins))
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        leaf_indices, splits = np.zeros(len(labels), np.int64), []
        for level in range(TREE_DEPTH):
            gains = np.stack(
                [
                    _compute_split_gains(
                        leaf_indices * NUM_BINS + bins, derivatives, 1 << level
                    )
                    for bins in binned
                ]
            )
            gains[:, -1] += MIN_GAIN
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            splits.append((int(feature), float(thresholds[feature][split_bin])))
            leaf_indices = 2 * leaf_indices + (binned[feature] > split_bin)
        gradient, hessian = (
            np.bincount(leaf_indices, derivative, 1 << TREE_DEPTH)
            for derivative in derivatives
        )
        trees.append(Tree(splits, LEARNING_RATE * gradient / (hessian + L2_LEAF_REG)))
        margins = margins + trees[-1].leaves[leaf_indices]
    return trees


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA) and return its breakpoints."""
    unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
    blocks: list[tuple[float, float, float, int]] = []
    for score, label_sum, count in zip(
        unique_scores,
        np.bincount(inverse_indices, labels),
        np.bincount(inverse_indices),
    ):
        min_score = score
        while blocks and blocks[-1][2] * count >= label_sum * blocks[-1][3]:
            min_score, _, prev_label_sum, prev_count = blocks.pop()
            label_sum = label_sum + prev_label_sum
            count = count + prev_count
        blocks.append((min_score, score, label_sum, count))
    block_stats = np.array(blocks)
    return block_stats[:, :2].ravel(), np.repeat(
        block_stats[:, 2] / block_stats[:, 3], 2
    )


def _predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    return sum((tree.predict(features) for tree in trees), np.zeros(len(features)))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` ascending thresholds: evenly sampled midpoints of distinct values, padded with infinity."""
    values = np.unique(column).astype(np.float64)
    thresholds = (values[1:] + values[:-1]) / 2
    if len(thresholds) >= NUM_BINS:
        thresholds = thresholds[
            np.linspace(0, len(thresholds) - 1, NUM_BINS - 1).astype(np.int64)
        ]
    return np.append(thresholds, np.full(NUM_BINS - len(thresholds), np.inf))


def _compute_split_gains(
    histogram_indices: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    num_leaves: int,
) -> np.ndarray:
    """Return the gain for each of a feature's thresholds, summed over all leaves. The last threshold means no split."""
    gradient, hessian = (
        np.bincount(histogram_indices, derivative, num_leaves * NUM_BINS)
        .reshape(num_leaves, NUM_BINS)
        .cumsum(1)
        for derivative in derivatives
    )
    left_gain = gradient**2 / (hessian + L2_LEAF_REG)
    right_gain = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + L2_LEAF_REG
    )
    return (left_gain + right_gain).sum(axis=0)
