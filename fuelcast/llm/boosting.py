"""Gradient-boosted trees and isotonic calibration, for samples that fit in memory."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node `n` has children `2n` and `2n + 1`."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margin(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of the feature matrix."""
        num_trees, num_leaves = self.leaves.shape
        tree = np.arange(num_trees)
        node = np.ones((len(samples), num_trees), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + (values > self.thresholds[tree, node])
        return self.bias + self.leaves[tree, node - num_leaves].sum(axis=1)


@dataclass(frozen=True, eq=False)
class Calibration:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
    l2_reg: float = 2.0,
    min_gain: float = 6.0,
) -> BoostedTrees:
    """Fit trees to the logistic loss using Newton boosting and histogram-based split finding.

    Splits with a gain below `min_gain` are skipped. On pure noise, the gain is approximately
    chi-squared distributed.
    """
    bin_edges = [_compute_bin_edges(column) for column in samples.T]
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    num_leaves = 1 << depth
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    features = np.zeros((num_trees, num_leaves), np.intp)
    thresholds, leaves = np.zeros((2, num_trees, num_leaves))

    margins = np.full(len(labels), bias)
    for tree in range(num_trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        node = np.ones(len(labels), np.intp)
        for level_start in (1 << level for level in range(depth)):
            gains = _compute_split_gains(
                bins, node - level_start, level_start, gradients, hessians, l2_reg
            )
            feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
            split_bin[gains.max(axis=1) < min_gain] = _NUM_BINS - 1
            features[tree, level_start : 2 * level_start] = feature
            thresholds[tree, level_start : 2 * level_start] = [
                bin_edges[f][b] for f, b in zip(feature, split_bin)
            ]
            sample_bin = bins[feature[node - level_start], np.arange(len(node))]
            node = 2 * node + (sample_bin > split_bin[node - level_start])
        grad_sum, hess_sum = (
            np.bincount(node - num_leaves, w, num_leaves) for w in (gradients, hessians)
        )
        leaves[tree] = -learning_rate * grad_sum / (hess_sum + l2_reg)
        margins += leaves[tree, node - num_leaves]
    return BoostedTrees(bias, features, thresholds, leaves)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression by pooling adjacent violators. With no labels, it predicts 0."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for margin, positives, size in zip(
        unique_margins, np.bincount(inverse, labels), counts
    ):
        low = margin
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, margin, positives, size))
    points = {
        edge: positives / size
        for low, high, positives, size in pools
        for edge in (low, high)
    }
    return Calibration(*np.array(list(points.items()) or [(0.0, 0.0)]).T)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at quantile midpoints of the distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.concatenate([midpoints, np.full(_NUM_BINS - len(midpoints), np.inf)])


def _compute_split_gains(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> np.ndarray:
    """Return the gain of splitting after each bin of each feature, for every node in a level."""

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * _NUM_BINS)
            for indices in hist_indices
        ]
        return np.reshape(histograms, (len(bins), num_nodes, _NUM_BINS)).cumsum(axis=2)

    hist_indices = bins + node * _NUM_BINS
    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    scores = left_grad**2 / (left_hess + l2_reg) + right_grad**2 / (right_hess + l2_reg)
    return (scores - scores[..., -1:]).transpose(1, 0, 2).reshape(num_nodes, -1)
