"""Gradient-boosted trees with logistic loss, trained on a bounded sample that fits in memory."""

from typing import NamedTuple

import numpy as np

from worthcast.llm.arrays import logistic

_BINS = 32
_L2_REGULARIZATION = 5.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. Node `n` branches to `2n + 2` above its threshold, otherwise to `2n + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return each sample's log-odds, the sum of its leaf values. `columns` has one row per feature."""
        sample_idx = np.arange(columns.shape[1])
        num_splits = self.features.shape[1]
        margins = np.zeros(len(sample_idx))
        for feature_offsets, thresholds, leaves in zip(
            self.features * len(sample_idx), self.thresholds, self.leaves
        ):
            node = np.zeros(len(sample_idx), np.int64)
            for _ in range(num_splits.bit_length()):
                node += (
                    node
                    + 1
                    + (
                        columns.take(feature_offsets.take(node) + sample_idx)
                        > thresholds.take(node)
                    )
                )
            margins += leaves.take(node - num_splits)
        return margins


def fit_boosted(
    columns: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit trees by Newton boosting, with level-wise splits over quantile bins. `columns` has one row per feature."""
    edges = np.array([_bin_edges(column) for column in columns])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, columns)
        ],
        np.uint8,
    )
    margins, fitted_trees = np.zeros(len(labels)), []
    for _ in range(trees):
        probabilities = logistic(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node, features, bins = np.zeros(len(labels), np.int64), [], []
        for level in range(depth):
            split_feature, split_bin = _best_splits(
                binned, node, 1 << level, residuals, hessians
            )
            node = 2 * node + (
                binned[split_feature[node], np.arange(len(node))] > split_bin[node]
            )
            features = [*features, *split_feature]
            bins = [*bins, *split_bin]
        residual_sum, hessian_sum = (
            np.bincount(node, values, 1 << depth) for values in (residuals, hessians)
        )
        leaves = rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        margins += leaves[node]
        fitted_trees.append((features, edges[features, bins], leaves))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's inclusive upper edge. Low-cardinality features get one bin per value, however rare."""
    edges = np.unique(column)
    if len(edges) >= _BINS:
        edges = np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower")
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _best_splits(
    binned: np.ndarray, node: np.ndarray, num_nodes: int, *weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    node_offsets = node * _BINS
    flat_indices = (node_offsets + bins for bins in binned)
    histograms = [
        [np.bincount(indices, weight, num_nodes * _BINS) for weight in weights]
        for indices in flat_indices
    ]
    left = (
        np.reshape(histograms, (len(binned), 2, num_nodes, _BINS))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    gains = sum(
        residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        for residual_sum, hessian_sum in (left, left[..., -1:] - left)
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)
