"""Gradient-boosted trees for binary classification (Friedman, 2001; Chen and Guestrin, 2016).

The trees are fitted on a bounded sample and applied to all rows, in NumPy inside a task or as one
SQL expression. MLlib's trees support neither: they score only whole rows of a DataFrame.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_ROWS_PER_BATCH = 8192
# L2 regularisation shrinks the values of leaves with little support.
_L2_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A value above a node's threshold goes right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def values(self, matrix: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        flat = matrix.ravel()
        row_starts = np.arange(len(matrix)) * matrix.shape[1]
        nodes = np.zeros(len(matrix), np.int64)
        for _ in range(len(self.features).bit_length()):
            go_right = flat.take(
                row_starts + self.features.take(nodes)
            ) > self.thresholds.take(nodes)
            nodes = 2 * nodes + 1 + go_right
        return self.leaves.take(nodes - len(self.features))

    def sql(self, array: str, node: int = 0) -> str:
        """Return a SQL expression that evaluates the tree on the feature array ``array``."""
        if node >= len(self.features):
            return f"{self.leaves[node - len(self.features)]:.17g}D"
        left_sql = self.sql(array, 2 * node + 1)
        if np.isinf(self.thresholds[node]):
            return left_sql
        condition = f"{array}[{self.features[node]}] > {self.thresholds[node]:.17g}D"
        return f"if({condition}, {self.sql(array, 2 * node + 2)}, {left_sql})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log odds of the positive class."""

    trees: list[Tree]

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of the feature matrix."""
        batches = map(
            np.ascontiguousarray,
            np.array_split(matrix, len(matrix) // _ROWS_PER_BATCH + 1),
        )
        return np.concatenate(
            [sum(tree.values(batch) for tree in self.trees) for batch in batches]
        )

    def sql(self, array: str) -> str:
        """Return a SQL expression that computes the log odds from the feature array ``array``."""
        return f"({' + '.join(tree.sql(array) for tree in self.trees)})"


def fit_boosted_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
    row_share: float = 0.5,
    feature_share: float = 0.5,
    seed: int = 0,
) -> BoostedTrees:
    """Fit an ensemble by minimising logistic loss, subsampling rows and features for each tree."""
    if not len(matrix):
        raise ValueError("there is nothing to learn from")
    rng = np.random.default_rng(seed)
    matrix = np.ascontiguousarray(matrix)
    edges = np.full((matrix.shape[1], _BINS), np.inf, matrix.dtype)
    bins = np.empty(matrix.shape[::-1], np.uint8)
    for feature, column in enumerate(matrix.T):
        values = np.unique(column)
        if len(values) > _BINS:
            values = np.unique(
                np.quantile(column, np.linspace(0, 1, _BINS), method="nearest")
            )
        edges[feature, : len(values) - 1] = (values[:-1] + values[1:]) / 2
        bins[feature] = np.searchsorted(edges[feature], column)
    log_odds, ensemble = np.zeros(len(matrix)), []
    for _ in range(trees):
        rows = np.flatnonzero(rng.random(len(matrix)) < row_share)
        features = rng.permutation(len(bins))[
            : max(1, round(feature_share * len(bins)))
        ]
        probabilities = sigmoid(log_odds[rows])
        gradient_stats = labels[rows] - probabilities, probabilities * (
            1 - probabilities
        )
        columns, split_bins, leaves = _grow_tree(
            bins[features].take(rows, axis=1), gradient_stats, depth
        )
        split_features = features[columns]
        ensemble.append(
            Tree(
                split_features,
                edges[split_features, split_bins],
                learning_rate * leaves,
            )
        )
        log_odds += ensemble[-1].values(matrix)
    return BoostedTrees(ensemble)


def _grow_tree(
    bins: np.ndarray, gradient_stats: tuple[np.ndarray, ...], depth: int
) -> tuple[np.ndarray, ...]:
    """Choose each level's splits from histograms of ``gradient_stats`` (residuals and Hessians)."""
    rows = np.arange(bins.shape[1])
    nodes, columns, split_bins = np.zeros_like(rows), [], []
    for num_nodes in (1 << level for level in range(depth)):
        gains = np.empty((num_nodes, len(bins), _BINS))
        for column, feature_bins in enumerate(bins):
            hist_indices = nodes * _BINS + feature_bins
            residual, hessian = (
                np.bincount(hist_indices, stat, num_nodes * _BINS)
                .reshape(num_nodes, _BINS)
                .cumsum(axis=1)
                for stat in gradient_stats
            )
            right_gain = (residual[:, -1:] - residual) ** 2 / (
                hessian[:, -1:] - hessian + _L2_PENALTY
            )
            gains[:, column] = residual**2 / (hessian + _L2_PENALTY) + right_gain
        # Splitting after the last bin means no split. Prefer it unless a real split improves the gain.
        gains[:, :, -1] += 1e-6
        column, split_bin = np.divmod(
            gains.reshape(num_nodes, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (bins[column[nodes], rows] > split_bin[nodes])
        columns.append(column)
        split_bins.append(split_bin)
    residual, hessian = (
        np.bincount(nodes, stat, 1 << depth) for stat in gradient_stats
    )
    return (
        np.concatenate(columns),
        np.concatenate(split_bins),
        residual / (hessian + _L2_PENALTY),
    )
