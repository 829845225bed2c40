"""A lightweight classification tree (CART) that is cheap to serialize to tasks and apply to arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A tree node: either a leaf that predicts ``label`` or a split on whether a feature is at most a threshold."""

    label: bool
    feature: int = -1
    threshold: float = 0.0
    branches: tuple["DecisionTree", ...] = ()

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
    ) -> "DecisionTree":
        """Fit a tree greedily by Gini impurity, breaking ties by first feature and then lowest threshold.

        A subtree is pruned unless it correctly classifies at least ``min_leaf`` more rows than a leaf would.
        """
        n_rows = len(labels)
        n_positive = int(labels.sum())
        leaf = cls(2 * n_positive > n_rows)
        if depth == 0 or n_positive in (0, n_rows):
            return leaf
        order = np.argsort(features, axis=0, kind="stable")
        sorted_values = np.take_along_axis(features, order, axis=0)
        n_left = np.arange(1, n_rows)[:, None]
        left_positives = np.cumsum(labels[order], axis=0)[:-1]
        right_positives = n_positive - left_positives
        n_right = n_rows - n_left
        impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
            1 - right_positives / n_right
        )
        impurity[
            (sorted_values[1:] == sorted_values[:-1])
            | (np.minimum(n_left, n_right) < min_leaf)
        ] = np.inf
        feature, split_index = divmod(int(impurity.T.argmin()), n_rows - 1)
        if np.isinf(impurity[split_index, feature]):
            return leaf
        threshold = float(
            sorted_values[split_index : split_index + 2, feature].mean(dtype=float)
        )
        is_left = features[:, feature] <= sorted_values[split_index, feature]
        branches = tuple(
            cls.fit(features[mask], labels[mask], depth - 1, min_leaf)
            for mask in (is_left, ~is_left)
        )
        tree = cls(leaf.label, feature, threshold, branches)
        gain = np.sum(tree.predict(features) == labels) - np.sum(labels == leaf.label)
        return tree if gain >= min_leaf else leaf

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the label for each row."""
        labels = np.full(len(features), self.label)
        if self.branches and len(features):
            is_left = features[:, self.feature] <= self.threshold
            for branch, mask in zip(self.branches, (is_left, ~is_left)):
                labels[mask] = branch.predict(features[mask])
        return labels
