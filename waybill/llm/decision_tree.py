"""A small classification tree, split by Gini impurity (Breiman et al., 1984)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf that predicts `verdict`, or a split that routes rows whose `feature` is at most `threshold` to `low`."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ) -> Tree:
        """Fit a tree on a feature matrix with one row per label. Tied and empty leaves predict True."""
        majority_label = bool(2 * labels.sum() >= len(labels))
        is_impure = labels.any() and not labels.all()
        splits = (
            [_best_split(column, labels, min_leaf) for column in features.T]
            if max_depth and is_impure
            else []
        )
        if not splits or np.isinf(min(splits)[0]):
            return cls(majority_label)
        feature = int(np.argmin([impurity for impurity, _ in splits]))
        threshold = splits[feature][1]
        is_low = features[:, feature] <= threshold
        low, high = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_leaf)
            for mask in (is_low, ~is_low)
        )
        return (
            low if low == high else cls(majority_label, feature, threshold, low, high)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted label for each row."""
        predictions = np.full(len(features), self.verdict)
        if self.low and len(features):
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions


def _best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the split on `values` that minimises weighted Gini impurity."""
    order = np.argsort(values)
    values = values[order]
    cumulative_positives = np.cumsum(labels[order])
    n_low = np.flatnonzero(values[1:] > values[:-1]) + 1
    n_low = n_low[(n_low >= min_leaf) & (len(values) - n_low >= min_leaf)]
    if not len(n_low):
        return np.inf, 0.0
    n_high = len(values) - n_low
    low_positives = cumulative_positives[n_low - 1]
    high_positives = cumulative_positives[-1] - low_positives
    impurity = (
        low_positives * (n_low - low_positives) / n_low
        + high_positives * (n_high - high_positives) / n_high
    )
    split_index = n_low[np.argmin(impurity)]
    return (
        float(impurity.min()),
        float(values[split_index - 1] + values[split_index]) / 2,
    )
