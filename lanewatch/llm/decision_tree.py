"""Fit a small classification tree (CART) and apply it as a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int = 10,
    min_samples_leaf: int = 3,
) -> Tree:
    """Fit a tree to boolean `labels`, splitting recursively to minimize Gini impurity. Tied leaves predict true."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = [
        (*split, name)
        for name, values in features.items()
        if (split := _find_best_split(values, labels, min_samples_leaf))
    ]
    if not splits:
        return majority
    _, threshold, feature = min(splits)
    left, right = (
        fit_tree(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_samples_leaf,
        )
        for mask in (features[feature] <= threshold, features[feature] > threshold)
    )
    return left if left == right else Split(feature, threshold, left, right)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float] | None:
    """Return `(impurity, threshold)` for the lowest-impurity split, or None if there is no valid split."""
    order = np.argsort(values)
    values = values[order]
    cumulative_positives = np.cumsum(labels[order])
    n_left = np.arange(min_samples_leaf, len(values) - min_samples_leaf + 1)
    n_left = n_left[values[n_left - 1] < values[n_left]]
    if not len(n_left):
        return None
    n_right = len(values) - n_left
    left_positives = cumulative_positives[n_left - 1]
    right_positives = cumulative_positives[-1] - left_positives
    impurity = (
        left_positives * (n_left - left_positives) / n_left
        + right_positives * (n_right - right_positives) / n_right
    )
    split_idx = n_left[np.argmin(impurity)]
    return float(impurity.min()), float(values[split_idx - 1] + values[split_idx]) / 2


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Build a column expression that evaluates the tree on the given feature columns."""
    if isinstance(tree, bool):
        return F.lit(tree)
    split_condition = features[tree.feature] <= tree.threshold
    return F.when(split_condition, predict_tree(tree.at_most, features)).otherwise(
        predict_tree(tree.above, features)
    )
