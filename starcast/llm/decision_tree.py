"""A binary classification tree, trained on a small table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """An internal tree node. Leaves are represented by their class label."""

    feature: str
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | bool


def _find_best_threshold(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return (impurity, threshold) for the split that minimises Gini impurity."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    n_left = np.flatnonzero(values[1:] > values[:-1]) + 1
    n_left = n_left[(n_left >= min_leaf) & (n_left <= len(values) - min_leaf)]
    if not len(n_left):
        return np.inf, 0.0
    sides = [
        (positives[n_left - 1], n_left),
        (positives[-1] - positives[n_left - 1], len(values) - n_left),
    ]
    impurities = sum(
        n_positive * (size - n_positive) / size for n_positive, size in sides
    )
    split_index = n_left[impurities.argmin()]
    return impurities.min(), float(values[split_index - 1] + values[split_index]) / 2


def build_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    strata: Sequence[str] = (),
) -> Tree:
    """Build a tree greedily by Gini impurity, splitting first on the `strata` features in order.

    Ties are broken in favour of the first feature listed, and of class False.
    """
    majority = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = {
        name: _find_best_threshold(values, labels, min_leaf)
        for name, values in features.items()
    }
    splittable_strata = [name for name in strata if splits[name][0] < np.inf]
    feature = min(splittable_strata[:1] or splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority

    def build_subtree(mask: np.ndarray) -> Tree:
        subset = {name: values[mask] for name, values in features.items()}
        return build_tree(subset, labels[mask], max_depth - 1, min_leaf, strata)

    left = build_subtree(features[feature] <= threshold)
    right = build_subtree(features[feature] > threshold)
    return left if left == right else Split(feature, threshold, left, right)


def classify(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Compile the tree into nested CASE expressions over the feature columns."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    goes_left = features[tree.feature] <= tree.threshold
    return F.when(goes_left, classify(tree.at_most, features)).otherwise(
        classify(tree.above, features)
    )
