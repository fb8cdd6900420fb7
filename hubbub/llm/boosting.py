"""Gradient-boosted trees for binary classification, evaluated as a native Spark SQL expression.

The trees are oblivious: all nodes at a level share the same split, so the outcomes form the bits of the leaf index.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

from hubbub.llm.calibration import sigmoid

_TREES_TYPE = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)
_MAX_CUTS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious tree ensemble. Level `l` of tree `t` tests whether feature ``features[t, l]`` exceeds ``cuts[t, l]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        split_outcomes = rows[:, self.features] > self.cuts
        leaf_indices = split_outcomes @ (1 << np.arange(self.cuts.shape[1]))[::-1]
        return self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)

    def log_odds_column(self, features_col: Column) -> Column:
        """Build the `log_odds` expression for an integer array column. `features_col` should be cheap to evaluate."""
        tree_params = zip(
            self.features.tolist(), self.cuts.tolist(), self.leaves.tolist()
        )
        trees = [
            {"features": features, "cuts": cuts, "leaves": leaves}
            for features, cuts, leaves in tree_params
        ]

        def add_tree_score(acc: Column, tree: Column) -> Column:
            leaf_index = lit(0)
            for level in range(self.cuts.shape[1]):
                leaf_index = 2 * leaf_index + (
                    features_col[tree["features"][level]] > tree["cuts"][level]
                ).cast("int")
            return acc + tree["leaves"][leaf_index]

        return aggregate(
            from_json(lit(json.dumps(trees)), _TREES_TYPE), lit(0.0), add_tree_score
        )


def fit_trees(
    rows: np.ndarray,
    targets: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Minimize logistic loss with one Newton step per tree. Requires at least one row of integer features."""
    unique_rows, counts = np.unique(
        np.column_stack([rows, targets]), axis=0, return_counts=True
    )
    rows = unique_rows[:, :-1]
    targets = unique_rows[:, -1]
    quantiles = np.quantile(rows, np.linspace(0, 1, _MAX_CUTS), axis=0, method="lower")
    splits = np.array(
        [
            (feature, cut)
            for feature, cuts in enumerate(quantiles.T)
            for cut in np.unique(cuts)
        ]
    )
    split_outcomes = (rows[:, splits[:, 0]] > splits[:, 1]).astype(float)

    log_odds = np.zeros(len(rows))
    best_splits = np.zeros((trees, depth), int)
    leaves = np.zeros((trees, 1 << depth))
    for tree in range(trees):
        probs, leaf_indices = sigmoid(log_odds), np.zeros(len(rows), int)
        residuals, hessians = counts * (targets - probs), counts * probs * (1 - probs)
        for level in range(depth):
            in_leaf = leaf_indices == np.arange(1 << level)[:, None]
            gains = sum(
                ((in_leaf * residuals) @ branch) ** 2
                / ((in_leaf * hessians) @ branch + _L2_PENALTY)
                for branch in (split_outcomes, 1 - split_outcomes)
            )
            best_splits[tree, level] = gains.sum(axis=0).round(9).argmax()
            leaf_indices = 2 * leaf_indices + split_outcomes[
                :, best_splits[tree, level]
            ].astype(int)
        residual_sums, hessian_sums = (
            np.bincount(leaf_indices, values, 1 << depth)
            for values in (residuals, hessians)
        )
        leaves[tree] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        log_odds += leaves[tree, leaf_indices]
    return BoostedTrees(splits[best_splits, 0], splits[best_splits, 1], leaves)
