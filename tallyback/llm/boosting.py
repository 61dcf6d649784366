"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_RIDGE = 1.0
_MIN_GAIN = 0.05


class _Split(NamedTuple):
    """An internal node that routes feature values <= ``threshold`` to ``low``. Leaves are plain floats."""

    feature: int
    threshold: float
    low: "_Split | float"
    high: "_Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin, with a linear calibration from margin to log-odds."""

    trees: tuple[_Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble sequentially, taking one Newton step on the logistic loss per tree."""
        ensemble, margins = [], np.zeros(len(labels))
        for _ in range(trees):
            probs = _sigmoid(margins)
            ensemble.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(ensemble[-1], features)
        return cls(tuple(ensemble))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated with Platt scaling. The input rows must be held out from training."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design_matrix = np.column_stack([self._margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, design_matrix.T @ (targets - probs)
            )
        return BoostedTrees(self.trees, *coefficients.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def sql(self, features_sql: str) -> str:
        """Return the SQL equivalent of ``probabilities``, given a SQL expression for the feature array."""
        margin = " + ".join(_tree_to_sql(tree, features_sql) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> _Split | float:
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_split = None
    best_score = resid_sum**2 / (hess_sum + _RIDGE) + _MIN_GAIN
    for feature, column in enumerate(features.T if max_depth else ()):
        values, bin_ids = np.unique(column, return_inverse=True)
        low_resid, low_hess = (
            np.bincount(bin_ids, weights).cumsum()[:-1]
            for weights in (residuals, hessians)
        )
        scores = low_resid**2 / (low_hess + _RIDGE) + (resid_sum - low_resid) ** 2 / (
            hess_sum - low_hess + _RIDGE
        )
        if len(scores) and scores.max() > best_score:
            best_split = (feature, float(values[scores.argmax() :][:2].mean()))
            best_score = scores.max()
    if best_split is None:
        return float(learning_rate * resid_sum / (hess_sum + _RIDGE))
    is_low = features[:, best_split[0]] <= best_split[1]
    return _Split(
        *best_split,
        *(
            _grow_tree(
                features[mask],
                residuals[mask],
                hessians[mask],
                max_depth - 1,
                learning_rate,
            )
            for mask in (is_low, ~is_low)
        ),
    )


def _predict_tree(node: _Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, _Split):
        return node
    is_low = features[:, node.feature] <= node.threshold
    return np.where(
        is_low, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )


def _tree_to_sql(node: _Split | float, features_sql: str) -> str:
    if not isinstance(node, _Split):
        return f"{node!r}D"
    low_sql = _tree_to_sql(node.low, features_sql)
    high_sql = _tree_to_sql(node.high, features_sql)
    return f"if({features_sql}[{node.feature}] <= {node.threshold!r}D, {low_sql}, {high_sql})"
