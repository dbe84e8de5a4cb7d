"""A sparse rule ensemble for binary classification (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. A logistic regression with a lasso penalty then shrinks most weights to zero, and the
remaining rules form a single interpretable column expression that Spark compiles.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude of the log-odds used when all training labels belong to one class.
_MAX_LOG_ODDS = 30.0
_LEARNING_RATE = 0.3
_MIN_NODE_ROWS = 3
_LASSO_ITERATIONS = 2000


class Condition(NamedTuple):
    """A predicate that compares one feature with a threshold, using `>` or `<=`."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are `intercept` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to boolean labels. With no negative examples, it always predicts true."""
    if labels.all() or not labels.any():
        return RuleEnsemble(_MAX_LOG_ODDS if labels.all() else -_MAX_LOG_ODDS, {})
    candidates = _generate_boosted_rules(
        features, labels, n_trees, max_depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    longest_first = sorted(candidates, key=len, reverse=True)
    rules = list(
        {
            np.packbits(_evaluate_rule(r, features)).tobytes(): r for r in longest_first
        }.values()
    )
    matches = (
        np.array([_evaluate_rule(r, features) for r in rules], bool)
        .reshape(-1, len(labels))
        .T
    )
    intercept, weights = _fit_lasso_logistic(matches, labels, penalty)
    return RuleEnsemble(intercept, {r: float(w) for r, w in zip(rules, weights) if w})


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a rule."""
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        in_sample = rng.random(len(labels)) < 0.5
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop()
            feature_names = rng.permutation(list(features))[
                : (len(features) + 1) // 2
            ].tolist()
            rows = np.flatnonzero(in_node & in_sample)
            split = (
                _find_best_split(features, feature_names, residuals, rows)
                if len(path) < max_depth
                else None
            )
            if split is None:
                hessian = (probabilities * (1 - probabilities))[in_node].sum() + 1
                log_odds[in_node] += _LEARNING_RATE * residuals[in_node].sum() / hessian
                continue
            for condition in (split, split._replace(is_above=False)):
                yield (*path, condition)
                nodes.append(((*path, condition), in_node & condition.holds(features)))


def _find_best_split(
    features: dict[str, np.ndarray],
    feature_names: Sequence[str],
    residuals: np.ndarray,
    rows: np.ndarray,
) -> Condition | None:
    """Return the midpoint split that most reduces the squared error over `rows`, if any."""
    if len(rows) < 2 * _MIN_NODE_ROWS:
        return None
    centred = residuals[rows] - residuals[rows].mean()
    left_counts = np.arange(1, len(rows))
    has_min_rows = np.minimum(left_counts, left_counts[::-1]) >= _MIN_NODE_ROWS
    best_split, best_gain = None, 1e-12
    for name in feature_names:
        order = np.argsort(features[name][rows], kind="stable")
        values = features[name][rows[order]]
        gains = np.cumsum(centred[order])[:-1] ** 2 * (
            1 / left_counts + 1 / left_counts[::-1]
        )
        gains *= has_min_rows & (values[1:] > values[:-1])
        index = gains.argmax()
        if gains[index] > best_gain:
            best_split = Condition(name, True, float(values[index : index + 2].mean()))
            best_gain = gains[index]
    return best_split


def _fit_lasso_logistic(
    matches: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit by accelerated proximal gradient descent on distinct rows, weighted by frequency."""
    bits = np.ascontiguousarray(np.packbits(np.column_stack((matches, labels)), axis=1))
    patterns = bits.view(f"V{bits.shape[1]}").ravel()
    _, unique_indices, counts = np.unique(
        patterns, return_index=True, return_counts=True
    )
    sample_weights = counts / counts.sum()
    labels = labels[unique_indices]
    means = sample_weights @ matches[unique_indices]
    design = np.column_stack(
        (np.ones(len(unique_indices)), matches[unique_indices] - means)
    )
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    soft_threshold = step_size * penalty * (np.arange(design.shape[1]) > 0)

    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_ITERATIONS):
        updated = (
            lookahead
            - step_size
            * (sample_weights * (_sigmoid(design @ lookahead) - labels))
            @ design
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - soft_threshold, 0)
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
