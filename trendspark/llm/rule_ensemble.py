"""Sparse, interpretable rule ensemble based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Candidate rules come from shallow boosted trees, where the path to each node is a conjunction. L1-regularized logistic
regression then weights the rules and sets most weights to zero. The fitted model compiles to a native Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_THRESHOLDS = 64
_MIN_SAMPLES_LEAF = 3
_LEARNING_RATE = 0.3


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate on a struct column or a dict of NumPy arrays, so training and scoring share the same logic."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> "Rule":
        """Return a child node's rule. ``condition`` replaces any looser one with the same feature and direction."""
        retained = [
            c
            for c in self.conditions
            if (c.feature, c.above) != (condition.feature, condition.above)
        ]
        return Rule(tuple(sorted([*retained, condition])))

    def holds(self, features):
        return reduce(
            and_, [condition.holds(features) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Build a Spark expression for the probability of label 1, given a struct column of features."""
        terms = [
            F.when(rule.holds(features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_total([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [
                f"{self.intercept:+.2f} always",
                *(f"{weight:+.2f} if {rule}" for rule, weight in ranked),
            ]
        )


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit to 0/1 labels. If either class is missing, predict the smoothed positive rate (0.5 for empty input)."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        list(
            dict.fromkeys(
                _generate_candidate_rules(features, labels, prior, n_trees, max_depth)
            )
        )
        if len(set(labels)) > 1
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules.sort(key=lambda rule: -len(rule.conditions))
    rules = list(
        {np.packbits(rule.holds(features)).tobytes(): rule for rule in rules}.values()
    )
    design = np.stack([rule.holds(features) for rule in rules])
    intercept, weights = _fit_lasso_logistic(design, labels, prior, penalty)
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _total(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree to avoid a deeply nested expression when there are many rules."""
    mid = len(terms) // 2
    return _total(terms[:mid]) + _total(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield a rule per non-root node of gradient-boosted trees, each trained on a random half of the features."""
    rng = np.random.default_rng(0)
    quantiles = np.linspace(0, 1, _MAX_THRESHOLDS)
    binned = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        predicted = _sigmoid(log_odds)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        sampled = {
            name: binned[name]
            for name in rng.permutation(list(binned))[: (len(binned) + 1) // 2].tolist()
        }
        nodes = [(Rule(), np.arange(len(labels)), 0)]
        while nodes:
            path, indices, depth = nodes.pop()
            split = (
                _find_best_split(features, sampled, residuals, indices)
                if depth < max_depth
                else None
            )
            if split is None:
                log_odds[indices] += (
                    _LEARNING_RATE
                    * residuals[indices].sum()
                    / (hessians[indices].sum() + 1)
                )
                continue
            for above in (False, True):
                condition = Condition(split[0], above, split[1])
                nodes.append(
                    (
                        path.narrowed(condition),
                        indices[condition.holds(features)[indices]],
                        depth + 1,
                    )
                )
                yield nodes[-1][0]


def _find_best_split(
    features: dict[str, np.ndarray],
    binned: dict[str, np.ndarray],
    residuals: np.ndarray,
    indices: np.ndarray,
) -> tuple[str, float] | None:
    """Return the feature and threshold that most reduce squared error, splitting midway between adjacent values."""
    centred = residuals[indices] - residuals[indices].mean()
    best_gain, best_split = 1e-9, None
    for name, bins in binned.items():
        n_left = np.bincount(bins[indices]).cumsum()
        n_right = len(indices) - n_left
        gain = (
            np.bincount(bins[indices], centred).cumsum() ** 2
            * len(indices)
            / np.maximum(n_left * n_right, 1)
        )
        gain[np.minimum(n_left, n_right) < _MIN_SAMPLES_LEAF] = 0
        if gain.max() > best_gain:
            values = features[name][indices]
            is_left = bins[indices] <= gain.argmax()
            best_gain = gain.max()
            best_split = (
                name,
                float(values[is_left].max() + values[~is_left].min()) / 2,
            )
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimize mean log loss plus ``penalty`` times the L1 norm of the weights, using accelerated proximal gradient.

    ``design`` has one row per rule. Samples that match the same rules are aggregated into one weighted sample.
    """
    patterns, pattern_ids = np.unique(
        np.packbits(design.T, axis=1), axis=0, return_inverse=True
    )
    freq = np.bincount(pattern_ids) / len(labels)
    positive_freq = np.bincount(pattern_ids, labels) / len(labels)
    support = design.mean(axis=1)
    inputs = np.column_stack(
        [
            np.ones(len(patterns)),
            np.unpackbits(patterns, axis=1, count=len(design)) - support,
        ]
    )
    step_size = 4 / np.linalg.eigvalsh((inputs.T * freq) @ inputs)[-1]
    soft_threshold = step_size * penalty * (np.arange(inputs.shape[1]) > 0)
    weights = lookahead = np.append(prior, np.zeros(len(design)))
    momentum = 0
    while True:
        gradient_step = lookahead - step_size * (
            (freq * _sigmoid(inputs @ lookahead) - positive_freq) @ inputs
        )
        updated = np.sign(gradient_step) * np.maximum(
            np.abs(gradient_step) - soft_threshold, 0
        )
        if np.abs(updated - lookahead).max() < step_size * max(penalty, 1e-4) / 100:
            return float(updated[0] - updated[1:] @ support), updated[1:]
        momentum = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum + 1
        )
        weights, lookahead = updated, updated + momentum / (momentum + 3) * (
            updated - weights
        )
