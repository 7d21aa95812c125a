"""A sparse ensemble of interpretable rules that scores rows with a native column expression.

Follows Friedman and Popescu, "Predictive learning via rule ensembles" (2008): shallow boosted trees
generate one candidate rule per root-to-node path, and lasso logistic regression selects a subset.
Fitting is intended for a bounded in-memory sample.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_THRESHOLDS_PER_FEATURE = 64
_LASSO_TOLERANCE = 1e-6
_MAX_LASSO_STEPS = 200_000


@dataclass(frozen=True, order=True)
class SplitCondition:
    """The predicate ``feature > threshold`` if ``above`` is true, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[SplitCondition, ...]


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return functools.reduce(
        operator.and_, (condition.holds(features) for condition in rule)
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: Sequence[Rule] = ()
    weights: Sequence[float] = ()

    def probability(self, features: Column) -> Column:
        """Build the predicted probability expression for a struct column of features."""
        contributions = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in zip(self.rules, self.weights)
        ]
        # Sum over an array, since chained additions would nest the expression one level per rule.
        log_odds = F.aggregate(
            F.array(F.lit(self.intercept), *contributions),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        ranked_rules = sorted(
            zip(self.weights, self.rules), key=lambda pair: -abs(pair[0])
        )
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for weight, rule in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


@dataclass(frozen=True)
class RuleLearner:
    """Fits a ``RuleEnsemble`` using the given boosting and L1 regularization hyperparameters."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    # Minimum fraction of rows per leaf, so that no rule overfits to a single mislabelled row.
    min_leaf_share: float = 0.005
    # L1 penalty in units of 1 / sqrt(n_rows), the scale of the noise in a rule's gradient.
    penalty: float = 0.1
    seed: int = 0

    def fit(self, features: dict[str, np.ndarray], labels: np.ndarray) -> RuleEnsemble:
        """Fit to boolean labels, using only the smoothed prior if either class is missing."""
        n_positive = int(labels.sum())
        prior = math.log((n_positive + 1) / (len(labels) - n_positive + 1))
        rules = (
            self._proposed_rules(features, labels, prior)
            if 0 < n_positive < len(labels)
            else []
        )
        if not rules:
            return RuleEnsemble(prior)
        rule_matrix = np.column_stack(
            [_evaluate_rule(rule, features) for rule in rules]
        )
        intercept, weights = fit_lasso_logistic(
            rule_matrix, labels, self.penalty / math.sqrt(len(labels))
        )
        selected = np.flatnonzero(weights)
        return RuleEnsemble(
            intercept, [rules[i] for i in selected], weights[selected].tolist()
        )

    def _proposed_rules(
        self, features: dict[str, np.ndarray], labels: np.ndarray, prior: float
    ) -> list[Rule]:
        """Extract candidate rules from boosted trees, keeping the shortest per distinct row split."""
        rng = np.random.default_rng(self.seed)
        tree_builder = _TreeBuilder(
            features, max(2, self.min_leaf_share * len(labels) / 2)
        )
        log_odds, rules = np.full(len(labels), prior), []
        for _ in range(self.trees):
            predicted = _sigmoid(log_odds)
            gradients = labels - predicted
            hessians = predicted * (1 - predicted)
            subsample = np.flatnonzero(rng.random(len(labels)) < 0.5)
            for path, leaf_value in tree_builder.leaves(
                subsample, gradients, hessians, self.depth
            ):
                rules += [tuple(sorted(path[: n + 1])) for n in range(len(path))]
                log_odds += (
                    self.learning_rate
                    * leaf_value
                    * (_evaluate_rule(path, features) if path else 1)
                )

        unique_rules: dict[bytes, Rule] = {}
        for rule in sorted(set(rules), key=lambda rule: (len(rule), rule)):
            mask = _evaluate_rule(rule, features)
            unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
        return list(unique_rules.values())


class _TreeBuilder:
    """Builds regression trees for Newton boosting, binning the features once up front."""

    def __init__(self, features: dict[str, np.ndarray], min_leaf_rows: float) -> None:
        self.min_leaf_rows = min_leaf_rows
        self.features = features
        self.bins = {
            name: _compute_bin_edges(values) for name, values in features.items()
        }

    def leaves(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        depth: int,
        path: Rule = (),
    ) -> Iterator[tuple[Rule, float]]:
        """Grow a tree and yield each leaf's decision path and log-odds update."""
        split = (
            self._best_split(row_indices, gradients[row_indices], hessians[row_indices])
            if depth
            else None
        )
        if split is None:
            yield path, gradients[row_indices].sum() / (hessians[row_indices].sum() + 1)
            return
        for above in (False, True):
            condition = SplitCondition(split[0], above, split[1])
            child_indices = row_indices[condition.holds(self.features)[row_indices]]
            yield from self.leaves(
                child_indices, gradients, hessians, depth - 1, (*path, condition)
            )

    def _best_split(
        self, row_indices: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[str, float] | None:
        best_split = None
        best_gain = gradients.sum() ** 2 / (hessians.sum() + 1) + 1e-9
        for name, all_bins in self.bins.items():
            bins = all_bins[row_indices]
            n, g, h = (
                np.bincount(bins, w, 1).cumsum() for w in (None, gradients, hessians)
            )
            gains = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1)
            gains[np.minimum(n, n[-1] - n) < self.min_leaf_rows] = 0
            split_bin = gains.argmax()
            if gains[split_bin] > best_gain:
                values = self.features[name][row_indices]
                is_left = bins <= split_bin
                midpoint = (values[is_left].max() + values[~is_left].min()) / 2
                best_split = (name, float(midpoint))
                best_gain = gains[split_bin]
        return best_split


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin indices, mixing quantile and equal-width edges so outliers get their own bin."""
    fractions = np.linspace(0, 1, _THRESHOLDS_PER_FEATURE)
    edges = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
    return np.searchsorted(edges, values)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimizing mean log loss plus ``penalty`` times the L1 norm.

    ``rule_matrix`` is boolean. Greedy coordinate descent always updates the weight with the largest
    KKT violation, so most weights stay at zero. Raises ``RuntimeError`` if it does not converge.
    """
    _, unique_indices, inverse_indices = np.unique(
        np.packbits(rule_matrix, axis=1), axis=0, return_index=True, return_inverse=True
    )
    sample_weights = np.bincount(inverse_indices) / len(labels)
    positive_weights = np.bincount(inverse_indices, labels) / len(labels)
    # Centre the columns to decouple them from the intercept, which is the last, unpenalized weight.
    means = rule_matrix.mean(axis=0)
    columns = np.vstack(
        [(rule_matrix[unique_indices] - means).T, np.ones(len(unique_indices))]
    )
    penalties = np.append(np.full(len(means), penalty), 0)
    weights = np.zeros(len(columns))
    log_odds = np.zeros(len(unique_indices))

    for _ in range(_MAX_LASSO_STEPS):
        predicted = _sigmoid(log_odds)
        gradients = columns @ (sample_weights * predicted - positive_weights)
        violations = np.where(
            weights == 0,
            np.abs(gradients) - penalties,
            np.abs(gradients + penalties * np.sign(weights)),
        )
        coord = violations.argmax()
        if violations[coord] < _LASSO_TOLERANCE:
            return float(weights[-1] - weights[:-1] @ means), weights[:-1]
        hessian = (sample_weights * predicted * (1 - predicted)) @ columns[coord] ** 2
        rho = weights[coord] * hessian - gradients[coord]
        target = math.copysign(max(abs(rho) - penalties[coord], 0), rho) / hessian
        # Clip the step to 0.5: the Hessian changes little over that range, so it cannot overshoot.
        step = min(max(target - weights[coord], -0.5), 0.5)
        weights[coord] += step
        log_odds += step * columns[coord]
    raise RuntimeError(
        f"The lasso did not converge in {_MAX_LASSO_STEPS} steps; raise the penalty"
    )
