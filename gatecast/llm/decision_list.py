"""Ordered threshold rules, learned by sequential covering and applied as a Spark expression.

Each rule is grown on two thirds of the examples by information gain and pruned on the rest; see
Cohen, "Fast Effective Rule Induction" (1995).
"""

from dataclasses import dataclass
from functools import reduce
from math import sqrt
from operator import and_
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule must outperform random guessing on the pruning set by this many standard deviations.
_SIGNIFICANCE = 1.0


@dataclass(frozen=True)
class Threshold:
    """A condition of the form `statistic > value` or `statistic <= value`."""

    statistic: str
    above: bool
    value: float

    def holds(self, values: Column | pd.Series) -> Column | pd.Series:
        """Evaluate the condition on a Spark Column or pandas Series."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of thresholds. The first matching rule rejects a row."""

    rules: tuple[Rule, ...]

    @classmethod
    def fit(cls, features: pd.DataFrame, is_rejected: np.ndarray) -> Self:
        """Fit rules to randomly ordered examples. Learns no rules if either class is missing."""
        is_holdout = np.arange(len(features)) % 3 == 2
        uncovered = np.ones(len(features), bool)
        rules = []
        while True:
            grow_mask = uncovered & ~is_holdout
            prune_mask = uncovered & is_holdout
            unpruned_rule = _grow_rule(features[grow_mask], is_rejected[grow_mask])
            rule = _prune_rule(
                unpruned_rule, features[prune_mask], is_rejected[prune_mask]
            )
            if not rule:
                return cls(tuple(rules))
            rules.append(rule)
            uncovered &= ~_coverage_mask(rule, features)

    def first_match(self, features: dict[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            predicate = reduce(
                and_,
                (condition.holds(features[condition.statistic]) for condition in rule),
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def _coverage_mask(rule: Rule, features: pd.DataFrame) -> np.ndarray:
    return reduce(
        and_,
        (
            condition.holds(features[condition.statistic]).to_numpy()
            for condition in rule
        ),
    )


def _grow_rule(features: pd.DataFrame, is_rejected: np.ndarray) -> Rule:
    """Greedily add thresholds by information gain until only rejected examples are covered."""
    rule: Rule = ()
    while is_rejected.any() and not is_rejected.all():
        gain, condition = max(
            (
                _find_best_threshold(features[name], above, is_rejected)
                for name in features
                for above in (True, False)
            ),
            key=lambda candidate: candidate[0],
        )
        if gain <= 0:
            break
        rule += (condition,)
        covered = _coverage_mask((condition,), features)
        features, is_rejected = features[covered], is_rejected[covered]
    return rule


def _find_best_threshold(
    values: pd.Series, above: bool, is_rejected: np.ndarray
) -> tuple[float, Threshold | None]:
    order = np.argsort(values.to_numpy())[:: -1 if above else 1]
    sorted_values = values.to_numpy()[order]
    split_indices = np.flatnonzero(sorted_values[:-1] != sorted_values[1:])
    if not len(split_indices):
        return 0.0, None
    true_positives = np.cumsum(is_rejected[order])[split_indices]
    gains = true_positives * np.log(
        np.maximum(true_positives, 1) / (split_indices + 1) / is_rejected.mean()
    )
    best_split = split_indices[gains.argmax()]
    low, high = sorted(sorted_values[best_split : best_split + 2])
    midpoint = min((low + high) / 2, np.nextafter(high, low))
    return gains.max(), Threshold(values.name, above, float(midpoint))


def _prune_rule(rule: Rule, features: pd.DataFrame, is_rejected: np.ndarray) -> Rule:
    """Return the shortest best-scoring prefix on the pruning set, or `()` if none is significant."""
    best_rule, best_margin = (), 0
    for length in range(1, len(rule) + 1):
        covered_labels = is_rejected[_coverage_mask(rule[:length], features)]
        margin = 2 * covered_labels.sum() - len(covered_labels)
        if margin > best_margin and margin >= _SIGNIFICANCE * sqrt(len(covered_labels)):
            best_rule, best_margin = rule[:length], margin
    return best_rule
