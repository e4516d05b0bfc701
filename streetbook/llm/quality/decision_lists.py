"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples not covered by earlier rules, one condition at a
time by information gain, and pruned on the remaining third (Fürnkranz and Widmer, ICML 1994). The
list is applied as a single Spark ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, np.ndarray)
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate (``>`` or ``<=``) on a single feature."""

    measure: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        values = features[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that can be evaluated on NumPy arrays or Spark columns."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class, in the order learned. Unmatched examples are negative."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    examples: Examples,
    target: np.ndarray,
    min_precision: float = 0.75,
    min_support: float = 0.002,
) -> DecisionList:
    """Learn rules that cover the ``examples`` for which ``target`` is true.

    Training stops at the first rule whose true positives make up less than ``min_support`` of all
    examples, whose Laplace-corrected precision is below ``min_precision``, or whose matches on the
    pruning set are mostly false positives. Ties between conditions go to the earlier feature.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(target), bool)
    while (target & uncovered).any():
        prune_mask = (np.arange(len(target)) + len(rules)) % 3 == 2
        conditions = _grow_rule(examples, target, uncovered & ~prune_mask)
        if not conditions:
            break
        rule, prune_score = _prune_rule(
            conditions, examples, target, uncovered & prune_mask
        )
        covered = uncovered & rule.holds(examples)
        true_positives = np.count_nonzero(covered & target)
        precision = (true_positives + 1) / (np.count_nonzero(covered) + 2)
        if (
            prune_score < 0
            or precision < min_precision
            or true_positives < min_support * len(target)
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: Examples, target: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    conditions = []
    while target[covered].any() and not target[covered].all():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values[covered], target[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return ``(gain, condition)`` for the lower and upper bounds with the highest FOIL gain."""
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) == 1:
        return []
    n_below = np.cumsum(np.bincount(level_indices))[:-1]
    positives_below = np.cumsum(np.bincount(level_indices, target))[:-1]
    counts_by_side = {
        True: (target.sum() - positives_below, len(target) - n_below),
        False: (positives_below, n_below),
    }
    splits = []
    for above, (true_positives, n_covered) in counts_by_side.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / target.mean()
        )
        best = gains.argmax()
        splits.append(
            (
                gains[best],
                Condition(feature, above, _choose_threshold(*levels[best : best + 2])),
            )
        )
    return splits


def _choose_threshold(low: float, high: float) -> float:
    """Return a threshold near the midpoint, using as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    candidates = (
        value
        for value in rounded
        if abs(value - midpoint) <= (high - low) / 4 and value < high
    )
    return next(candidates, float(low))


def _prune_rule(
    conditions: tuple[Condition, ...],
    examples: Examples,
    target: np.ndarray,
    prune_mask: np.ndarray,
) -> tuple[Rule, int]:
    """Return the shortest top-scoring prefix of ``conditions`` as a rule, along with its score.

    The score is true positives minus false positives on the pruning set.
    """
    rules = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    scores = [
        np.where(target, 1, -1)[prune_mask & rule.holds(examples)].sum()
        for rule in rules
    ]
    return rules[np.argmax(scores)], max(scores)
