"""Learn an ordered list of threshold rules by sequential covering, and apply it as Spark SQL.

Each rule is grown on two thirds of the examples by FOIL's information gain and pruned on the other
third, as in Cohen's "Fast effective rule induction" (1995). The covered examples are then removed,
and the next rule is learned from the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_COMPARISONS = {">": operator.gt, "<=": operator.le}

Statistics = Mapping[str, np.ndarray] | Mapping[str, Column]


class Condition(NamedTuple):
    """A comparison of one feature against a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, features: Statistics) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        return _COMPARISONS[self.comparison](features[self.statistic], self.threshold)


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Examples that satisfy all of them are rejected."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Statistics) -> np.ndarray | Column:
        """Return whether each example satisfies all conditions."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(
            f"{name} {op} {value:.6g}" for name, op, value in self.conditions
        )


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    rejected: np.ndarray,
    *,
    min_precision: float = 0.7,
    min_covered: int = 2,
    max_rules: int = 32,
) -> list[Rule]:
    """Learn an ordered list of rules that separate the ``rejected`` examples from the rest.

    Learning stops at the first rule that covers fewer than ``min_covered`` of the remaining
    rejected examples, or whose precision on the growing or pruning set is below ``min_precision``.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(rejected), bool)
    while len(rules) < max_rules:
        prune_mask = np.zeros_like(remaining)
        for class_mask in (rejected, ~rejected):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        grow_mask = remaining & ~prune_mask
        conditions = _grow_rule(features, rejected, grow_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, rejected, prune_mask)
        covered = rule.covers(features) & remaining
        split_labels = (rejected[covered & mask] for mask in (grow_mask, prune_mask))
        has_low_precision = any(
            labels.sum() < min_precision * len(labels) for labels in split_labels
        )
        if has_low_precision or rejected[covered].sum() < min_covered:
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], rejected: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only rejected examples are covered."""
    conditions = []
    while rejected[covered].any() and not rejected[covered].all():
        gain, _, best_condition = max(
            _find_best_split(name, comparison, values[covered], rejected[covered])
            for name, values in features.items()
            for comparison in _COMPARISONS
        )
        if gain <= 0:
            break
        conditions.append(best_condition)
        covered = covered & best_condition.holds(features)
    return conditions


def _find_best_split(
    name: str, comparison: str, values: np.ndarray, rejected: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the gain, normalized margin and condition for a feature's best threshold."""
    order = np.argsort(-values if comparison == ">" else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(rejected[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, Condition(name, comparison, 0.0)
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / rejected.mean()
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    condition = Condition(name, comparison, float(last_covered + first_uncovered) / 2)
    return gains.max(), abs(last_covered - first_uncovered) / values.std(), condition


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    rejected: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the conditions with the best score on the pruning set.

    If no prefix has more true than false positives, the pruning set is inconclusive and the rule
    is left unpruned.
    """

    def score_rule(rule: Rule) -> int:
        labels = rejected[rule.covers(features) & prune_mask]
        return 2 * labels.sum() - len(labels)

    candidates = [
        Rule(tuple(conditions[: index + 1])) for index in range(len(conditions))
    ]
    best_rule = max(candidates, key=score_rule)
    return best_rule if score_rule(best_rule) > 0 else candidates[-1]
