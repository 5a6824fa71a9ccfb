"""Decision lists by sequential covering, with incremental reduced-error pruning (Cohen, 1995).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the other
third. The examples it covers are then removed, and the next rule is learned on the rest.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_GROW_SET_FRACTION = 2 / 3
# A rule may fail because of the random grow/prune split, so stop only after this many failures.
_MAX_FAILURES = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the condition on a pandas DataFrame, or build it as a Spark expression."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the rule on a pandas DataFrame, or build it as a Spark expression."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression returning the first matching rule as a string, or else null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    features: pd.DataFrame,
    labels: pd.Series,
    min_precision: float = 0.8,
    max_rules: int = 20,
    max_conditions: int = 4,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that cover the positive examples in ``labels`` with few false positives.

    A rule is accepted if its Laplace-smoothed precision on the remaining examples is at least
    ``min_precision``. No rules are learned unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules, failures = [], 0
    while labels.any() and len(rules) < max_rules and failures < _MAX_FAILURES:
        grow_mask = rng.random(len(labels)) < _GROW_SET_FRACTION
        conditions = _grow_rule(features[grow_mask], labels[grow_mask], max_conditions)
        rule = (
            _prune_rule(conditions, features[~grow_mask], labels[~grow_mask])
            if conditions
            else None
        )
        if (
            rule is None
            or _smoothed_precision(labels[rule.holds(features)]) < min_precision
        ):
            failures += 1
            continue
        rules.append(rule)
        uncovered = ~rule.holds(features)
        features = features[uncovered]
        labels = labels[uncovered]
    return DecisionList(tuple(rules))


def _smoothed_precision(covered_labels: pd.Series) -> float:
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def _grow_rule(
    features: pd.DataFrame, labels: pd.Series, max_conditions: int
) -> list[Condition]:
    """Greedily add conditions by information gain until only positive examples are covered."""
    conditions = []
    while labels.any() and not labels.all() and len(conditions) < max_conditions:
        candidates = [
            _find_best_split(
                feature, above, features[feature].to_numpy(), labels.to_numpy()
            )
            for feature in features.columns
            for above in (True, False)
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = features[covered], labels[covered]
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, normalized gap and condition of the best split in one direction."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if len(splits) == 0:
        return 0.0, 0.0, None
    gains = true_positives[splits] * np.log(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2].tolist())
    condition = Condition(feature, above, _round_between(low, high))
    return gains.max(), (high - low) / values.std(), condition


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to keep rules readable, staying in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, labels: pd.Series
) -> Rule:
    """Return the shortest prefix of ``conditions`` that minimizes errors on the pruning set."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[rule.holds(features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )
