"""Learn a decision list of threshold rules by sequential covering (Cohen, "Fast effective rule induction").

Each rule is grown one condition at a time on two thirds of the rows and pruned on the remaining third. The rows
it covers are then removed, and the next rule is learned from the rest. Each step is a single aggregation over all
labelled rows, and only a histogram is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.llm.staging import store
from answercast.sources.scratch import scratch_scope


@dataclass(frozen=True)
class RuleLearningSettings:
    """Size limits for the decision list and acceptance criteria for its rules."""

    max_rules: int = 20
    max_conditions: int = 4
    # Number of quantiles per feature used to derive candidate thresholds.
    quantiles: int = 128
    # Minimum positive count and precision that a rule must reach on the pruning set.
    min_positives: int = 2
    min_precision: float = 0.7

    def __post_init__(self) -> None:
        if (
            min(self.max_conditions, self.min_positives, self.quantiles - 1) < 1
            or not 0 < self.min_precision <= 1
        ):
            raise ValueError(
                "a rule needs a condition, a positive row, two quantiles and a precision from 0 to 1"
            )


class Condition(NamedTuple):
    """A predicate of the form `feature > threshold` or `feature <= threshold`. Null satisfies neither."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self) -> Column:
        return (
            F.col(self.feature) > self.threshold
            if self.is_above
            else F.col(self.feature) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """A conjunction of conditions, with counts of the labelled rows it covers that no earlier rule covered."""

    conditions: tuple[Condition, ...]
    positives: int
    negatives: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE WHEN expression that returns the text of the first matching rule, or null if none matches."""
    if not rules:
        return F.lit(None).cast("string")
    first_case, *other_cases = (
        (_conjunction(rule.conditions), str(rule)) for rule in rules
    )
    return reduce(lambda acc, case: acc.when(*case), other_cases, F.when(*first_case))


def learn_decision_list(
    df: DataFrame,
    features: Sequence[str],
    is_positive: Column,
    settings: RuleLearningSettings = RuleLearningSettings(),
) -> tuple[Rule, ...]:
    """Learn rules over the numeric `features` that predict `is_positive`.

    Rows with a null label are ignored. Duplicate rows each count, and are never split between the growing and
    pruning sets. Ties between conditions go to the earlier feature. Returns no rules unless both classes are present.
    """
    feature_cols = [df[name].cast("double").alias(name) for name in features]
    labelled_df = df.select(*feature_cols, is_positive.alias("_is_positive")).dropna(
        subset="_is_positive"
    )
    rules = []
    with scratch_scope(df.sparkSession):
        labelled_df = store(
            labelled_df.withColumn(
                "_prunes", F.pmod(F.xxhash64(*features), F.lit(3)) == 0
            )
        )
        thresholds = _compute_thresholds(labelled_df, features, settings.quantiles)
        bin_cols = (
            F.when(F.isnotnull(name), F.expr(_bin_sql(name, thresholds[name])))
            for name in features
        )
        remaining_df = store(labelled_df.withColumn("_bins", F.array(*bin_cols)))
        while len(rules) < settings.max_rules and (
            conditions := _grow_rule(
                remaining_df.filter("NOT _prunes"), thresholds, settings
            )
        ):
            if (rule := _prune_rule(remaining_df, conditions, settings)) is None:
                break
            rules.append(rule)
            remaining_df = remaining_df.filter(
                ~_conjunction(rule.conditions).eqNullSafe(True)
            )
    return tuple(rules)


def _conjunction(conditions: Sequence[Condition]) -> Column:
    return reduce(and_, (condition.holds() for condition in conditions), F.lit(True))


def _compute_thresholds(
    df: DataFrame, features: Sequence[str], num_quantiles: int
) -> dict[str, list[float]]:
    """Return each feature's candidate thresholds: the midpoints between its quantiles.

    Values are first rounded to three significant digits and counted. This keeps thresholds readable and makes exact
    quantiles cheap, so the learned rules do not depend on how the input is partitioned.
    """
    values_df = df.select(
        F.posexplode(F.array(*features)).alias("feature", "value")
    ).filter(F.abs("value") < math.inf)
    counts_df = values_df.groupBy(
        "feature", F.format_string("%.2e", "value").cast("double").alias("value")
    ).count()
    percentiles = F.percentile(
        "value", [i / num_quantiles for i in range(num_quantiles + 1)], F.col("count")
    )
    edges = dict(
        counts_df.groupBy("feature").agg(F.array_distinct(percentiles)).collect()
    )
    return {
        name: sorted(
            {
                float(f"{(low + high) / 2:.4g}")
                for low, high in pairwise(edges.get(feature_idx, []))
            }
        )
        for feature_idx, name in enumerate(features)
    }


def _bin_sql(feature: str, thresholds: Sequence[float], offset: int = 0) -> str:
    """Build a binary-search SQL expression that counts the sorted `thresholds` below the feature value."""
    if not thresholds:
        return str(offset)
    mid = len(thresholds) // 2
    above = _bin_sql(feature, thresholds[mid + 1 :], offset + mid + 1)
    below = _bin_sql(feature, thresholds[:mid], offset)
    return f"IF(`{feature}` > {thresholds[mid]!r}D, {above}, {below})"


def _grow_rule(
    df: DataFrame, thresholds: dict[str, list[float]], settings: RuleLearningSettings
) -> list[Condition]:
    """Greedily add conditions by information gain until no negative row is covered or no gain is positive."""
    conditions = []
    while len(conditions) < settings.max_conditions:
        candidates = _candidate_conditions(
            df.filter(_conjunction(conditions)), thresholds
        )
        gain, condition, negatives = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None, 0)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        if not negatives:
            break
    return conditions


def _candidate_conditions(
    df: DataFrame, thresholds: dict[str, list[float]]
) -> Iterator[tuple[float, Condition, int]]:
    """Yield (FOIL gain, condition, negatives covered) for every condition that covers a positive row.

    When several thresholds produce the same split, the middle one is used because it is farthest from both sides.
    """
    bins_df = df.select(F.posexplode("_bins").alias("feature", "bin"), "_is_positive")
    counts = {
        tuple(key): count
        for *key, count in bins_df.groupBy(*bins_df.columns).count().collect()
    }
    total_positives = sum(
        count
        for (feature, _, is_positive), count in counts.items()
        if feature == 0 and is_positive
    )
    total_rows = sum(count for (feature, _, _), count in counts.items() if feature == 0)
    for feature_idx, (name, feature_thresholds) in enumerate(thresholds.items()):
        bins = range(len(feature_thresholds) + 1)
        cumulative = (
            [
                *accumulate(
                    counts.get((feature_idx, bin_idx, label), 0) for bin_idx in bins
                )
            ]
            for label in (True, False)
        )
        *splits, (non_null_positives, non_null_negatives) = zip(*cumulative)
        thresholds_by_split = {}
        for split, threshold in zip(splits, feature_thresholds):
            thresholds_by_split.setdefault(split, []).append(threshold)
        for below, equivalent in thresholds_by_split.items():
            above = non_null_positives - below[0], non_null_negatives - below[1]
            for is_above, (positives, negatives) in (True, above), (False, below):
                if positives:
                    gain = positives * math.log2(
                        positives
                        * total_rows
                        / ((positives + negatives) * total_positives)
                    )
                    yield gain, Condition(
                        name, is_above, equivalent[len(equivalent) // 2]
                    ), negatives


def _prune_rule(
    df: DataFrame, conditions: Sequence[Condition], settings: RuleLearningSettings
) -> Rule | None:
    """Return the shortest rule prefix with the fewest pruning-set errors, or None if it fails the acceptance criteria."""
    match_depth = sum(
        _conjunction(conditions[:length]).eqNullSafe(True).cast("int")
        for length in range(1, len(conditions) + 1)
    )
    histogram = df.groupBy(match_depth, "_prunes", "_is_positive").count().collect()

    def count_covered(length: int, prune_flags: Sequence[bool]) -> list[int]:
        covered = [
            (label, count)
            for depth, is_prune_set, label, count in histogram
            if depth >= length and is_prune_set in prune_flags
        ]
        return [
            sum(count for label, count in covered if label == target)
            for target in (True, False)
        ]

    counts_by_length = {
        length: count_covered(length, [True])
        for length in range(1, len(conditions) + 1)
    }
    best_length = max(
        counts_by_length,
        key=lambda length: counts_by_length[length][0] - counts_by_length[length][1],
    )
    positives, negatives = counts_by_length[best_length]
    if positives < max(
        settings.min_positives, settings.min_precision * (positives + negatives)
    ):
        return None
    # Keep the last condition per feature and direction, since later conditions are stricter.
    strictest = {
        (condition.feature, condition.is_above): condition
        for condition in conditions[:best_length]
    }
    return Rule(tuple(strictest.values()), *count_covered(best_length, [True, False]))
