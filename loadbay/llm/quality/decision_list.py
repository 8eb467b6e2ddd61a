"""Decision lists by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the
held-out third. The examples it covers are then removed, and the next rule is learned from the rest.
Each step is one aggregation over all remaining examples; only histograms are sent to the driver.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadbay.llm.columns import uniform
from loadbay.operators.joins import all_of
from loadbay.sinks.workspace import materialise

PRUNING_FRACTION = 1 / 3
# Thresholds lie between log-scale bins about 2% wide, which bounds the histogram size.
BINS_PER_DOUBLING = 32
MIN_BIN_STEP = 1e-6


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic. Null and NaN values never match."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self) -> Column:
        """Return a boolean column that is true for rows matching the condition."""
        value = F.col(self.statistic)
        comparison = (
            value > self.threshold if self.is_above else value <= self.threshold
        )
        return F.isnotnull(value) & ~F.isnan(value) & comparison

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a row, with its covered bad and good counts."""

    conditions: tuple[Condition, ...]
    bad: int
    good: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first matching rule, or kept if none matches."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a single CASE expression returning the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(_combine_conditions(rule.conditions), str(rule))
        return case_expr

    def __str__(self) -> str:
        lines = [
            f"reject if {rule}  ({rule.bad} bad, {rule.good} good)"
            for rule in self.rules
        ]
        return "\n".join([*lines, "otherwise keep"])


def learn_decision_list(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    is_bad: Column,
    max_rules: int = 20,
    max_conditions: int = 4,
    min_support: int = 2,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn rules over the numeric ``feature_cols`` that identify bad examples.

    Training stops at the first rule that covers fewer than ``min_support`` bad examples, has
    precision below ``min_precision``, or is mostly wrong on the pruning set, which is split off by
    ``doc_id``. Rows where ``is_bad`` is null are ignored. No rules are learned unless both classes
    are present.
    """
    labelled_df = examples_df.filter(F.isnotnull(is_bad)).select(
        *[F.col(name).cast("double") for name in feature_cols],
        is_bad.alias("_is_bad"),
        (uniform("doc_id", "pruning") < PRUNING_FRACTION).alias("_for_pruning"),
    )
    remaining_df = materialise(labelled_df, "examples")
    rules = []
    while len(rules) < max_rules:
        conditions = _grow_rule(
            remaining_df.filter(~F.col("_for_pruning")), feature_cols, max_conditions
        )
        rule = _prune_rule(remaining_df, conditions) if conditions else None
        if rule is None or rule.bad < max(
            min_support, min_precision * (rule.bad + rule.good)
        ):
            break
        rules.append(rule)
        remaining_df = remaining_df.filter(~_combine_conditions(rule.conditions))
    return DecisionList(tuple(rules))


@dataclass(frozen=True)
class _Candidate:
    condition: Condition
    gain: float
    margin: float
    good: int


def _grow_rule(
    examples_df: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until the rule covers no good examples."""
    conditions = []
    while len(conditions) < max_conditions:
        histograms = itertools.groupby(
            _compute_histograms(examples_df, feature_cols), lambda row: row.statistic
        )
        candidates = (
            split
            for _, bins in histograms
            for split in _iter_candidate_splits(list(bins))
        )
        best_split = max(
            candidates, key=lambda split: (split.gain, split.margin), default=None
        )
        if best_split is None or best_split.gain <= 0:
            break
        conditions.append(best_split.condition)
        if not best_split.good:
            break
        examples_df = examples_df.filter(best_split.condition.holds())
    return conditions


def _compute_histograms(
    examples_df: DataFrame, feature_cols: Sequence[str]
) -> list[Row]:
    """Return each feature's histogram bins in ascending order, with min, max and class counts."""
    value, is_bad = F.col("value"), F.col("_is_bad")
    log_magnitude = F.log2(1 + F.abs(value) / MIN_BIN_STEP)
    bins_df = (
        examples_df.unpivot("_is_bad", list(feature_cols), "statistic", "value")
        .filter(F.abs(value) < math.inf)
        .groupBy(
            "statistic", F.signum(value) * F.ceil(BINS_PER_DOUBLING * log_magnitude)
        )
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.count_if(is_bad).alias("bad"),
            F.count_if(~is_bad).alias("good"),
        )
    )
    return sorted(bins_df.collect(), key=lambda row: (row.statistic, row.lowest))


def _iter_candidate_splits(bins: list[Row]) -> Iterator[_Candidate]:
    """Yield splits in both directions at each midpoint between bins, with FOIL information gain."""
    total_bad = sum(row.bad for row in bins)
    total_good = sum(row.good for row in bins)
    bad_below = good_below = 0
    for lower_bin, upper_bin in itertools.pairwise(bins):
        bad_below = bad_below + lower_bin.bad
        good_below = good_below + lower_bin.good
        threshold = (lower_bin.highest + upper_bin.lowest) / 2
        margin = (upper_bin.lowest - lower_bin.highest) / (
            bins[-1].highest - bins[0].lowest
        )
        counts_by_side = {
            False: (bad_below, good_below),
            True: (total_bad - bad_below, total_good - good_below),
        }
        for is_above, (bad, good) in counts_by_side.items():
            if bad:
                lift = (bad * (total_bad + total_good)) / ((bad + good) * total_bad)
                condition = Condition(lower_bin.statistic, is_above, threshold)
                yield _Candidate(condition, bad * math.log2(lift), margin, good)


def _prune_rule(examples_df: DataFrame, conditions: Sequence[Condition]) -> Rule | None:
    """Return the rule prefix with the highest smoothed precision on the pruning set.

    Ties go to the longer, more conservative prefix. Return None if that precision is below 0.5.
    """
    prefixes = [tuple(conditions[:length]) for length in range(len(conditions), 0, -1)]
    is_bad = F.col("_is_bad")
    is_holdout = F.col("_for_pruning")
    class_filters = (is_bad, ~is_bad, is_bad & is_holdout, ~is_bad & is_holdout)
    coverage_counts = examples_df.agg(
        *[
            F.array(
                *[
                    F.count_if(_combine_conditions(prefix) & in_class)
                    for in_class in class_filters
                ]
            )
            for prefix in prefixes
        ]
    ).first()
    scored_rules = [
        ((holdout_bad + 1) / (holdout_bad + holdout_good + 2), Rule(prefix, bad, good))
        for prefix, (bad, good, holdout_bad, holdout_good) in zip(
            prefixes, coverage_counts
        )
    ]
    precision, rule = max(scored_rules, key=lambda pair: pair[0])
    return rule if precision >= 0.5 else None


def _combine_conditions(conditions: Sequence[Condition]) -> Column:
    return all_of([condition.holds() for condition in conditions])
