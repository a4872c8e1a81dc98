"""Decision lists of threshold conjunctions, learned by sequential covering with Spark aggregations.

Each rule is grown on two thirds of the examples by adding the condition with the highest FOIL gain until no negative
example is covered. It is then pruned on the remaining third, and the examples it covers are removed (Fuernkranz and
Widmer, "Incremental Reduced Error Pruning", 1994). Only histograms and counts are collected to the driver.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foldcraft.runtime import checkpoint_to_shared_dir

# Candidate thresholds lie between histogram bins that are about 3% wide (1e-6 wide near zero). The number of bins is
# bounded by the range of a double, regardless of the number of examples.
_BINS_PER_E_FOLD = 32
_FINEST_SCALE = 3e-5


@dataclass(frozen=True)
class Condition:
    """A ``>`` or ``<=`` threshold test on one feature. Both evaluate to false for null and NaN."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column] | Column) -> Column:
        value = F.nanvl(features[self.feature].cast("double"), F.lit(None))
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def holds(self, features: Mapping[str, Column] | Column) -> Column:
        return reduce(
            operator.and_,
            (condition.holds(features) for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class, in evaluation order. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single ``CASE`` expression that returns the text of the first matching rule, or null."""
        case = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(rule.holds(features), str(rule))
        return case


def learn_decision_list(
    examples: DataFrame,
    features: Mapping[str, Column],
    positive: Column,
    key: Column,
    min_cover: int = 2,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn rules until no positive examples remain or no acceptable rule is found.

    Examples are split into a growing set and a pruning set by a hash of ``key``. A rule must cover ``min_cover``
    positive examples in the growing set and reach ``min_precision`` on both sets. Ties in gain are broken by the
    widest gap between the values on either side of the threshold, then by feature order.
    """
    feature_cols = [
        F.nanvl(value.cast("double"), F.lit(None)).alias(name)
        for name, value in features.items()
    ]
    in_growing_set = F.pmod(F.xxhash64(key, F.lit("prune")), F.lit(3)) > 0
    labelled_df = examples.select(
        F.struct(*feature_cols).alias("x"),
        positive.alias("positive"),
        in_growing_set.alias("growing"),
    )
    uncovered_df = checkpoint_to_shared_dir(
        labelled_df.filter(F.col("positive").isNotNull())
    )
    rules = []
    while (
        grown_rule := _grow_rule(
            uncovered_df.filter("growing"), list(features), min_cover
        )
    ).conditions:
        rule = _prune_rule(uncovered_df, grown_rule, min_precision)
        if rule is None:
            break
        rules.append(rule)
        uncovered_df = uncovered_df.filter(~rule.holds(F.col("x")))
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: DataFrame, feature_names: Sequence[str], min_cover: int
) -> Rule:
    rule = Rule()
    while True:
        bins = _compute_histograms(
            examples.filter(rule.holds(F.col("x"))), feature_names
        )
        candidates = [
            candidate
            for feature_idx, feature_bins in groupby(
                bins, operator.attrgetter("feature")
            )
            for candidate in _candidate_conditions(
                feature_names[feature_idx], list(feature_bins), min_cover
            )
        ]
        if not candidates:
            return rule
        _, condition, negatives = max(candidates, key=operator.itemgetter(0))
        rule = Rule((*rule.conditions, condition))
        if not negatives:
            return rule


def _compute_histograms(examples: DataFrame, feature_names: Sequence[str]) -> list[Row]:
    """Return the class counts and the min and max value for each feature and bin, in ascending order."""
    exploded_df = examples.select(
        "positive", F.posexplode(F.array(*(F.col("x")[name] for name in feature_names)))
    )
    bin_idx = F.floor(F.asinh(F.col("col") / _FINEST_SCALE) * _BINS_PER_E_FOLD)
    bins_df = exploded_df.groupBy(F.col("pos").alias("feature"), bin_idx).agg(
        F.count_if("positive").alias("positives"),
        F.count_if(~F.col("positive")).alias("negatives"),
        F.min("col").alias("low"),
        F.max("col").alias("high"),
    )
    return sorted(bins_df.collect(), key=lambda row: (row.feature, row.low or 0))


def _candidate_conditions(
    feature: str, bins: list[Row], min_cover: int
) -> Iterator[tuple[tuple[float, float], Condition, int]]:
    """Yield ``((gain, gap), condition, negatives covered)`` for each condition on a feature with positive gain."""
    total_positives = sum(b.positives for b in bins)
    total_rows = sum(b.positives + b.negatives for b in bins)
    non_null_bins = [b for b in bins if b.low is not None]
    upper_counts = (
        sum(b.positives for b in non_null_bins),
        sum(b.negatives for b in non_null_bins),
    )
    lower_counts = (0, 0)
    for lower_bin, upper_bin in pairwise(non_null_bins):
        lower_counts = (
            lower_counts[0] + lower_bin.positives,
            lower_counts[1] + lower_bin.negatives,
        )
        upper_counts = (
            upper_counts[0] - lower_bin.positives,
            upper_counts[1] - lower_bin.negatives,
        )
        threshold = (lower_bin.high + upper_bin.low) / 2
        if not lower_bin.high <= threshold < upper_bin.low:
            threshold = lower_bin.high
        gap = (upper_bin.low - lower_bin.high) / (
            abs(upper_bin.low) + abs(lower_bin.high)
        )
        for above, (positives, negatives) in (
            (True, upper_counts),
            (False, lower_counts),
        ):
            if positives >= max(
                min_cover, 1
            ) and positives * total_rows > total_positives * (positives + negatives):
                gain = positives * math.log(
                    positives * total_rows / (total_positives * (positives + negatives))
                )
                yield (gain, gap), Condition(feature, above, threshold), negatives


def _prune_rule(
    examples: DataFrame, grown_rule: Rule, min_precision: float
) -> Rule | None:
    """Among rule prefixes that meet ``min_precision``, return the shortest with the fewest pruning-set errors."""
    prefixes = [
        Rule(grown_rule.conditions[:length])
        for length in range(1, len(grown_rule.conditions) + 1)
    ]
    depth = sum(prefix.holds(F.col("x")).cast("int") for prefix in prefixes)
    counts = (
        examples.groupBy(depth.alias("depth"), "growing", "positive")
        .agg(F.count("*").alias("n"))
        .collect()
    )

    def count_covered(rule: Rule, growing: bool) -> tuple[int, int]:
        covered = [
            row
            for row in counts
            if row.depth >= len(rule.conditions) and row.growing == growing
        ]
        return sum(row.n for row in covered if row.positive), sum(
            row.n for row in covered
        )

    def meets_min_precision(rule: Rule) -> bool:
        return all(
            positives >= min_precision * total
            for positives, total in (
                count_covered(rule, True),
                count_covered(rule, False),
            )
        )

    def pruning_score(rule: Rule) -> int:
        positives, total = count_covered(rule, growing=False)
        return positives - (total - positives)

    return max(filter(meets_min_precision, prefixes), key=pruning_score, default=None)
