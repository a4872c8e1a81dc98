"""Deterministic hold-out and k-fold splits of exact size, independent of row order, file layout and cluster size.

Each key gets a seeded 64-bit hash (the ``ticket`` column), and each split is a range of hashes. The range boundaries
are found from histograms of the hashes' leading bits, so the rows are never sorted or shuffled, and split assignment
is a projection. Two histogram passes are usually enough for a million keys, and four for a hundred billion.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.functions import sql_text
from foldcraft.runtime import cached, collect_bounded

MAX_CLASSES = 100

_BITS_PER_HISTOGRAM = 12

ClassSizes = Mapping[Hashable, int]
PartSizes = dict[Hashable, list[int]]


def assign_hold_out(
    df: DataFrame,
    key: str,
    share: float,
    stratify: str | None = None,
    seed: int = 1,
    output: str = "held_out",
) -> DataFrame:
    """Flag a fraction ``share`` of the rows, rounded up, as held out. ``key`` must be unique.

    With ``stratify``, that fraction is held out from each class, rounded up or down.
    """
    split_df = _assign_splits(
        df,
        df,
        key,
        stratify,
        f"hold-out {seed}",
        partial(_hold_out_sizes, share=share),
        output,
    )
    return split_df.withColumn(output, F.col(output) == 0)


def assign_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    stratify: str | None = None,
    seed: int = 1,
    output: str = "fold",
) -> DataFrame:
    """Assign rows to folds whose sizes differ by at most 1, overall and within each class. ``key`` must be unique."""
    return _assign_splits(
        df,
        df,
        key,
        stratify,
        f"folds {seed}",
        partial(_fold_sizes, n_folds=n_folds),
        output,
    )


def assign_group_hold_out(
    df: DataFrame, group: str, share: float, seed: int = 1, output: str = "held_out"
) -> DataFrame:
    """Hold out a fraction ``share`` of the groups, rounded up, keeping each group's rows together."""
    with cached(df.select(group).distinct()) as groups:
        split_df = _assign_splits(
            df,
            groups,
            group,
            None,
            f"hold-out {seed}",
            partial(_hold_out_sizes, share=share),
            output,
        )
    return split_df.withColumn(output, F.col(output) == 0)


def assign_group_folds(
    df: DataFrame, group: str, n_folds: int, seed: int = 1, output: str = "fold"
) -> DataFrame:
    """Assign whole groups to folds, balanced by group count. With fewer groups than folds, the last folds are empty."""
    with cached(df.select(group).distinct()) as groups:
        return _assign_splits(
            df,
            groups,
            group,
            None,
            f"folds {seed}",
            partial(_fold_sizes, n_folds=n_folds),
            output,
        )


def with_balanced_weights(
    df: DataFrame, label: str, output: str = "weight"
) -> DataFrame:
    """Add sample weights with mean 1 that give every class the same total weight."""
    class_sizes = dict(
        collect_bounded(df.groupBy(label).count(), MAX_CLASSES, "classes")
    )
    total = sum(class_sizes.values())
    weights = {
        value: F.lit(total / (len(class_sizes) * size))
        for value, size in class_sizes.items()
    }
    return df.withColumn(output, _case_by_class(F.col(label), weights).cast("double"))


def _hold_out_sizes(sizes: ClassSizes, share: float) -> PartSizes:
    """Return the hold-out and training sizes per class, rounded with the largest remainder method."""
    if not 0 <= share <= 1:
        raise ValueError(f"The hold-out share must be between 0 and 1, not {share}.")
    quotas = {value: Fraction(str(share)) * size for value, size in sizes.items()}
    held_out = {value: math.floor(quota) for value, quota in quotas.items()}
    shortfall = math.ceil(sum(quotas.values())) - sum(held_out.values())
    for value in sorted(sizes, key=lambda value: held_out[value] - quotas[value])[
        :shortfall
    ]:
        held_out[value] += 1
    return {
        value: [held_out[value], size - held_out[value]]
        for value, size in sizes.items()
    }


def _fold_sizes(sizes: ClassSizes, n_folds: int) -> PartSizes:
    """Return the fold sizes per class. Remainder rows are assigned round-robin, continuing from the previous class."""
    if n_folds < 1:
        raise ValueError(f"There must be at least one fold, not {n_folds}.")
    fold_sizes, offset = {}, 0
    for value, size in sizes.items():
        base_size, remainder = divmod(size, n_folds)
        fold_sizes[value] = [
            base_size + ((fold - offset) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        offset += remainder
    return fold_sizes


def _case_by_class(label: Column, exprs_by_class: Mapping[Hashable, Column]) -> Column:
    branches = [
        F.when(label.eqNullSafe(F.lit(value)), expr)
        for value, expr in exprs_by_class.items()
    ]
    return F.coalesce(*branches, F.lit(None))


def _assign_splits(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    stratify: str | None,
    salt: str,
    size_fn: Callable[[ClassSizes], PartSizes],
    output: str,
) -> DataFrame:
    """Add each row's split index to ``df``. Split sizes are counted over ``keys_df``, which has one row per key."""
    label = F.col(stratify) if stratify else F.lit(0)
    key_hash = F.xxhash64(F.lit(salt), key)
    boundaries = _find_split_boundaries(
        keys_df.select(label.alias("label"), key_hash.alias("ticket")), size_fn
    )
    splits = {
        value: F.expr(
            sql_text.join_balanced(
                "+", [f"int(_ticket >= {start}L)" for start in starts], "0"
            )
        )
        for value, starts in boundaries.items()
    }
    return (
        df.withColumn("_ticket", key_hash)
        .withColumn(output, _case_by_class(label, splits).cast("int"))
        .drop("_ticket")
    )


class _SplitBoundary(NamedTuple):
    """The start of a split within a class, located after the first ``skip`` hashes that are at least ``low``."""

    label: Hashable
    low: int
    skip: int


def _find_split_boundaries(
    hashes_df: DataFrame, size_fn: Callable[[ClassSizes], PartSizes]
) -> dict[Hashable, list[int]]:
    """Return, per class, the starting hash of each split after the first."""
    shift = 64 - _BITS_PER_HISTOGRAM
    histogram = _histogram(hashes_df, shift, MAX_CLASSES)
    class_sizes = {
        value: sum(count for _, count in histogram[value])
        for value in sorted(histogram, key=str)
    }
    boundaries = [
        _SplitBoundary(value, -(1 << 63), skip)
        for value, split_sizes in size_fn(class_sizes).items()
        for skip in accumulate(split_sizes)
        if skip < class_sizes[value]
    ]
    while True:
        boundaries = [
            _refine_boundary(b, histogram[b.label]) if b.skip else b for b in boundaries
        ]
        unresolved_prefixes = {b.low >> shift for b in boundaries if b.skip}
        if not unresolved_prefixes or shift == 0:
            return {
                value: [b.low for b in boundaries if b.label == value]
                for value in class_sizes
            }
        candidates_df = hashes_df.filter(
            F.shiftright("ticket", shift).isin(sorted(unresolved_prefixes))
        )
        shift = max(shift - _BITS_PER_HISTOGRAM, 0)
        histogram = _histogram(
            candidates_df, shift, len(unresolved_prefixes) * len(class_sizes)
        )


def _histogram(
    hashes_df: DataFrame, shift: int, n_ranges: int
) -> dict[Hashable, list[tuple[int, int]]]:
    """Return, per class, the lower bound and count of each hash bucket of width ``2 ** shift``, in ascending order."""
    low = F.shiftleft(F.shiftright("ticket", shift), shift).alias("low")
    counts = collect_bounded(
        hashes_df.groupBy("label", low).count(),
        n_ranges << _BITS_PER_HISTOGRAM,
        "class buckets",
    )
    buckets = defaultdict(list)
    for value, start, count in sorted(counts, key=lambda row: row[1]):
        buckets[value].append((start, count))
    return buckets


def _refine_boundary(
    boundary: _SplitBoundary, buckets: list[tuple[int, int]]
) -> _SplitBoundary:
    """Narrow a split boundary to the histogram bucket that contains it."""
    skip = boundary.skip
    for low, count in buckets:
        if low < boundary.low:
            continue
        if skip < count:
            return _SplitBoundary(boundary.label, low, skip)
        skip -= count
    raise RuntimeError("The table changed while it was being split.")
