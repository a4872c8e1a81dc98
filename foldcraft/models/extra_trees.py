"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006), which MLlib does not provide.

Trees grow level by level, and every tree is trained on all rows. Each level takes two passes: one computes the range of
each frontier node's candidate features, from which thresholds are sampled, and one counts the classes left of those
thresholds. Only these per-node statistics are transferred, never the rows. For large tables, the driver collects only
thresholds and splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from types import SimpleNamespace
from typing import ClassVar

import numpy as np
from pyspark.sql import SparkSession

from foldcraft.models import nodes
from foldcraft.models.averaged_trees import (
    ForestModel,
    TreeBuilder,
    Splits,
    best_splits,
    estimate_max_nodes,
)
from foldcraft.models.base import Learner, Model
from foldcraft.models.examples import Examples, HoldoutFold, training_row_index
from foldcraft.sources import files

# Maximum number of (node, candidate feature) pairs across a batch of trees trained together.
CANDIDATES_PER_BATCH = 1 << 23

# Limit the number of values read per chunk so the working arrays fit in the CPU cache.
VALUES_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class ExtraTrees(Learner):
    """Trees that select splits by entropy from ``n_candidates`` random features, each with one random threshold.

    Thresholds are sampled from the range of a node's values, excluding ``missing_marker``. An extreme sentinel value
    would otherwise widen the range until nearly every split only separates missing from non-missing values.

    The size of deep trees with small leaves scales with the table, so settings that could produce a tree too large for
    one task are rejected before training. Set ``max_fit_rows`` to bound tree size: each tree is then trained in a
    single task on a deterministic random sample of at most that many rows.
    """

    kind: ClassVar[str] = "extra_trees"
    reads_rows: ClassVar[bool] = False

    n_trees: int = 1000
    max_depth: int = 35
    n_candidates: int = 50
    min_leaf_rows: int = 2
    missing_marker: float | None = None
    max_fit_rows: int | None = None
    seed: int = 2

    def __post_init__(self) -> None:
        if min(self.n_trees, self.n_candidates, self.min_leaf_rows) < 1:
            raise ValueError(
                "Extra trees need at least one tree, one candidate and one row per leaf."
            )

    def fit_without(self, examples: Examples, left_out: HoldoutFold) -> ForestModel:
        examples.require_binary()
        max_nodes = estimate_max_nodes(self.for_tasks(), examples.size(left_out))
        if self.max_fit_rows:
            grow_tree = partial(
                _grow_on_sample,
                self.for_tasks(),
                *examples.sample(self.max_fit_rows, left_out)[:2],
            )
            return ForestModel.grown_in_tasks(examples.spark, self.n_trees, grow_tree)
        batch_size = max(
            CANDIDATES_PER_BATCH
            // (max_nodes * min(self.n_candidates, examples.width)),
            1,
        )
        grow_batch = partial(self._grow_on_table, examples, left_out)
        return ForestModel.grown_in_batches(
            examples.spark, self.n_trees, batch_size, grow_batch
        )

    def restore(
        self, spark: SparkSession, folder: str, state: dict, parts: Mapping[str, Model]
    ) -> ForestModel:
        return ForestModel.read(spark, files.join(folder, "trees"), self.n_trees)

    def _grow_on_table(
        self, examples: Examples, left_out: HoldoutFold, numbers: range
    ) -> list[TreeBuilder]:
        class_counts = examples.class_sizes(left_out)
        builders = [
            _ExtraTreeBuilder(
                self.for_tasks(),
                number,
                examples.width,
                class_counts.total(),
                class_counts[1],
            )
            for number in numbers
        ]
        while active := [builder for builder in builders if builder.open_next_level()]:
            ranges_fn = partial(
                _summarise_per_tree, _OpenNodeRows.ranges, active, left_out
            )
            threshold_fn = partial(
                _apply_each, [builder.draw_threshold_rule() for builder in active]
            )
            for builder, thresholds in zip(
                active,
                examples.summarise(ranges_fn, _merge_ranges, threshold_fn),
                strict=True,
            ):
                builder.thresholds = thresholds
            counts_fn = partial(
                _summarise_per_tree, _OpenNodeRows.counts, active, left_out
            )
            split_fn = partial(
                _apply_each, [builder.split_rule() for builder in active]
            )
            for builder, splits in zip(
                active, examples.summarise(counts_fn, report=split_fn), strict=True
            ):
                builder.split(splits)
        return builders


def _grow_on_sample(
    settings: SimpleNamespace, features: np.ndarray, targets: np.ndarray, number: int
) -> bytes:
    builder = _ExtraTreeBuilder(
        settings, number, features.shape[1], len(targets), int(targets.sum())
    )
    node_rows = _OpenNodeRows(builder, _ColumnarBlock(settings, features, targets))
    while builder.open_next_level():
        node_rows.move_on()
        threshold_fn = builder.draw_threshold_rule()
        split_fn = builder.split_rule()
        builder.thresholds = threshold_fn(*node_rows.ranges())
        builder.split(split_fn(*node_rows.counts()))
    return builder.tree.tobytes()


class _ExtraTreeBuilder(TreeBuilder):
    """A tree builder that uses one random threshold per candidate feature of each frontier node."""

    thresholds: np.ndarray

    def draw_threshold_rule(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps the candidates' minimum and maximum values to random thresholds in that range."""
        fractions = self._random.random(self.candidates.shape)
        return lambda mins, maxs: mins + fractions * (maxs - mins)

    def split_rule(self) -> Callable[[np.ndarray, np.ndarray], Splits]:
        """Return a function that selects each frontier node's best split from left-child row and positive counts."""
        return partial(
            best_splits, self.rows, self.ones, min_leaf_rows=self.settings.min_leaf_rows
        )

    def split(self, splits: Splits) -> None:
        """Split frontier nodes on their selected candidate features and thresholds."""
        best = splits.places, splits.cuts
        self.add_level(splits, self.candidates[best], self.thresholds[best])


class _ColumnarBlock:
    """A block of rows in column-major order, shared by all trees that read it."""

    def __init__(
        self, settings: SimpleNamespace, features: np.ndarray, targets: np.ndarray
    ):
        self.features = np.asfortranarray(features)
        self.is_one = targets == 1
        self._marker = settings.missing_marker

    @cached_property
    def known(self) -> np.ndarray:
        """The features with the missing-value marker replaced by NaN."""
        return (
            self.features
            if self._marker is None
            else np.where(self.features == self._marker, np.nan, self.features)
        )


class _OpenNodeRows:
    """A block's rows at a tree's frontier nodes, sorted by slot (``2 * frontier position + target``).

    Feature values are gathered into one array row per candidate, so each node's values are contiguous.
    """

    def __init__(self, builder: _ExtraTreeBuilder, columns: _ColumnarBlock):
        self._sapling, self._columns = builder, columns
        self._rows = np.arange(len(columns.is_one))
        self._at = None

    def move_on(self) -> _OpenNodeRows:
        """Route the rows to the current frontier nodes, dropping those that end in a finished leaf."""
        builder = self._sapling
        features = self._columns.features
        if self._at is None:
            node_ids = nodes.predict_leaves(builder.tree, features)
        else:
            node_ids = nodes.descend(builder.tree, features, self._rows, self._at)
        positions = np.full(len(builder.tree), -1)
        positions[builder.parents] = np.arange(len(builder.parents))
        slots = 2 * positions[node_ids] + self._columns.is_one[self._rows]
        order = np.argsort(slots)[np.count_nonzero(slots < 0) :]
        self._rows, self._at, self._slots = (
            self._rows[order],
            node_ids[order],
            slots[order],
        )
        return self

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum non-missing value per frontier node and candidate, or NaN if there is none."""
        (mins, maxs), (positions, starts, lengths) = self._figures(
            np.nan
        ), _run_length_encode(self._slots // 2)
        for chunk, values in self._values(self._columns.known, positions, lengths):
            mins[positions, chunk] = np.fmin.reduceat(values, starts, axis=1).T
            maxs[positions, chunk] = np.fmax.reduceat(values, starts, axis=1).T
        return mins, maxs

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and positive row counts at or below each frontier node's thresholds."""
        counts, (slots, starts, lengths) = self._figures(0), _run_length_encode(
            self._slots
        )
        positions, classes = np.divmod(slots, 2)
        for chunk, values in self._values(self._columns.features, positions, lengths):
            is_left = values <= self._sapling.thresholds[positions, chunk].T.repeat(
                lengths, axis=1
            )
            counts[classes, positions, chunk] = np.add.reduceat(
                is_left, starts, axis=1, dtype=np.int32
            ).T
        return counts[0] + counts[1], counts[1]

    def _values(
        self, matrix: np.ndarray, places: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(candidate slice, values)`` chunks. ``places`` and ``lengths`` run-length encode the rows' nodes."""
        column_offsets = self._sapling.candidates[places].T * len(matrix)
        flat_values = matrix.ravel("F")
        chunk_size = max(VALUES_AT_ONCE // max(len(self._rows), 1), 1)
        for start in range(0, len(column_offsets), chunk_size):
            chunk = slice(start, start + chunk_size)
            flat_indices = column_offsets[chunk].repeat(lengths, axis=1)
            flat_indices += self._rows
            yield chunk, flat_values.take(flat_indices)

    def _figures(self, fill: float) -> np.ndarray:
        return np.full((2, *self._sapling.candidates.shape), fill)


def _summarise_per_tree(
    measure: Callable[[_OpenNodeRows], tuple],
    saplings: Sequence[_ExtraTreeBuilder],
    left_out: HoldoutFold,
    features: np.ndarray,
    targets: np.ndarray,
    folds: np.ndarray,
) -> tuple:
    train_index = training_row_index(folds, left_out)
    block = _ColumnarBlock(
        saplings[0].settings, features[train_index], targets[train_index]
    )
    return tuple(
        measure(_OpenNodeRows(builder, block).move_on()) for builder in saplings
    )


def _apply_each(rules: Sequence[Callable], figures: tuple) -> list:
    return [rule(*tree_stats) for rule, tree_stats in zip(rules, figures, strict=True)]


def _merge_ranges(left: tuple, right: tuple) -> tuple:
    return tuple(
        (np.fmin(a[0], b[0]), np.fmax(a[1], b[1]))
        for a, b in zip(left, right, strict=True)
    )


def _run_length_encode(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values, start indices and run lengths of an ascending, non-negative array."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[starts], starts, np.diff(starts, append=len(sorted_values))
