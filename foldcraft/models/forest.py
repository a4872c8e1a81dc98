"""Random forests (Breiman, 2001) with no limit on depth or number of trees.

MLlib's forest is limited to 30 levels, is held entirely in one process, and samples per task. Here a batch of trees is
grown with one pass over the binned rows per level. Tasks build class histograms by node, candidate feature and bin, a
shuffle aggregates them per node, and only the best splits are collected.

Bootstrap samples are never materialised. Each row gets a Poisson weight in each tree (Oza and Russell, 2001).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace
from typing import ClassVar, NamedTuple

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
from foldcraft.operators.blocks import CachedBlocks
from foldcraft.sources import files

# Maximum total number of nodes in a batch of trees grown together.
NODES_PER_BATCH = 1 << 20

# Maximum histogram entries per task in one pass, and per shuffle key. Wider levels take multiple passes.
COUNTS_PER_PASS = 1 << 25
COUNTS_PER_PIECE = 1 << 20


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest that splits by entropy among ``n_candidates`` random features, or all features if there are fewer.

    A row sampled twice by the bootstrap counts twice, including towards ``min_leaf_rows``. The same rows produce the
    same forest on any cluster. Thresholds divide the distinct values of ``quantile_rows`` rows into ``n_bins``
    equal-sized bins.

    The size of deep trees with small leaves scales with the table, so settings under which a tree might not fit in a
    task are rejected up front. ``max_fit_rows`` bounds tree size: each tree is then grown within a single task, and
    bootstraps from a deterministic random sample of at most that many rows.
    """

    kind: ClassVar[str] = "forest"
    reads_rows: ClassVar[bool] = False

    n_trees: int = 3000
    max_depth: int = 80
    n_candidates: int = 50
    min_leaf_rows: int = 2
    n_bins: int = 32
    quantile_rows: int = 8192
    max_fit_rows: int | None = None
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 2 <= self.n_bins <= 256
            or min(self.n_trees, self.n_candidates, self.min_leaf_rows) < 1
        ):
            raise ValueError(
                "A forest needs 2 to 256 bins, and at least one tree, one candidate and one row per leaf."
            )

    def fit_without(self, examples: Examples, holdout: HoldoutFold) -> ForestModel:
        examples.require_binary()
        spark = examples.spark
        settings = self.for_tasks()
        class_counts = examples.class_sizes(holdout)
        trees_per_batch = max(
            NODES_PER_BATCH // estimate_max_nodes(settings, class_counts.total()), 1
        )
        n_edge_rows = min(self.quantile_rows, self.max_fit_rows or self.quantile_rows)
        edges = examples.summarise_sample(
            partial(_compute_bin_edges, n_bins=self.n_bins), n_edge_rows, holdout
        )
        if self.max_fit_rows:
            sample = examples.sample(self.max_fit_rows, holdout)
            grow_tree = partial(
                _grow_on_sample,
                settings,
                edges,
                _BinnedBlock(settings, edges, None, *sample),
            )
            return ForestModel.grown_in_tasks(spark, self.n_trees, grow_tree)

        def grow_batch(tree_ids: range) -> list[TreeBuilder]:
            builders = [
                TreeBuilder(
                    settings, i, examples.width, class_counts.total(), class_counts[1]
                )
                for i in tree_ids
            ]
            return _grow_trees(
                builders, edges, partial(_find_splits_distributed, settings, blocks)
            )

        with examples.mapped(partial(_BinnedBlock, settings, edges, holdout)) as blocks:
            return ForestModel.grown_in_batches(
                spark, self.n_trees, trees_per_batch, grow_batch
            )

    def restore(
        self, spark: SparkSession, folder: str, state: dict, parts: Mapping[str, Model]
    ) -> ForestModel:
        return ForestModel.read(spark, files.join(folder, "trees"), self.n_trees)


class _NodeBatch(NamedTuple):
    """A slice of one tree's open nodes, starting at offset ``first``, with their candidate features."""

    number: int
    tree: np.ndarray
    first: int
    parents: np.ndarray
    candidates: np.ndarray


class _BinnedBlock:
    """The binned training rows of a block, excluding the holdout fold."""

    def __init__(
        self,
        settings: SimpleNamespace,
        edges: np.ndarray,
        holdout: HoldoutFold,
        features: np.ndarray,
        targets: np.ndarray,
        folds: np.ndarray,
    ):
        train_idx = training_row_index(folds, holdout)
        bins = np.column_stack(list(map(np.searchsorted, edges, features[train_idx].T)))
        self._bins = bins.astype(np.uint8, order="C")
        self._n_bins = settings.n_bins
        self.is_one = targets[train_idx] == 1
        # A block's rows and their order depend only on the keys, so a content hash gives the same seed in any task.
        self._seed = [
            settings.seed,
            zlib.crc32(self._bins.tobytes() + self.is_one.tobytes()),
        ]

    def times_drawn(self, number: int) -> np.ndarray:
        """Return each row's Poisson bootstrap weight for the given tree."""
        return np.random.default_rng([*self._seed, number]).poisson(
            size=len(self.is_one)
        )

    def counts(self, piece: _NodeBatch) -> np.ndarray:
        """Return bootstrap-weighted row counts by node, candidate feature, class and bin."""
        weights = self.times_drawn(piece.number)
        rows = np.flatnonzero(weights)
        node_to_position = np.full(len(piece.tree), -1)
        node_to_position[piece.parents] = np.arange(len(piece.parents))
        positions = node_to_position[
            nodes.descend(piece.tree, self._bins, rows, np.zeros_like(rows))
        ]
        rows = rows[positions >= 0]
        positions = positions[positions >= 0]

        # Process one candidate at a time to keep the working arrays and the counts in the CPU cache.
        row_offsets = rows * self._bins.shape[1]
        row_weights = weights[rows].astype(np.uint32)
        hist_offsets = (2 * positions + self.is_one[rows]) * self._n_bins
        counts = np.zeros(
            (piece.candidates.shape[1], len(piece.parents), 2 * self._n_bins), np.uint32
        )
        for hist, features in zip(
            counts, np.ascontiguousarray(piece.candidates.T), strict=True
        ):
            np.add.at(
                hist.ravel(),
                hist_offsets + self._bins.take(row_offsets + features.take(positions)),
                row_weights,
            )
        return (
            _downcast_counts(counts)
            .swapaxes(0, 1)
            .reshape(*piece.candidates.shape, 2, self._n_bins)
        )


def _compute_bin_edges(features: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each column's bin edges. A frequent value, such as the null fill value, occupies at most one bin."""
    ranks = np.arange(1, n_bins)
    return np.array(
        [
            values[(ranks * len(values) - 1) // n_bins]
            for values in map(np.unique, features.T)
        ]
    )


def _grow_trees(
    builders: list[TreeBuilder],
    edges: np.ndarray,
    find_splits: Callable[[list[_NodeBatch]], Iterable[Splits]],
) -> list[TreeBuilder]:
    """Grow the trees to completion. ``find_splits`` must return the best splits of each node batch, in input order."""
    while active := [builder for builder in builders if builder.open_next_level()]:
        batches_by_tree = [list(_iter_node_batches(builder)) for builder in active]
        results = iter(
            find_splits([batch for batches in batches_by_tree for batch in batches])
        )
        for builder, batches in zip(active, batches_by_tree, strict=True):
            splits = Splits(
                *map(
                    np.concatenate, zip(*(next(results) for _ in batches), strict=True)
                )
            )
            candidates, bins = np.divmod(splits.cuts, edges.shape[1])
            features = builder.candidates[splits.places, candidates]
            builder.add_level(splits, features, bins)
    for builder in builders:
        builder.tree = nodes.with_real_thresholds(builder.tree, edges)
    return builders


def _grow_on_sample(
    settings: SimpleNamespace, edges: np.ndarray, rows: _BinnedBlock, number: int
) -> bytes:
    builder = TreeBuilder(
        settings, number, len(edges), len(rows.is_one), int(rows.is_one.sum())
    )
    _grow_trees(
        [builder],
        edges,
        lambda pieces: (
            _find_best_splits(settings, piece, rows.counts(piece)) for piece in pieces
        ),
    )
    return builder.tree.tobytes()


def _find_splits_distributed(
    settings: SimpleNamespace, blocks: CachedBlocks, pieces: list[_NodeBatch]
) -> Iterator[Splits]:
    cum_sizes = np.cumsum(
        [2 * settings.n_bins * piece.candidates.size for piece in pieces]
    )
    for indices in np.split(
        np.arange(len(pieces)),
        np.flatnonzero(np.diff(cum_sizes // COUNTS_PER_PASS)) + 1,
    ):
        batches = [pieces[i] for i in indices]
        yield from blocks.summarise_each(
            batches,
            _BinnedBlock.counts,
            _add_counts,
            partial(_find_best_splits, settings),
        )


def _iter_node_batches(builder: TreeBuilder) -> Iterator[_NodeBatch]:
    batch_size = max(
        COUNTS_PER_PIECE // (2 * builder.settings.n_bins * builder.candidates.shape[1]),
        1,
    )
    for start in range(0, len(builder.parents), batch_size):
        node_slice = slice(start, start + batch_size)
        yield _NodeBatch(
            builder.number,
            builder.tree,
            start,
            builder.parents[node_slice],
            builder.candidates[node_slice],
        )


def _find_best_splits(
    settings: SimpleNamespace, piece: _NodeBatch, counts: np.ndarray
) -> Splits:
    cum_counts = counts.cumsum(axis=3, dtype=np.int64)
    cum_rows = cum_counts.sum(axis=2)
    cum_positives = cum_counts[:, :, 1]
    left_counts = (
        array[..., :-1].reshape(len(counts), -1) for array in (cum_rows, cum_positives)
    )
    splits = best_splits(
        cum_rows[:, 0, -1],
        cum_positives[:, 0, -1],
        *left_counts,
        settings.min_leaf_rows,
    )
    return splits._replace(places=piece.first + splits.places)


def _add_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _downcast_counts(np.add(left, right, dtype=np.uint64))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest dtype that holds them, which is one byte for most deep nodes."""
    return counts.astype(np.min_scalar_type(int(counts.max())))
