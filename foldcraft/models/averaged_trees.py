"""Shared code for extra trees and random forests: level-wise growth with entropy splits, and Parquet-backed storage.

Trees are trained and scored in batches of bounded size, so the whole forest never has to fit in memory. Each tree has
its own random number generator, so batching does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.arrays import map_vectors
from foldcraft.models import nodes
from foldcraft.models.base import Model
from foldcraft.models.examples import FEATURES
from foldcraft.runtime import (
    checkpoint_to_shared_dir,
    compute_on_executors,
    new_run_dir,
    create_small_df,
)
from foldcraft.sources import files

# A single tree must fit in one task's memory, and takes about 100 MB at this size.
MAX_TREE_NODES = 1 << 22

BYTES_PER_SCORING_BATCH = 48 << 20

_TREE_SCHEMA = "tree bigint, nodes binary"


@dataclass(frozen=True, eq=False)
class ForestModel(Model):
    """Predicts the mean positive rate of the leaves a row reaches. ``stored`` has one row per tree."""

    stored: DataFrame
    n_trees: int
    largest_tree_bytes: int

    def trees(self, start: int, end: int) -> list[np.ndarray]:
        """Return the node arrays of the trees with IDs in ``[start, end)``."""
        rows = self._between(start, end).toArrow().sort_by("tree")
        return [
            np.frombuffer(tree_bytes, nodes.NODE_DTYPE)
            for tree_bytes in rows["nodes"].to_pylist()
        ]

    def score(self, df: DataFrame, output: str = "p") -> DataFrame:
        """Add the predicted probability. Multi-batch forests run eagerly, checkpointing the sums between batches."""
        per_batch = max(BYTES_PER_SCORING_BATCH // self.largest_tree_bytes, 1)
        for start in range(0, self.n_trees, per_batch):
            packed = (
                self._between(start, start + per_batch)
                .mapInArrow(_pack_trees, _TREE_SCHEMA)
                .toArrow()
                .sort_by("tree")
            )
            batch_sum = map_vectors(
                F.col(FEATURES),
                _PackedTrees(packed["nodes"].to_pylist()).summed_values,
                "double",
            )
            df = (
                checkpoint_to_shared_dir(df).withColumn(
                    output, F.col(output) + batch_sum
                )
                if start
                else df.withColumn(output, batch_sum)
            )
        return df.withColumn(output, F.col(output) / self.n_trees)

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        self.stored.write.mode("overwrite").parquet(files.join(folder, "trees"))
        return {}

    @classmethod
    def read(cls, spark: SparkSession, path: str, n_trees: int) -> ForestModel:
        """Load a forest from Parquet, validating that it contains exactly ``n_trees`` trees."""
        trees_df = spark.read.schema(_TREE_SCHEMA).parquet(path)
        n_found, largest_tree_bytes = trees_df.agg(
            F.count("*"), F.max(F.length("nodes"))
        ).first()
        if n_found != n_trees:
            raise ValueError(
                f"{path}: found {n_found} trees where {n_trees} were grown."
            )
        return cls(trees_df, n_trees, largest_tree_bytes)

    @classmethod
    def grown_in_tasks(
        cls, spark: SparkSession, n_trees: int, grow: Callable[[int], bytes]
    ) -> ForestModel:
        """Train a forest by calling ``grow`` on the executors, once per tree ID."""
        path = new_run_dir(spark)
        compute_on_executors(spark, n_trees, grow).toDF("tree", "nodes").write.parquet(
            path
        )
        return cls.read(spark, path, n_trees)

    @classmethod
    def grown_in_batches(
        cls,
        spark: SparkSession,
        n_trees: int,
        per_batch: int,
        grow: Callable[[range], list[TreeBuilder]],
    ) -> ForestModel:
        """Train a forest by calling ``grow`` on ranges of tree IDs. Each batch is written before the next starts."""
        path = new_run_dir(spark)
        for start in range(0, n_trees, per_batch):
            tree_rows = [
                (builder.number, builder.tree.tobytes())
                for builder in grow(range(n_trees)[start : start + per_batch])
            ]
            create_small_df(spark, tree_rows, _TREE_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(path)
        return cls.read(spark, path, n_trees)

    def _between(self, start: int, end: int) -> DataFrame:
        return self.stored.filter((F.col("tree") >= start) & (F.col("tree") < end))


class _PackedTrees:
    """A batch of packed trees that is unpacked lazily in the scoring tasks."""

    def __init__(self, packed: list[bytes]):
        self._packed = packed

    @cached_property
    def _trees(self) -> list[np.ndarray]:
        return list(map(nodes.unpacked, self._packed))

    def summed_values(self, features: np.ndarray) -> np.ndarray:
        return nodes.summed_values(self._trees, features)


def _pack_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [
            nodes.pack_tree(np.frombuffer(tree_bytes.as_buffer(), nodes.NODE_DTYPE))
            for tree_bytes in batch["nodes"]
        ]
        yield pa.record_batch(
            {"tree": batch["tree"], "nodes": pa.array(packed, pa.binary())}
        )


def estimate_max_nodes(settings: SimpleNamespace, n_rows: int) -> int:
    """Return an upper bound on a tree's node count for ``n_rows`` rows. Raise if it exceeds ``MAX_TREE_NODES``."""
    n_leaves = min(n_rows, settings.max_fit_rows or n_rows) // settings.min_leaf_rows
    max_nodes = min(2 << settings.max_depth, 2 * n_leaves + 1)
    if max_nodes > MAX_TREE_NODES:
        raise ValueError(
            f"A tree could outgrow {MAX_TREE_NODES} nodes. Set max_fit_rows or use larger leaves."
        )
    return max_nodes


class Splits(NamedTuple):
    """The indices of the frontier nodes to split, their chosen split indices, and row and positive counts per child."""

    places: np.ndarray
    cuts: np.ndarray
    rows: np.ndarray
    ones: np.ndarray


def best_splits(
    rows: np.ndarray,
    ones: np.ndarray,
    left_rows: np.ndarray,
    left_ones: np.ndarray,
    min_leaf_rows: int,
) -> Splits:
    """Select each node's minimum-entropy split, given its counts and the left-child counts of each candidate split."""
    right_rows = rows[:, None] - left_rows
    right_ones = ones[:, None] - left_ones
    impurity = _total_entropy(left_rows, left_ones) + _total_entropy(
        right_rows, right_ones
    )
    impurity[np.minimum(left_rows, right_rows) < min_leaf_rows] = np.inf
    node_indices = np.flatnonzero(np.isfinite(impurity.min(axis=1)))
    best = node_indices, impurity[node_indices].argmin(axis=1)
    child_rows = np.column_stack([left_rows[best], right_rows[best]])
    return Splits(
        *best, child_rows, np.column_stack([left_ones[best], right_ones[best]])
    )


class TreeBuilder:
    """Builds one tree level by level. ``parents`` is the frontier: the deepest-level nodes that can still be split."""

    def __init__(
        self,
        settings: SimpleNamespace,
        tree_id: int,
        width: int,
        n_rows: int,
        n_positives: int,
    ):
        self.settings = settings
        self.number = tree_id
        self.tree = nodes.make_leaves([n_positives / n_rows])
        self._random = np.random.default_rng([settings.seed, tree_id])
        self._width = width
        self._depth = 0
        self.rows = np.array([n_rows])
        self.ones = np.array([n_positives])
        self.parents = self.candidates = np.empty(0, int)

    def open_next_level(self) -> bool:
        """Select the nodes to split and sample their candidate features. Return False if no nodes remain."""
        can_split = (
            (self.ones > 0)
            & (self.ones < self.rows)
            & (self._depth < self.settings.max_depth)
        )
        node_indices = np.flatnonzero(
            can_split & (self.rows >= 2 * self.settings.min_leaf_rows)
        )
        self.parents = len(self.tree) - len(self.rows) + node_indices
        self.rows, self.ones = self.rows[node_indices], self.ones[node_indices]
        shuffled_features = np.argsort(
            self._random.random((len(node_indices), self._width)), axis=1
        )
        self.candidates = shuffled_features[:, : self.settings.n_candidates].copy()
        return len(node_indices) > 0

    def add_level(
        self, splits: Splits, features: np.ndarray, thresholds: np.ndarray
    ) -> None:
        """Split the selected frontier nodes on the given features and thresholds."""
        self.rows, self.ones, self._depth = (
            splits.rows.ravel(),
            splits.ones.ravel(),
            self._depth + 1,
        )
        parents = self.parents[splits.places]
        self.tree = nodes.split_leaves(
            self.tree, parents, features, thresholds, self.ones / self.rows
        )


def _total_entropy(rows: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return each node's class entropy multiplied by its row count."""
    total_term, positive_term, negative_term = (
        count * np.log(np.maximum(count, 1)) for count in (rows, ones, rows - ones)
    )
    return total_term - positive_term - negative_term
