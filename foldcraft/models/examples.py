"""Labelled training data, cached once and shared by all models fitted on it."""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.functions.arrays import arrow_to_matrix
from foldcraft.operators.blocks import (
    BLOCK_COLUMN,
    FEW_ROWS,
    ROWS_PER_BLOCK,
    CachedBlocks,
    NoRowsError,
    IterationState,
    RowBlocks,
    add_each,
    assign_stable_blocks,
    estimate_task_count,
)
from foldcraft.runtime import cached, collect_bounded

S = TypeVar("S")

ID = "id"
TARGET = "target"
FEATURES = "features"
FOLD = "fold"

# The fold to exclude from training, or None to train on all rows.
HoldoutFold = int | None

_MAX_FOLDS_TIMES_CLASSES = 100_000

# Below this many binned rows, task startup takes longer than the pass itself.
_BINNED_ROWS_PER_TASK = 32_768


class FoldedDataset:
    """A DataFrame with ``target`` and ``fold`` columns, plus its row counts by fold and class."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.rows = rows
        counts_df = rows.groupBy(FOLD, TARGET).count()
        groups = collect_bounded(
            counts_df, _MAX_FOLDS_TIMES_CLASSES, "combinations of fold and class"
        )
        if not groups:
            raise NoRowsError("There are no labelled rows to fit on.")
        if any(row.target is None or row.fold is None for row in groups):
            raise ValueError("Every example needs a target and a fold.")
        self._sizes = {(row.fold, row.target): row["count"] for row in groups}

    @property
    def folds(self) -> list[int]:
        """The non-empty folds, in ascending order."""
        return sorted({fold for fold, _ in self._sizes})

    def class_sizes(self, holdout_fold: HoldoutFold = None) -> Counter:
        """Return the row count per class, excluding the holdout fold."""
        counts = Counter()
        for (fold, target), count in self._sizes.items():
            if fold != holdout_fold:
                counts[target] += count
        if not counts:
            raise NoRowsError(
                f"There are no labelled rows outside fold {holdout_fold}."
            )
        return counts

    def size(self, holdout_fold: HoldoutFold = None) -> int:
        """Return the row count, excluding the holdout fold."""
        return self.class_sizes(holdout_fold).total()

    def require_binary(self) -> None:
        """Raise ``ValueError`` unless every target is 0 or 1."""
        if not set(targets := self.class_sizes()) <= {0, 1}:
            raise ValueError(
                f"Targets must be 0 or 1, but there are {sorted(targets)}."
            )

    def class_weights(
        self, holdout_fold: HoldoutFold, balanced: bool
    ) -> tuple[float, float]:
        """Return the weights for classes 0 and 1. Balanced weights average 1 per row and equalise the class totals."""
        counts = self.class_sizes(holdout_fold)
        self.require_binary()
        if not balanced or len(counts) == 1:
            return 1.0, 1.0
        return counts.total() / (2 * counts[0]), counts.total() / (2 * counts[1])

    def within(self, fold: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.rows.filter(F.col(FOLD) == fold)

    def without(self, holdout_fold: HoldoutFold) -> DataFrame:
        """Return all rows except those in the holdout fold."""
        return (
            self.rows
            if holdout_fold is None
            else self.rows.filter(F.col(FOLD) != holdout_fold)
        )


class Examples(FoldedDataset):
    """Rows with ``id``, ``target``, ``features`` and optional ``fold``, in a stable layout for reproducible fits.

    Use as a context manager to release the cache. With ``cache_rows=False``, only the blocks read by :meth:`summarise`
    are cached, which halves memory usage. A fit that reads the blocks only once can also disable ``cache_blocks``.
    """

    def __init__(
        self,
        df: DataFrame,
        cache_rows: bool = True,
        block_rows: int = ROWS_PER_BLOCK,
        cache_blocks: bool = True,
    ):
        df = df.select(
            ID, TARGET, FOLD if FOLD in df.columns else F.lit(0).alias(FOLD), FEATURES
        )
        super().__init__(df)
        self.width: int = df.select(F.size(FEATURES)).first()[0]
        self.block_rows = block_rows
        self._caches = ExitStack()
        blocked_df = assign_stable_blocks(df, ID, self.size(), self.width, block_rows)
        if cache_rows:
            self.rows = self._caches.enter_context(cached(blocked_df)).drop(
                BLOCK_COLUMN
            )
        packed = F.concat(F.array(TARGET, FOLD).cast("array<double>"), FEATURES)
        blocks = RowBlocks(
            blocked_df,
            packed,
            self.width + 2,
            cache_blocks,
            merge_in_tasks=self.size() > FEW_ROWS,
        )
        self._blocks = self._caches.enter_context(blocks)

    def __enter__(self) -> Examples:
        return self

    def __exit__(self, *_) -> None:
        self._caches.close()

    def summarise(
        self,
        summary_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], S],
        merge_fn: Callable[[S, S], S] = add_each,
        report: Callable[[S], Any] | None = None,
    ) -> Any:
        """Call ``summary_fn(features, targets, folds)`` on each block of rows and merge the results in a single pass.

        If ``report`` is given, it is applied to the merged summary and only its result is returned to the driver.
        """
        state = IterationState.of_one_pass(report) if report else None
        return self._blocks.summarise(
            lambda block: summary_fn(block[:, 2:], block[:, 0], block[:, 1]),
            merge_fn,
            state,
        )

    def mapped(
        self, transform: Callable[[np.ndarray, np.ndarray, np.ndarray], object]
    ) -> CachedBlocks:
        """Apply ``transform(features, targets, folds)`` to each block and cache the results for later passes."""
        return self._blocks.mapped(
            lambda block: transform(block[:, 2:], block[:, 0], block[:, 1])
        )

    def binned(
        self, transform: Callable[[np.ndarray, np.ndarray, np.ndarray], object]
    ) -> CachedBlocks:
        """Like :meth:`mapped`, for transforms that emit one byte per feature and do not depend on block boundaries."""
        n_rows = self.size()
        n_tasks = min(
            math.ceil(n_rows / _BINNED_ROWS_PER_TASK),
            estimate_task_count(self.spark, n_rows * self.width / 8),
        )
        return self._blocks.joined(
            lambda block: transform(block[:, 2:], block[:, 0], block[:, 1]), n_tasks
        )

    @contextmanager
    def thinned(self, step: int) -> Iterator[Subsample]:
        """Yield a subsample of about one in ``step`` rows, selected by id and valid within the ``with`` block."""
        with self._blocks.thinned(step, self.block_rows * (self.width + 2)) as blocks:
            yield Subsample(blocks, step)

    def sample(
        self, max_rows: int, holdout_fold: HoldoutFold = None, seed: int = 1
    ) -> tuple[np.ndarray, ...]:
        """Collect the features, targets and folds of up to ``max_rows`` non-holdout rows, ordered by id hash."""
        table = self._drawn(max_rows, holdout_fold, seed).toArrow()
        return (
            arrow_to_matrix(table[FEATURES].combine_chunks()),
            table[TARGET].to_numpy(),
            table[FOLD].to_numpy(),
        )

    def summarise_sample(
        self,
        summary_fn: Callable[[np.ndarray], S],
        max_rows: int,
        holdout_fold: HoldoutFold = None,
        seed: int = 1,
    ) -> S:
        """Apply ``summary_fn`` to the features of :meth:`sample` in a single task. Row order is not guaranteed."""

        def summarise_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features = np.concatenate(
                [arrow_to_matrix(batch.column(0)) for batch in batches]
            )
            yield pa.record_batch({"summary": [pickle.dumps(summary_fn(features))]})

        sample_df = (
            self._drawn(max_rows, holdout_fold, seed).select(FEATURES).coalesce(1)
        )
        (result,) = sample_df.mapInArrow(
            summarise_partition, "summary binary"
        ).collect()
        return pickle.loads(result.summary)

    def _drawn(self, max_rows: int, holdout_fold: HoldoutFold, seed: int) -> DataFrame:
        id_hash = F.xxhash64(F.lit(f"sample {seed}"), ID)
        # Pre-filter to roughly the sample size during the scan, so each task does not send its own top ``max_rows``.
        fraction = (max_rows + 10 * math.sqrt(max_rows) + 50) / self.size(holdout_fold)
        return (
            self.without(holdout_fold)
            .filter(id_hash / 2.0**64 + 0.5 <= fraction)
            .orderBy(id_hash, ID)
            .limit(max_rows)
        )


class Subsample(NamedTuple):
    """About one in ``step`` examples, used to warm-start an optimiser before it runs on the full dataset."""

    blocks: CachedBlocks
    step: int

    def summarise(
        self, summary_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], S]
    ) -> S:
        """Aggregate the subsample in the same way as :meth:`Examples.summarise`."""
        return self.blocks.summarise(
            lambda block: summary_fn(block[:, 2:], block[:, 0], block[:, 1])
        )


def training_row_index(
    folds: np.ndarray, holdout_fold: HoldoutFold
) -> np.ndarray | slice:
    """Return a mask or slice that selects a block's rows outside the holdout fold."""
    return slice(None) if holdout_fold is None else folds != holdout_fold
