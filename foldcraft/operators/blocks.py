"""Block-wise aggregation of tall numeric tables, where tasks use NumPy and return only a fixed-size summary.

Least squares, Newton steps and tree statistics all follow this pattern: each block of rows produces a few arrays whose
size depends on the columns and the model, never on the row count, and these are merged by tree reduction.

A fit makes up to hundreds of short passes that gain nothing from query optimisation, so they run on the cached blocks
as an RDD, which halves their latency by skipping query planning.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.arrays import arrow_to_matrix

S = TypeVar("S")
Q = TypeVar("Q")

BLOCK_COLUMN = "_block"
ROWS_PER_BLOCK = 4096
CELLS_PER_TASK = 16 << 20
CELLS_PER_JOINED_BLOCK = 4 << 20

# Maximum number of partition summaries merged at one node of the tree reduction.
FAN_IN = 32

# Larger tables have so many tasks that summaries are merged on an executor, and only the result is sent to the driver.
FEW_ROWS = 8 * ROWS_PER_BLOCK


class NoRowsError(ValueError):
    """Raised when the input has no rows to fit on."""


def assign_stable_blocks(
    df: DataFrame, key: str, n_rows: int, width: int, block_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Hash rows by key into blocks of about ``block_rows``, storing the block ID in ``BLOCK_COLUMN``.

    Block membership and row order depend only on the keys, which makes fits reproducible across file layouts and task
    retries. Blocks are partitioned across all cluster cores, with more partitions if one would exceed 128 MB.
    """
    n_blocks = max(math.ceil(n_rows / block_rows), 1)
    n_tasks = min(n_blocks, estimate_task_count(df.sparkSession, n_rows * width))
    bucketed = df.withColumn(BLOCK_COLUMN, F.pmod(F.xxhash64(key), F.lit(n_blocks)))
    return bucketed.repartitionById(
        n_tasks, (F.col(BLOCK_COLUMN) % n_tasks).cast("int")
    ).sortWithinPartitions(BLOCK_COLUMN, key)


def estimate_task_count(spark: SparkSession, n_cells: float) -> int:
    """Return the task count for ``n_cells`` doubles, as a multiple of the core count to avoid a partial last wave."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_cells / CELLS_PER_TASK / cores), 1)


def add_each(left: Iterable, right: Iterable) -> tuple:
    """Add two possibly nested tuples element-wise."""
    return tuple(
        add_each(a, b) if isinstance(a, tuple) else a + b
        for a, b in zip(left, right, strict=True)
    )


def summarise_vectors(
    df: DataFrame,
    vector: Column,
    summarise: Callable[[np.ndarray], S],
    merge: Callable[[S, S], S],
) -> S:
    """Aggregate a column of equal-length arrays in one pass: ``summarise`` each batch as a matrix, then ``merge``.

    Null elements are converted to NaN.
    """

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (summarise(arrow_to_matrix(batch.column(0))) for batch in batches)
        for first in summaries:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    partials_df = df.select(vector.alias("vector")).mapInArrow(
        summarise_partition, "summary binary"
    )
    return _merge_summaries(
        partials_df.rdd.map(lambda row: pickle.loads(row.summary)), merge
    )


class IterationState:
    """State updated from the summary of each of a few passes, of which the caller needs only a small ``report``.

    When summaries are merged in a task, they and the state stay on the executors. That task rereads the summaries of
    earlier passes from their shuffle output, which Spark recomputes if it is lost.
    """

    def __init__(
        self,
        start: Any,
        update: Callable[[Any, Any], Any],
        report: Callable[[Any], Any],
    ):
        self._state = start
        self._advance = update
        self._report = report
        self._passes: list[RDD] = []

    @classmethod
    def of_one_pass(cls, report: Callable[[Any], Any]) -> IterationState:
        """Create a state that applies ``report`` to a single summary."""
        return cls(None, lambda _, summary: summary, report)

    def add(self, summary: Any) -> Any:
        """Update the state with a summary on the driver and return the report."""
        self._state = self._advance(self._state, summary)
        return self._report(self._state)

    def add_in_task(self, parts: RDD, merge_parts: Callable[[Iterable], Any]) -> RDD:
        """Add a pass whose partial summaries are on the executors and return the report as a single-element RDD."""
        start = self._state
        update = self._advance
        report = self._report
        pass_index = len(self._passes)

        def replay_passes(records: Iterator[tuple[int, Any]]) -> Iterator:
            summaries = {
                i: merge_parts(map(itemgetter(1), group))
                for i, group in groupby(records, itemgetter(0))
            }
            if summaries:
                yield report(
                    reduce(update, map(summaries.pop, range(pass_index + 1)), start)
                )

        self._passes.append(parts.map(lambda part: (pass_index, part)).repartition(1))
        return reduce(RDD.union, self._passes).coalesce(1).mapPartitions(replay_passes)


class CachedBlocks:
    """A cached RDD of blocks of any type, recomputed on executor loss. Use as a context manager to unpersist it.

    With ``merge_in_tasks``, each pass takes an extra stage but sends the driver one summary regardless of task count.
    """

    def __init__(self, blocks: RDD, cache: bool = True, merge_in_tasks: bool = False):
        self._merge_in_tasks = merge_in_tasks
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK) if cache else blocks

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def mapped(self, transform: Callable[[Any], Any]) -> CachedBlocks:
        """Apply ``transform`` to each block and cache the result."""
        return self._derived(self._blocks.map(transform))

    def summarise(
        self,
        summarise: Callable[[Any], S],
        merge: Callable[[S, S], S] = add_each,
        state: IterationState | None = None,
    ) -> Any:
        """Run one pass: ``summarise`` each block, then ``merge``. Return the summary, or the report from ``state``."""
        return _merge_summaries(
            self._blocks.map(summarise), merge, self._merge_in_tasks, state
        )

    def summarise_each(
        self,
        queries: Sequence[Q],
        summarise: Callable[[Any, Q], S],
        merge: Callable[[S, S], S],
        finalise: Callable[[Q, S], Any],
    ) -> list:
        """Compute one result per query in a single pass, for summaries too large to collect.

        Each query's summaries are merged in arbitrary order and finalised by a single task.
        """
        parts = self._blocks.flatMap(
            lambda block: enumerate(summarise(block, query) for query in queries)
        )
        merged = parts.reduceByKey(
            merge, min(len(queries), self._blocks.context.defaultParallelism)
        )
        results = merged.map(
            lambda part: (part[0], finalise(queries[part[0]], part[1]))
        ).collectAsMap()
        return [results[index] for index in range(len(queries))]

    def _derived(self, blocks: RDD) -> CachedBlocks:
        return CachedBlocks(blocks, merge_in_tasks=self._merge_in_tasks)


class RowBlocks(CachedBlocks):
    """Rows of doubles packed into matrices for iterative algorithms.

    Packing once avoids converting every cell on each pass. Blocks from :func:`assign_stable_blocks` are preserved.
    """

    def __init__(
        self,
        df: DataFrame,
        vector: Column,
        width: int,
        cache: bool = True,
        merge_in_tasks: bool = False,
    ):
        block = (
            F.col(BLOCK_COLUMN)
            if BLOCK_COLUMN in df.columns
            else F.floor(F.monotonically_increasing_id() / ROWS_PER_BLOCK)
        )
        packed = df.select(vector.alias("vector"), block.alias("block")).mapInArrow(
            partial(_pack_blocks, width), "b binary"
        )
        super().__init__(
            packed.rdd.map(lambda row: np.frombuffer(row.b).reshape(-1, width)),
            cache,
            merge_in_tasks,
        )

    def joined(
        self, transform: Callable[[np.ndarray], Any], max_tasks: int
    ) -> CachedBlocks:
        """Coalesce to at most ``max_tasks`` partitions, concatenate adjacent blocks, then apply ``transform``.

        Use instead of :meth:`mapped` when ``transform`` produces a compact representation.
        """
        blocks = (
            self._blocks.coalesce(max_tasks)
            if max_tasks < self._blocks.getNumPartitions()
            else self._blocks
        )
        return self._derived(
            blocks.mapPartitions(partial(_coalesce_blocks, CELLS_PER_JOINED_BLOCK)).map(
                transform
            )
        )

    def thinned(self, step: int, cells_per_block: int) -> CachedBlocks:
        """Sample every ``step``-th row of each block and cache the rows in blocks of about ``cells_per_block``."""
        sampled = self._blocks.map(lambda block: block[::step].copy())
        return self._derived(
            sampled.mapPartitions(partial(_coalesce_blocks, cells_per_block))
        )


def _coalesce_blocks(
    n_cells: int, blocks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    buffer, buffered_cells = [], 0
    for block in blocks:
        if buffer and buffered_cells + block.size > n_cells:
            yield np.concatenate(buffer)
            buffer, buffered_cells = [], 0
        buffer.append(block)
        buffered_cells += block.size
    if buffer:
        yield np.concatenate(buffer)


def _pack_blocks(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            if batch["vector"].value_lengths().unique().to_pylist() != [width]:
                raise ValueError("Every row needs the same number of features.")
            matrix = arrow_to_matrix(batch["vector"]).astype(np.float64, copy=False)
            block_ids = batch["block"].to_numpy()
            if not np.isfinite(matrix).all():
                raise ValueError(
                    "Features and labels must be finite numbers; fill missing values first."
                )
            boundaries = np.flatnonzero(np.diff(block_ids)) + 1
            yield from zip(
                block_ids[[0, *boundaries]], np.split(matrix, boundaries), strict=True
            )

    for _, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield pa.record_batch({"b": [b"".join(chunk.tobytes() for _, chunk in chunks)]})


def _merge_summaries(
    summaries: RDD,
    merge: Callable[[S, S], S],
    in_tasks: bool = False,
    state: IterationState | None = None,
) -> Any:
    """Tree-reduce summaries in partition order, so the same partitioning gives bitwise-identical results."""

    def merge_partition(index: int, partition: Iterator[S]) -> Iterator[tuple[int, S]]:
        for first in partition:
            yield index, reduce(merge, partition, first)

    def merge_parts(parts: Iterable[tuple[int, S]]) -> S:
        return reduce(
            merge, (summary for _, summary in sorted(parts, key=itemgetter(0)))
        )

    state = state or IterationState.of_one_pass(lambda summary: summary)
    parts = summaries.mapPartitionsWithIndex(merge_partition)
    while parts.getNumPartitions() > FAN_IN:
        n_parents = math.ceil(parts.getNumPartitions() / FAN_IN)
        parts = parts.groupBy(lambda part: part[0] // FAN_IN, n_parents).mapValues(
            merge_parts
        )
    if in_tasks and parts.getNumPartitions() > 1:
        return _collect_results(state.add_in_task(parts, merge_parts))[0]
    return state.add(merge_parts(_collect_results(parts)))


def _collect_results(results: RDD) -> list:
    if not (collected := results.collect()):
        raise NoRowsError("The table has no rows.")
    return collected
