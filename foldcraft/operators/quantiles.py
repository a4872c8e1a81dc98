"""Exact multi-column percentiles, plus percentile-based clipping and binning. Missing values are ignored."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.functions import sql_text
from foldcraft.functions.arrays import arrow_to_matrix
from foldcraft.operators.frames import melt, with_expressions
from foldcraft.operators.ordering import with_exclusive_cumsum
from foldcraft.runtime import create_small_df

# Half-width of the bracket around a percentile, as a fraction of the row count. This is twice the rank error of a
# KLL sketch of size SKETCH_SIZE at 99% confidence.
BRACKET_MARGIN = 0.0015
SKETCH_SIZE = 4000


class Percentile(NamedTuple):
    """A percentile value and the number of values in the column that are less than or equal to it."""

    value: float
    n_up_to: int


class _RankTarget(NamedTuple):
    """The 1-based rank of a percentile in its column and the bracket expected to contain its value."""

    rank: int
    low: float
    high: float


def exact_percentiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> dict[str, list[Percentile]]:
    """Return the value at rank ``ceil(prob * n)`` of each column's n values, for each of the ascending ``probs``.

    The first pass uses a KLL sketch to estimate a narrow bracket around each percentile. The second counts each
    distinct value inside the brackets and aggregates the rest by the interval they fall in, leaving little to sort. If
    a percentile falls outside its bracket, both passes are retried with wider brackets. A column with no values maps
    to an empty list.
    """
    margin = BRACKET_MARGIN
    while True:
        targets = _estimate_rank_targets(df, columns, probs, margin)
        by_rank = _values_at_ranks(
            _count_bracketed_values(df, columns, targets), targets
        )
        if all(
            t.low <= by_rank[position, t.rank].value <= t.high
            for position in targets
            for t in targets[position]
        ):
            return {
                name: [by_rank[k, t.rank] for t in targets.get(k, [])]
                for k, name in enumerate(columns)
            }
        margin *= 8


def clip_and_round(
    df: DataFrame, bounds: Mapping[str, Sequence[float]], decimals: int
) -> DataFrame:
    """Clip each column to its lower and upper bounds, then round half away from zero."""

    def build_clip_expr(name: str) -> str:
        # Rounding converts to decimal, which is slow. With this CASE expression, the bounds are rounded only once.
        value, (low, high) = sql_text.present(name), map(sql_text.number, bounds[name])
        floor, cap, rounded = (
            f"round({term}, {decimals})" for term in (low, high, value)
        )
        return f"CASE WHEN {value} <= {low} THEN {floor} WHEN {value} >= {high} THEN {cap} ELSE {rounded} END"

    return with_expressions(
        df, {name: build_clip_expr(name) for name in bounds if bounds[name]}
    )


def bin_by_edges(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column with its bin index: the number of distinct edges strictly below the value."""

    def build_bin_expr(name: str) -> str:
        # Spark orders NaN above infinity, so NaN gets a null bin.
        upper_edges = map(sql_text.number, sorted({*edges[name], math.inf}))
        branches = (
            f"WHEN {sql_text.quoted(name)} <= {edge} THEN {k}"
            for k, edge in enumerate(upper_edges)
        )
        return f"CASE {' '.join(branches)} END"

    return with_expressions(df, {name: build_bin_expr(name) for name in edges})


def _estimate_rank_targets(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], margin: float
) -> dict[int, list[_RankTarget]]:
    """Return one rank target per probability, keyed by column position. Columns with no values are omitted."""
    bounds = np.add.outer(probs, [-margin, margin]).clip(0, 1)
    sketches = (
        f"kll_sketch_agg_double({sql_text.present(name)}, {SKETCH_SIZE})"
        for name in columns
    )
    # Aggregate in two stages so that a single task does not have to merge every sketch.
    per_partition = df.groupBy(F.spark_partition_id()).agg(
        sql_text.array_from_sql(sketches).alias("sketches")
    )
    per_column = (
        melt(per_partition, F.col("sketches"))
        .groupBy("position")
        .agg(F.kll_merge_agg_double("value", SKETCH_SIZE).alias("sketch"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("n") > 0)
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", sql_text.array_from_sql(map(sql_text.number, bounds.flat))
    )
    targets = {}
    for position, n, estimates in per_column.select(
        "position", "n", quantiles
    ).collect():
        brackets = np.select(
            [bounds == 0, bounds == 1],
            [-np.inf, np.inf],
            np.reshape(estimates, bounds.shape),
        )
        ranks = [max(math.ceil(Fraction(str(prob)) * n), 1) for prob in probs]
        targets[position] = [
            _RankTarget(rank, *limits)
            for rank, limits in zip(ranks, brackets.tolist(), strict=True)
        ]
    return targets


def _count_bracketed_values(
    df: DataFrame, columns: Sequence[str], targets: Mapping[int, list[_RankTarget]]
) -> DataFrame:
    """Return ``count`` per ``position`` and ``value``, clipping unbracketed values to just outside an adjacent bracket.

    Each Arrow batch is pre-aggregated map-side, which avoids exploding the data to one row per cell.
    """
    brackets = {
        position: np.array([(t.low, t.high) for t in col_targets]).T
        for position, col_targets in targets.items()
    }

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = arrow_to_matrix(batch.column(0))
            for position, (lows, highs) in brackets.items():
                values, counts = np.unique(
                    matrix[~np.isnan(matrix[:, position]), position], return_counts=True
                )
                bracket_idx = np.searchsorted(highs[:-1], values)
                clipped = values.clip(
                    np.nextafter(lows, -np.inf)[bracket_idx],
                    np.nextafter(highs, np.inf)[bracket_idx],
                )
                distinct, starts = np.unique(clipped, return_index=True)
                totals = np.add.reduceat(counts, starts)
                yield pa.record_batch(
                    {
                        "position": np.full(len(totals), position),
                        "value": distinct,
                        "count": totals,
                    }
                )

    vectors = df.select(sql_text.double_array(columns).alias("vector"))
    per_batch = vectors.mapInArrow(
        count_values, "position long, value double, count long"
    )
    return per_batch.groupBy("position", "value").agg(F.sum("count").alias("count"))


def _values_at_ranks(
    counts: DataFrame, targets: Mapping[int, list[_RankTarget]]
) -> dict[tuple[int, int], Percentile]:
    """Look up the percentile for each column position and rank. Only one row per target is collected."""
    rows = [
        (position, target.rank)
        for position, col_targets in targets.items()
        for target in col_targets
    ]
    ranks_df = create_small_df(
        counts.sparkSession, rows, "position bigint, rank bigint"
    )
    matched_df = (
        with_exclusive_cumsum(
            counts, F.col("count"), ["value"], ["position"], "n_below"
        )
        .withColumn("n_up_to", F.col("n_below") + F.col("count"))
        .join(F.broadcast(ranks_df), "position")
        .filter(F.col("rank").between(F.col("n_below") + 1, F.col("n_up_to")))
    )
    return {
        (row.position, row.rank): Percentile(row.value, row.n_up_to)
        for row in matched_df.collect()
    }
