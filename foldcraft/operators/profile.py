"""Column profiling for wide tables. Each statistic takes one scan, with one small partial aggregate per task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.functions import sql_text
from foldcraft.operators.blocks import NoRowsError, summarise_vectors
from foldcraft.operators.frames import (
    aggregate_columns,
    get_numeric_columns,
    with_expressions,
)
from foldcraft.runtime import create_small_df

# 2^14 registers give a standard error of about 0.65%; small counts are exact.
_SKETCH_BITS = 14

# Number of rows sampled to rule out non-constant columns before the full scan.
_PROBE_ROWS = 200


@dataclass(frozen=True)
class NumericSummary:
    """Count, range, mean and sample stddev of a column's non-missing values; ``None`` where there are too few."""

    n_present: int = 0
    lowest: float | None = None
    highest: float | None = None
    mean: float | None = None
    deviation: float | None = None

    @property
    def varies(self) -> bool:
        """Whether the column has at least two distinct values. A non-zero stddev alone may be rounding error."""
        return self.lowest != self.highest and bool(self.deviation)


def column_moments(matrix: np.ndarray) -> tuple:
    """Compute each column's count, min, max, mean and sum of squared deviations (M2), ignoring NaN."""
    is_present = ~np.isnan(matrix)
    counts = np.count_nonzero(is_present, axis=0)
    values = np.where(is_present, matrix, 0)
    means = values.sum(axis=0) / np.maximum(counts, 1)
    values -= means
    values *= is_present
    return (
        counts,
        np.fmin.reduce(matrix),
        np.fmax.reduce(matrix),
        means,
        np.einsum("ij,ij->j", values, values),
    )


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge the :func:`column_moments` of two row blocks (Chan, Golub and LeVeque, 1983)."""
    n_a, min_a, max_a, means_a, m2_a = left
    n_b, min_b, max_b, means_b, m2_b = right
    weight_b = n_b / np.maximum(n_a + n_b, 1)
    delta = means_b - means_a
    m2 = m2_a + m2_b + delta**2 * n_a * weight_b
    return (
        n_a + n_b,
        np.fmin(min_a, min_b),
        np.fmax(max_a, max_b),
        means_a + delta * weight_b,
        m2,
    )


def summaries_from_moments(moments: tuple) -> list[NumericSummary]:
    """Convert the output of :func:`column_moments` to one summary per column."""
    return [
        (
            NumericSummary(
                n, min_value, max_value, mean, (m2 / (n - 1)) ** 0.5 if n > 1 else None
            )
            if n
            else NumericSummary()
        )
        for n, min_value, max_value, mean, m2 in zip(
            *(stat.tolist() for stat in moments), strict=True
        )
    ]


def summarise_numeric_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, NumericSummary]:
    """Summarise numeric columns, ignoring null and NaN.

    On a hundred columns, NumPy takes half the time of the several hundred equivalent SQL aggregates.
    """
    try:
        moments = summarise_vectors(
            df, sql_text.double_array(columns), column_moments, merge_moments
        )
    except NoRowsError:
        return dict.fromkeys(columns, NumericSummary())
    return dict(zip(columns, summaries_from_moments(moments), strict=True))


def compute_column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's kind, non-missing count and range, plus the overall range of the numeric columns."""
    numeric_cols = set(get_numeric_columns(df))
    presence_exprs = {
        name: f"if({sql_text.quoted(name)} IS NULL, NULL, 0D)"
        for name in columns
        if name not in numeric_cols
    }
    summaries = summarise_numeric_columns(with_expressions(df, presence_exprs), columns)
    ranges = {
        name: (s.lowest, s.highest)
        for name, s in summaries.items()
        if name in numeric_cols and s.n_present
    }
    bounds = [bound for column_range in ranges.values() for bound in column_range]
    overall_range = min(bounds, default=None), max(bounds, default=None)
    rows = [
        (
            name,
            "number" if name in numeric_cols else "text",
            summary.n_present,
            *ranges.get(name, (None, None)),
            *overall_range,
        )
        for name, summary in summaries.items()
    ]
    schema = (
        "column_name string, kind string, n_present bigint, lowest double, highest double, "
        "overall_lowest double, overall_highest double"
    )
    return create_small_df(df.sparkSession, rows, schema)


def find_constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with exactly one distinct value, counting missing as a value.

    A column is constant if every row equals an arbitrary reference row, which avoids a distinct count. A small sample
    rules out most columns, so only the remaining candidates are scanned in full.
    """
    schema = df.schema
    values_df = df.selectExpr(
        *(
            f"if({sql_text.is_missing(schema[name])}, NULL, {sql_text.quoted(name)}) AS c{position}"
            for position, name in enumerate(columns)
        )
    )
    samples = zip(*values_df.take(_PROBE_ROWS), strict=True)
    candidates = {
        position: sample[0]
        for position, sample in enumerate(samples)
        if sample.count(sample[0]) == len(sample)
    }
    if not candidates:
        return []
    checks = [
        F.bool_and(values_df[position].eqNullSafe(F.lit(value)))
        for position, value in candidates.items()
    ]
    return [
        columns[position]
        for position, is_constant in zip(
            candidates, values_df.agg(*checks).first(), strict=True
        )
        if is_constant
    ]


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and a HyperLogLog estimate of the distinct count for each string column."""

    def build_counts_sql(column: str) -> str:
        # The sketch ignores empty strings, so hash the values first.
        sketch = f"hll_sketch_agg(xxhash64({column}), {_SKETCH_BITS}) FILTER (WHERE {column} IS NOT NULL)"
        return f"struct(count({column}) AS n_present, hll_sketch_estimate({sketch}) AS n_levels)"

    counts_df = aggregate_columns(
        df,
        {name: build_counts_sql(sql_text.quoted(name)) for name in columns},
        "counts",
    )
    return counts_df.select("column_name", "counts.*")
