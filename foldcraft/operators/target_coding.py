"""Target encoding of categorical columns.

Rows with a null label, such as test rows, are encoded but do not contribute to the statistics. A null category is
treated as a regular level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.operators.lookup import Lookup, join_lookups
from foldcraft.runtime import run_concurrently


def _aggregate_labels(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    labelled = df.filter(F.col(label).isNotNull())
    return labelled.groupBy(*columns).agg(
        F.count("*").alias("_count"), F.sum(label).alias("_sum")
    )


def with_smoothed_target_encoding(
    df: DataFrame,
    encodings: Mapping[str, Sequence[str]],
    label: str,
    row_key: str,
    prior_rows: float,
) -> DataFrame:
    """Add smoothed target means. ``encodings`` maps each output column to the columns it is grouped by.

    Each mean is shrunk towards the global mean as if the level had ``prior_rows`` extra rows with that value, so rare
    levels stay close to the global mean and unseen levels fall back to it.
    """
    prior = F.lit(df.agg(F.avg(label)).first()[0]).cast("double")
    smoothed = (F.col("_sum") + prior_rows * prior) / (F.col("_count") + prior_rows)

    def build_lookup(output: str) -> Lookup:
        columns = encodings[output]
        return Lookup.measure(
            _aggregate_labels(df, columns, label).select(
                *columns, smoothed.alias(output)
            ),
            columns,
        )

    lookups = run_concurrently(
        df.sparkSession,
        [lambda output=output: build_lookup(output) for output in encodings],
    )
    return join_lookups(df, lookups, row_key).withColumns(
        {output: F.coalesce(output, prior) for output in encodings}
    )


def with_leave_one_out_encoding(
    df: DataFrame, columns: Sequence[str], label: str, row_key: str
) -> DataFrame:
    """Add ``n_others`` and ``target_mean``: the count and mean label of the other labelled rows in the same level."""
    totals = Lookup.measure(_aggregate_labels(df, columns, label), columns)
    n_others = F.coalesce("_count", F.lit(0)) - F.col(label).isNotNull().cast("bigint")
    sum_of_others = F.col("_sum") - F.coalesce(label, F.lit(0))
    return (
        join_lookups(df, [totals], row_key)
        .withColumns(
            {"n_others": n_others, "target_mean": F.try_divide(sum_of_others, n_others)}
        )
        .drop("_count", "_sum")
    )
