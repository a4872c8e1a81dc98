"""Exact row indices and cumulative sums over groups of any size.

A window over a whole group sorts it in one task. To avoid that, rows are range-partitioned first. Windows run within
each partition, and a second window over one summary row per partition supplies its offset. Adaptive query execution
coalesces a small table into one partition, in which case the second window is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.runtime import checkpoint_to_shared_dir

RANGE_ID = "_range"


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order_by`` into similar sizes and add the ascending partition id as ``RANGE_ID``.

    Partition boundaries are resampled each time the plan is built, so checkpoint the result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn(RANGE_ID, F.spark_partition_id())


def sum_of_preceding(
    value_col: str, by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return a window sum over the preceding rows, or 0 for the first row. ``by`` must give groups of bounded size."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))


def with_exclusive_cumsum(
    df: DataFrame,
    weight: Column,
    order_by: Sequence[str],
    by: Sequence[str],
    output: str,
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows. ``order_by`` must be unique within a group."""
    partitioned_df = checkpoint_to_shared_dir(
        partition_by_range(df.withColumn("_weight", weight), [*by, *order_by])
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return partitioned_df.withColumn(
            output, sum_of_preceding("_weight", [*by, RANGE_ID], order_by)
        ).drop("_weight", RANGE_ID)
    # Structs compare null fields as equal, so a struct join key makes the join null-safe.
    join_key = F.struct(*by, RANGE_ID).alias("_piece")
    totals_df = partitioned_df.groupBy(*by, RANGE_ID).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets_df = totals_df.select(
        join_key, sum_of_preceding("_weight", by, [RANGE_ID]).alias("_offset")
    )
    return (
        partitioned_df.select("*", join_key)
        .join(offsets_df, "_piece")
        .withColumn(
            output, F.col("_offset") + sum_of_preceding("_weight", ["_piece"], order_by)
        )
        .drop("_piece", "_offset", "_weight", RANGE_ID)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = (), output: str = "i"
) -> DataFrame:
    """Add a zero-based row index per group, ordered by ``order_by``, which must be unique within a group."""
    return with_exclusive_cumsum(df, F.lit(1), order_by, by, output)
