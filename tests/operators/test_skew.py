"""Tests that row indexing and lookup joins stay exact and keep partitions balanced under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foldcraft.operators import lookup
from foldcraft.operators.ordering import with_row_index
from tests.support import rows

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    key = F.expr("int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END)")
    return spark.range(N_ROWS).withColumn("key", key)


def largest_partition_fraction(df) -> float:
    return (
        max(
            df.rdd.mapPartitions(
                lambda partition: [sum(1 for _ in partition)]
            ).collect()
        )
        / N_ROWS
    )


def test_row_index_matches_window_row_number(skewed, like_a_cluster):
    df = skewed.withColumn("name", F.md5(F.col("id").cast("string")))
    indexed_df = with_row_index(df, ["name"], by=["key"])
    expected_df = df.withColumn(
        "i", F.row_number().over(Window.partitionBy("key").orderBy("name")) - 1
    )
    assert rows(indexed_df) == rows(expected_df)


def test_row_index_spreads_single_group_across_partitions(skewed, like_a_cluster):
    indexed_df = with_row_index(skewed, ["id"])
    assert indexed_df.filter("i <> id").isEmpty()
    assert largest_partition_fraction(indexed_df) < 0.6


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
def test_lookup_join_is_null_safe_and_matches_int_to_bigint_keys(
    spark, skewed, like_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    lookup_df = spark.range(-1, 500).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS found"
    )
    sized_lookup = lookup.Lookup.measure(lookup_df, ["key"])
    assert sized_lookup.is_small == (broadcast_bytes > 0)

    joined_df = lookup.join_lookups(skewed, [sized_lookup], "id")
    values_by_key = dict(lookup_df.collect())
    assert rows(joined_df) == [
        (row_id, key, values_by_key.get(key)) for row_id, key in rows(skewed)
    ]
    assert largest_partition_fraction(joined_df) < max(
        0.25, 1.1 / skewed.rdd.getNumPartitions()
    )


def test_string_length_counts_towards_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    for length, is_small in [(10, True), (2000, False)]:
        lookup_df = spark.range(10).select(F.rpad("id", length, "x").alias("key"))
        assert lookup.Lookup.measure(lookup_df, ["key"]).is_small == is_small
