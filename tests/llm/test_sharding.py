import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcraft.llm import jobs
from foldcraft.llm.sharding import (
    Branch,
    Shard,
    build_uniform_tree,
    assign_shard,
    with_shard_and_slot,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas, get_physical_plan, read_raw_table, rows


def compare_shard_assignments(spark, old_tree, new_tree):
    key = F.col("id")
    return to_sorted_pandas(
        spark.range(60_000).select(
            assign_shard(key, old_tree).alias("old"),
            assign_shard(key, new_tree).alias("new"),
        )
    )


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    west = Branch(
        "west",
        (
            Branch("a", (Shard(0, 1), Shard(1, 2))),
            Branch("b", (Shard(2, 0), Shard(3, 3))),
        ),
    )
    tree = Branch("root", (west, Branch("east", (Branch("a", (Shard(4, 4),)),))))
    row_fractions = (
        np.bincount(compare_shard_assignments(spark, tree, tree).old) / 60_000
    )
    np.testing.assert_allclose(row_fractions, [0.1, 0.2, 0, 0.3, 0.4], atol=0.007)


def test_adding_region_moves_proportional_share_to_new_region_only(spark):
    assignments = compare_shard_assignments(
        spark, build_uniform_tree(24), build_uniform_tree(25)
    )
    moved = assignments[assignments.old != assignments.new]
    assert set(moved.new) == {24} and len(moved) == pytest.approx(60_000 / 25, rel=0.08)


@pytest.mark.parametrize("pinned", [False, True])
def test_rebalancing_is_limited_to_reweighted_subtrees(spark, pinned):
    tree = build_uniform_tree(24)
    region = tree.children[0]
    rack = tree.children[0].children[0]
    rack = replace(
        rack,
        children=(*rack.children, Shard(24)),
        pinned_weight=rack.weight if pinned else None,
    )
    expanded_tree = replace(
        tree,
        children=(
            replace(region, children=(rack, *region.children[1:])),
            tree.children[1],
        ),
    )
    moved = compare_shard_assignments(spark, tree, expanded_tree).query("old != new")
    assert set(moved[moved.old < 4].new) == {24}
    assert (
        set(moved[moved.old < 12].new) <= {0, 1, 2, 3, 24}
        and not moved.new.between(12, 23).any()
    )
    assert (moved.old.max() < 4) == pinned


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, like_a_cluster
):
    keys = [None, None, 7, 7, -1, 2**63 - 1, *range(100, 397)]
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS + ["same"] * 294, keys),
        "shard",
        "slot",
        "_range",
        "range",
    )
    baseline_df, repartitioned_df = (
        with_shard_and_slot(docs.repartition(n), build_uniform_tree(3)) for n in (1, 5)
    )
    assert baseline_df.columns == docs.columns and baseline_df.count() == len(keys)
    assert_contiguous_slots(to_sorted_pandas(baseline_df))
    assert rows(baseline_df.select("doc_id", "shard", "slot")) == rows(
        repartitioned_df.select("doc_id", "shard", "slot")
    )
    assert with_shard_and_slot(docs.limit(0), build_uniform_tree(3)).collect() == []


@pytest.mark.parametrize("busy_key", [None, 7])
def test_slot_assignment_splits_skewed_key_across_tasks(
    spark, like_a_cluster, busy_key
):
    key = F.when(F.col("id") % 3 == 0, F.lit(busy_key)).otherwise(F.col("id") + 100)
    docs = with_conflicting_columns(
        spark.range(90_000).select(key.alias("doc_id")), "_crowd", "draw", "part"
    )
    sharded_df = with_shard_and_slot(docs, build_uniform_tree(3))
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    result = to_sorted_pandas(
        sharded_df.select(
            "doc_id", "shard", "slot", F.spark_partition_id().alias("task")
        )
    )
    assert_contiguous_slots(result)
    skewed = result[~(result.doc_id >= 100)]
    assert (
        len(result) == 90_000
        and skewed.shard.nunique() == 1
        and np.ptp(skewed.slot) + 1 == len(skewed) == 30_000
    )
    assert skewed.task.value_counts().max() < len(skewed) / 3


@pytest.mark.parametrize(
    "children", [(), (Shard(0), Shard(0)), (Shard(0), Branch("rack", (Shard(1),)))]
)
def test_rejects_invalid_trees(spark, children):
    with pytest.raises(ValueError):
        assign_shard(F.lit(1), Branch("root", children))


def test_job_shards_every_document_without_python_udfs(spark, data_dir):
    sharded_df = jobs.shard_placement(spark, data_dir)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "SinglePartition" not in get_physical_plan(sharded_df)
    result = to_sorted_pandas(sharded_df).merge(
        read_raw_table(data_dir, "documents"), validate="one_to_one", how="right"
    )
    assert_contiguous_slots(result)
    assert set(result.shard) == set(range(24)) and set(
        result.grown_shard[result.grown_shard != result.shard]
    ) == {24}
    assert list(result["size"]) == [len(text.encode()) + 8 for text in result.text]
    assert list(result.text_crc32) == [
        zlib.crc32(text.encode()) for text in result.text
    ]
