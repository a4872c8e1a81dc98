"""Shard assignment over a weighted tree of regions, racks and shards, using only native Spark expressions.

At each level, every child gets an exponentially distributed score from a hash of the row key and the child's name, with
its weight as the rate. The lowest score is selected (Weil et al., "CRUSH", 2006). Scores are independent of siblings,
so changing a weight only moves rows into or out of that subtree, never between two unchanged subtrees.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.llm.columns import named, uniform, unique_column_name
from foldcraft.operators.ordering import sum_of_preceding
from foldcraft.runtime import checkpoint_to_shared_dir, get_shuffle_partitions

# Slots are numbered within hash ranges. The range count is capped because the table of range offsets is broadcast.
MAX_SLOT_RANGES = 1 << 20
_RANGES_PER_PARTITION = 16

# Keys with at most this many rows are not worth salting.
MIN_HOT_KEY_ROWS = 1000


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A shard with weight 0 receives no rows."""

    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        return f"shard-{self.number}"


@dataclass(frozen=True)
class Branch:
    """A rack, a region or the root. Its weight is the sum of its children's weights unless ``pinned_weight`` is set.

    Pinning confines data movement to the branch when its children change, at the cost of less even load balancing.
    """

    name: str
    children: tuple[Branch | Shard, ...]
    pinned_weight: float | None = None

    @property
    def weight(self) -> float:
        total = sum(child.weight for child in self.children)
        return total if self.pinned_weight is None or not total else self.pinned_weight


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> Branch:
    """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

    If all regions are full, adding a shard creates a new region, so rows only move to the new shard.
    Otherwise, the rows gained by its region are distributed across that region.
    """

    def group_nodes(
        kind: str, nodes: Sequence[Branch | Shard], size: int
    ) -> tuple[Branch, ...]:
        return tuple(
            Branch(f"{kind}-{i // size}", tuple(nodes[i : i + size]))
            for i in range(0, len(nodes), size)
        )

    racks = group_nodes(
        "rack", [Shard(number) for number in range(n_shards)], shards_per_rack
    )
    return Branch("root", group_nodes("region", racks, racks_per_region))


def assign_shard(key: Column, tree: Branch) -> Column:
    """Return the shard number for a key. Keys are hashed as strings, and null is treated as a regular key."""
    node_index = F.lit(0)
    for depth, level in enumerate(_flatten_tree_levels(tree)):
        sibling_groups = F.from_json(
            F.lit(json.dumps(level)),
            "array<array<struct<name:string,weight:double,place:int>>>",
        )
        node_index = _select_child(
            sibling_groups[node_index], key.cast("string"), depth
        )
    return node_index


def with_shard_and_slot(
    docs: DataFrame, tree: Branch, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within each shard, ordered by key hash.

    Assignment depends only on the key, so duplicate texts are distributed like any other rows. Rows with the same key,
    including null, get the same shard and adjacent slots in nondeterministic order. No task holds an entire shard: a
    first pass counts the rows per hash range, and each range is then numbered from its cumulative offset. A hot key
    that would fill a range by itself is placed last in its range and numbered in salted sub-ranges.

    Existing columns with the same names are replaced, and empty input gives empty output.
    """
    n_shards = sum(map(len, _flatten_tree_levels(tree)[-1]))
    n_ranges = (
        min(
            _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
            MAX_SLOT_RANGES,
        )
        // n_shards
        + 1
    )
    key_hash = uniform(named(key).cast("string"), F.lit("slot"))
    range_col = unique_column_name(docs, "_range")
    offset_col = unique_column_name(docs, "_before")
    range_key = F.struct(
        assign_shard(named(key), tree).alias("shard"),
        F.floor(key_hash * n_ranges).alias("range"),
        F.lit(0.0).alias("crowd"),
        F.lit(0).cast("bigint").alias("part"),
    )
    assigned_df = _split_hot_keys(
        docs.withColumn(range_col, range_key), range_col, key_hash, n_shards * n_ranges
    )
    counts_df = (
        assigned_df.groupBy(range_col)
        .count()
        .select(range_col, f"{range_col}.*", "count")
    )
    offsets_df = counts_df.select(
        range_col,
        sum_of_preceding("count", ["shard"], ["range", "crowd", "part"]).alias(
            offset_col
        ),
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(
            Window.partitionBy(range_col).orderBy(key_hash, named(key))
        )
        - 1
    )
    joined_df = assigned_df.join(F.broadcast(offsets_df), range_col, "left")
    return joined_df.withColumns({"shard": F.col(range_col).shard, "slot": slot}).drop(
        range_col, offset_col
    )


def _split_hot_keys(
    df: DataFrame, range_col: str, key_hash: Column, n_ranges: int
) -> DataFrame:
    """Salt keys with more rows than the average range, splitting them into separate ranges of about that size.

    There are fewer hot keys than ranges, so they can be broadcast, and salting at most triples the number of ranges.
    """
    max_rows = max(df.count() // n_ranges, MIN_HOT_KEY_ROWS)
    hot_key_col = unique_column_name(df, "_crowd")
    hot_counts_df = (
        df.groupBy(key_hash.alias("draw")).count().filter(F.col("count") > max_rows)
    )
    hot_keys_df = checkpoint_to_shared_dir(
        hot_counts_df.select(
            F.struct("draw", F.ceil(F.col("count") / max_rows).alias("n_parts")).alias(
                hot_key_col
            )
        )
    )
    if hot_keys_df.isEmpty():
        return df
    hot_keys_df = F.broadcast(hot_keys_df)
    join_condition = key_hash == F.col(hot_key_col).draw
    # Duplicate rows differ only by physical position, which can change on task retry, so checkpoint the salted rows.
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.col(hot_key_col).n_parts
    )
    salted_range = F.col(range_col).withField("crowd", key_hash).withField("part", salt)
    salted_df = checkpoint_to_shared_dir(
        df.join(hot_keys_df, join_condition)
        .withColumn(range_col, salted_range)
        .drop(hot_key_col)
    )
    return df.join(hot_keys_df, join_condition, "anti").union(salted_df)


def _select_child(children: Column, key: Column, depth: int) -> Column:
    def score_child(child: Column) -> Column:
        score = -F.log(uniform(key, F.lit(depth), child["name"])) / child.weight
        return F.struct(score.alias("wait"), child.place.alias("place"))

    return F.array_min(F.transform(children, score_child)).place


def _flatten_tree_levels(tree: Branch) -> list[list[list[dict]]]:
    """Return the positive-weight children by level and parent, each with its next-level index or shard number."""
    if tree.weight <= 0:
        raise ValueError("The tree needs a shard with a positive weight.")
    levels, parents = [], [tree]
    while any(isinstance(parent, Branch) for parent in parents):
        if any(isinstance(parent, Shard) for parent in parents):
            raise ValueError("All shards must lie at the same depth.")
        sibling_groups = [
            [child for child in parent.children if child.weight > 0]
            for parent in parents
        ]
        if any(
            len({child.name for child in siblings}) < len(siblings)
            for siblings in sibling_groups
        ):
            raise ValueError("Siblings need different names.")
        indices = count()
        levels.append(
            [
                [_build_node_entry(child, next(indices)) for child in siblings]
                for siblings in sibling_groups
            ]
        )
        parents = [child for siblings in sibling_groups for child in siblings]
    return levels


def _build_node_entry(node: Branch | Shard, index: int) -> dict:
    return {
        "name": node.name,
        "weight": float(node.weight),
        "place": node.number if isinstance(node, Shard) else index,
    }
