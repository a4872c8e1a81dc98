"""An exact Jaccard self-join on word shingles, computed as a blocked product of the incidence matrix and its transpose.

Three filters follow from the set sizes and the threshold ``t``, and none of them produces false negatives:

1. A row is dropped if the fraction of its shingles that occur in any other document is below ``t``.
2. Prefix filter: two rows can only match if they share a column among the rarest ``1 - t`` of each. Rows are grouped
   into blocks of bounded size, and a row is multiplied only with the blocks that contain such a column.
3. In the product of two blocks, a pair is dropped if its overlap is below ``t / (1 + t)`` of their combined size.

Documents with identical rows and sizes, such as exact duplicates, are multiplied once. Each tile (the product of two
blocks) emits per-row link counts and a spanning forest, so matching pairs are never shuffled.

Counting the links in a cluster of distinct near-duplicates takes a number of tiles quadratic in its size. Finding only
the components avoids this: the cluster is first connected through a pivot block, and its self-join is then skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.batches import (
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    iter_key_groups,
)
from foldcraft.llm.columns import named, sanitize_text, uniform, unique_column_name
from foldcraft.llm.components import connected_components
from foldcraft.llm.incidence import build_incidence_matrix
from foldcraft.operators.lookup import Lookup
from foldcraft.runtime import checkpoint_to_shared_dir

ROWS_PER_BLOCK = 512
ENTRIES_PER_BLOCK = 1 << 19

# A tile's columns are multiplied in panels. Panels whose share of non-zero products exceeds the threshold use BLAS.
_PANEL_COLUMNS = 1024
_DENSITY_THRESHOLD = 1 / 256


def jaccard_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document with only its key, ``n_shingles``, ``component_id`` and, optionally, ``n_links``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.
    ``component_id`` is the smallest key in the document's connected component. Texts that are null or contain no words
    have no shingles and no links. Rows with the same key are deduplicated by keeping the maximum text, and rows with a
    null key are dropped. Texts are never truncated, and empty input gives an empty result.
    """
    texts_df = docs.select(
        named(key).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    ).dropna()
    groups_df = _compute_groups(
        _deduplicate_by_key(texts_df, "doc_id", "text"), width, percent, count_links
    )
    return groups_df.withColumnRenamed("doc_id", key)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the row with the smallest key in each :func:`jaccard_groups` group, plus all rows with a null key.

    All input columns are preserved, whatever their names. Texts that are null or contain no words match nothing and
    are kept. The set of keys to drop is measured and broadcast if it is small, which avoids shuffling the texts.
    """
    docs, duplicate_key = _deduplicate_by_key(docs, key, text), unique_column_name(
        docs, "_copy"
    )
    texts_df = docs.select(
        named(key).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    ).dropna()
    duplicates_df = _compute_groups(texts_df, width, percent, count_links=False).filter(
        "doc_id != component_id"
    )
    duplicates_lookup = Lookup.measure(
        duplicates_df.select(F.col("doc_id").alias(duplicate_key)), [duplicate_key]
    )
    return docs.join(
        duplicates_lookup.hinted(), named(key) == F.col(duplicate_key), "anti"
    )


def _deduplicate_by_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Keep the row with the maximum text per non-null key. Only the keys are shuffled unless duplicates exist."""
    grouped = docs.filter(named(key).isNotNull()).groupBy(named(key).alias("key"))
    if (grouped.count().agg(F.max("count")).first()[0] or 0) <= 1:
        return docs
    deduplicated_df = grouped.agg(
        F.max_by(F.struct(*map(named, docs.columns)), sanitize_text(text)).alias("row")
    )
    return deduplicated_df.select("row.*").union(docs.filter(named(key).isNull()))


def _compute_groups(
    texts_df: DataFrame, width: int, percent: int, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )
    sizes_df, matrix_df = build_incidence_matrix(texts_df, width)
    n_shared = F.aggregate(
        "columns.weight", F.lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(seed), "n_shingles", "columns.id").alias(seed)
            for seed in "ab"
        )
    )
    candidates_df = matrix_df.withColumn("n_shared", n_shared).filter(
        100 * F.col("n_shared") >= percent * F.col("n_shingles")
    )
    members_df = checkpoint_to_shared_dir(
        candidates_df.filter("n_shared > 0").withColumn("twins", fingerprint)
    )
    classes_df = checkpoint_to_shared_dir(
        members_df.groupBy("twins").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n_twins")
        )
    )

    nodes_df = members_df.withColumnRenamed("doc_id", "node").join(
        classes_df.drop("twins"), "node"
    )
    nodes_df = _assign_blocks(
        checkpoint_to_shared_dir(_with_prefix_and_anchor(nodes_df, percent))
    )
    if count_links or (skewed_df := nodes_df.filter("home.n_salts > 1")).isEmpty():
        links_df = _links(_with_candidate_blocks(nodes_df), percent)
    else:
        pivot_links_df = _links(_with_pivot_blocks(skewed_df), percent)
        links_df = pivot_links_df.union(
            _links(
                _with_candidate_blocks(
                    _assign_blocks(_reanchor_large_components(nodes_df, pivot_links_df))
                ),
                percent,
            )
        )
    class_results_df = checkpoint_to_shared_dir(
        classes_df.join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        ).join(connected_components(links_df.select("node", "root")), "node", "left")
    )

    # Documents with the same fingerprint overlap only in their shared shingles, so they may still miss the threshold.
    is_class_linked = (100 + percent) * F.col("n_shared") >= 2 * percent * F.col(
        "n_shingles"
    )
    n_links = F.zeroifnull("n_links") + F.when(
        is_class_linked, F.col("n_twins") - 1
    ).otherwise(0)
    doc_results_df = members_df.join(class_results_df, "twins").select(
        "doc_id", F.coalesce("root", "node").alias("root"), n_links.alias("n_links")
    )
    return sizes_df.join(doc_results_df.filter("n_links > 0"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        *[F.zeroifnull("n_links").alias("n_links")] * count_links,
    )


def _with_prefix_and_anchor(rows: DataFrame, percent: int) -> DataFrame:
    """Add the ``rarest`` prefix and ``anchor``, a weighted MinHash of the suffix that similar rows tend to share."""
    prefix_length = F.col("n_rarest")
    return rows.withColumn("n_rarest", _prefix_length(percent)).select(
        "node",
        "n_shingles",
        "n_twins",
        F.col("columns.id").alias("ids"),
        F.col("columns.weight").alias("weights"),
        F.slice("columns.id", 1, prefix_length).alias("rarest"),
        _weighted_min_hash(F.slice("columns", prefix_length, F.size("columns"))).alias(
            "anchor"
        ),
        F.lit(False).alias("is_settled"),
    )


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Bucket rows by anchor (``home``) and salt each bucket into as many blocks as its rows and entries require."""
    row_cost = F.greatest(F.size("ids"), F.lit(ENTRIES_PER_BLOCK // ROWS_PER_BLOCK))
    salt_counts_df = rows.groupBy("anchor").agg(
        F.ceil(F.sum(row_cost) / ENTRIES_PER_BLOCK).alias("n_salts")
    )
    buckets_df = checkpoint_to_shared_dir(
        salt_counts_df.select("anchor", F.struct("anchor", "n_salts").alias("home"))
    )
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("home.n_salts")))
    return checkpoint_to_shared_dir(
        rows.drop("home").join(buckets_df, "anchor").withColumn("block", block_id)
    )


def _salted_block_ids(home: Column) -> Column:
    salts = F.sequence(F.lit(0).cast("bigint"), home.n_salts - 1)
    return F.transform(salts, lambda salt: F.xxhash64(home.anchor, salt))


def _with_candidate_blocks(rows: DataFrame) -> DataFrame:
    """Add ``others``, the blocks of every bucket that shares a prefix column with the row.

    Rows marked ``is_settled`` skip their own bucket, which is already connected.
    """
    prefix_entries_df = rows.select("node", "home", F.explode("rarest").alias("id"))
    inverted_index_df = checkpoint_to_shared_dir(
        prefix_entries_df.groupBy("id").agg(
            F.sort_array(F.collect_set("home")).alias("homes")
        )
    )
    candidates_df = (
        prefix_entries_df.join(inverted_index_df, "id")
        .groupBy("node")
        .agg(F.flatten(F.collect_set("homes")).alias("homes"))
    )
    buckets = F.filter(
        F.array_distinct("homes"),
        lambda home: (home != F.col("home")) | ~F.col("is_settled"),
    )
    return rows.join(candidates_df, "node").withColumn(
        "others", F.flatten(F.transform(buckets, _salted_block_ids))
    )


def _with_pivot_blocks(rows: DataFrame) -> DataFrame:
    """Add ``others`` so that each block is paired only with the first (pivot) block of its own bucket."""
    pivot = F.xxhash64("anchor", F.lit(0).cast("bigint"))
    return rows.withColumn(
        "others",
        F.when(rows.block == pivot, _salted_block_ids(rows.home)).otherwise(
            F.array(pivot)
        ),
    )


def _reanchor_large_components(rows: DataFrame, links_df: DataFrame) -> DataFrame:
    """Give each known component that fills a block its own anchor, so its redundant internal links can be skipped."""
    roots_df = connected_components(links_df.select("node", "root"))
    large_roots_df = checkpoint_to_shared_dir(
        roots_df.groupBy("root")
        .count()
        .filter(F.col("count") >= ROWS_PER_BLOCK)
        .drop("count")
    )
    in_large_component = F.col("root").isNotNull()
    anchor = F.when(in_large_component, F.xxhash64("root")).otherwise(F.col("anchor"))
    rows = rows.join(roots_df.join(large_roots_df, "root"), "node", "left")
    return rows.withColumns({"anchor": anchor, "is_settled": in_large_component}).drop(
        "root"
    )


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Replicate each row to one tile per block in ``others`` and return (node, root, n_links) wherever it has links."""
    tiles_df = (
        rows.withColumn("other", F.explode("others"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            "low", "high", "block", "node", "n_shingles", "n_twins", "ids", "weights"
        )
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "node")
    )
    return checkpoint_to_shared_dir(
        tiles_df.mapInArrow(
            partial(_find_links_in_tiles, percent),
            "node bigint, root bigint, n_links bigint",
        )
    )


def _prefix_length(percent: int) -> Column:
    """Count a row's leading columns up to the point where the remaining weight can no longer reach the threshold."""

    def merge(acc: Column, column: Column) -> Column:
        in_prefix = (100 * acc.left >= percent * F.col("n_shingles")).cast("int")
        return F.struct(
            (acc.left - column.weight).alias("left"), (acc.n + in_prefix).alias("n")
        )

    return F.aggregate(
        "columns", F.struct(F.col("n_shared").alias("left"), F.lit(0).alias("n")), merge
    ).n


def _weighted_min_hash(columns: Column) -> Column:
    draws = F.transform(
        columns,
        lambda c: F.struct(
            (-F.log(uniform(c.id)) / c.weight).alias("draw"), c.id.alias("id")
        ),
    )
    return F.array_min(draws).id


def _find_links_in_tiles(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_batches in iter_key_groups(batches, "low", "high"):
        tile = pa.concat_batches(list(tile_batches))
        blocks, nodes, sizes, class_sizes = (
            tile[name].to_numpy() for name in ("block", "node", "n_shingles", "n_twins")
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        if len(tile) == 1 or not (len(left) and len(right)):
            continue
        overlaps = _compute_overlaps(tile.take(left), tile.take(right))
        left_idx, right_idx = np.nonzero(
            (100 + percent) * overlaps >= percent * (sizes[left, None] + sizes[right])
        )
        left_rows = left[left_idx]
        right_rows = right[right_idx]
        is_unique = (blocks[left_rows] != blocks[right_rows]) | (left_rows < right_rows)
        src = np.concatenate([left_rows[is_unique], right_rows[is_unique]])
        dst = np.concatenate([right_rows[is_unique], left_rows[is_unique]])
        n_links = np.bincount(src, class_sizes[dst], len(tile)).astype(np.int64)
        roots = nodes[_local_component_roots(len(tile), src, dst)]
        if (has_links := n_links > 0).any():
            yield pa.record_batch(
                {
                    "node": nodes[has_links],
                    "root": roots[has_links],
                    "n_links": n_links[has_links],
                }
            )


def _compute_overlaps(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Compute the overlap of every left row with every right row, summed over the columns present on both sides."""
    shared_ids = np.intersect1d(
        left["ids"].flatten().to_numpy(), right["ids"].flatten().to_numpy()
    )
    overlaps = np.zeros((len(left), len(right)))
    for (left_rows, left_cols, weights), (right_rows, right_cols, _) in zip(
        _iter_panels(left, shared_ids), _iter_panels(right, shared_ids)
    ):
        column_counts = np.bincount(right_cols)
        n_matches = column_counts[left_cols]
        if n_matches.sum() > _DENSITY_THRESHOLD * overlaps.size * _PANEL_COLUMNS:
            left_dense = np.zeros((len(left), len(column_counts)))
            right_dense = np.zeros((len(column_counts), len(right)))
            left_dense[left_rows, left_cols], right_dense[right_cols, right_rows] = (
                weights,
                1,
            )
            overlaps += left_dense @ right_dense
        else:
            matched_rows = right_rows[
                ranges(lengths_to_offsets(column_counts)[left_cols], n_matches)
            ]
            flat_idx = np.repeat(left_rows * len(right), n_matches) + matched_rows
            np.add.at(overlaps.ravel(), flat_idx, np.repeat(weights, n_matches))
    return overlaps


def _iter_panels(
    block: pa.RecordBatch, column_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the entries in ``column_ids`` one panel at a time, as (row, panel column, weight) sorted by column."""
    ids = block["ids"].flatten().to_numpy()
    weights = block["weights"].flatten().to_numpy().astype(np.float64)
    rows = offsets_to_row_indices(block["ids"].offsets.to_numpy())
    order = np.argsort(ids)
    starts, ends = (
        np.searchsorted(ids[order], column_ids, side) for side in ("left", "right")
    )
    for panel_start in range(0, len(column_ids), _PANEL_COLUMNS):
        panel = slice(panel_start, panel_start + _PANEL_COLUMNS)
        column_counts = ends[panel] - starts[panel]
        entries = order[ranges(starts[panel], column_counts)]
        yield rows[entries], np.repeat(
            np.arange(len(column_counts)), column_counts
        ), weights[entries]


def _local_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component. Links must be given in both directions."""
    roots = np.arange(n_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
