"""Build the sparse document-by-shingle incidence matrix, compressed for multiplication with its transpose.

A single shuffle transposes the matrix into column blocks. Within each block, columns with only one document are
dropped because they contribute to no overlap, and columns with identical document sets are merged into one weighted
column. High-frequency columns would skew their block, so they bypass the shuffle and stay with their rows.

Shingles are represented by 64-bit hashes. For two documents of ``n`` shingles each, a hash collision inflates the
overlap with a probability of about ``n * n / 2**64``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.batches import (
    to_binary_array,
    repartition_round_robin,
    flatten_bytes,
    offsets_to_list_array,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    iter_key_groups,
    splitmix64,
    iter_slices,
    with_arrow_columns,
)
from foldcraft.llm.text import hash_words, split_words
from foldcraft.runtime import checkpoint_to_shared_dir, get_shuffle_partitions

ENTRIES_PER_BLOCK = 1 << 20

# A shingle is common if it reaches the minimum count in a 1-in-N document sample. This only decides whether it is
# shuffled and never affects results. The list is sent to every task, so it is capped to the most frequent shingles.
COMMON_SHINGLE_MIN_COUNT = 8
ONE_DOCUMENT_IN = 64
MAX_COMMON_SHINGLES = 1 << 19

_COUNT_SENTINEL = 1 << 62


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``width``-word shingle hashes of each ASCII-lowercased text, and the per-text offsets.

    A text shorter than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    distinct_words, codes, word_offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that windows never cross into the next text and short texts still fill one window.
    starts = word_offsets[:-1] + (width - 1) * np.arange(len(texts))
    word_hashes = np.zeros(len(codes) + (width - 1) * len(texts), np.uint64)
    word_hashes[ranges(starts, n_words)] = hash_words(distinct_words)[codes]
    window_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for step in range(width):
        window_hashes = (
            splitmix64(window_hashes) + word_hashes[step : step + len(window_hashes)]
        )

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes[ranges(starts, n_windows)].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][n_windows > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def build_incidence_matrix(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return set sizes (doc_id, n_shingles) and matrix rows (doc_id, n_shingles, columns) for (doc_id, text) input.

    ``columns`` lists a row's shared columns as (frequency, id, weight), rarest first. The overlap of two documents is
    the total weight of the columns they have in common. Ids must be unique and texts must be non-null.
    """
    common = _find_common_shingles(texts, width)
    compute_sizes = partial(_compute_sizes_and_common_ranks, common, width)
    sizes_df = checkpoint_to_shared_dir(
        with_arrow_columns(
            texts,
            F.col("text"),
            compute_sizes,
            "n_shingles bigint, common array<bigint>",
        ).drop("text")
    )
    n_entries = (
        sizes_df.agg(F.sum(F.col("n_shingles") - F.size("common"))).first()[0] or 1
    )
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_blocks = n_partitions * math.ceil(n_entries / ENTRIES_PER_BLOCK / n_partitions)
    partition_fn = partial(_partition_entries, common, width, n_blocks)
    shared_df = (
        repartition_round_robin(
            texts.mapInArrow(
                partition_fn, "block bigint, docs binary, shingles binary"
            ),
            F.col("block"),
            n_blocks,
        )
        .sortWithinPartitions("block")
        .mapInArrow(
            _merge_columns, "doc_id bigint, frequency bigint, id bigint, weight bigint"
        )
        .groupBy("doc_id", "frequency", "id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("frequency", "id", "weight")).alias("shared"))
    )
    common_columns = F.transform(
        "common",
        lambda rank: F.struct(
            (_COUNT_SENTINEL - rank).alias("frequency"),
            rank.alias("id"),
            F.lit(1).cast("bigint").alias("weight"),
        ),
    )
    columns = F.sort_array(
        F.coalesce(F.concat("shared", common_columns), common_columns)
    )
    matrix_df = sizes_df.join(shared_df, "doc_id", "left").select(
        "doc_id", "n_shingles", columns.alias("columns")
    )
    return sizes_df.drop("common"), matrix_df


def _find_common_shingles(texts: DataFrame, width: int) -> pd.Index:
    sample_df = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ONE_DOCUMENT_IN)) == 0)
    shingles_df = with_arrow_columns(
        sample_df,
        F.col("text"),
        lambda chunk: [offsets_to_list_array(*compute_shingle_sets(chunk, width))],
        "shingles array<bigint>",
    )
    counts_df = (
        shingles_df.select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    frequent_df = counts_df.where(F.col("count") >= COMMON_SHINGLE_MIN_COUNT).orderBy(
        F.desc("count"), "shingle"
    )
    return pd.Index(
        frequent_df.limit(MAX_COMMON_SHINGLES).toArrow()["shingle"].to_numpy(),
        dtype=np.int64,
    )


def _compute_sizes_and_common_ranks(
    common: pd.Index, width: int, texts: pa.Array
) -> list:
    shingles, offsets = compute_shingle_sets(texts, width)
    ranks = common.get_indexer(shingles)
    return [
        np.diff(offsets),
        offsets_to_list_array(
            ranks[ranks >= 0], lengths_to_offsets(ranks >= 0)[offsets]
        ),
    ]


def _partition_entries(
    common: pd.Index, width: int, n_blocks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the entries of non-common columns, emitting one packed row per batch slice and column block.

    Document ids are delta-encoded and compressed, so most take less than a byte.
    """
    codec = pa.Codec("zstd")
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        shingles, offsets = compute_shingle_sets(chunk["text"], width)
        is_rare = common.get_indexer(shingles) < 0
        doc_ids, shingles = (
            chunk["doc_id"].to_numpy()[offsets_to_row_indices(offsets)[is_rare]],
            shingles[is_rare],
        )
        blocks = (shingles.view(np.uint64) % np.uint64(n_blocks)).astype(
            np.min_scalar_type(n_blocks)
        )
        order = np.argsort(blocks, kind="stable")
        doc_ids, block_offsets = doc_ids[order], _run_offsets(blocks[order])
        deltas = [
            codec.compress(np.diff(doc_ids[start:end], prepend=0), asbytes=True)
            for start, end in pairwise(block_offsets)
        ]
        yield pa.record_batch(
            {
                "block": blocks[order[block_offsets[:-1]]].astype(np.int64),
                "docs": pa.array(deltas, pa.binary()),
                "shingles": to_binary_array(shingles[order], block_offsets),
            }
        )


def _merge_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge identical shared columns in each block. Column ids hash the document set, so they match across blocks."""
    codec = pa.Codec("zstd")
    for block_batches in iter_key_groups(batches, "block"):
        block = pa.concat_batches(list(block_batches))
        data, offsets = flatten_bytes(block["shingles"])
        deltas = map(
            codec.decompress, block["docs"].to_pylist(), np.diff(offsets).tolist()
        )
        doc_ids = np.concatenate(
            [np.frombuffer(buf, np.int64).cumsum() for buf in deltas]
        )
        shingles = data.view(np.int64)
        order = np.argsort(shingles)
        column_offsets = _run_offsets(shingles[order])
        shared_idx = np.flatnonzero(np.diff(column_offsets) > 1)
        frequencies = column_offsets[shared_idx + 1] - column_offsets[shared_idx]
        doc_ids = doc_ids[order[ranges(column_offsets[shared_idx], frequencies)]]
        starts = lengths_to_offsets(frequencies)[:-1]
        column_ids, first_idx, weights = np.unique(
            np.add.reduceat(splitmix64(doc_ids), starts),
            return_index=True,
            return_counts=True,
        )
        frequencies = frequencies[first_idx]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[ranges(starts[first_idx], frequencies)],
                "frequency": np.repeat(frequencies, frequencies),
                "id": np.repeat(column_ids.view(np.int64), frequencies),
                "weight": np.repeat(weights, frequencies),
            }
        )


def _run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)
