"""Pack token ids into fixed-length training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, and no tokens are dropped (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). The pieces are hash-partitioned into pools of bounded size. This also randomizes the corpus
order and, unless there are hot keys, is the only shuffle of document content. Each pool is packed independently, so the
result does not depend on the cluster or the input file layout.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.batches import (
    to_binary_array,
    repartition_round_robin,
    flatten_bytes,
    offsets_to_list_array,
    lengths_to_offsets,
    iter_key_groups,
    iter_slices,
)
from foldcraft.llm.bpe import encode
from foldcraft.llm.byte_pairs import BytePairVocabulary
from foldcraft.llm.columns import named
from foldcraft.operators.lookup import Lookup
from foldcraft.runtime import get_shuffle_partitions
from foldcraft.sources import files

SEQUENCE_SCHEMA = (
    "pool bigint, sequence bigint, n_tokens int, doc_ids array<bigint>, pieces array<int>, cu_seqlens array<int>, "
    "input_ids binary, position_ids binary"
)
LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class SequenceLayout:
    """Storage format of packed sequences: length, end-of-document token id (also used for padding) and NumPy dtype."""

    length: int
    end_id: int
    dtype: str

    @classmethod
    def of(
        cls,
        vocabulary: BytePairVocabulary,
        length: int = 2048,
        end_token: str = "<|endoftext|>",
    ) -> SequenceLayout:
        """Create a layout with the smallest dtype that fits every token id and position id."""
        if length < 1:
            raise ValueError("A sequence needs room for at least one token.")
        dtype = "<u2" if max(len(vocabulary.tokens), length) <= 1 << 16 else "<u4"
        return cls(length, vocabulary.special_ids[end_token.encode()], dtype)

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Decode stored ``input_ids`` or ``position_ids`` to a matrix with one row per sequence, for a training loop."""
        return flatten_bytes(column)[0].view(self.dtype).reshape(-1, self.length)


def pack_sequences(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    layout: SequenceLayout,
    key: str = "doc_id",
    text: str = "text",
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence with only the ``SEQUENCE_SCHEMA`` columns.

    Segment ``i`` spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and is piece ``pieces[i]`` of document
    ``doc_ids[i]``. ``position_ids`` restart at 0 for each segment. Tokens after ``n_tokens`` are padding with position
    id 0. Each pool holds the tokens of about ``pool_bytes`` of text.

    Every document ends with ``layout.end_id``; null or empty text produces only that token. Duplicate rows and rows
    with a null key are packed normally. Pieces of equal length are placed in key order. Empty input produces no
    sequences.
    """
    texts = docs.select(
        named(key).cast("bigint").alias("doc_id"), named(text).alias("text")
    )
    n_pools = math.ceil(
        (texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 2)).first()[0] or 1)
        / pool_bytes
    )
    piece_bytes = layout.length * np.dtype(layout.dtype).itemsize
    encoded = encode(
        _with_copy_numbers(texts, n_pools), vocabulary, packed=layout.dtype
    ).withColumn(
        "ids", F.concat("ids", F.lit(np.array(layout.end_id, layout.dtype).tobytes()))
    )
    pool_id = F.pmod(F.xxhash64("doc_id", "piece", "ids", "copy"), F.lit(n_pools))
    pieces = (
        encoded.withColumn(
            "piece",
            F.explode(
                F.sequence(
                    F.lit(0), F.floor(encoded.n_tokens / layout.length).cast("int")
                )
            ),
        )
        .withColumn(
            "ids", F.substring("ids", F.col("piece") * piece_bytes + 1, piece_bytes)
        )
        .select("doc_id", "piece", "ids", pool_id.alias("pool"))
    )
    partitioned = repartition_round_robin(
        pieces, pieces.pool, n_pools
    ).sortWithinPartitions("pool", "doc_id", "piece", "ids")
    return partitioned.mapInArrow(
        partial(_pack_pools, layout, 2 * pool_bytes), SEQUENCE_SCHEMA
    )


def write_packed(sequences: DataFrame, layout: SequenceLayout, path: str) -> DataFrame:
    """Write sequences as Parquet to a new directory with a layout sidecar file, then read them back."""
    spark = sequences.sparkSession
    # Small row groups let a training loop read a few thousand sequences at a time.
    sequences.write.option("parquet.block.size", 16 << 20).parquet(path)
    files.write_json(spark, files.join(path, LAYOUT_FILE), asdict(layout))
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(path)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin, assigning items longest first to the fullest bin that still fits them."""
    bins: list[list[int]] = []
    open_bins = _BinCapacityTree(capacity)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_idx, remaining = open_bins.take_tightest(lengths[item]) or (
            len(bins),
            capacity,
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item)
        open_bins.put(bin_idx, remaining - lengths[item])
    return bins


class _BinCapacityTree:
    """Segment tree with one leaf per remaining capacity. Each node stores the largest for any bin in its subtree.

    Lookups and updates are O(log capacity), regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def take_tightest(self, item_length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``item_length`` and return its index and remaining capacity, or None."""
        if self._most[1] < item_length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most[2 * node] < item_length)
        remaining = node - self._first_leaf
        bin_idx = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_idx, remaining

    def put(self, bin_idx: int, remaining: int) -> None:
        if remaining:
            self._bins[remaining].append(bin_idx)
            self._refresh(remaining)

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._most[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _with_copy_numbers(texts: DataFrame, n_pools: int) -> DataFrame:
    """Add ``copy``, a salt that numbers the duplicate rows of hot keys (more rows than a pool) and is null otherwise.

    These rows are aggregated to counts and then exploded in pool-sized chunks, so no single task processes them all.
    """
    pool_rows = max(texts.count() // n_pools, 1)
    key_counts = texts.groupBy(F.col("doc_id").alias("busy")).count()
    hot_keys = Lookup.measure(
        key_counts.filter(F.col("count") > pool_rows).select("busy"), ["busy"]
    )
    if hot_keys.table.isEmpty():
        return texts.withColumn("copy", F.lit(None).cast("bigint"))
    is_hot_key = F.col("doc_id").eqNullSafe(F.col("busy"))
    first_copy = F.col("first")
    last_copy = F.col("count") - 1
    duplicate_counts = (
        texts.join(hot_keys.hinted(), is_hot_key, "semi")
        .groupBy("doc_id", "text")
        .count()
    )
    salted = (
        duplicate_counts.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_copy, F.lit(pool_rows)))
        )
        .repartition(
            get_shuffle_partitions(texts.sparkSession), "doc_id", "text", "first"
        )
        .select(
            "doc_id",
            "text",
            F.explode(
                F.sequence(first_copy, F.least(first_copy + pool_rows - 1, last_copy))
            ).alias("copy"),
        )
    )
    return texts.join(hot_keys.hinted(), is_hot_key, "anti").unionByName(
        salted, allowMissingColumns=True
    )


def _pack_pools(
    layout: SequenceLayout, most_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pool in iter_key_groups(batches, "pool"):
        n_sequences = 0
        for chunk in _iter_pool_chunks(pool, most_bytes):
            sequences = _pack_chunk(layout, chunk, n_sequences)
            n_sequences += len(sequences)
            yield sequences


def _iter_pool_chunks(
    pool: Iterable[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a pool as one batch, or in several chunks if duplicate rows have made it too large to hold in memory."""
    buffer, buffered_bytes = [], 0
    for batch_slice in (
        batch_slice for batch in pool for batch_slice in iter_slices(batch)
    ):
        if buffered_bytes > most_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch_slice)
        buffered_bytes += batch_slice["ids"].nbytes
    yield pa.concat_batches(buffer)


def _pack_chunk(
    layout: SequenceLayout, pieces: pa.RecordBatch, first_sequence: int
) -> pa.RecordBatch:
    data, byte_offsets = flatten_bytes(pieces["ids"])
    ids = data.view(layout.dtype)
    offsets = (byte_offsets // ids.itemsize).tolist()
    lengths = np.diff(offsets).tolist()
    bins = best_fit_decreasing(lengths, layout.length)

    input_ids = np.full((len(bins), layout.length), layout.end_id, layout.dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(layout.length).astype(layout.dtype)
    cu_seqlens = [
        lengths_to_offsets([lengths[item] for item in items]).tolist() for items in bins
    ]
    for row, (items, boundaries) in enumerate(zip(bins, cu_seqlens, strict=True)):
        for item, start, end in zip(
            items, boundaries[:-1], boundaries[1:], strict=True
        ):
            input_ids[row, start:end] = ids[offsets[item] : offsets[item + 1]]
            position_ids[row, start:end] = positions[: end - start]

    piece_order = np.concatenate(bins)
    segment_offsets = lengths_to_offsets([len(items) for items in bins])
    row_offsets = np.arange(len(bins) + 1) * layout.length
    return pa.record_batch(
        {
            "pool": pa.repeat(pieces["pool"][0], len(bins)),
            "sequence": first_sequence + np.arange(len(bins)),
            "n_tokens": pa.array(
                [boundaries[-1] for boundaries in cu_seqlens], pa.int32()
            ),
            "doc_ids": offsets_to_list_array(
                pieces["doc_id"].take(piece_order), segment_offsets
            ),
            "pieces": offsets_to_list_array(
                pieces["piece"].take(piece_order), segment_offsets
            ),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "input_ids": to_binary_array(input_ids.ravel(), row_offsets),
            "position_ids": to_binary_array(position_ids.ravel(), row_offsets),
        }
    )
