"""Helpers for running NumPy kernels over Arrow batches with bounded memory.

Ragged data is stored as a flat values array plus ``offsets``, which holds each row's start and the last row's end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldcraft.llm.columns import with_struct_fields
from foldcraft.runtime import get_shuffle_partitions

# A kernel uses up to 25 times its slice size in memory, and each executor runs one kernel per core.
SLICE_BYTES = 2 << 20


def iter_slices(
    values: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch into slices of at most ``SLICE_BYTES``. An oversized row is yielded intact as its own slice."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        mid = len(values) // 2
        yield from iter_slices(values[:mid])
        yield from iter_slices(values[mid:])
    elif len(values):
        yield values


def with_arrow_columns(
    df: DataFrame, source: Column, kernel: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to slices of ``source``.

    Only ``source`` is sent to Python; all other columns stay in the JVM.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                arrays = [
                    _to_arrow(values, field.type)
                    for values, field in zip(kernel(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a downstream filter and run the kernel twice.
    return with_struct_fields(
        df,
        F.arrow_udf(compute, struct_type).asNondeterministic()(source),
        struct_type.names,
    )


def repartition_round_robin(
    df: DataFrame, group_id: Column, n_groups: int
) -> DataFrame:
    """Assign equal-sized groups to shuffle partitions round-robin by 0-based id. Hash partitioning would cause skew."""
    n_partitions = min(n_groups, get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(n_partitions, (group_id % n_partitions).cast("int"))


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a sorted partition by its integer key columns, yielding an iterator of batches per group."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one entry per row, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def offsets_to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 hash to 64-bit integers."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def _to_arrow(values: pa.Array | Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
