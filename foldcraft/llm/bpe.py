"""BPE encoding and decoding of DataFrames. The vocabulary is serialized with the tasks, so no shuffle is needed.

Token ids are an ``array<int>``, or a single binary value when ``packed`` is a NumPy dtype such as ``"<u4"``. Packed ids
are much cheaper for Spark to transfer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcraft.llm.batches import (
    to_binary_array,
    flatten_bytes,
    offsets_to_list_array,
    lengths_to_offsets,
    with_arrow_columns,
)
from foldcraft.llm.byte_pairs import BytePairVocabulary
from foldcraft.llm.columns import named, sanitize_text


def encode(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    text_col: str = "text",
    packed: str | None = None,
) -> DataFrame:
    """Tokenize the text and add ``n_tokens`` and ``ids``, overwriting any existing columns with those names.

    Null and empty texts produce no tokens, and text is never truncated. Merges of equal rank are applied leftmost
    first. Duplicate rows get identical ids, and empty input produces empty output.
    """

    def kernel(texts: pa.Array) -> list:
        return _build_token_id_columns(*vocabulary.encode(texts), packed)

    return with_arrow_columns(
        docs, sanitize_text(text_col), kernel, _token_id_schema(packed)
    )


def decode(
    df: DataFrame,
    vocabulary: BytePairVocabulary,
    ids_col: str = "ids",
    packed: str | None = None,
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column.

    A null list decodes to an empty string. Null and unknown ids are skipped. Incomplete UTF-8 sequences become U+FFFD.
    """

    def kernel(batch: pa.Array) -> list:
        if packed:
            data, offsets = flatten_bytes(batch)
            return [
                vocabulary.decode(
                    data.view(packed), offsets // np.dtype(packed).itemsize
                )
            ]
        offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        return [vocabulary.decode(batch.flatten().fill_null(-1).to_numpy(), offsets)]

    return with_arrow_columns(df, named(ids_col), kernel, "decoded string")


def encode_and_decode(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    text_col: str = "text",
    packed: str | None = None,
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single UDF, for verifying that the round trip is lossless."""

    def kernel(texts: pa.Array) -> list:
        ids, offsets = vocabulary.encode(texts)
        return [
            *_build_token_id_columns(ids, offsets, packed),
            vocabulary.decode(ids, offsets),
        ]

    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        kernel,
        f"{_token_id_schema(packed)}, decoded string",
    )


def _token_id_schema(packed: str | None) -> str:
    return f"n_tokens bigint, ids {'binary' if packed else 'array<int>'}"


def _build_token_id_columns(
    ids: np.ndarray, offsets: np.ndarray, packed: str | None
) -> list:
    return [
        np.diff(offsets),
        (
            to_binary_array(ids.astype(packed), offsets)
            if packed
            else offsets_to_list_array(ids, offsets)
        ),
    ]
