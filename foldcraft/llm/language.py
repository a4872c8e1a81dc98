"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash functions and are stored
bit-sliced, with one bit per language in each slot, so a few probes give the bitmask of all languages that contain an
n-gram. The predicted language is the one with the most hits after correcting for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.llm.batches import (
    flatten_bytes,
    ranges,
    offsets_to_row_indices,
    splitmix64,
    iter_slices,
    with_arrow_columns,
)
from foldcraft.llm.columns import named, sanitize_text
from foldcraft.llm.text import LETTER, byte_classes, character_classes
from foldcraft.runtime import checkpoint_to_shared_dir, collect_bounded, create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_SIZES = (3, 4)
_N_PROBES = 3


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by training text size, descending.

    Bit ``i`` of ``masks[p]`` belongs to language ``8 * p + i``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    classes: np.ndarray

    def identify(self, texts: pa.Array) -> list:
        """Return each text's predicted language and the estimated fraction of its n-grams in that language's filter."""
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        ngram_counts = np.zeros((len(texts), 1))
        mask_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        for ngrams, offsets in _extract_ngrams(texts, self.classes):
            probes = _slots(ngrams, self.masks.shape[1])
            row_offsets = offsets_to_row_indices(offsets) * 256
            ngram_counts[:, 0] += np.diff(offsets)
            for plane_idx, plane in enumerate(self.masks):
                hit_masks = reduce(np.bitwise_and, map(plane.take, probes))
                mask_counts = np.bincount(
                    row_offsets + hit_masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, 8 * plane_idx : 8 * plane_idx + 8] += mask_counts @ mask_bits
        fp_rates = self.false_positive_rates
        scores = (
            hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1) - fp_rates
        ) / np.maximum(1 - fp_rates, 1e-9)
        # The last column is the UNDETERMINED fallback, selected only if there are no letters or no languages.
        scores = np.hstack(
            [
                np.where(ngram_counts > 0, scores.clip(0, 1), -1),
                np.zeros((len(texts), 1)),
            ]
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1)),
            scores.max(axis=1),
        ]


def learn_language_filters(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_share: float = 1e-5,
    min_affinity: float = 0.25,
    slot_bits: int = 19,
) -> LanguageFilters:
    """Build the Bloom filters from the full text of all rows with a language label. Rows are not deduplicated.

    A language's filter includes the n-grams with a relative frequency of at least ``min_share``, which bounds their
    number. N-grams whose relative frequency is below ``min_affinity`` times that in another language are excluded, so
    quotations and mislabelled rows do not pollute the filter with foreign n-grams. Each filter has ``2 ** slot_bits``
    slots. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    spark = docs.sparkSession
    classes = character_classes()
    n_slots = 1 << slot_bits
    labelled = docs.filter(named(language).isNotNull()).select(
        named(language).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, classes), "lang string, gram bigint, n bigint"
    )
    counts = checkpoint_to_shared_dir(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = collect_bounded(
        counts.groupBy("lang").agg(F.sum("n").alias("total")),
        MAX_LANGUAGES,
        "languages",
    )
    languages = tuple(
        row.lang for row in sorted(totals, key=lambda row: (-row.total, row.lang))
    )
    selected_ngrams = (
        counts.join(
            F.broadcast(create_small_df(spark, totals, "lang string, total bigint")),
            "lang",
        )
        .withColumn("share", F.col("n") / F.col("total"))
        .filter(F.col("share") >= min_share)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_affinity * F.col("top_share"))
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        bits[np.concatenate(_slots(ngrams["gram"].to_numpy(), n_slots))] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = (
        selected_ngrams.select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
    )
    masks = np.zeros(((len(languages) + 7) // 8, n_slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for row in filters.collect():
        lang_idx, bits = languages.index(row.lang), np.unpackbits(
            np.frombuffer(row.bits, np.uint8), count=n_slots
        )
        masks[lang_idx // 8] |= bits << lang_idx % 8
        fp_rates[lang_idx] = bits.mean() ** _N_PROBES
    return LanguageFilters(languages, masks, fp_rates, classes)


def with_language(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, computed only from the row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``filters`` has no languages.
    Ties go to the language with the most training text. Duplicate rows get identical results, and empty input gives
    empty output. Existing columns with the same names are overwritten.
    """
    return with_arrow_columns(
        docs, sanitize_text(text), filters.identify, "lang_pred string, score double"
    )


def _extract_ngrams(
    texts: pa.Array, classes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams and their row offsets for each n-gram size.

    Texts are lowercased and padded with spaces, and each run of non-letters is collapsed to a single space.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    is_letter = byte_classes(data, classes) == LETTER
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    normalized = np.concatenate(
        [np.where(is_letter, data, ord(" "))[keep_mask], np.zeros(4, np.uint8)]
    )
    windows = np.ndarray(offsets[-1], "<u4", normalized, strides=(1,))
    for size in _NGRAM_SIZES:
        n_incomplete = np.minimum(np.diff(offsets), size - 1)
        ngrams = np.delete(
            windows & np.uint32(256**size - 1),
            ranges(offsets[1:] - n_incomplete, n_incomplete),
        )
        yield ngrams, offsets - np.concatenate([[0], n_incomplete.cumsum()])


def _slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Map n-grams to filter slots using multiply-shift hashing, with one odd multiplier per probe."""
    multipliers = splitmix64(np.arange(_N_PROBES)).astype(np.uint32) | np.uint32(1)
    ngrams = ngrams.astype(np.uint32, copy=False)
    return [
        (ngrams * multiplier) >> np.uint32(33 - n_slots.bit_length())
        for multiplier in multipliers
    ]


def _count_ngrams(
    classes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for ngrams, _ in _extract_ngrams(texts, classes):
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    columns = {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": distinct.astype(np.int64),
                        "n": counts,
                    }
                    yield pa.record_batch(columns)
