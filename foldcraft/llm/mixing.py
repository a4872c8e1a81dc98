"""Resample a corpus to target token shares along several dimensions at once, using iterative proportional fitting.

Spark sums the tokens per cell, a combination of levels such as (source, language, topic). The cell weights are raked
to each dimension's target marginals in turn until convergence, then capped at a maximum rate and used as sampling
rates. Documents are never shuffled: the rates are broadcast, and each document is sampled by a hash of its key.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.batches import offsets_to_row_indices, with_arrow_columns
from foldcraft.llm.columns import named, sanitize_text, uniform, unique_column_name
from foldcraft.llm.text import hash_words, split_words

log = logging.getLogger(__name__)

MAX_CELLS = 500_000

# Cap weights to avoid overflow: the weight of a level with too few tokens for its target grows on every iteration.
_OVERFLOW_LIMIT = 1e100

# Shorter words are mostly stop words, which carry no topic signal.
_MIN_TERM_CHARACTERS = 5
_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to the current shares raised to ``exponent``: 1 keeps them, 0 makes them uniform.

    A level with too few tokens for its share is capped, and the remainder is redistributed over the other levels.
    """

    exponent: float

    def shares(self, max_shares: np.ndarray) -> np.ndarray:
        """Return each level's target share of the mixture, capped at ``max_shares``."""
        weights = np.power(
            max_shares,
            self.exponent,
            out=np.zeros(len(max_shares)),
            where=max_shares > 0,
        )
        capped = max_shares == 0
        while not capped.all():
            shares = np.where(
                capped,
                max_shares,
                weights * (1 - max_shares[capped].sum()) / weights[~capped].sum(),
            )
            if (shares <= max_shares).all():
                return shares
            capped |= shares > max_shares
        return max_shares


Targets = TemperatureTarget | Mapping[object, float]


@dataclass(frozen=True)
class Mixture:
    """Per-cell sampling rates and the maximum absolute error between a marginal share and its target."""

    dimensions: tuple[str, ...]
    rates: DataFrame
    largest_miss: float
    converged: bool


def with_words_and_topic(
    docs: DataFrame, text: str = "text", n_topics: int = 8
) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a coarse ``topic``, for corpora that have neither.

    Terms are hashed into ``n_topics`` buckets. A text's topic is its most frequent bucket, with ties going to the
    lowest, so texts dominated by the same terms share a topic. Texts without terms, including nulls, get a null topic.
    """
    return with_arrow_columns(
        docs,
        sanitize_text(text),
        partial(_compute_word_count_and_topic, n_topics),
        "n_tokens bigint, topic int",
    )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Targets],
    tokens: str = "n_tokens",
    token_share: float = 0.5,
    max_rate: float = 1.0,
    tolerance: float = 1e-7,
    max_iterations: int = 2000,
) -> Mixture:
    """Fit sampling rates so that the expected token shares match ``targets``, which is keyed by column name.

    The mixture contains ``token_share`` times the corpus's tokens. A ``max_rate`` above 1 allows oversampling.

    Null is treated as a regular level. Explicit weights are normalized to sum to 1 over the levels that have tokens,
    and omitted levels get weight 0. Null and negative token counts are treated as 0. If the targets cannot all be met,
    logs a warning and returns the last iteration's rates with ``converged=False``. Raises ``ValueError`` if there are
    more than ``MAX_CELLS`` cells.
    """
    if not targets or token_share <= 0 or max_rate <= 0:
        raise ValueError(
            "A mixture needs targets, and a positive token share and greatest rate."
        )
    level_cols = [named(name).alias(f"level_{i}") for i, name in enumerate(targets)]
    totals = docs.groupBy(*level_cols).agg(
        F.sum(F.greatest(named(tokens), F.lit(0))).cast("double").alias("tokens")
    )
    cells = (
        totals.limit(MAX_CELLS + 1)
        .toArrow()
        .sort_by([(name, "ascending") for name in totals.columns])
    )
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"Expected at most {MAX_CELLS} combinations of {', '.join(targets)}, but there are more."
        )
    sizes = cells["tokens"].to_numpy()
    sizes = sizes / (token_share * sizes.sum() or 1)
    marginals = [
        _compute_target_marginal(cells[i], max_rate * sizes, target)
        for i, target in enumerate(targets.values())
    ]
    rates, max_error = rake(sizes, marginals, max_rate, tolerance, max_iterations)
    if max_error > tolerance:
        log.warning(
            "The targets cannot all be met; a share is still off by %.3g.", max_error
        )
    rates_df = docs.sparkSession.createDataFrame(
        cells.set_column(len(targets), "tokens", pa.array(rates)), totals.schema
    )
    return Mixture(
        tuple(targets),
        rates_df.withColumnRenamed("tokens", "rate"),
        max_error,
        max_error <= tolerance,
    )


def rake(
    sizes: np.ndarray,
    marginals: list[tuple[np.ndarray, np.ndarray]],
    max_rate: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, float]:
    """Fit per-cell sampling rates to the target marginals. Return the rates and the maximum absolute error.

    Each marginal is a pair of (level index per cell, target total per level). A rate is the product of one factor per
    marginal, capped at ``max_rate``; the shortfall of a capped cell is redistributed over the other cells in its levels.
    """

    def sum_by_level(levels: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(levels, np.minimum(weights, max_rate) * sizes, len(target))

    weights, max_error = np.ones(len(sizes)), np.inf
    for _ in range(max_iterations):
        for levels, target in marginals:
            actual = sum_by_level(levels, target)
            factors = np.divide(
                target, actual, out=np.zeros(len(target)), where=actual > 0
            )
            weights = np.minimum(weights * factors[levels], _OVERFLOW_LIMIT)
        max_error = max(
            float(np.abs(sum_by_level(levels, target) - target).max(initial=0))
            for levels, target in marginals
        )
        if max_error <= tolerance:
            break
    return np.minimum(weights, max_rate), max_error


def with_sample_counts(
    docs: DataFrame, mixture: Mixture, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each document's sampling ``rate`` and its number of ``copies``, obtained by stochastic rounding of the rate.

    Rows with the same key, including null, use the same random value. Cells missing from the mixture get rate 0.
    Existing columns with the same names are overwritten, and empty input gives empty output.
    """
    cell_col = unique_column_name(docs, "_cell")
    rates = F.broadcast(mixture.rates.select(F.struct("*").alias(cell_col)))
    join_conditions = [
        named(name).eqNullSafe(F.col(cell_col)[f"level_{i}"])
        for i, name in enumerate(mixture.dimensions)
    ]
    rate = F.coalesce(F.col(cell_col).rate, F.lit(0.0))
    copies = F.ceil(rate - uniform(named(key), F.lit(seed), F.lit("mixture")))
    return (
        docs.join(rates, join_conditions, "left")
        .withColumns({"rate": rate, "copies": copies})
        .drop(cell_col)
    )


def sample(
    docs: DataFrame, mixture: Mixture, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Resample the corpus using the counts from :func:`with_sample_counts`, returning only the input columns."""
    row_col = unique_column_name(docs, "_row")
    required_cols = map(named, dict.fromkeys([key, *mixture.dimensions]))
    with_counts = with_sample_counts(
        docs.select(F.struct("*").alias(row_col), *required_cols), mixture, key, seed
    )
    return with_counts.select(
        row_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select(f"{row_col}.*")


def _compute_target_marginal(
    column: pa.ChunkedArray, max_shares: np.ndarray, targets: Targets
) -> tuple[np.ndarray, np.ndarray]:
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    levels = encoded.indices.to_numpy()
    max_shares = np.bincount(levels, max_shares, len(encoded.dictionary))
    if isinstance(targets, TemperatureTarget):
        return levels, targets.shares(max_shares)
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("Target weights cannot be negative.")
    target_weights = np.array(
        [targets.get(level, 0) for level in encoded.dictionary.to_pylist()]
    ) * (max_shares > 0)
    return levels, target_weights / (target_weights.sum() or 1)


def _compute_word_count_and_topic(n_topics: int, texts: pa.Array) -> list:
    distinct_words, codes, offsets = split_words(texts)
    terms = pc.utf8_lower(pc.ascii_trim(distinct_words, _PUNCTUATION))
    is_term = pc.utf8_length(terms).to_numpy() >= _MIN_TERM_CHARACTERS
    buckets = (hash_words(terms) % np.uint64(n_topics)).astype(np.int64)
    bucket_counts = np.bincount(
        offsets_to_row_indices(offsets) * n_topics + buckets[codes],
        is_term[codes],
        len(texts) * n_topics,
    )
    bucket_counts = bucket_counts.reshape(len(texts), n_topics)
    return [
        np.diff(offsets),
        pa.array(bucket_counts.argmax(axis=1), mask=~bucket_counts.any(axis=1)),
    ]
