"""Quality filtering: a fixed base filter on length and repetition, then a decision list learned from labelled documents.

All checks are row-level Spark expressions, so filtering a corpus takes a single scan with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.columns import bind_once, named, sanitize_text, with_struct_fields
from foldcraft.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full text. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by word trigrams that occur more than once.
    """
    return with_struct_fields(
        docs, _compute_statistics(sanitize_text(text)), STATISTICS
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_labelled_rows: int = 20_000,
) -> DecisionList:
    """Learn rules that reject documents whose ``label`` is 0, from the labelled documents that pass the base filter.

    At most ``max_labelled_rows`` labels are used, sampled by a hash of their key. They are broadcast to avoid shuffling
    the texts. Null keys and labels are ignored, and a key with several labels uses the minimum. If there are no
    examples with label 0, the decision list is empty and rejects nothing.
    """
    valid_labels = labels.select(
        named(key).alias("key"), named(label).cast("int").alias("label")
    ).dropna()
    min_labels = valid_labels.groupBy("key").agg(F.min("label").alias("label"))
    sample = min_labels.orderBy(F.xxhash64("key"), "key").limit(max_labelled_rows)
    texts = docs.select(
        named(key).alias("key"), sanitize_text(text).alias("text")
    ).join(F.broadcast(sample), "key")
    # The explode blocks predicate pushdown, which would otherwise recompute the statistics in the filter.
    examples = texts.select(
        "key",
        "label",
        F.explode(F.array(_compute_statistics(F.col("text")))).alias("counts"),
    )
    stats = F.col("counts")
    training_df = examples.filter(~_fails_base_filter(stats))
    return learn_decision_list(
        training_df, _build_features(stats), F.col("label") == 0, F.col("key")
    )


def with_verdicts(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Add the statistics, ``base_failed``, ``kept`` and ``rejected_by``, the learned rule that rejected a document.

    ``base_failed`` is true for documents with fewer than ``MIN_WORDS`` words, including null and empty text, or more
    than ``MAX_REPEAT_PERCENT`` percent repeated words. These are rejected without evaluating the learned rules. Texts
    are never truncated, duplicate rows get identical results, and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    stats = F.struct(*STATISTICS)
    base_failed = _fails_base_filter(stats)
    matched_rule = F.when(~base_failed, rules.first_match(_build_features(stats)))
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rejected_by": matched_rule,
    }
    return with_statistics(docs, text).withColumns(result_cols)


def filter_by_quality(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Return the documents that :func:`with_verdicts` marks as ``kept``, with only the input columns."""

    def passes_filters(stats: Column) -> Column:
        return (
            ~_fails_base_filter(stats)
            & rules.first_match(_build_features(stats)).isNull()
        )

    return docs.filter(
        bind_once(_compute_statistics(sanitize_text(text)), passes_filters)
    )


def _fails_base_filter(stats: Column) -> Column:
    return (stats.n_words < MIN_WORDS) | (
        100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words
    )


def _build_features(stats: Column) -> dict[str, Column]:
    return {
        "symbols_per_word": F.try_divide(stats.n_symbols, stats.n_words),
        "repeated_word_share": F.try_divide(stats.n_repeat_words, stats.n_words),
        "repeated_line_share": F.try_divide(stats.n_dup_lines, stats.n_lines),
        "mean_word_length": F.try_divide(stats.word_chars, stats.n_words),
        "words_per_line": F.try_divide(stats.n_words, stats.n_lines),
        "n_words": stats.n_words,
    }


def _compute_statistics(text: Column) -> Column:
    def build_stats(text: Column, words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(
                F.size(words) > _WINDOW_WORDS, _words_in_repeated_windows(words)
            ).otherwise(0),
            F.size(lines),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, counts, strict=True)
            )
        )

    def split_and_count(text: Column) -> Column:
        # Splitting on a single literal character bypasses the regex engine.
        words = F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        )
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
        return bind_once(
            words,
            lambda words: bind_once(
                lines, lambda lines: build_stats(text, words, lines)
            ),
        )

    return bind_once(text, split_and_count)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated word n-grams.

    N-grams are prefiltered by hash, which sorts much faster than text. The remaining candidates are compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    packed_hashes = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = F.transform(
        _filter_duplicate_entries(
            packed_hashes, lambda packed: F.shiftright(packed, 32)
        ),
        resolve_ngram,
    )
    repeated_starts = _filter_duplicate_entries(
        candidates, lambda entry: entry.window
    ).start
    covered_positions = F.transform(
        repeated_starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by key so that duplicates are adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(F.sort_array(entries), keep_duplicates)
