"""Categorical encoding of string columns: ordinal codes by first appearance, and one-hot indicators."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.functions import sql_text
from foldcraft.functions.arrays import one_hot_encode
from foldcraft.functions.text import index_of
from foldcraft.operators.frames import IS_TRAIN, melt, column_name_at_position
from foldcraft.operators.lookup import Lookup, join_lookups
from foldcraft.operators.ordering import with_row_index
from foldcraft.runtime import checkpoint_to_shared_dir, collect_bounded

# Columns with at most this many levels are encoded with an inline expression; higher-cardinality columns use a join.
INLINE_LEVELS = 128

MAX_INDICATORS = 100_000


def build_codebook(
    df: DataFrame, columns: Sequence[str], order: str, source: Column | None = None
) -> DataFrame:
    """Return ``column_name``, ``category``, ``code`` and ``n_rows`` for every non-null level of the string columns.

    Codes start at 0 and follow order of first appearance. Rows are ordered by ``source``, the index of their source
    table, and then by the ``order`` column, which must be unique within a source.
    """
    source = F.lit(0) if source is None else source
    melted = melt(
        df,
        sql_text.column_array(columns),
        source.alias("source"),
        F.col(order).alias("row"),
    )
    # Aggregate in two steps so the full scan uses hash aggregation; min over a struct would force a sort.
    by_source = (
        melted.filter(F.col("value").isNotNull())
        .groupBy("position", "value", "source")
        .agg(F.min("row").alias("row"), F.count("*").alias("n_rows"))
    )
    levels = by_source.groupBy("position", "value").agg(
        F.min("source").alias("source"),
        F.min_by("row", "source").alias("row"),
        F.sum("n_rows").alias("n_rows"),
    )
    return with_row_index(
        levels, ["source", "row"], by=["position"], output="code"
    ).select(
        column_name_at_position(columns).alias("column_name"),
        F.col("value").alias("category"),
        F.col("code").cast("int"),
        "n_rows",
    )


def first_appearance_codes(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the codebook for a train/test union in source file order: training rows first, then by ``id``."""
    return build_codebook(
        combined_df, columns, order="id", source=(~F.col(IS_TRAIN)).cast("int")
    )


def apply_codebook(
    df: DataFrame,
    codes: DataFrame,
    columns: Sequence[str],
    row_key: str,
    missing_code: int = -1,
) -> DataFrame:
    """Replace string columns with codes from :func:`build_codebook`. Null and unseen levels map to ``missing_code``.

    If a column has too many levels to broadcast, the result is checkpointed so that the table is shuffled only once,
    however often it is read.
    """
    codes = checkpoint_to_shared_dir(codes)
    levels = _collect_low_cardinality_levels(codes, columns)
    join_aliases = {
        name: f"_code_{position}"
        for position, name in enumerate(columns)
        if name not in levels
    }
    lookups = [
        Lookup.measure(
            codes.filter(F.col("column_name") == name)
            .select("category", "code")
            .toDF(name, alias),
            [name],
        )
        for name, alias in join_aliases.items()
    ]
    code_exprs = {
        name: index_of(F.col(sql_text.quoted(name)), categories)
        for name, categories in levels.items()
    }
    code_exprs |= {name: F.col(alias) for name, alias in join_aliases.items()}
    encoded_columns = {
        name: F.coalesce(code, F.lit(missing_code)) for name, code in code_exprs.items()
    }
    result = (
        join_lookups(df, lookups, row_key)
        .withColumns(encoded_columns)
        .drop(*join_aliases.values())
    )
    return (
        result
        if all(lookup.is_small for lookup in lookups)
        else checkpoint_to_shared_dir(result)
    )


def _collect_low_cardinality_levels(
    codes: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the levels, in code order, of each column with at most ``INLINE_LEVELS`` levels."""
    candidates_df = codes.filter(
        F.col("column_name").isin(list(columns)) & (F.col("code") <= INLINE_LEVELS)
    )
    levels = {name: [] for name in columns}
    for row in sorted(candidates_df.collect(), key=lambda row: row.code):
        levels[row.column_name].append(row.category)
    return {
        name: categories
        for name, categories in levels.items()
        if len(categories) <= INLINE_LEVELS
    }


def indicator_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``category``, ``dummy_name`` and ``n_ones`` for each level that gets an indicator.

    One reference level is dropped per column because the others imply it: null if the column contains nulls,
    otherwise its first level in code point order.
    """
    counts = (
        melt(df, sql_text.column_array(columns))
        .groupBy("position", "value")
        .agg(F.count("*").alias("n_ones"))
    )
    # Wrap the value in a struct so that min does not skip null, which sorts before any string.
    reference_levels = counts.groupBy("position").agg(
        F.min(F.struct("value", "n_ones"))["value"].alias("left_out")
    )
    levels = counts.join(F.broadcast(reference_levels), "position").filter(
        ~F.col("value").eqNullSafe(F.col("left_out"))
    )
    named = levels.select(
        column_name_at_position(columns).alias("column_name"),
        F.col("value").alias("category"),
        "n_ones",
    )
    dummy_name = F.concat("column_name", F.lit("_"), "category").alias("dummy_name")
    return named.select("column_name", "category", dummy_name, "n_ones")


@dataclass(frozen=True)
class IndicatorEncoder:
    """One-hot encoder holding the levels to encode for each column. The total level count is the output width."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> IndicatorEncoder:
        """Select levels with :func:`indicator_levels`, raising an error if there are more than ``MAX_INDICATORS``."""
        levels = {name: [] for name in columns}
        for row in collect_bounded(
            indicator_levels(df, columns), MAX_INDICATORS, "indicator columns"
        ):
            levels[row.column_name].append(row.category)
        return cls({name: sorted(categories) for name, categories in levels.items()})

    @property
    def names(self) -> list[str]:
        """The ``column_level`` name of each indicator, in the same order as :meth:`vector`."""
        return [
            f"{name}_{level}"
            for name, categories in self.levels.items()
            for level in categories
        ]

    def vector(self, signed: bool = False) -> Column:
        """Return all indicators as one array: 1 where the row matches the level, otherwise 0 (-1 if ``signed``)."""
        off_value = -1 if signed else 0
        vectors = [
            F.coalesce(
                one_hot_encode(
                    index_of(F.col(sql_text.quoted(name)), categories),
                    len(categories),
                    off_value,
                ),
                F.array_repeat(F.lit(off_value), len(categories)),
            )
            for name, categories in self.levels.items()
        ]
        return F.concat(F.array().cast("array<int>"), *vectors)

    def columns(
        self, signed: bool = False, taken: Collection[str] = ()
    ) -> list[Column]:
        """Return the indicators as named columns.

        Underscores are appended to any name that collides, case-insensitively, with ``taken`` or an earlier indicator.
        """
        used_names = {name.lower() for name in taken}
        columns = []
        for name, level in (
            (name, level)
            for name, categories in self.levels.items()
            for level in categories
        ):
            alias = f"{name}_{level}"
            while alias.lower() in used_names:
                alias += "_"
            used_names.add(alias.lower())
            columns.append(
                F.when(F.col(sql_text.quoted(name)) == level, 1)
                .otherwise(-1 if signed else 0)
                .alias(alias)
            )
        return columns
