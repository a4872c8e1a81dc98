"""Row-wise features that need no aggregation across rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from foldcraft.functions import sql_text
from foldcraft.operators.frames import get_numeric_columns, with_expressions


def with_interactions(
    df: DataFrame, columns: Sequence[str], degrees: Sequence[int] = (2, 3)
) -> DataFrame:
    """Add interaction terms of the given ``degrees``, named like ``a_x_b``. A term is null if any factor is missing."""
    products = {
        "_x_".join(factors): " * ".join(map(sql_text.present, factors))
        for degree in degrees
        for factors in combinations(columns, degree)
    }
    return with_expressions(df, products)


def with_zero_and_missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the per-row counts ``n_zeros``, over the numeric ``columns``, and ``n_missing``, over all ``columns``."""
    schema = df.schema
    numeric_columns = set(get_numeric_columns(df))
    is_zero = [
        f"{sql_text.quoted(name)} <=> 0" for name in columns if name in numeric_columns
    ]
    is_missing = [sql_text.is_missing(schema[name]) for name in columns]
    return with_expressions(
        df,
        {
            "n_zeros": sql_text.count_true(is_zero),
            "n_missing": sql_text.count_true(is_missing),
        },
    )
