"""Count, fill and reject missing values. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.functions import sql_text
from foldcraft.operators.frames import aggregate_columns, with_expressions


class MissingValuesError(ValueError):
    """Raised when a table that must be complete contains missing values."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Missing values in columns: {', '.join(columns)}")
        self.columns = list(columns)


def count_missing_values(df: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Return ``column_name`` and ``n_missing`` for every column not in ``ignore``, using a single scan."""
    count_exprs = {
        name: f"count(if({predicate}, 1, NULL))"
        for name, predicate in _missing_predicates(df, ignore).items()
    }
    return aggregate_columns(df, count_exprs, "n_missing")


def find_columns_with_missing(df: DataFrame, ignore: Collection[str] = ()) -> list[str]:
    """Return the columns that contain missing values, in schema order."""
    counts = dict(count_missing_values(df, ignore).collect())
    return [name for name in df.columns if counts.get(name)]


def max_missing_per_row(df: DataFrame, ignore: Collection[str] = ()) -> Column:
    """Return an aggregate for the maximum missing-value count per row. It is cheap enough to observe during a write."""
    return F.expr(
        f"coalesce(max({sql_text.count_true(list(_missing_predicates(df, ignore).values()))}), 0)"
    )


def require_no_missing(df: DataFrame, ignore: Collection[str] = ()) -> None:
    """Raise :class:`MissingValuesError` listing any columns not in ``ignore`` that contain missing values."""
    if df.select(max_missing_per_row(df, ignore)).first()[0]:
        raise MissingValuesError(find_columns_with_missing(df, ignore))


def fill_missing_numeric(
    df: DataFrame, columns: Sequence[str], fill: float
) -> DataFrame:
    """Replace null and NaN with ``fill``. The columns are cast to double."""
    return with_expressions(
        df, {name: sql_text.fill_missing_sql(name, fill) for name in columns}
    )


def fill_missing_strings(df: DataFrame, columns: Sequence[str], fill: str) -> DataFrame:
    """Replace nulls in string columns with ``fill``."""
    return df.fillna(fill, [sql_text.quoted(name) for name in columns])


def _missing_predicates(df: DataFrame, ignore: Collection[str]) -> dict[str, str]:
    return {
        field.name: sql_text.is_missing(field)
        for field in df.schema
        if field.name not in ignore
    }
