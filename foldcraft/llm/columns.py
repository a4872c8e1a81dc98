"""Column expressions shared by the corpus operators. All use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.functions.sql_text import quoted


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "_fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced inside the lambda of a higher-order function is otherwise re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)
