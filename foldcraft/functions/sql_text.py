"""Building blocks for expressions over hundreds of columns.

Each ``Column`` operation is a call into the JVM, which adds up to seconds on a wide table. Wide expressions are
therefore put together as SQL text and handed over in one call.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

_FLOAT_TYPES = (FloatType, DoubleType)


def quoted(name: str) -> str:
    """A column name that is safe inside SQL text, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """A double literal that reads back to exactly ``value``."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """A string literal. It is spelled in hexadecimal, out of reach of escapes and variable substitution."""
    return f"string(X'{value.encode().hex()}')"


def present(name: str) -> str:
    """A number column as a double, with NaN turned into null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def fill_missing_sql(name: str, fill: float) -> str:
    """A number column as a double, with ``fill`` in place of null and NaN."""
    return f"coalesce({present(name)}, {number(fill)})"


def is_missing(field: StructField) -> str:
    """True where a value is null or NaN, or is an array of floats that holds either."""
    name, kind = quoted(field.name), field.dataType
    if isinstance(kind, _FLOAT_TYPES):
        return f"({present(field.name)} IS NULL)"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, _FLOAT_TYPES):
        # array_contains gives null, not false, when the array is null or holds a null.
        return f"coalesce(array_contains({name}, {kind.elementType.simpleString()}('NaN')), true)"
    return f"({name} IS NULL)"


def join_balanced(operator: str, terms: Sequence[str], empty: str) -> str:
    """Join terms by an associative operator as a balanced tree, which stays shallow for any number of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else empty
    half = len(terms) // 2
    return f"({join_balanced(operator, terms[:half], empty)} {operator} {join_balanced(operator, terms[half:], empty)})"


def count_true(conditions: Sequence[str]) -> str:
    """How many of the conditions, none of which may be null, hold. This compiles to less code than their sum."""
    return f"size(array_remove(array({', '.join(['false', *conditions])}), false))"


def weighted_sum(terms: Iterable[str], weights: Iterable[float]) -> str:
    """The dot product of expressions with constant weights. Terms of weight zero are not read."""
    products = [
        f"{term} * {number(weight)}"
        for term, weight in zip(terms, weights, strict=True)
        if weight
    ]
    return join_balanced("+", products, number(0))


def array_from_sql(terms: Iterable[str]) -> Column:
    """An array column of SQL expressions."""
    return F.expr(f"array({', '.join(terms)})")


def column_array(names: Iterable[str]) -> Column:
    """An array column of the named columns, in the given order."""
    return array_from_sql(map(quoted, names))


def double_array(names: Iterable[str]) -> Column:
    """The named number columns as one array of doubles, in the given order."""
    return array_from_sql(f"double({quoted(name)})" for name in names).cast(
        "array<double>"
    )
