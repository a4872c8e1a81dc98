"""Schema-driven reshaping: column selection by type, train/test unions, unpivoting and feature vector assembly."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from foldcraft.functions import sql_text

log = logging.getLogger(__name__)

IS_TRAIN = "is_train"


def get_numeric_columns(df: DataFrame, ignore: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in ignore
    ]


def get_string_columns(df: DataFrame, ignore: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in ignore
    ]


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are not in the schema."""
    existing = set(df.columns)
    return df.selectExpr(
        *(sql_text.quoted(name) for name in columns if name in existing)
    )


def split_string_columns(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into its non-string columns and its string columns. Both results include ``keys``."""
    string_columns = get_string_columns(df, ignore=keys)
    if not string_columns:
        log.info("The table has no text columns.")
    return df.drop(*string_columns), select_existing(df, [*keys, *string_columns])


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append many columns, each given as a SQL expression, in one projection."""
    columns = {name: sql_text.quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expr} AS {sql_text.quoted(name)}" for name, expr in columns.items())
    )


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test with an ``is_train`` flag so they are encoded consistently. Missing columns are null."""
    flagged_train = train.select(F.lit(True).alias(IS_TRAIN), "*")
    flagged_test = test.select(F.lit(False).alias(IS_TRAIN), "*")
    return flagged_train.unionByName(flagged_test, allowMissingColumns=True)


def split_train_test(combined_df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Reverse :func:`union_train_test`, dropping the all-null label column from the test set."""
    is_train = F.col(IS_TRAIN)
    return combined_df.filter(is_train).drop(IS_TRAIN), combined_df.filter(
        ~is_train
    ).drop(IS_TRAIN, label)


def feature_names(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the column names not in ``exclude``, sorted so that a model does not depend on column order."""
    return sorted(set(df.columns) - set(exclude))


def assemble_features(
    df: DataFrame, names: Sequence[str], output: str = "features"
) -> DataFrame:
    """Replace the named columns with one array of doubles, in the given order."""
    feature_columns = set(names)
    passthrough_columns = [
        sql_text.quoted(name) for name in df.columns if name not in feature_columns
    ]
    return df.select(*passthrough_columns, sql_text.double_array(names).alias(output))


def melt(df: DataFrame, values: Column, *id_columns: str | Column) -> DataFrame:
    """Explode the ``values`` array into one row per element, with ``id_columns``, ``position`` and ``value``."""
    return df.select(*id_columns, F.posexplode(values).alias("position", "value"))


def column_name_at_position(names: Sequence[str]) -> Column:
    """Map the ``position`` of a melted row to its original column name."""
    return sql_text.array_from_sql(map(sql_text.text, names)).cast("array<string>")[
        F.col("position")
    ]


def aggregate_columns(
    df: DataFrame, aggregates: Mapping[str, str], output: str
) -> DataFrame:
    """Return one row per ``column_name`` with the result of its SQL aggregate expression.

    All aggregates share one scan, and only their results are melted, never the input rows.
    """
    results = df.select(sql_text.array_from_sql(aggregates.values()).alias("results"))
    melted = melt(results, F.col("results"))
    return melted.select(
        column_name_at_position(list(aggregates)).alias("column_name"),
        F.col("value").alias(output),
    )
