"""Many-to-one joins that tolerate skewed join keys.

Adaptive query execution does not split a skewed join whose other side is an aggregate on the join key, as is the case
for codebooks, target means and win ratios. The lookup table's size is therefore estimated up front: a small table is
broadcast, and a large one uses a shuffle join with the most skewed keys salted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, MapType, StringType, StructField

from foldcraft.functions import sql_text
from foldcraft.runtime import checkpoint_to_shared_dir, get_shuffle_partitions

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 100_000

_ROW_OVERHEAD_BYTES = 32
_MAP_OVERHEAD_BYTES = 48
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A table with at most one row per join key, and whether it is small enough to broadcast.

    Columns must be numeric, strings or maps of numbers. Join keys must be integers or strings.
    """

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool
    outputs: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint ``table`` and estimate its size to decide whether to broadcast it."""
        table = checkpoint_to_shared_dir(table)
        row_bytes = sql_text.join_balanced(
            "+",
            [f"{_ROW_OVERHEAD_BYTES}L", *map(_size_in_bytes_sql, table.schema)],
            "0",
        )
        total_bytes = table.selectExpr(f"sum({row_bytes})").first()[0]
        return cls(table, tuple(keys), (total_bytes or 0) <= BROADCAST_BYTES)

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small. Intended for joins without key skew."""
        return F.broadcast(self.table) if self.is_small else self.table

    def renamed(self, mapping: Mapping[str, str]) -> Lookup:
        """Return a copy with renamed columns, so that one table can be joined to several columns."""
        keys = tuple(mapping.get(key, key) for key in self.keys)
        return replace(
            self, table=self.table.withColumnsRenamed(dict(mapping)), keys=keys
        )

    def giving(self, outputs: Mapping[str, Column]) -> Lookup:
        """Return a copy that adds ``outputs`` instead of the table's own columns, keeping later joins narrow."""
        return replace(self, outputs=outputs)


def join_lookups(rows: DataFrame, lookups: Sequence[Lookup], row_key: str) -> DataFrame:
    """Left-join each lookup on its keys with null-safe equality. ``row_key`` is hashed to salt skewed keys."""
    joined_df = rows
    for lookup in lookups:
        if lookup.is_small:
            joined_df = _null_safe_left_join(
                joined_df, F.broadcast(lookup.table), lookup.keys
            )
        else:
            joined_df = _salted_join(
                joined_df, lookup, _find_skewed_keys(rows, lookup.keys), row_key
            )
        if lookup.outputs:
            joined_df = joined_df.withColumns(dict(lookup.outputs)).drop(
                *set(lookup.table.columns) - set(lookup.keys)
            )
    return joined_df


def _size_in_bytes_sql(column: StructField) -> str:
    """Return a SQL expression that estimates the size of one value in bytes."""
    name = sql_text.quoted(column.name)
    if isinstance(column.dataType, StringType):
        return f"({_FIELD_BYTES} + coalesce(octet_length({name}), 0))"
    if isinstance(column.dataType, MapType):
        return (
            f"({_MAP_OVERHEAD_BYTES} + {2 * _FIELD_BYTES} * greatest(size({name}), 0))"
        )
    return str(_FIELD_BYTES)


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    right_aliases = {key: f"_other_{position}" for position, key in enumerate(keys)}
    conditions = [
        F.col(sql_text.quoted(key)).eqNullSafe(F.col(alias))
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, "left").drop(
        *right_aliases.values()
    )


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_key_hash``. Integers are cast to bigint first, as equal values of different widths hash differently."""
    integral_columns = {
        column.name for column in df.schema if isinstance(column.dataType, IntegralType)
    }
    key_exprs = [
        (
            f"bigint({sql_text.quoted(key)})"
            if key in integral_columns
            else sql_text.quoted(key)
        )
        for key in keys
    ]
    return df.withColumn("_key_hash", F.xxhash64(*map(F.expr, key_exprs)))


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each skewed key and the number of salts it needs.

    The number of keys larger than an average partition cannot exceed the shuffle partition count, which bounds the
    result. All other keys are joined unsalted.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    counts_df = _with_key_hash(rows, keys).groupBy("_key_hash").count()
    skewed_df = (
        counts_df.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(n_partitions)
    )
    n_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(4 * n_partitions))
    return checkpoint_to_shared_dir(
        skewed_df.select("_key_hash", n_salts.alias("_salts"))
    )


def _salted_join(
    rows: DataFrame, lookup: Lookup, skewed_keys_df: DataFrame, row_key: str
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            _with_key_hash(df, lookup.keys)
            .join(F.broadcast(skewed_keys_df), "_key_hash", "left")
            .drop("_key_hash")
        )

    n_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(row_key), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    salted_df = with_salt_count(rows).withColumn("_salt", row_salt).drop("_salts")
    replicated_df = (
        with_salt_count(lookup.table).withColumn("_salt", all_salts).drop("_salts")
    )
    return _null_safe_left_join(
        salted_df, replicated_df.hint("merge"), [*lookup.keys, "_salt"]
    ).drop("_salt")
