"""Expressions for parsing codes, keys and paths from string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldcraft.functions import sql_text

# Anchor with \z because $ also matches before a trailing newline.
_MATCHUP_ID_PATTERN = r"\A_*+([0-9]{1,4})_++([0-9]{1,18})_++([0-9]{1,18})_*+\z"
_RANK_CODE_PATTERN = r"\A *+[A-Za-z]([0-9]{2})[A-Za-z]? *+\z"


def to_code_points(text: Column, width: int = 4, pad: str = "@") -> list[Column]:
    """Return the Unicode code points of a short string, left-padded or truncated to ``width``. Null is all padding."""
    padded = F.lpad(F.coalesce(text, F.lit("")), width, pad)
    return [F.ascii(F.substring(padded, position + 1, 1)) for position in range(width)]


def parse_matchup_id(matchup_id: Column) -> dict[str, Column]:
    """Parse an id like ``2016_104_117`` into ``season``, ``team1`` and ``team2``, all null if it is malformed.

    Extra underscores and leading zeros are accepted; spaces, signs and non-ASCII digits are not.
    """
    field_types = {"season": "int", "team1": "bigint", "team2": "bigint"}
    return {
        name: F.regexp_extract(matchup_id, _MATCHUP_ID_PATTERN, group).try_cast(
            data_type
        )
        for group, (name, data_type) in enumerate(field_types.items(), start=1)
    }


def tournament_rank(rank_code: Column) -> Column:
    """Extract the rank from a code like ``N01`` or ``W12b``; null if malformed. Surrounding spaces are ignored."""
    return F.regexp_extract(rank_code, _RANK_CODE_PATTERN, 1).try_cast("int")


def index_of(value: Column, options: Sequence[str]) -> Column:
    """Return the 0-based index of ``value`` in a short list of distinct strings, or null if not found."""
    entries = ", ".join(
        f"{sql_text.text(option)}, {index}" for index, option in enumerate(options)
    )
    return F.expr(f"map({entries})").cast("map<string, int>")[value]


def join_path(first: Column, *rest: Column) -> Column:
    """Join path segments with slashes. Return null if any segment is null."""
    return F.concat(
        first, *(part for segment in rest for part in (F.lit("/"), segment))
    )


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)
