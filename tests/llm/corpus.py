"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b \x1c c d  e\u0085f",
    "😀 Ünïcödé İß 日本語のテキスト ٣٤ é\n\n",
    "it's 'll ''s I'LL we've\n'd x'",
    "x" * 30_000,
    " ".join(f"w{i % 7001}" for i in range(30_000)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko ri tu men sal po ne vi dor"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(
    spark, texts: Sequence[str | None], ids: Sequence[int | None] | None = None
) -> DataFrame:
    return create_small_df(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names likely to cause collisions or quoting bugs in any operator."""
    return df.withColumns(
        {name: F.lit("mine") for name in ("_fields", "a.b", "col", "count", *names)}
    )
