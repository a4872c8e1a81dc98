"""Helpers for reading corpus tables and locating vocabulary files.

The jobs require ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality as 0 or 1) and ``embeddings``
(vec_id, embedding). Additional columns are allowed.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from foldcraft.sources import files
from foldcraft.sources.tables import table_path

_SMALL_TABLE_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it is small and has too few files to use every core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < cores
        and files.get_size_bytes(spark, table_path(data_dir, "documents"))
        < _SMALL_TABLE_BYTES
    ):
        return docs.repartition(cores, "doc_id")
    return docs


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return Path(folder, name)
