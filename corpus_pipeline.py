"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the input
schema. Intermediate results are written to Parquet, so losing an executor never recomputes an earlier stage.

Every stage processes text of any length without truncation and returns an empty DataFrame for empty input. Extra
columns, regardless of name, pass through all but the last stage unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.llm import jaccard, jobs, mixing, quality, secret_scan
from foldcraft.llm.tables import read_corpus_table, read_documents
from foldcraft.runtime import new_run_dir, start_session
from foldcraft.sources import files


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality gate or a rule learned from the ``labels`` table.

    Null and empty texts fail the gate. Nulls in other columns are ignored. Duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(
        docs,
        quality.learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Duplicate rows collapse to one. Rows with null text, no words or a null id are not grouped and are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``. No documents are dropped.

    Rows without secrets, including those with null or empty text, are unchanged. Duplicates are redacted identically.
    """
    return secret_scan.redact_secrets(
        docs, jobs.build_secret_scanner(), length="n_chars"
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic.

    A null source or language is a separate category. Null and empty texts have zero tokens and a null topic. Sampling
    is deterministic by id, so duplicate rows are kept or dropped together.
    """
    annotated_df = mixing.with_words_and_topic(
        docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    )
    annotated_df = annotated_df.drop("text")
    return mixing.sample(
        annotated_df, mixing.fit_mixture(annotated_df, jobs.MIXTURE_TARGETS)
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text.

    Null text is encoded as an empty string. Each input row yields one output row, including duplicates and null ids.
    """
    return jobs.encode_with_digests(docs, jobs.load_default_vocabulary())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_targets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes to a subdirectory named after it under ``output_dir``, which defaults to a new shared directory.
    The write fails if that subdirectory already exists.
    """
    output_dir = output_dir or new_run_dir(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = files.join(output_dir, name)
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the documents and their labels"
    )
    parser.add_argument(
        "--output-dir", required=True, help="where the stages' results are written"
    )
    options = parser.parse_args()
    run(
        start_session("foldcraft corpus pipeline"), options.data_dir, options.output_dir
    )
