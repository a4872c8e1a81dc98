"""End-to-end tests for the corpus pipeline. The documents and the credential in this file are synthetic."""

import hashlib

import pandas as pd
import pytest

import corpus_pipeline
from foldcraft.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import to_sorted_pandas

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, output_dir, texts, labels):
    languages = ("en", "en", "de", None)
    sources = ("web", "web", None)
    records = [
        (i, text, languages[i % 4], sources[i % 3], len(text) if text else None)
        for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, records + records[:1], SCHEMA),
        "row",
        "topic",
        "n_tokens",
        "rate",
        "ids",
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return docs.columns


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    high_quality = [
        generate_text(seed, 150) + " password=madeUp4Test" * (seed % 2)
        for seed in range(60)
    ]
    low_quality = [
        generate_text(seed, 150).replace(" ", " ## ") for seed in range(100, 120)
    ]
    duplicates = [high_quality[3], high_quality[4] + " appended"]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 80, 2)]
    columns = write_tables(
        spark,
        tmp_path,
        high_quality + low_quality + duplicates + EDGE_CASE_TEXTS,
        labels,
    )

    result = to_sorted_pandas(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
    )
    *stages, _ = (
        pd.read_parquet(tmp_path / "out" / name).sort_values("doc_id")
        for name, _ in corpus_pipeline.STAGES
    )
    filtered, deduplicated, redacted, mixed = stages
    assert all(
        list(stage.columns) == columns and set(stage.topic) == {"mine"}
        for stage in stages
    )
    assert list(filtered.doc_id) == [0, *range(60), 80, 81]
    assert list(deduplicated.doc_id) == list(range(60))
    assert list(redacted.text) == [
        text.replace("madeUp4Test", "[SECRET]") for text in high_quality
    ]
    assert list(redacted.n_chars) == list(redacted.text.str.len())
    assert set(mixed.text) < set(redacted.text) and len(mixed) == pytest.approx(
        30, abs=12
    )
    assert list(result.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in mixed.text
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
