import hashlib
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldcraft.llm import bpe, jobs
from foldcraft.llm.byte_pairs import SHORT_WORD_BYTES, BytePairVocabulary
from foldcraft.llm.tables import resolve_vocabulary_path
from foldcraft.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_raw_table, rows

FRAGMENTS = [
    *" '\n\tstrevmld1.é 　😀",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def assert_same_encoding(vocabulary, library_tokenizer, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert vocabulary.decode(ids, offsets).to_pylist() == texts


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_library_for_arbitrary_text(
    vocabulary, library_tokenizer, texts
):
    assert_same_encoding(vocabulary, library_tokenizer, texts)


def test_pretokenization_matches_library_across_unicode_planes(
    vocabulary, library_tokenizer
):
    code_points = [
        cp
        for cp in [*range(0x3100), *range(0x3100, sys.maxunicode, 97)]
        if not 0xD800 <= cp < 0xE000
    ]
    assert_same_encoding(
        vocabulary, library_tokenizer, [f"a  {chr(cp)}'s" for cp in code_points]
    )


def test_scan_and_heap_merges_match_library_around_short_word_threshold(
    vocabulary, library_tokenizer
):
    letters = generate_text(0, 2000).replace(" ", "")
    lengths = [*range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3), 5000]
    texts = [
        (pattern * 5000)[:length]
        for length in lengths
        for pattern in (letters, "=", "ab", " ", "0123")
    ]
    assert_same_encoding(vocabulary, library_tokenizer, texts)


@pytest.mark.parametrize("packed", [None, "<u2"])
def test_edge_case_rows_round_trip(spark, vocabulary, packed):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
        ),
        "ids",
        "decoded",
    )
    actual = bpe.decode(
        bpe.encode(docs, vocabulary, packed=packed), vocabulary, packed=packed
    ).collect()
    assert sorted(row.decoded for row in actual) == sorted(
        text or "" for text in EDGE_CASE_TEXTS * 2
    )
    assert all(
        row.decoded == (row.text or "") and row["a.b"] == "mine" for row in actual
    )
    assert bpe.encode_and_decode(docs.limit(0), vocabulary).collect() == []


def test_handles_invalid_token_ids_and_invalid_utf8(
    spark, vocabulary, library_tokenizer
):
    partial_char_ids = library_tokenizer.encode("😀").ids[:1]
    id_lists = [None, [], [64, None, -5, 10**6, 65], partial_char_ids]
    ids_df = create_small_df(spark, enumerate(id_lists), "n int, ids array<int>")
    assert rows(bpe.decode(ids_df, vocabulary).drop("ids")) == [
        (0, ""),
        (1, ""),
        (2, "ab"),
        (3, "�"),
    ]
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        bpe.encode_and_decode(invalid_utf8_df, vocabulary).select("decoded").first()[0]
        == "a�b"
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairVocabulary.load(resolve_vocabulary_path("word_bpe_49k.json"))


def test_job_digests_match_library(spark, data_dir, library_tokenizer):
    def build_expected_row(doc_id, text):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = read_raw_table(data_dir, "documents")
    assert rows(jobs.bpe_round_trip(spark, data_dir)) == sorted(
        map(build_expected_row, docs.doc_id, docs.text)
    )
