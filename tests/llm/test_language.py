import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from foldcraft.llm import jobs, language
from foldcraft.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas, read_raw_table, rows

# Ten synthetic languages, so the language bitmask needs more than one byte.
SYLLABLES = {
    f"l{i}": " ".join(first + second for first in letters for second in letters[::-1])
    for i, letters in enumerate(
        [
            *(string.ascii_lowercase[start : start + 5] for start in range(0, 18, 2)),
            "αβγδε",
        ]
    )
}


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (generate_text(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return create_small_df(
        spark,
        [*records, (None, "l0"), ("123", "mute"), ("abc", None)],
        "text string, lang string",
    )


def test_identifies_language_of_unseen_texts(spark, labelled):
    filters = language.learn_language_filters(
        with_conflicting_columns(labelled, "gram", "n")
    )
    texts = [
        generate_text(99, 30, syllables).upper() for syllables in SYLLABLES.values()
    ]
    predictions = to_sorted_pandas(
        language.with_language(create_documents_df(spark, texts), filters), "doc_id"
    )
    assert (
        list(predictions.lang_pred) == list(SYLLABLES)
        and (predictions.score > 0.8).all()
    )

    mostly_l9 = (
        generate_text(1, 3000, SYLLABLES["l0"])
        + " "
        + generate_text(1, 20_000, SYLLABLES["l9"])
    )
    edge_case_docs = with_conflicting_columns(
        create_documents_df(spark, ["12 !? ٣", *EDGE_CASE_TEXTS, mostly_l9, mostly_l9]),
        "score",
        "lang_pred",
    )
    predictions = to_sorted_pandas(
        language.with_language(edge_case_docs, filters), "doc_id"
    )
    assert (
        list(predictions.lang_pred[:4]) == ["und"] * 4
        and not predictions.score[:4].any()
    )
    assert (
        set(predictions.lang_pred[4:]) <= set(SYLLABLES)
        and predictions.score.between(0, 1).all()
    )
    assert list(predictions.lang_pred[-2:]) == ["l9", "l9"]


def test_scores_are_corrected_for_filter_false_positives(labelled):
    filters = language.learn_language_filters(labelled, slot_bits=10)
    unseen_script_text = "".join(
        np.random.default_rng(0).choice([chr(cp) for cp in range(0x4E00, 0x9000)], 5000)
    )
    assert filters.false_positive_rates.max() > 0.3
    assert filters.identify(pa.array([unseen_script_text]))[1][0] < 0.1


def test_empty_training_set_predicts_undetermined(spark, labelled):
    filters = language.learn_language_filters(labelled.limit(0))
    assert rows(
        language.with_language(create_documents_df(spark, ["word"]), filters)
    ) == [(0, "word", "und", 0.0)]
    assert (
        language.with_language(create_documents_df(spark, []), filters).collect() == []
    )


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = to_sorted_pandas(jobs.language_predictions(spark, data_dir)).merge(
        read_raw_table(data_dir, "documents")
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
