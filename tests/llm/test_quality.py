from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from foldcraft.llm import jobs, quality
from foldcraft.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from foldcraft.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_pandas, get_physical_plan, read_raw_table, rows

HIGH_SYMBOL_RATIO_FILTER = DecisionList(
    (Rule((Condition("symbols_per_word", True, 0.2),)),)
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_statistics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx\r\nx \n#<>|",
        "ab c d a bc d",
    ]
    stats_df = quality.with_statistics(create_documents_df(spark, texts)).drop("text")
    assert rows(stats_df) == [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_filter_threshold_boundaries(spark):
    def make_text(n_unique, n_repeated):
        return " ".join([f"w{i}" for i in range(n_unique)] + ["r"] * n_repeated)

    texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(30, 30),
        make_text(30, 31),
        None,
        "",
    ]
    result = to_sorted_pandas(
        quality.with_verdicts(create_documents_df(spark, texts), DecisionList()),
        "doc_id",
    )
    assert list(result.base_failed) == [True, False, False, True, True, True]
    assert list(result.kept) == list(~result.base_failed)


def test_decision_list_learns_conjunctions_and_prunes_noise(spark):
    rng = np.random.default_rng(0)
    x = rng.random((4000, 4))
    y_true = ((x[:, 0] > 0.6) & (x[:, 1] <= 0.5)) | (x[:, 2] > 0.9)
    columns = {name: x[:, i] for i, name in enumerate("abcd")}
    df = spark.createDataFrame(
        pa.table(columns | {"id": range(4000), "y": y_true ^ (rng.random(4000) < 0.02)})
    )
    features = {name: F.col(name) for name in columns}
    model = learn_decision_list(
        df.where("id < 3000"), features, F.col("y"), F.col("id"), min_cover=20
    )
    matched_rules = to_sorted_pandas(
        df.select("id", model.first_match(features).alias("rule")), "id"
    ).rule
    assert (matched_rules.notna() == y_true)[3000:].mean() > 0.97
    assert {condition.feature for condition in model.rules[0].conditions[:2]} <= {
        "a",
        "b",
        "c",
    }
    assert 2 <= len(model.rules) <= 4


def test_edge_case_labels_yield_no_rules_and_missing_features_never_match(spark):
    docs = create_documents_df(
        spark, [generate_text(seed, 60) for seed in range(4)] + [None]
    )
    labels = create_small_df(
        spark,
        [(0, 1), (0, 1), (1, None), (None, 0), (4, 0), (99, 0)],
        "doc_id bigint, quality int",
    )
    assert (
        quality.learn_quality_rules(
            with_conflicting_columns(docs, "key", "label"), labels
        )
        == DecisionList()
    )
    assert quality.learn_quality_rules(docs.limit(0), labels.limit(0)) == DecisionList()
    missing_features = {"symbols_per_word": F.when(F.col("doc_id") == 0, float("nan"))}
    assert (
        rows(docs.select(HIGH_SYMBOL_RATIO_FILTER.first_match(missing_features)))
        == [(None,)] * 5
    )


def test_quality_filter_preserves_duplicate_rows_and_extra_columns(spark):
    good = generate_text(1, 80)
    bad = generate_text(2, 80).replace(" ", " | ")
    docs = with_conflicting_columns(
        create_documents_df(spark, [good, good, bad, None, good], [1, 1, 2, 3, None]),
        "kept",
        "n_words",
    )
    filtered_df = quality.filter_by_quality(docs, HIGH_SYMBOL_RATIO_FILTER)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df.select("doc_id", "kept")) == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    verdicts_df = quality.with_verdicts(docs, HIGH_SYMBOL_RATIO_FILTER)
    assert rows(verdicts_df.where("doc_id = 2").select("kept", "rejected_by")) == [
        (False, "symbols_per_word > 0.2")
    ]
    assert (
        quality.with_verdicts(docs.limit(0), HIGH_SYMBOL_RATIO_FILTER).collect() == []
    )


def test_job_rejects_low_quality_documents_without_python_udfs(spark, data_dir):
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    assert "Python" not in get_physical_plan(verdicts_df)
    result = to_sorted_pandas(verdicts_df).merge(read_raw_table(data_dir, "documents"))
    counts = result[list(quality.STATISTICS[:5])].itertuples(index=False, name=None)
    assert list(counts) == [reference_statistics(text)[:5] for text in result.text]
    labelled = result[~result.base_failed].merge(read_raw_table(data_dir, "labels"))
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.99
