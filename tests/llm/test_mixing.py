import numpy as np
import pyarrow as pa
import pytest

from foldcraft.llm import jobs, mixing
from foldcraft.llm.mixing import TemperatureTarget
from foldcraft.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_pandas, rows

TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": TemperatureTarget(0),
}


@pytest.fixture(scope="module")
def skewed(spark):
    rng, n = np.random.default_rng(0), 30_000
    source = rng.choice(["web", "books", None, "spam"], n, p=[0.6, 0.2, 0.15, 0.05])
    lang = np.where(rng.random(n) < np.where(source == "web", 0.8, 0.5), "en", "de")
    columns = {
        "source": source,
        "lang": lang,
        "topic": rng.choice(3, n, p=[0.5, 0.3, 0.2]),
    }
    return spark.createDataFrame(
        pa.table(columns | {"doc_id": range(n), "n_tokens": rng.integers(1, 200, n)})
    )


@pytest.mark.parametrize(("token_share", "max_rate"), [(0.45, 1), (1.5, 4)])
def test_expected_and_sampled_marginals_match_targets(skewed, token_share, max_rate):
    mixture = mixing.fit_mixture(
        skewed, TARGETS, token_share=token_share, max_rate=max_rate
    )
    sample_counts = to_sorted_pandas(mixing.with_sample_counts(skewed, mixture)).fillna(
        {"source": "none"}
    )
    target_shares = {
        "source": [0.3, 0.2, 0, 0.5],
        "lang": [0.4, 0.6],
        "topic": [1 / 3] * 3,
    }
    for weight, tolerance in (
        (sample_counts.rate, 1e-6),
        (sample_counts.copies, 0.015),
    ):
        shares = (
            weight
            * sample_counts.n_tokens
            / (token_share * sample_counts.n_tokens.sum())
        )
        for name, targets in target_shares.items():
            np.testing.assert_allclose(
                shares.groupby(sample_counts[name]).sum(), targets, atol=tolerance
            )
    assert mixture.converged and sample_counts.copies.max() == max_rate
    sampled = to_sorted_pandas(mixing.sample(skewed.repartition(3), mixture))
    assert sorted(sampled.doc_id) == sorted(
        sample_counts.doc_id.repeat(sample_counts.copies)
    )


def test_raking_preserves_odds_ratios():
    marginals = [
        (np.array([0, 0, 1, 1]), np.array([0.5, 0.5])),
        (np.array([0, 1, 0, 1]), np.array([0.3, 0.7])),
    ]
    rates, error = mixing.rake(
        np.array([8.0, 1.0, 2.0, 3.0]), marginals, 1, 1e-12, 1000
    )
    assert error < 1e-12 and rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_temperature_shares_are_capped_at_available_data():
    np.testing.assert_allclose(
        TemperatureTarget(0).shares(np.array([0.1, 0.0, 0.9, 1.0])),
        [0.1, 0, 0.45, 0.45],
    )


def test_handles_edge_case_rows_and_conflicting_targets(spark, caplog):
    records = [
        (1, "a", "x", 5),
        (1, "a", "x", 5),
        (None, "b", "y", 7),
        (3, "b", "x", None),
        (4, None, None, -2),
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, records, "doc_id int, s string, l string, n_tokens int"),
        "rate",
        "_cell",
    )
    mixture = mixing.fit_mixture(
        docs, {"s": {"a": 9, "b": 1}, "l": {"x": 1, "y": 9, "absent": 5}}
    )
    assert not mixture.converged and "cannot all be met" in caplog.text
    sample_counts = to_sorted_pandas(mixing.with_sample_counts(docs, mixture))
    assert (
        len(sample_counts) == 5
        and sample_counts.rate.between(0, 1).all()
        and sample_counts[sample_counts.doc_id == 1].copies.nunique() == 1
    )
    assert mixing.sample(docs, mixture).columns == docs.columns
    assert (
        mixing.sample(
            docs, mixing.fit_mixture(docs.limit(0), {"s": TemperatureTarget(1)})
        ).collect()
        == []
    )


def test_counts_words_and_assigns_same_topic_for_same_top_term(spark):
    texts = [
        "Granite, granite and basalt",
        "of GRANITE. (granite) marble",
        *EDGE_CASE_TEXTS,
    ]
    annotated = mixing.with_words_and_topic(
        with_conflicting_columns(create_documents_df(spark, texts), "topic")
    )
    actual = rows(annotated.select("doc_id", "n_tokens", "topic"))
    assert [row[1] for row in actual] == [len(split_words(text)) for text in texts]
    assert actual[0][2] == actual[1][2] is not None and actual[2][2] is None


def test_job_rebalances_languages_to_temperature_scaled_shares(spark, data_dir):
    sample_counts = to_sorted_pandas(jobs.mixture_draws(spark, data_dir))
    target_weights = sample_counts.groupby("lang").n_tokens.sum() ** 0.7
    weighted_tokens = (
        (sample_counts.rate * sample_counts.n_tokens).groupby(sample_counts.lang).sum()
    )
    np.testing.assert_allclose(
        weighted_tokens / weighted_tokens.sum(),
        target_weights / target_weights.sum(),
        atol=1e-5,
    )
    assert set(sample_counts.copies) == {0, 1}
