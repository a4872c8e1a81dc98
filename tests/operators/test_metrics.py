import numpy as np
import pandas as pd
import pytest

from foldcraft.operators import blending, metrics
from tests.support import to_sorted_pandas, roc_auc, rows


@pytest.fixture(scope="module")
def scored():
    rng, n = np.random.default_rng(0), 3000
    target = rng.integers(2, size=n)
    signal = (rng.random(n) + 0.3 * target) / 1.3
    scores = {
        "spread": signal,
        "tied": signal.round(1),
        "crowded": 0.501 + signal * 1e-9,
        "tiny": signal * 1e-30,
        "constant": np.full(n, 0.5),
        None: 0.301 + signal * 1e-9,
    }
    return pd.concat(
        pd.DataFrame({"model": name, "target": target, "p": p})
        for name, p in scores.items()
    )


def reference_aucs(scores_pdf):
    groups = scores_pdf.fillna({"model": "-"}).groupby("model")
    return {
        None if name == "-" else name: roc_auc(group.target, group.p)
        for name, group in groups
    }


def test_roc_auc_is_exact_across_score_ranges(spark, like_a_cluster, scored):
    metrics_df = metrics.compute_binary_metrics(
        spark.createDataFrame(scored), ["model"]
    )
    assert dict(metrics_df.select("model", "roc_auc").collect()) == pytest.approx(
        reference_aucs(scored), abs=1e-12
    )


def test_roc_auc_estimate_is_within_tolerance_for_tightly_clustered_scores(
    spark, scored
):
    estimates_df = metrics.estimate_roc_auc(
        spark.createDataFrame(scored), ["model"], tolerance=0.005
    )
    assert dict(estimates_df.select("model", "roc_auc").collect()) == pytest.approx(
        reference_aucs(scored), abs=0.005
    )
    assert rows(estimates_df.select("n", "n_ones").distinct()) == [
        (3000, scored.target.sum() // 6)
    ]


def test_metrics_are_null_when_required_class_is_absent(spark):
    positives_df = spark.createDataFrame(
        [("m", 1, 0.9), ("m", 1, 0.5)], "model string, target int, p double"
    )
    actual = metrics.compute_binary_metrics(positives_df).first()
    assert (actual.n, actual.acc, actual.acc_1s, actual.acc_0s, actual.roc_auc) == (
        2,
        0.5,
        0.5,
        None,
        None,
    )
    assert rows(metrics.estimate_roc_auc(positives_df, ["model"], 0.005)) == [
        ("m", 2, 2, None)
    ]
    assert tuple(
        metrics.compute_binary_metrics(positives_df.where("p > 1")).first()
    ) == (0, *[None] * 6)


def test_fold_metric_spread_is_twice_population_stddev(spark):
    fold_metrics_df = spark.createDataFrame(
        [(0.6, None), (0.8, 0.7)], "acc double, roc_auc double"
    )
    summary = metrics.summarise_fold_metrics(
        fold_metrics_df, measures=["acc", "roc_auc"]
    ).first()
    assert tuple(summary) == pytest.approx((2, 0.7, 0.2, 0.7, 0))


def test_blend_normalises_weights_and_predicts_class_zero_on_ties(spark):
    records = [
        (1, "a", 0.7),
        (1, "b", 0.1),
        (2, "a", 0.1),
        (2, "b", 0.1),
        (3, "b", 0.6),
    ]
    scores_df = spark.createDataFrame(records, "id int, model string, p double")
    for scale in (1, 0.1, 1e6):
        blended_pdf = to_sorted_pandas(
            blending.blend_scores(scores_df, {"a": 2 * scale}, default_weight=scale),
            "id",
        )
        assert list(blended_pdf.p) == [pytest.approx(0.5), 0.1, 0.6]
        assert list(blended_pdf.predicted) == [0, 0, 1]
