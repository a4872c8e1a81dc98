"""Test that results are unchanged after a simulated executor loss drops all cached blocks and shuffle outputs."""

import numpy as np
import pytest

from foldcraft.models import BoostedTrees, ExtraTrees, Logistic, RandomForest
from foldcraft.operators import lookup
from foldcraft.operators.blocks import CachedBlocks
from foldcraft.plans import claims, scores, seasons
from tests.support import assert_same_table, create_examples_df, predict_probabilities


def simulate_executor_loss(spark) -> None:
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "learner",
    [
        Logistic(),
        ExtraTrees(n_trees=4, max_depth=3),
        RandomForest(n_trees=4, max_depth=3),
        BoostedTrees(max_rounds=2, max_depth=2, patience=None),
    ],
    ids=lambda learner: learner.kind,
)
def test_fit_is_bit_identical_with_executor_loss_before_every_pass(
    spark, monkeypatch, learner
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6000, 4))
    df = create_examples_df(spark, x, (x[:, 0] > rng.normal(size=len(x))).astype(int))
    baseline_model = learner.fit(df)
    original_summarise = CachedBlocks.summarise

    def summarise_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_summarise(*args)

    monkeypatch.setattr(CachedBlocks, "summarise", summarise_after_executor_loss)
    np.testing.assert_array_equal(
        predict_probabilities(learner.fit(df), df),
        predict_probabilities(baseline_model, df),
    )


@pytest.mark.parametrize(
    "job",
    [
        claims.category_codebook,
        scores.binary_metrics,
        seasons.games_half_split,
        seasons.game_prior_season_differences,
    ],
)
def test_job_result_is_unchanged_after_executor_loss(
    spark, awkward_dir, like_a_cluster, monkeypatch, job
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    result_df = job(spark, awkward_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result_df.toArrow(), expected)
