from dataclasses import replace

import numpy as np
import pytest

from foldcraft.models.examples import Examples
from foldcraft.models.softmax import (
    FoldModel,
    Softmax,
    mean_probabilities,
    out_of_fold_probabilities,
)
from foldcraft.operators import blocks
from tests.support import create_examples_df, to_sorted_pandas

LEARNER = Softmax(n_classes=3, max_epochs=30, rate=1.0, weight_decay=0.0)


@pytest.fixture(scope="module")
def blobs():
    """Generate three overlapping classes with many noise features, so prolonged training overfits."""
    rng, n = np.random.default_rng(0), 1200
    y = rng.integers(3, size=n)
    return rng.normal(size=(n, 40)) + 2 * np.eye(3, 40)[y], y, np.arange(n) % 4


def fit(spark, learner, x, y, folds):
    df = create_examples_df(spark, x, y, fold=folds)
    with Examples(df, block_rows=learner.block_rows) as examples:
        models = learner.fit_folds(examples)
    return models, np.stack(
        to_sorted_pandas(
            df.withColumn("probs", out_of_fold_probabilities(models)), "id"
        ).probs
    )


def test_early_stopping_restores_best_weights_after_four_epochs_without_improvement(
    spark, blobs
):
    x, y, folds = blobs
    models, probs = fit(spark, LEARNER, x, y, folds)
    assert (probs.argmax(axis=1) == y).mean() > 0.8
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    for model in models:
        assert model.best_epoch == np.argmin(model.losses) + 1 == len(model.losses) - 4
        assert -np.log(probs[np.arange(len(y)), y])[
            folds == model.fold
        ].mean() == pytest.approx(min(model.losses))


def test_keeps_final_weights_without_early_stopping(spark, blobs):
    x, y, folds = blobs
    models, probs = fit(spark, replace(LEARNER, max_epochs=8, patience=99), x, y, folds)
    for model in models:
        assert len(model.losses) == 8
        assert -np.log(probs[np.arange(len(y)), y])[
            folds == model.fold
        ].mean() == pytest.approx(model.losses[-1])


def test_held_out_labels_are_excluded_from_training(spark, blobs):
    x, y, folds = blobs
    learner = replace(LEARNER, max_epochs=2)
    baseline_models, _ = fit(spark, learner, x, y, folds)
    relabelled_models, _ = fit(spark, learner, x, np.where(folds == 0, 0, y), folds)
    np.testing.assert_array_equal(
        baseline_models[0].weights, relabelled_models[0].weights
    )
    assert not np.allclose(baseline_models[1].weights, relabelled_models[1].weights)


def test_predictions_depend_on_block_size_but_not_task_count(spark, blobs, monkeypatch):
    learner = replace(LEARNER, max_epochs=1, block_rows=100)
    small_block_probs, single_block_probs = (
        fit(spark, variant, *blobs)[1]
        for variant in (learner, replace(learner, block_rows=4096))
    )
    monkeypatch.setattr(blocks, "CELLS_PER_TASK", 100)
    np.testing.assert_allclose(fit(spark, learner, *blobs)[1], small_block_probs)
    assert not np.allclose(small_block_probs, single_block_probs)


def test_warm_start_initialises_from_previous_fold(spark, blobs):
    learner = replace(LEARNER, max_epochs=1, rate=0.02)
    cold_start_models, _ = fit(spark, learner, *blobs)
    warm_start_models, _ = fit(spark, replace(learner, warm_start=True), *blobs)
    np.testing.assert_allclose(
        warm_start_models[0].weights, cold_start_models[0].weights
    )
    assert (
        warm_start_models[3].losses[0]
        < warm_start_models[1].losses[0]
        < cold_start_models[1].losses[0]
    )


def test_refit_trains_on_all_folds_for_floor_of_mean_best_epoch(spark, blobs):
    x, y, _ = blobs
    df = create_examples_df(spark, x, y, fold=y)
    fold_models = [
        FoldModel(fold, np.empty(0), best_epoch, [])
        for fold, best_epoch in enumerate([1, 2, 5])
    ]
    with Examples(df) as examples:
        model = LEARNER.refit(examples, fold_models)
    probs = np.stack(
        to_sorted_pandas(
            df.withColumn("probs", mean_probabilities([model])), "id"
        ).probs
    )
    assert model.best_epoch == 2
    assert (probs.argmax(axis=1) == y).mean() > 0.8


def test_averages_probabilities_rather_than_weights(spark):
    biases = np.log([[0.98, 0.01, 0.01], [0.2, 0.5, 0.3]])
    models = [
        FoldModel.from_dict(
            FoldModel(0, np.vstack([np.zeros(3), bias]), 1, []).to_dict()
        )
        for bias in biases
    ]
    probs = (
        create_examples_df(spark, np.ones((1, 1)), [0])
        .select(mean_probabilities(models))
        .first()[0]
    )
    assert probs == pytest.approx([0.59, 0.255, 0.155])
