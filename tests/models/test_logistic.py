import numpy as np
import pytest

from foldcraft.models import ElasticNet, Logistic, logistic, newton
from foldcraft.models.base import fit_all
from foldcraft.models.examples import Examples
from tests.support import (
    assert_logistic_optimum,
    balanced_weights,
    create_examples_df,
    fit_l2_logistic,
    predict_probabilities,
)


@pytest.mark.parametrize(
    ("learner", "l1", "l2"),
    [
        (Logistic("l1", c=0.1), 10, 0),
        (Logistic("l1", c=1, balanced=True), 1, 0),
        (Logistic("l2", c=0.1, balanced=True), 0, 10),
        (ElasticNet(strength=0.01, l1_share=0.1), 0.9, 8.1),
    ],
)
def test_converges_with_fill_values_and_collinear_or_constant_features(
    spark, slope, learner, l1, l2
):
    x, y, _ = slope[0]
    filled = np.where(x[:, [4]] > 0.2, -999.0, x[:, :4])
    x_ill_conditioned = np.column_stack(
        [
            filled,
            filled[:, 0],
            filled[:, 1] - filled[:, 2],
            np.full(len(x), 5.0),
            x[:, 4] + 1000,
        ]
    )
    model = learner.fit(create_examples_df(spark, x_ill_conditioned, y))
    assert_logistic_optimum(
        model,
        x_ill_conditioned,
        y,
        balanced_weights(y) if learner.balanced else 1,
        l1,
        l2,
    )


def test_batched_fits_match_independent_fits(spark, slope):
    x, y, _ = slope[0]
    folds = np.arange(len(x)) % 3
    fit_specs = [
        (Logistic(c=c, balanced=True), fold) for c in (0.01, 1) for fold in (0, 2, None)
    ]
    with Examples(create_examples_df(spark, x, y, fold=folds)) as examples:
        models = fit_all(examples, fit_specs)
    for (learner, fold), model in zip(fit_specs, models, strict=True):
        train_mask = folds != fold
        expected = fit_l2_logistic(
            x[train_mask], y[train_mask], balanced_weights(y[train_mask]), learner.c
        )
        np.testing.assert_allclose(
            [*model.coefficients, model.intercept], expected, atol=1e-9
        )


@pytest.mark.parametrize(
    ("learner", "l1", "l2"),
    [(Logistic("l1", c=0.1), 10, 0), (Logistic("l2", c=0.1), 0, 10)],
)
def test_converges_on_high_dimensional_data_with_fill_values(
    spark, slope, learner, l1, l2
):
    x, y = slope[0].x[:400], slope[0].y[:400]
    noise = np.random.default_rng(0).normal(size=(len(x), 1020))
    x_wide = np.where(x[:, [4]] > 0.2, -999.0, np.column_stack([x, noise]))
    assert_logistic_optimum(
        learner.fit(create_examples_df(spark, x_wide, y)), x_wide, y, 1, l1, l2
    )


def test_fit_raises_when_not_converged(slope, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(logistic.NotConvergedError):
        Logistic().fit(slope[0].df)


def test_strong_l1_penalty_yields_intercept_only_model(slope):
    model = Logistic("l1", c=1e-4).fit(slope[0].df)
    assert not model.coefficients.any()
    np.testing.assert_allclose(
        predict_probabilities(model, slope[1].df), slope[0].y.mean()
    )


def test_single_class_and_separable_data_yield_finite_predictions(spark):
    x = np.array([[-2.0], [-1.0], [1.0], [2.0]])
    for y in (np.array([1, 1, 1, 1]), np.array([0, 0, 1, 1])):
        df = create_examples_df(spark, x, y)
        np.testing.assert_allclose(
            predict_probabilities(ElasticNet(strength=0, balanced=True).fit(df), df),
            y,
            atol=1e-6,
        )


def test_rejects_invalid_training_data(spark):
    x = np.ones((3, 1))
    with pytest.raises(ValueError, match="must be 0 or 1"):
        Logistic().fit(create_examples_df(spark, x, np.array([0, 1, 2])))
    with pytest.raises(ValueError, match="needs a target"):
        Logistic().fit(create_examples_df(spark, x, [0, 1, None]))
    with pytest.raises(ValueError, match="no labelled rows"):
        Logistic().fit(create_examples_df(spark, x, [0, 1, 1]).filter("id < 0"))
