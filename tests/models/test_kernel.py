import numpy as np
import pytest

from foldcraft.models import SupportVectors, newton
from foldcraft.models.examples import Examples
from foldcraft.models.kernel import KernelMap
from tests.support import create_examples_df, predict_probabilities, roc_auc


@pytest.mark.parametrize(
    ("kernel", "finds_ring"), [("radial", True), ("cubic", True), ("linear", False)]
)
def test_only_nonlinear_kernels_fit_circular_boundary(ring, kernel, finds_ring):
    train, test = ring
    p = predict_probabilities(
        SupportVectors(kernel, cost=1.0, offset=1.0, n_landmarks=80).fit(train.df),
        test.df,
    )
    assert roc_auc(test.y, p) > 0.9 if finds_ring else roc_auc(test.y, p) < 0.6
    assert p.mean() == pytest.approx(test.y.mean(), abs=0.05)


@pytest.mark.parametrize("kernel", ["radial", "linear", "sigmoid"])
def test_probabilities_are_calibrated_with_low_cost_and_missing_value_sentinels(
    spark, slope, kernel
):
    train, test = (
        create_examples_df(spark, np.where(s.x[:, [4]] > 1.5, -999.0, s.x[:, :4]), s.y)
        for s in slope
    )
    learner = SupportVectors(kernel, cost=0.0001, n_landmarks=60, missing_marker=-999.0)
    p = predict_probabilities(learner.fit(train), test)
    y = slope[1].y
    assert roc_auc(y, p) > 0.82
    assert y[p > 0.6].mean() == pytest.approx(p[p > 0.6].mean(), abs=0.07)


def test_linear_svm_approximately_minimises_hinge_objective(slope):
    x, y, df = slope[0]
    model = SupportVectors("linear", cost=0.1).fit(df)
    x_scaled = model.kernel_map.rescale(x)
    signs = 2 * y - 1

    def minimise_objective(direction):
        scales = np.linspace(0.5, 2.5, 81)[:, None]
        intercepts = np.linspace(-1.5, 0, 61)
        margins = signs * (
            scales[..., None] * (x_scaled @ direction / np.linalg.norm(direction))
            + intercepts[:, None]
        )
        return (scales**2 / 2 + 0.1 * np.maximum(1 - margins, 0).sum(axis=2)).min()

    perturbed_weights = model.weights + 0.15 * np.vstack([np.eye(5), -np.eye(5)])
    assert (
        model.converged
        and minimise_objective(model.weights)
        < min(map(minimise_objective, perturbed_weights)) + 0.01
    )


def test_fit_reaching_max_passes_is_saved_as_not_converged(
    spark, slope, monkeypatch, caplog
):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    assert (
        SupportVectors("linear").fit(slope[0].df).save_state(spark, "")["converged"]
        is False
    )
    assert "did not reach their optimum" in caplog.text


def test_warm_start_reduces_passes_without_changing_optimum(ring, monkeypatch):
    learner = SupportVectors(cost=0.1, n_landmarks=12, rounding=1 / 16)
    passes = []
    summarise = Examples.summarise
    monkeypatch.setattr(
        Examples, "summarise", lambda *args: passes.append(1) or summarise(*args)
    )
    expected = learner.fit(ring[0].df).log_odds(ring[1].x)
    n_baseline_passes = len(passes)

    monkeypatch.setattr("foldcraft.models.kernel.DRAFT_ROWS", 200)
    warm_start_model = learner.fit(ring[0].df)
    assert (
        warm_start_model.converged
        and len(passes) - n_baseline_passes < 0.75 * n_baseline_passes
    )
    np.testing.assert_allclose(
        warm_start_model.log_odds(ring[1].x), expected, atol=1e-6
    )

    monkeypatch.setattr("foldcraft.models.kernel.PASSES_FROM_A_DRAFT", 1)
    restarted_model = learner.fit(ring[0].df)
    assert restarted_model.converged
    np.testing.assert_allclose(restarted_model.log_odds(ring[1].x), expected, atol=1e-6)


def test_whitened_similarities_reproduce_kernel_on_landmarks():
    x = np.random.default_rng(0).normal(size=(20, 3))
    kernel_map = KernelMap("radial", 0.5, None, np.zeros(3), np.ones(3), x)
    features = kernel_map.similarities(x) @ kernel_map.whitening()
    exact_kernel = np.exp(-0.5 * np.square(x[:, None] - x).sum(axis=2))
    np.testing.assert_allclose(features @ features.T, exact_kernel, atol=1e-7)


def test_rows_far_from_hinge_point_affect_loss_and_gradient_but_not_hessian():
    hinge = newton.MarginLoss(lambda x: x, None, kink=1.0, width=1 / 64)
    loss, gradient, hessian = hinge.derivatives(
        np.array([1.0, -2.0, 3.0]), np.eye(3), np.ones(3)
    )
    assert loss == pytest.approx(np.log(2) / 64 + 3)
    np.testing.assert_allclose(gradient, [-0.5, -1, 0], atol=1e-15)
    np.testing.assert_array_equal(hessian, np.diag([16.0, 0, 0]))
