"""Proximal Newton solver with backtracking line search for penalised linear models.

Each pass aggregates the loss, gradient and Hessian for many fits at once, so all folds and candidates of a
hyperparameter search share their scans. See Lee, Sun and Saunders, "Proximal Newton-type methods for minimizing
composite functions" (2014).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np

from foldcraft.models.examples import (
    Examples,
    HoldoutFold,
    Subsample,
    training_row_index,
)

MAX_PASSES = 200

# A Hessian takes 200 MB at this number of columns.
MAX_COLUMNS = 5000

# Maximum total number of Hessian entries across the fits that share a pass.
_HESSIAN_CELLS_PER_PASS = 2 << 20

# The solver converges when a step's predicted decrease falls below this fraction of the initial loss.
_TOLERANCE = 1e-13

# Keeps the step finite when columns are perfectly collinear. It does not change the optimum.
_DAMPING = 1e-12

# The smoothed hinge only has curvature near its kink. Rows below this fraction of the maximum curvature are excluded
# from the Hessian, which only affects the steps. The loss and gradient use every row, so the optimum is unchanged.
_FLATNESS_TOLERANCE = 1e-14


@dataclass(frozen=True, eq=False)
class MarginLoss:
    """A weighted sum over rows of ``width * log(1 + exp((kink - margin) / width)) + label_smoothing * margin``.

    A row's margin is the dot product of its columns and the coefficients, negated for the negative class. The defaults
    give the log loss; ``kink=1`` with a small ``width`` gives a smoothed hinge loss. ``doubts`` holds the label
    smoothing for the negative and positive classes. The columns are ``design(features)``, multiplied by ``projection``
    if it is set. Consecutive fits that share a design compute it only once.
    """

    design: Callable[[np.ndarray], np.ndarray]
    left_out: HoldoutFold
    class_weights: tuple[float, float] = (1.0, 1.0)
    kink: float = 0.0
    width: float = 1.0
    doubts: tuple[float, float] = (0.0, 0.0)
    projection: np.ndarray | None = None

    def derivatives(
        self, point: np.ndarray, x: np.ndarray, targets: np.ndarray
    ) -> tuple:
        """Return the loss, gradient and Hessian at ``point`` for the design matrix ``x``."""
        x = x if self.projection is None else x @ self.projection
        classes = targets.astype(int)
        signs = 2 * targets - 1
        weights = np.take(self.class_weights, classes)
        label_smoothing = np.take(self.doubts, classes)
        margins = signs * (x @ point)
        slack = (self.kink - margins) / self.width
        # Clip the exponent where the term is already negligible, since arithmetic near underflow is very slow.
        exp_terms = np.exp(-np.minimum(np.abs(slack), 100))
        losses = (
            self.width * (np.maximum(slack, 0) + np.log1p(exp_terms))
            + label_smoothing * margins
        )
        slopes = (
            weights
            * signs
            * (label_smoothing - np.maximum(exp_terms, slack > 0) / (1 + exp_terms))
        )
        gradient = slopes @ x
        sqrt_curvature = np.sqrt(weights * exp_terms / self.width) / (1 + exp_terms)
        if self.width < 1:
            hessian_rows = np.flatnonzero(
                exp_terms >= _FLATNESS_TOLERANCE * exp_terms.max(initial=0)
            )
            scaled = x.take(hessian_rows, axis=0)
            scaled *= sqrt_curvature.take(hessian_rows)[:, None]
        else:
            scaled = x * sqrt_curvature[:, None]
        return weights @ losses, gradient, scaled.T @ scaled


def minimise(
    examples: Examples | Subsample,
    fits: Sequence[tuple[MarginLoss, NewtonSolver]],
    max_passes: int | None = None,
) -> None:
    """Run each solver on its loss until it converges or reaches ``max_passes`` (default ``MAX_PASSES``)."""
    if (max_width := max(len(solver.point) for _, solver in fits)) > MAX_COLUMNS:
        raise ValueError(
            f"A linear fit can have at most {MAX_COLUMNS} columns, not {max_width}."
        )
    for batch in _batch_fits(fits):
        for _ in range(max_passes or MAX_PASSES):
            if not (
                active := [(loss, solver) for loss, solver in batch if not solver.done]
            ):
                break
            sums = examples.summarise(
                partial(
                    _compute_derivatives,
                    [(loss, solver.trial) for loss, solver in active],
                )
            )
            for (_, solver), derivatives in zip(active, sums, strict=True):
                solver.advance(*derivatives)


def _batch_fits(fits: Sequence[tuple[MarginLoss, NewtonSolver]]) -> Iterator[list]:
    batch, n_cells = [], 0
    for loss, solver in fits:
        if batch and n_cells + len(solver.point) ** 2 > _HESSIAN_CELLS_PER_PASS:
            yield batch
            batch, n_cells = [], 0
        batch.append((loss, solver))
        n_cells += len(solver.point) ** 2
    yield batch


def _compute_derivatives(
    trials: Sequence[tuple],
    features: np.ndarray,
    targets: np.ndarray,
    folds: np.ndarray,
) -> tuple:
    sums = []
    for design, group in groupby(trials, lambda trial: trial[0].design):
        x, train_data_by_holdout = design(features), {}
        for loss, point in group:
            if loss.left_out not in train_data_by_holdout:
                train_idx = training_row_index(folds, loss.left_out)
                train_data_by_holdout[loss.left_out] = x[train_idx], targets[train_idx]
            sums.append(loss.derivatives(point, *train_data_by_holdout[loss.left_out]))
    return tuple(sums)


class NewtonSolver:
    """Minimises a smooth convex loss plus ``l1 @ |x| + l2 @ x^2 / 2``, starting from ``start`` or from zero.

    Evaluate the loss at ``trial`` and call :meth:`advance` until ``done``; ``point`` is then the optimum.
    """

    def __init__(
        self,
        l1: np.ndarray,
        l2: np.ndarray,
        start: np.ndarray | None = None,
        tolerance: float = _TOLERANCE,
    ):
        self._l1 = l1
        self._l2 = l2
        self._tolerance = tolerance
        self.point = self.trial = np.zeros(len(l1)) if start is None else start
        self.done = False
        self._objective = np.inf
        self._negligible = 0.0

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Choose the next trial point from the loss and its derivatives at ``trial``."""
        x, l1, l2 = self.trial, self._l1, self._l2
        self._negligible = self._negligible or self._tolerance * loss
        objective = loss + l1 @ np.abs(x) + l2 @ x**2 / 2
        if objective > self._objective + self._negligible:
            self.trial = (self.point + x) / 2
            return
        gradient = gradient + l2 * x
        self.trial = _minimise_quadratic(hessian + np.diag(l2), gradient, x, l1)
        predicted_decrease = gradient @ (x - self.trial) + l1 @ (
            np.abs(x) - np.abs(self.trial)
        )
        self.done = predicted_decrease <= self._negligible
        self.point, self._objective = self.trial if self.done else x, objective


def _minimise_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the exact minimiser of a quadratic around ``start`` plus ``l1 @ |x|``, using an active-set method.

    With the signs of the non-zero entries fixed, the problem is a linear system. An entry that would change sign is
    clamped to zero, and rejoins the active set when the magnitude of the quadratic's gradient exceeds its L1 penalty.
    """
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    scaled_hessian = hessian / np.outer(scale, scale) + _DAMPING * np.eye(len(scale))
    gradient = gradient / scale
    l1 = l1 / scale
    x0 = start * scale
    x, sign = x0.copy(), np.sign(x0)
    active = (x != 0) | (l1 == 0)
    for _ in range(20 * len(x)):
        step = np.zeros(len(x))
        neg_gradient = -gradient - scaled_hessian @ (x - x0) - l1 * sign
        step[active] = np.linalg.solve(
            scaled_hessian[np.ix_(active, active)], neg_gradient[active]
        )
        zero_crossings = np.flatnonzero((l1 > 0) & ((x + step) * sign < 0))
        if len(zero_crossings):
            step_sizes = -x[zero_crossings] / step[zero_crossings]
            leaving = zero_crossings[step_sizes == step_sizes.min()]
            x += step_sizes.min() * step
            x[leaving], sign[leaving], active[leaving] = 0, 0, False
            continue
        x += step
        neg_gradient = -gradient - scaled_hessian @ (x - x0)
        entering = ~active & (np.abs(neg_gradient) > l1 * (1 + 1e-7))
        if not entering.any():
            break
        sign[entering], active[entering] = np.sign(neg_gradient[entering]), True
    return x / scale
