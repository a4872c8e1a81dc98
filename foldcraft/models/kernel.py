"""Support vector classifiers with calibrated probabilities.

An exact kernel machine compares all pairs of rows. Here rows are compared with a fixed number of landmark rows
(the Nystroem approximation; Williams and Seeger, 2001), and a linear classifier is fitted on the result. Newton steps
need a smooth loss, so the hinge loss is smoothed, with the smoothing reduced from one fit to the next.

This takes dozens of passes. On a large table they run on subsamples, which only provide a warm start: the objective is
convex, and the solver always finishes with passes over all rows, so it reaches the full-data optimum.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.arrays import map_vectors
from foldcraft.functions.measures import PROBABILITY_FLOOR, sigmoid
from foldcraft.models.base import Learner, Model
from foldcraft.models.examples import FEATURES, Examples, HoldoutFold, Subsample
from foldcraft.models.newton import MarginLoss, NewtonSolver, minimise
from foldcraft.operators.profile import (
    column_moments,
    merge_moments,
    summaries_from_moments,
)

log = logging.getLogger(__name__)

# Each successive fit divides the hinge smoothing width by this factor. Only the last fit needs a tight tolerance.
_SMOOTHING_DECAY_FACTOR = 4
_ROUGH_TOLERANCE, _FINAL_TOLERANCE = 1e-6, 1e-10

# Minimum size of a warm-start subsample, and the factor by which each subsequent subsample grows.
DRAFT_ROWS = 16_384
_SUBSAMPLE_GROWTH_FACTOR = 4

# A warm-started solver that has not converged within this many passes falls back to maximum hinge smoothing.
PASSES_FROM_A_DRAFT = 30

KERNELS = ("radial", "linear", "cubic", "sigmoid")


@dataclass(frozen=True, eq=False)
class KernelMap:
    """Standardises features and, for non-linear kernels, evaluates the kernel against the landmarks."""

    kernel: str
    gamma: float
    missing_marker: float | None
    means: np.ndarray
    deviations: np.ndarray
    landmarks: np.ndarray
    offset: float = 0.0

    def rescale(self, features: np.ndarray) -> np.ndarray:
        """Return z-scores, imputing values equal to ``missing_marker`` with the mean."""
        return np.where(
            features == self.missing_marker,
            0.0,
            (features - self.means) / self.deviations,
        )

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return the kernel values for each row of ``features``, or its z-scores if the kernel is linear."""
        scaled = self.rescale(features)
        if self.kernel == "linear":
            return scaled
        landmarks = self.rescale(self.landmarks)
        products = scaled @ (self.gamma * landmarks.T)
        if self.kernel == "radial":
            products *= 2
            products -= self.gamma * np.square(scaled).sum(axis=1)[:, None]
            products -= self.gamma * np.square(landmarks).sum(axis=1)
            return np.exp(products, out=products)
        products += self.offset
        return (
            products * products * products
            if self.kernel == "cubic"
            else np.tanh(products, out=products)
        )

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps similarities to features whose dot products approximate the kernel."""
        if self.kernel == "linear":
            return np.eye(len(self.means))
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.landmarks))
        is_significant = eigenvalues > 1e-9 * eigenvalues.max()
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


@dataclass(frozen=True, eq=False)
class _KernelDesign:
    """Builds the linear classifier's design matrix: whitened similarities plus an intercept column."""

    kernel_map: KernelMap
    whitening: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                self.kernel_map.similarities(features) @ self.whitening,
                np.ones(len(features)),
            ]
        )


@dataclass(frozen=True, eq=False)
class SupportVectorModel(Model):
    """A fitted SVM whose log odds are affine in the margin. ``weights`` and ``intercept`` include the calibration."""

    kernel_map: KernelMap
    weights: np.ndarray
    intercept: float
    converged: bool

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        return self.kernel_map.similarities(features) @ self.weights + self.intercept

    def score(self, df: DataFrame, output: str = "p") -> DataFrame:
        return df.withColumn(
            output, sigmoid(map_vectors(F.col(FEATURES), self.log_odds, "double"))
        )

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        arrays = {
            name: getattr(self.kernel_map, name).tolist()
            for name in ("means", "deviations", "landmarks")
        }
        return arrays | {
            "weights": self.weights.tolist(),
            "intercept": self.intercept,
            "converged": self.converged,
        }


@dataclass(frozen=True)
class SupportVectors(Learner):
    """Minimises half the squared norm plus ``cost`` times the summed hinge loss, on standardised features.

    The kernels are ``x.y``, ``(gamma x.y + offset)^3``, ``exp(-gamma |x - y|^2)`` and ``tanh(gamma x.y + offset)``.
    ``gamma`` defaults to one over the number of features. Values equal to ``missing_marker`` are treated as missing and
    do not distort distances. Scaling statistics and landmarks use no labels and come from all examples, so that folds
    share them. ``rounding`` is the hinge smoothing width; the error in any row's loss is at most 0.7 times that.

    Probabilities come from an unweighted logistic fit on the margin (Platt, 1999). A fit that fails to converge is
    logged and saved with ``converged`` set to false.
    """

    kind: ClassVar[str] = "kernel"
    reads_rows: ClassVar[bool] = False

    kernel: str = "radial"
    cost: float = 0.0001
    gamma: float | None = None
    offset: float = 0.0
    n_landmarks: int = 256
    rounding: float = 1 / 4096
    missing_marker: float | None = None
    balanced: bool = False
    seed: int = 1

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"The kernel must be one of {', '.join(KERNELS)}, not {self.kernel}."
            )
        if self.cost <= 0 or self.rounding <= 0:
            raise ValueError("The cost and the rounding must be positive.")

    def fit_without(
        self, examples: Examples, holdout: HoldoutFold
    ) -> SupportVectorModel:
        return self.fit_batch(examples, [(self, holdout)])[0]

    @classmethod
    def fit_batch(
        cls, examples: Examples, fits: Sequence[tuple[SupportVectors, HoldoutFold]]
    ) -> list[SupportVectorModel]:
        """Fit a batch of models, deduplicating equal kernels and fits that differ only in unused kernel parameters."""
        get_scaling_stats = cache(partial(_compute_scaling_stats, examples))
        get_sample = cache(examples.sample)

        @cache
        def build_design(config: SupportVectors) -> _KernelDesign:
            landmarks = (
                np.empty(0)
                if config.kernel == "linear"
                else get_sample(config.n_landmarks, None, config.seed)[0]
            )
            kernel_map = config._kernel_map(
                *get_scaling_stats(config.missing_marker), landmarks
            )
            return _KernelDesign(kernel_map, kernel_map.whitening())

        fits = [
            (replace(svm, gamma=None) if svm.kernel == "linear" else svm, holdout)
            for svm, holdout in fits
        ]
        designs = {
            fit: build_design(replace(fit[0], cost=1.0, balanced=False)) for fit in fits
        }
        unique_designs = list(dict.fromkeys(designs.values()))
        designs = dict(
            sorted(designs.items(), key=lambda item: unique_designs.index(item[1]))
        )
        with ExitStack() as stack:
            subsamples = [
                stack.enter_context(examples.thinned(step))
                for step in _subsample_steps(examples.size())
            ]
            hyperplanes = _fit_hyperplanes(examples, subsamples, designs)
            models = dict(
                zip(
                    designs,
                    _calibrate_margins(examples, subsamples, designs, hyperplanes),
                    strict=True,
                )
            )
        if unconverged := [
            learner for (learner, _), model in models.items() if not model.converged
        ]:
            log.warning(
                "%d fits did not reach their optimum, such as %s.",
                len(unconverged),
                unconverged[0],
            )
        return [models[fit] for fit in fits]

    def restore(
        self, spark: SparkSession, folder: str, state: dict, parts: Mapping[str, Model]
    ) -> SupportVectorModel:
        kernel_map = self._kernel_map(
            *(np.array(state[name]) for name in ("means", "deviations", "landmarks"))
        )
        return SupportVectorModel(
            kernel_map,
            np.array(state["weights"]),
            state["intercept"],
            state["converged"],
        )

    def _kernel_map(
        self, means: np.ndarray, deviations: np.ndarray, landmarks: np.ndarray
    ) -> KernelMap:
        gamma = self.gamma or 1 / len(means)
        return KernelMap(
            self.kernel,
            gamma,
            self.missing_marker,
            means,
            deviations,
            landmarks,
            self.offset,
        )


def cross_validation_losses(
    examples: Examples, learners: Sequence[SupportVectors]
) -> list[float]:
    """Return each learner's holdout log loss, averaged over the folds. All models are evaluated in one pass."""
    fits = [(learner, fold) for learner in learners for fold in examples.folds]
    models = SupportVectors.fit_batch(examples, fits)
    indices_by_kernel_fold = {}
    for i, (model, (_, fold)) in enumerate(zip(models, fits, strict=True)):
        indices_by_kernel_fold.setdefault((model.kernel_map, fold), []).append(i)

    def sum_losses(
        features: np.ndarray, targets: np.ndarray, folds: np.ndarray
    ) -> tuple:
        sums = np.zeros(len(models))
        for (kernel_map, fold), indices in indices_by_kernel_fold.items():
            similarities = kernel_map.similarities(features[folds == fold])
            log_odds = np.array(
                [
                    similarities @ models[i].weights + models[i].intercept
                    for i in indices
                ]
            )
            losses = np.logaddexp(0, log_odds * (1 - 2 * targets[folds == fold]))
            sums[indices] = np.minimum(losses, -np.log(PROBABILITY_FLOOR)).sum(axis=1)
        return (sums,)

    fold_sizes = [examples.size() - examples.size(fold) for fold in examples.folds]
    return (
        (np.reshape(examples.summarise(sum_losses), (len(learners), -1)) / fold_sizes)
        .mean(axis=1)
        .tolist()
    )


def _compute_scaling_stats(
    examples: Examples, marker: float | None
) -> tuple[np.ndarray, np.ndarray]:
    def compute_non_missing_moments(
        features: np.ndarray, targets: np.ndarray, folds: np.ndarray
    ) -> tuple:
        return column_moments(np.where(features == marker, np.nan, features))

    summaries = summaries_from_moments(
        examples.summarise(compute_non_missing_moments, merge_moments)
    )
    means = [summary.mean or 0.0 for summary in summaries]
    return np.array(means), np.array(
        [summary.deviation if summary.varies else 1.0 for summary in summaries]
    )


def _subsample_steps(n_rows: int) -> list[int]:
    """Return the sampling stride of each warm-start subsample, smallest subsample first. Empty for a small table."""
    steps, step = [], _SUBSAMPLE_GROWTH_FACTOR
    while n_rows >= step * DRAFT_ROWS:
        steps = [step, *steps]
        step = step * _SUBSAMPLE_GROWTH_FACTOR
    return steps


def _fit_hyperplanes(
    examples: Examples,
    subsamples: Sequence[Subsample],
    designs: Mapping[tuple[SupportVectors, HoldoutFold], _KernelDesign],
) -> list[NewtonSolver]:
    """Return one solver per fit, holding the separating hyperplane in that fit's feature space."""
    solvers = {}

    def run_solvers(
        dataset: Examples | Subsample,
        fits: list,
        width: float,
        max_passes: int | None = None,
    ) -> None:
        problems = []
        stride = 1 if dataset is examples else dataset.step
        for fit in fits:
            (learner, holdout), design = fit, designs[fit]
            l2 = np.append(
                np.full(design.whitening.shape[1], 1 / (learner.cost * stride)), 0.0
            )
            start = solvers[fit].point if fit in solvers else None
            tolerance = (
                _ROUGH_TOLERANCE
                if width > learner.rounding or stride > 1
                else _FINAL_TOLERANCE
            )
            solvers[fit] = NewtonSolver(np.zeros(len(l2)), l2, start, tolerance)
            weights = examples.class_weights(holdout, learner.balanced)
            problems.append(
                (
                    MarginLoss(
                        design, holdout, weights, 1.0, max(width, learner.rounding)
                    ),
                    solvers[fit],
                )
            )
        minimise(dataset, problems, max_passes)

    def anneal_smoothing(dataset: Examples | Subsample, pending: list) -> None:
        width = 1.0
        while pending:
            run_solvers(dataset, pending, width)
            pending, width = [
                fit for fit in pending if width > fit[0].rounding
            ], width / _SMOOTHING_DECAY_FACTOR

    smallest_dataset, *larger_datasets = *subsamples, examples
    anneal_smoothing(smallest_dataset, list(designs))
    for dataset in larger_datasets:
        run_solvers(dataset, list(designs), 0.0, PASSES_FROM_A_DRAFT)
        anneal_smoothing(
            dataset, [fit for fit, solver in solvers.items() if not solver.done]
        )
    return list(solvers.values())


def _calibrate_margins(
    examples: Examples,
    subsamples: Sequence[Subsample],
    designs: Mapping[tuple[SupportVectors, HoldoutFold], _KernelDesign],
    hyperplanes: list[NewtonSolver],
) -> list[SupportVectorModel]:
    """Apply Platt scaling to each margin. Label smoothing keeps the log odds finite; margin scale has no effect."""
    fits = []
    for ((_, holdout), design), hyperplane in zip(
        designs.items(), hyperplanes, strict=True
    ):
        projection = np.zeros((len(hyperplane.point), 2))
        projection[:-1, 0], projection[-1, 1] = hyperplane.point[:-1], 1
        sizes = examples.class_sizes(holdout)
        loss = MarginLoss(
            design,
            holdout,
            doubts=(1 / (sizes[0] + 2), 1 / (sizes[1] + 2)),
            projection=projection,
        )
        fits.append((loss, NewtonSolver(np.zeros(2), np.zeros(2))))
    if subsamples:
        minimise(subsamples[0], fits, PASSES_FROM_A_DRAFT)
        fits = [
            (loss, NewtonSolver(np.zeros(2), np.zeros(2), solver.point * solver.done))
            for loss, solver in fits
        ]
    minimise(examples, fits)
    return [
        SupportVectorModel(
            design.kernel_map,
            weights=calibrator.point[0] * design.whitening @ hyperplane.point[:-1],
            intercept=float(calibrator.point[1]),
            converged=bool(hyperplane.done and calibrator.done),
        )
        for design, hyperplane, (_, calibrator) in zip(
            designs.values(), hyperplanes, fits, strict=True
        )
    ]
