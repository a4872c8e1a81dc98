"""Penalised logistic regression that converges in about ten passes.

Columns that share an extreme fill value are nearly collinear, so MLlib's quasi-Newton solvers need thousands of passes
and still stop short of the optimum. Newton's method is insensitive to this ill-conditioning, so it is used regardless
of the number of features.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions import sql_text
from foldcraft.functions.measures import sigmoid
from foldcraft.models.base import Learner, Model
from foldcraft.models.examples import FEATURES, Examples, HoldoutFold
from foldcraft.models.newton import MarginLoss, NewtonSolver, minimise


class NotConvergedError(RuntimeError):
    """Raised when a fit fails to converge."""


@dataclass(frozen=True, eq=False)
class LogisticModel(Model):
    """A fitted model whose log odds are affine in the features. Scoring uses a native Spark expression."""

    coefficients: np.ndarray
    intercept: float

    def log_odds(self) -> Column:
        """Return the log odds as an expression over the ``features`` column."""
        terms = [f"{FEATURES}[{i}]" for i in range(len(self.coefficients))]
        return F.expr(sql_text.weighted_sum(terms, self.coefficients)) + self.intercept

    def score(self, df: DataFrame, output: str = "p") -> DataFrame:
        return df.withColumn(output, sigmoid(self.log_odds()))

    def named_coefficients(self, feature_names: Sequence[str]) -> dict[str, float]:
        """Return the coefficients keyed by feature name, followed by ``intercept``."""
        return dict(zip(feature_names, self.coefficients.tolist(), strict=True)) | {
            "intercept": self.intercept
        }

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        array = self.coefficients
        serialised = {
            "dtype": array.dtype.name,
            "shape": list(array.shape),
            "values": array.tolist(),
        }
        return {"coefficients": serialised, "intercept": self.intercept}


class PenalisedLogistic(Learner):
    """Minimises the weighted sum of log losses plus ``l1 * sum(|b|) + l2 / 2 * sum(b^2)``.

    The intercept is not penalised.
    """

    reads_rows: ClassVar[bool] = False

    balanced: bool

    @abstractmethod
    def penalties(self, n_rows: int) -> tuple[float, float]:
        """Return the ``l1`` and ``l2`` penalty weights for a fit on ``n_rows`` rows."""

    def fit_without(self, examples: Examples, holdout: HoldoutFold) -> LogisticModel:
        return self.fit_batch(examples, [(self, holdout)])[0]

    @classmethod
    def fit_batch(
        cls, examples: Examples, fits: Sequence[tuple[PenalisedLogistic, HoldoutFold]]
    ) -> list[LogisticModel]:
        """Fit a batch of models, centring the features so that a large offset is not confounded with the intercept."""
        (feature_sums,) = examples.summarise(
            lambda features, targets, folds: (features.sum(axis=0),)
        )
        means = feature_sums / examples.size()
        penalty_mask = np.append(np.ones(examples.width), 0.0)

        def build_design(features: np.ndarray) -> np.ndarray:
            return np.column_stack([features - means, np.ones(len(features))])

        losses, solvers = [], []
        for learner, holdout in fits:
            l1, l2 = learner.penalties(examples.size(holdout))
            losses.append(
                MarginLoss(
                    build_design,
                    holdout,
                    examples.class_weights(holdout, learner.balanced),
                )
            )
            solvers.append(NewtonSolver(l1 * penalty_mask, l2 * penalty_mask))
        minimise(examples, list(zip(losses, solvers, strict=True)))
        if unconverged := [
            learner
            for (learner, _), solver in zip(fits, solvers, strict=True)
            if not solver.done
        ]:
            raise NotConvergedError(
                f"{unconverged[0]} did not reach its optimum. Try a stronger penalty."
            )
        return [
            LogisticModel(s.point[:-1], float(s.point[-1] - s.point[:-1] @ means))
            for s in solvers
        ]

    def restore(
        self, spark: SparkSession, folder: str, state: dict, parts: Mapping[str, Model]
    ) -> LogisticModel:
        serialised = state["coefficients"]
        values = np.array(serialised["values"])
        if not values.dtype.name == serialised["dtype"] == "float64":
            raise ValueError(
                f"{folder}: coefficient type {values.dtype}, saved as {serialised['dtype']}, is not float64."
            )
        if not list(values.shape) == serialised["shape"] == [state["n_features"]]:
            raise ValueError(
                f"{folder}: coefficient shape {list(values.shape)}, saved as {serialised['shape']}, "
                f"does not fit {state['n_features']} features."
            )
        return LogisticModel(values, float(state["intercept"]))


@dataclass(frozen=True)
class Logistic(PenalisedLogistic):
    """Minimises a penalty plus ``c`` times the summed log loss.

    The penalty is ``l1``, the sum of absolute coefficients, or ``l2``, half the sum of their squares.
    """

    kind: ClassVar[str] = "logistic"

    penalty: str = "l2"
    c: float = 1.0
    balanced: bool = False

    def __post_init__(self) -> None:
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError(
                f"Expected penalty l1 or l2 and a positive c, not {self.penalty} and {self.c}."
            )

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return (1 / self.c, 0.0) if self.penalty == "l1" else (0.0, 1 / self.c)


@dataclass(frozen=True)
class ElasticNet(PenalisedLogistic):
    """Minimises the mean log loss plus ``strength`` times a mix of the L1 penalty and the L2 penalty."""

    kind: ClassVar[str] = "elastic_net"

    strength: float = 0.001
    l1_share: float = 0.1
    balanced: bool = False

    def __post_init__(self) -> None:
        if self.strength < 0 or not 0 <= self.l1_share <= 1:
            raise ValueError(
                f"Expected strength >= 0 and an L1 share in [0, 1], not {self.strength}, {self.l1_share}."
            )

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return n_rows * self.strength * self.l1_share, n_rows * self.strength * (
            1 - self.l1_share
        )
