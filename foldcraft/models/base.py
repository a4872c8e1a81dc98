"""Base classes and shared fitting and scoring helpers for binary learners and models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from types import SimpleNamespace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.models.examples import FOLD, Examples, HoldoutFold
from foldcraft.runtime import run_concurrently


class Model(ABC):
    """A fitted binary classifier."""

    @abstractmethod
    def score(self, df: DataFrame, output: str = "p") -> DataFrame:
        """Add the positive-class probability, computed from ``features``."""

    @abstractmethod
    def save_state(self, spark: SparkSession, folder: str) -> dict:
        """Write large artifacts to ``folder`` and return the remaining state as a JSON-serializable dict."""

    def parts(self) -> Mapping[str, Model]:
        """Return the component models, keyed by name."""
        return {}


class Learner(ABC):
    """The hyperparameters of a binary classifier. Subclasses are frozen dataclasses that define ``kind``."""

    kind: ClassVar[str]
    kinds: ClassVar[dict[str, type[Learner]]] = {}

    # False for learners whose repeated passes over the data use ``Examples.summarise``.
    reads_rows: ClassVar[bool] = True

    def __init_subclass__(cls) -> None:
        if "kind" in vars(cls):
            Learner.kinds[cls.kind] = cls

    def fit(self, df: DataFrame) -> Model:
        """Fit on a DataFrame with ``id``, ``target`` and ``features`` columns."""
        with Examples(df, cache_rows=self.reads_rows) as examples:
            return self.fit_without(examples, None)

    @abstractmethod
    def fit_without(self, examples: Examples, holdout_fold: HoldoutFold) -> Model:
        """Fit on all examples except those in the holdout fold."""

    @classmethod
    def fit_batch(
        cls, examples: Examples, fit_specs: Sequence[tuple[Learner, HoldoutFold]]
    ) -> list[Model]:
        """Fit several learners of this class. Subclasses that can share passes over the data override this."""
        return run_concurrently(
            examples.spark,
            [
                partial(learner.fit_without, examples, fold)
                for learner, fold in fit_specs
            ],
        )

    def cross_fit(self, examples: Examples) -> dict[HoldoutFold, Model]:
        """Fit the base models for stacking: one per holdout fold, plus one on all examples under the key ``None``."""
        holdout_folds = [None, *examples.folds]
        return dict(
            zip(
                holdout_folds,
                self.fit_batch(examples, [(self, fold) for fold in holdout_folds]),
                strict=True,
            )
        )

    @abstractmethod
    def restore(
        self, spark: SparkSession, folder: str, state: dict, parts: Mapping[str, Model]
    ) -> Model:
        """Rebuild a model from the output of :meth:`Model.save_state` and its loaded component models."""

    def parameters(self) -> dict:
        """Return the hyperparameters, excluding :meth:`parts`, as a JSON-serializable dict."""
        return asdict(self)

    def for_tasks(self) -> SimpleNamespace:
        """Return the parameters as a plain namespace, to avoid shipping the code of all learner classes to tasks."""
        return SimpleNamespace(**self.parameters())

    def parts(self) -> Mapping[str, Learner]:
        """Return the component learners, keyed by name."""
        return {}

    def part_features(self, part: str, feature_names: list[str]) -> list[str]:
        """Return the input feature names of the given component."""
        return feature_names

    @classmethod
    def from_parameters(cls, parameters: dict, parts: Mapping[str, Learner]) -> Learner:
        """Reconstruct a learner from the output of :meth:`parameters` and :meth:`parts`."""
        return cls(**parameters)


def fit_all(
    examples: Examples, fit_specs: Sequence[tuple[Learner, HoldoutFold]]
) -> list[Model]:
    """Fit the learners concurrently, each excluding its holdout fold, and return the models in input order."""
    classes = list(dict.fromkeys(type(learner) for learner, _ in fit_specs))
    batches = [
        partial(
            cls.fit_batch,
            examples,
            [spec for spec in fit_specs if type(spec[0]) is cls],
        )
        for cls in classes
    ]
    models_by_class = dict(
        zip(classes, map(iter, run_concurrently(examples.spark, batches)), strict=True)
    )
    return [next(models_by_class[type(learner)]) for learner, _ in fit_specs]


def score_all(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Add one probability column per model, named by its key."""
    for output, model in models.items():
        df = model.score(df, output)
    return df


def score_own_folds(
    df: DataFrame, models: Mapping[str, Mapping[HoldoutFold, Model]]
) -> DataFrame:
    """Add one probability column per name, using the model that matches each row's ``fold``, which may be null.

    The input is scanned once: every model scores every row, and ``fold`` selects which score to keep.
    """
    for name, models_by_fold in models.items():
        output_cols = {
            fold: f"_{name}_{index}" for index, fold in enumerate(models_by_fold)
        }
        fold_score = F.coalesce(
            *(
                F.when(F.col(FOLD).eqNullSafe(fold), F.col(output))
                for fold, output in output_cols.items()
            )
        )
        scored_df = score_all(
            {output_cols[fold]: model for fold, model in models_by_fold.items()}, df
        )
        df = scored_df.select(*df.columns, fold_score.alias(name))
    return df


def score_out_of_fold(examples: Examples, learners: Mapping[str, Learner]) -> DataFrame:
    """Return the examples with one column of out-of-fold probabilities per learner."""
    models = iter(
        fit_all(
            examples,
            [
                (learner, fold)
                for learner in learners.values()
                for fold in examples.folds
            ],
        )
    )
    return score_own_folds(
        examples.rows,
        {name: {fold: next(models) for fold in examples.folds} for name in learners},
    )
