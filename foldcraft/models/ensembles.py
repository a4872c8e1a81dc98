"""Ensemble learners: weighted averaging, and stacking with a learned combiner (meta-learner)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from foldcraft.functions.sql_text import column_array
from foldcraft.models.base import Learner, Model, fit_all, score_all, score_own_folds
from foldcraft.models.examples import FEATURES, ID, TARGET, Examples, HoldoutFold
from foldcraft.operators.blending import score_column, weighted_mean
from foldcraft.operators.splits import assign_folds
from foldcraft.runtime import checkpoint_to_shared_dir, run_concurrently

COMBINER = "combiner"


def _key_by_score_column(members: Mapping) -> dict:
    return {score_column(name): member for name, member in members.items()}


def _fit_members(
    members: Mapping[str, Learner], examples: Examples, holdout_fold: HoldoutFold
) -> dict[str, Model]:
    return dict(
        zip(
            members,
            fit_all(
                examples, [(learner, holdout_fold) for learner in members.values()]
            ),
            strict=True,
        )
    )


@dataclass(frozen=True)
class AverageModel(Model):
    """A fitted weighted-average ensemble. Scoring also adds each member's probability as ``p_<name>``."""

    members: Mapping[str, Model]
    weights: Mapping[str, float]

    def score(self, df: DataFrame, output: str = "p") -> DataFrame:
        scored_df = score_all(_key_by_score_column(self.members), df)
        return scored_df.withColumn(
            output, weighted_mean(_key_by_score_column(self.weights))
        )

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        return {"weights": dict(self.weights)}

    def parts(self) -> Mapping[str, Model]:
        return self.members


@dataclass(frozen=True)
class Average(Learner):
    """An ensemble that predicts the weighted mean of its members' probabilities. Weights default to 1."""

    kind: ClassVar[str] = "average"

    members: Mapping[str, Learner]
    weights: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = self._all_weights()
        if (
            weights.keys() != self.members.keys()
            or min(weights.values(), default=0) < 0
            or not sum(weights.values())
        ):
            raise ValueError(
                f"Weights must belong to members, not be negative and not all be zero: {weights}"
            )

    @property
    def reads_rows(self) -> bool:
        """Whether any member reads the rows. Averaging itself needs no pass over the data."""
        return any(learner.reads_rows for learner in self.members.values())

    def fit_without(
        self, examples: Examples, holdout_fold: HoldoutFold
    ) -> AverageModel:
        return AverageModel(
            _fit_members(self.members, examples, holdout_fold), self._all_weights()
        )

    def restore(
        self, spark: SparkSession, folder: str, state: dict, parts: Mapping[str, Model]
    ) -> AverageModel:
        return AverageModel(parts, state["weights"])

    def parameters(self) -> dict:
        return {"weights": dict(self.weights)}

    def parts(self) -> Mapping[str, Learner]:
        return self.members

    @classmethod
    def from_parameters(cls, parameters: dict, parts: Mapping[str, Learner]) -> Average:
        return cls(parts, **parameters)

    def _all_weights(self) -> dict[str, float]:
        return dict.fromkeys(self.members, 1.0) | dict(self.weights)


@dataclass(frozen=True)
class StackModel(Model):
    """A fitted stack. Scoring also adds each member's probability as ``p_<name>``, the combiner's only features."""

    members: Mapping[str, Model]
    combiner: Model

    def score(self, df: DataFrame, output: str = "p") -> DataFrame:
        members = _key_by_score_column(self.members)
        backup_column = f"_features_of_{output}"
        scored_df = score_all(members, df).withColumnRenamed(FEATURES, backup_column)
        combined_df = self.combiner.score(
            scored_df.withColumn(FEATURES, column_array(members)), output
        )
        return combined_df.drop(FEATURES).withColumnRenamed(backup_column, FEATURES)

    def save_state(self, spark: SparkSession, folder: str) -> dict:
        return {}

    def parts(self) -> Mapping[str, Model]:
        return {**self.members, COMBINER: self.combiner}


@dataclass(frozen=True)
class Stack(Learner):
    """A stacking ensemble that trains a combiner on its members' probabilities.

    The combiner is trained on out-of-fold probabilities so that it does not favour members that overfit.
    ``in_sample`` skips the per-fold fits and trains it on the members' scores for their own training rows instead.
    """

    kind: ClassVar[str] = "stack"

    members: Mapping[str, Learner]
    combiner: Learner
    n_folds: int = 3
    in_sample: bool = False
    seed: int = 1

    def __post_init__(self) -> None:
        if not self.members or COMBINER in self.members:
            raise ValueError(
                f"A stack needs members, and none may be named '{COMBINER}'."
            )

    def fit(self, df: DataFrame) -> StackModel:
        return self.fit_under(df, [self.combiner])[0]

    def fit_under(
        self, df: DataFrame, combiners: Sequence[Learner]
    ) -> list[StackModel]:
        """Fit one stack per combiner. The members are fitted once and shared by all the stacks."""
        if self.in_sample:
            with Examples(df) as examples:
                members = _fit_members(self.members, examples, None)
                return _fit_combiners(
                    members,
                    score_all(_key_by_score_column(members), examples.rows),
                    combiners,
                )
        folded_df = assign_folds(df, ID, self.n_folds, stratify=TARGET, seed=self.seed)
        with Examples(
            folded_df,
            cache_rows=any(learner.reads_rows for learner in self.members.values()),
        ) as examples:
            cross_fits = [
                partial(learner.cross_fit, examples)
                for learner in self.members.values()
            ]
            models = dict(
                zip(
                    self.members,
                    run_concurrently(examples.spark, cross_fits),
                    strict=True,
                )
            )
            members = {
                name: models_by_fold.pop(None)
                for name, models_by_fold in models.items()
            }
            return _fit_combiners(
                members,
                score_own_folds(examples.rows, _key_by_score_column(models)),
                combiners,
            )

    def fit_without(self, examples: Examples, holdout_fold: HoldoutFold) -> StackModel:
        return self.fit(examples.without(holdout_fold))

    def restore(
        self, spark: SparkSession, folder: str, state: dict, parts: Mapping[str, Model]
    ) -> StackModel:
        return StackModel({name: parts[name] for name in self.members}, parts[COMBINER])

    def parameters(self) -> dict:
        return {"n_folds": self.n_folds, "in_sample": self.in_sample, "seed": self.seed}

    def parts(self) -> Mapping[str, Learner]:
        return {**self.members, COMBINER: self.combiner}

    def part_features(self, part: str, feature_names: list[str]) -> list[str]:
        return (
            list(_key_by_score_column(self.members))
            if part == COMBINER
            else feature_names
        )

    @classmethod
    def from_parameters(cls, parameters: dict, parts: Mapping[str, Learner]) -> Stack:
        return cls(
            {name: part for name, part in parts.items() if name != COMBINER},
            parts[COMBINER],
            **parameters,
        )


def fit_each(df: DataFrame, learners: Sequence[Learner]) -> list[Model]:
    """Fit several learners on the same rows. If all are stacks differing only by combiner, fit the members once."""
    first = learners[0]
    all_stacks = len(learners) > 1 and all(
        isinstance(learner, Stack) for learner in learners
    )
    if all_stacks and all(
        replace(learner, combiner=first.combiner) == first for learner in learners
    ):
        if all(list(learner.members) == list(first.members) for learner in learners):
            return first.fit_under(df, [learner.combiner for learner in learners])
    return run_concurrently(
        df.sparkSession, [partial(learner.fit, df) for learner in learners]
    )


def _fit_combiners(
    members: Mapping[str, Model], scored_df: DataFrame, combiners: Sequence[Learner]
) -> list[StackModel]:
    train_df = checkpoint_to_shared_dir(
        scored_df.select(
            ID, TARGET, column_array(_key_by_score_column(members)).alias(FEATURES)
        )
    )
    return [StackModel(members, combiner) for combiner in fit_each(train_df, combiners)]
