"""Saving and loading learners and models.

A model folder contains ``settings.json`` (kind and parameters), ``model.json`` (feature names and fitted state),
``results.json`` (validation metrics) and, for an ensemble, one such folder per component under ``parts``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldcraft.models.base import Learner, Model
from foldcraft.models.examples import FEATURES
from foldcraft.operators.frames import assemble_features
from foldcraft.runtime import run_concurrently
from foldcraft.sources import files

_SETTINGS = "settings.json"
_MODEL = "model.json"
_RESULTS = "results.json"
_PARTS = "parts"


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model with the learner that produced it and its ordered feature names."""

    learner: Learner
    model: Model
    feature_names: list[str]

    def score_table(self, df: DataFrame, output: str = "p") -> DataFrame:
        """Replace the feature columns of a batch or streaming DataFrame with the positive-class probability."""
        if missing := [
            name for name in self.feature_names if name not in set(df.columns)
        ]:
            raise ValueError(
                f"The table lacks features that the model was fitted on: {', '.join(missing)}"
            )
        return self.model.score(
            assemble_features(df, self.feature_names, FEATURES), output
        ).drop(FEATURES)


def save_settings(spark: SparkSession, folder: str, learner: Learner) -> None:
    """Save the settings of a learner and its components, each in its own folder."""
    for name, part in learner.parts().items():
        save_settings(spark, files.join(folder, _PARTS, name), part)
    files.write_json(spark, files.join(folder, _SETTINGS), _serialise_settings(learner))


def save_settings_if_absent(spark: SparkSession, folder: str, learner: Learner) -> None:
    """Save a learner's settings unless the folder already has them.

    Existing settings may have been chosen for a saved model by a hyperparameter search.
    """
    if not files.exists(spark, files.join(folder, _SETTINGS)):
        save_settings(spark, folder, learner)


def load_settings(spark: SparkSession, folder: str) -> Learner:
    """Load a learner, raising an error if its settings or those of any component are missing."""
    settings = files.read_json(spark, files.join(folder, _SETTINGS))
    if settings["kind"] not in Learner.kinds:
        raise ValueError(f"{folder}: unknown model kind '{settings['kind']}'.")
    parts = {
        name: load_settings(spark, files.join(folder, _PARTS, name))
        for name in settings["parts"]
    }
    return Learner.kinds[settings["kind"]].from_parameters(
        settings["parameters"], parts
    )


def save_model(spark: SparkSession, folder: str, trained: TrainedModel) -> None:
    """Save settings, feature names and fitted state."""
    save_settings(spark, folder, trained.learner)
    _save_state(spark, folder, trained.learner, trained.model, trained.feature_names)


def load_model(
    spark: SparkSession, folder: str, feature_names: Sequence[str] | None = None
) -> TrainedModel:
    """Load a model, validating it against the saved settings and, if given, ``feature_names``."""
    learner = load_settings(spark, folder)
    saved_names = files.read_json(spark, files.join(folder, _MODEL))["feature_names"]
    if feature_names is not None and list(feature_names) != saved_names:
        raise ValueError(
            f"{folder}: the model was fitted on other features: {', '.join(saved_names)}"
        )
    return TrainedModel(learner, _load_state(spark, folder, learner), saved_names)


def save_results(spark: SparkSession, folder: str, results: dict) -> None:
    """Save validation metrics in the model folder."""
    files.write_json(spark, files.join(folder, _RESULTS), results)


def load_results(spark: SparkSession, folder: str) -> dict | None:
    """Load a model's validation metrics, or return ``None`` if none were saved."""
    path = files.join(folder, _RESULTS)
    return files.read_json(spark, path) if files.exists(spark, path) else None


def _serialise_settings(learner: Learner) -> dict:
    return {
        "kind": learner.kind,
        "parameters": learner.parameters(),
        "parts": list(learner.parts()),
    }


def _save_state(
    spark: SparkSession,
    folder: str,
    learner: Learner,
    model: Model,
    feature_names: list[str],
) -> None:
    """Save fitted state recursively. ``model.json`` is written last, so an interrupted save does not create it."""
    save_tasks = [
        partial(
            _save_state,
            spark,
            files.join(folder, _PARTS, name),
            part,
            model.parts()[name],
            learner.part_features(name, feature_names),
        )
        for name, part in learner.parts().items()
    ]
    run_concurrently(spark, save_tasks)
    manifest = _serialise_settings(learner) | {
        "feature_names": feature_names,
        "state": model.save_state(spark, folder),
    }
    files.write_json(spark, files.join(folder, _MODEL), manifest)


def _load_state(spark: SparkSession, folder: str, learner: Learner) -> Model:
    manifest = files.read_json(spark, files.join(folder, _MODEL))
    if any(
        manifest[key] != value for key, value in _serialise_settings(learner).items()
    ):
        raise ValueError(
            f"{folder}: the settings were changed after the model was fitted."
        )
    parts = {
        name: _load_state(spark, files.join(folder, _PARTS, name), part)
        for name, part in learner.parts().items()
    }
    return learner.restore(
        spark,
        folder,
        manifest["state"] | {"n_features": len(manifest["feature_names"])},
        parts,
    )
