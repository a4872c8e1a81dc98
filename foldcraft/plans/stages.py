"""Run a task in stages that share data only through the project directory, so each can be run independently."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldcraft.models import Learner
from foldcraft.models.search import Grid, all_combinations, one_change_at_a_time
from foldcraft.plans import modelling
from foldcraft.sources.project import Project

STAGES = ("data", "model")

# Name of the data stage's status report. If the stage was interrupted, its datasets may come from two different runs.
_DATA_STAGE = "data_stage"


class Task(ABC):
    """Base class for a prediction pipeline from raw tables to a submission file."""

    models: Mapping[str, object]

    @abstractmethod
    def data_stage(self, project: Project, data_dir: str) -> None:
        """Build and save the datasets from the raw tables."""

    @abstractmethod
    def model_stage(self, project: Project, model: str) -> DataFrame:
        """Validate and save the named model using only the saved datasets, then write and return its predictions."""

    def run(
        self,
        spark: SparkSession,
        stages: Collection[str],
        project_dir: str | None,
        data_dir: str | None = None,
        model: str | None = None,
        resume: bool = False,
    ) -> DataFrame | None:
        """Run the selected stages in a project directory. ``model`` defaults to the first of ``models``.

        Returns the predictions if the model stage ran. Stages are idempotent: a rerun overwrites their outputs with
        the same results. With ``resume``, a data stage that has already finished is skipped.
        """
        model = self.model_name(model)
        if not project_dir:
            raise ValueError(
                "A project folder is required: the stages hand over through it."
            )
        if not stages or not set(stages) <= set(STAGES):
            raise ValueError(
                f"Choose stages from {', '.join(STAGES)}, not {list(stages)}."
            )
        if "data" in stages and not data_dir:
            raise ValueError("The data stage needs the folder of the raw tables.")
        project = Project.at(spark, project_dir)
        project.create_output_folders()
        if "data" in stages and not (
            resume and _read_data_stage_state(project) == "finished"
        ):
            project.report(_DATA_STAGE, "started")
            self.data_stage(project, data_dir)
            project.report(_DATA_STAGE, "finished")
        return (
            self.model_stage(_require_data_stage_not_interrupted(project), model)
            if "model" in stages
            else None
        )

    def model_name(self, model: str | None) -> str:
        """Validate and return the model name, defaulting to the first of ``models``."""
        if model and model not in self.models:
            raise ValueError(
                f"Choose a model from {', '.join(self.models)}, not '{model}'."
            )
        return model or next(iter(self.models))


@dataclass(frozen=True)
class TabularTask(Task):
    """Binary classification on a labelled and an unlabelled table. ``grids`` maps model kinds to hyperparameter grids."""

    build_sets: Callable[[Project, str], tuple[DataFrame, DataFrame]]
    hold_out_share: float
    validate: Callable[[Project, str, Learner, DataFrame], DataFrame]
    models: Mapping[str, Learner]
    grids: Mapping[str, Grid]

    def data_stage(self, project: Project, data_dir: str) -> None:
        train_df, _ = self.build_sets(project, data_dir)
        splits = modelling.split_evaluation_sets(
            modelling.with_hold_out(train_df, self.hold_out_share)
        )
        project.report_shapes(
            "evaluation_sets",
            **dict(zip(splits, project.store_complete(splits), strict=True)),
        )

    def model_stage(self, project: Project, model: str) -> DataFrame:
        project.require(modelling.TRAINING, modelling.TESTING)
        self.validate(
            project, model, self.models[model], modelling.load_evaluation_sets(project)
        )
        return modelling.retrain_and_submit(project, model)

    def search(
        self, project: Project, model: str | None = None, one_at_a_time: bool = False
    ) -> DataFrame:
        """Run a grid search on the saved rows that are not held out, save the best model, and return the trials."""
        model = self.model_name(model)
        learner = self.models[model]
        if learner.kind not in self.grids:
            raise ValueError(
                f"There are grids for {', '.join(self.grids)}, but none for {learner.kind}."
            )
        grid = self.grids[learner.kind]
        candidates = (
            one_change_at_a_time(learner, grid)
            if one_at_a_time
            else all_combinations(grid)
        )
        train_df = _require_data_stage_not_interrupted(project).load(
            modelling.EVALUATION_TRAINING
        )
        return modelling.tune(project, model, learner, candidates, train_df)

    def submit(self, project: Project, model: str | None = None) -> DataFrame:
        """Retrain a model with the hyperparameters saved by validation or a search, and write its submission file."""
        return modelling.retrain_and_submit(
            _require_data_stage_not_interrupted(project), self.model_name(model)
        )


def _read_data_stage_state(project: Project) -> str | None:
    try:
        return project.read_report(_DATA_STAGE)
    except FileNotFoundError:
        return None


def _require_data_stage_not_interrupted(project: Project) -> Project:
    if _read_data_stage_state(project) == "started":
        raise FileNotFoundError(
            f"The data stage in {project.root} did not run to its end. Run it again first."
        )
    return project
