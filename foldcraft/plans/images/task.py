"""Pipeline stages for the image task, and jobs that cross-validate and apply its fold models."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.models.examples import Examples
from foldcraft.models.softmax import (
    FoldModel,
    Softmax,
    mean_probabilities,
    out_of_fold_probabilities,
)
from foldcraft.operators.metrics import compute_multiclass_metrics
from foldcraft.operators.pictures import pooled_features
from foldcraft.operators.splits import assign_group_folds
from foldcraft.plans.images.arrays import (
    IMAGE_SIZE,
    TESTING_IMAGES,
    TRAINING_IMAGES,
    build_sets,
)
from foldcraft.plans.images.lists import CLASSES, N_FOLDS, class_index
from foldcraft.plans.stages import STAGES, Task
from foldcraft.runtime import SMALL_BATCH_SETTINGS, cached, with_defaults
from foldcraft.sources import files
from foldcraft.sources.project import Project

# Side length, in pixels, of the average-pooling window used to compute the classifier's features.
POOLING_CELL = 4

_MODELS_FILE = "models.json"


@dataclass(frozen=True)
class TrainingConfig:
    """A classifier and the number of subject-grouped folds used to cross-validate it.

    Test predictions are averaged over the fold models or, with ``refit``, come from one model trained on all subjects.
    """

    learner: Softmax
    n_folds: int = N_FOLDS
    refit: bool = False


class ImageTask(Task):
    """Cross-validates a classifier on subject-grouped folds and scores the test images."""

    models = {
        "average": TrainingConfig(Softmax(patience=3)),
        "warm_start": TrainingConfig(Softmax(patience=0, warm_start=True)),
        "single": TrainingConfig(Softmax(patience=3), n_folds=2, refit=True),
    }

    def data_stage(self, project: Project, data_dir: str) -> None:
        build_sets(project, data_dir)

    def model_stage(self, project: Project, model: str) -> DataFrame:
        project.require(TESTING_IMAGES)
        cross_validate(project, model, self.models[model])
        return submit(project, model)


TASK = ImageTask()


def cross_validate(project: Project, name: str, config: TrainingConfig) -> DataFrame:
    """Train and save the models for ``config``, report fold metrics, and return each image's out-of-fold ``probs``."""
    labelled_df = (
        project.load(TRAINING_IMAGES)
        .withColumn("label", class_index())
        .dropna(subset=["subject", "label"])
    )
    folds_df = assign_group_folds(labelled_df, "subject", config.n_folds)
    features_df = _with_features(folds_df).select(
        "img", "subject", "label", "fold", "features"
    )
    with with_defaults(project.spark, SMALL_BATCH_SETTINGS), cached(
        features_df
    ) as cached_df:
        train_df = cached_df.withColumnsRenamed({"img": "id", "label": "target"})
        with Examples(
            train_df, cache_rows=False, block_rows=config.learner.block_rows
        ) as examples:
            fold_models = config.learner.fit_folds(examples)
            refitted_models = (
                [config.learner.refit(examples, fold_models)] if config.refit else []
            )
        scored_df = cached_df.withColumn(
            "probs", out_of_fold_probabilities(fold_models)
        ).drop("features")
        predictions_df = project.store(f"{name}_validation", scored_df)

    payload = {
        "settings": asdict(config),
        "fold_models": [model.to_dict() for model in fold_models],
        "refitted": [model.to_dict() for model in refitted_models],
    }
    files.write_json(
        project.spark, files.join(project.model_path(name), _MODELS_FILE), payload
    )
    _report_folds(project, name, predictions_df, fold_models)
    return predictions_df


def submit(project: Project, name: str) -> DataFrame:
    """Write the saved models' mean class probabilities for the test images to a timestamped submission file."""
    payload = files.read_json(
        project.spark, files.join(project.model_path(name), _MODELS_FILE)
    )
    models = [
        FoldModel.from_dict(model_dict)
        for model_dict in payload["refitted"] or payload["fold_models"]
    ]
    scored_df = _with_features(project.load(TESTING_IMAGES)).withColumn(
        "probs", mean_probabilities(models)
    )
    probability_cols = [
        F.col("probs")[class_idx].alias(class_name)
        for class_idx, class_name in enumerate(CLASSES)
    ]
    with with_defaults(project.spark, SMALL_BATCH_SETTINGS):
        predictions_df = project.store(
            f"{name}_test_predictions", scored_df.select(*probability_cols, "img")
        )
    project.write_submission(name, predictions_df, time_stamped=True)
    return predictions_df


def image_subject_cv(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return each labelled image's class probabilities from an early-stopped model trained without its subject."""
    project = Project.at(spark, project_dir)
    build_sets(project, data_dir)
    return cross_validate(
        project, "average", replace(TASK.models["average"], n_folds=n_folds)
    )


def image_average_submission(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Predict test class probabilities by averaging independently trained models, one per subject-grouped fold."""
    return TASK.run(
        spark, STAGES, Project.at(spark, project_dir).root, data_dir, "average"
    )


def image_warm_start_submission(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Predict test class probabilities by averaging snapshots of one warm-started model, taken after each fold."""
    return TASK.run(
        spark, STAGES, Project.at(spark, project_dir).root, data_dir, "warm_start"
    )


def image_single_model_submission(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Predict test class probabilities with one model refitted on all subjects, its epoch count set by two-fold CV."""
    return TASK.run(
        spark, STAGES, Project.at(spark, project_dir).root, data_dir, "single"
    )


def _with_features(images_df: DataFrame) -> DataFrame:
    return images_df.withColumn(
        "features", pooled_features(F.col("pixels"), IMAGE_SIZE, POOLING_CELL)
    )


def _report_folds(
    project: Project, name: str, predictions_df: DataFrame, models: list[FoldModel]
) -> None:
    metric_rows = sorted(compute_multiclass_metrics(predictions_df).collect())
    fold_metrics = [
        {
            "fold": row.fold,
            "n": row.n,
            "loss": row.loss,
            "acc": row.acc,
            "best_epoch": model.best_epoch,
        }
        for row, model in zip(metric_rows, models, strict=True)
    ]
    mean_metrics = {
        "mean_loss": metric_rows[0].mean_loss,
        "mean_acc": metric_rows[0].mean_acc,
    }
    project.report(f"{name}_folds", {"folds": fold_metrics} | mean_metrics)
