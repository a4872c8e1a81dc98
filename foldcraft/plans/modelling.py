"""Steps shared by all tabular tasks: save the datasets, validate a learner, and write a submission file.

A saved dataset has ``id``, ``target`` (except for the test set) and one column per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.models import Learner, store
from foldcraft.models.base import fit_all, score_own_folds
from foldcraft.models.ensembles import fit_each
from foldcraft.models.examples import FEATURES, FOLD, ID, TARGET, Examples
from foldcraft.models.search import Candidate, search
from foldcraft.models.store import TrainedModel
from foldcraft.operators.frames import (
    assemble_features,
    feature_names,
    split_train_test,
)
from foldcraft.operators.metrics import compute_binary_metrics, summarise_fold_metrics
from foldcraft.operators.splits import assign_folds, assign_hold_out
from foldcraft.runtime import checkpoint_to_shared_dir, run_concurrently
from foldcraft.sources.project import Project

TRAINING, TESTING = "training", "testing"
EVALUATION_TRAINING = "evaluation_training"
EVALUATION_TESTING = "evaluation_testing"
HELD_OUT = "held_out"

# Column names of the submission file.
SUBMISSION_HEADER = ("ID", "PredictedProb")


def save_datasets(
    project: Project, combined_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Save the training and test sets, provided no values are missing, and return them reloaded from storage."""
    train_df, test_df = split_train_test(combined_df, TARGET)
    train_df, test_df = project.store_complete({TRAINING: train_df, TESTING: test_df})
    project.report_shapes("sets", training=train_df, testing=test_df)
    return train_df, test_df


def with_hold_out(train_df: DataFrame, share: float) -> DataFrame:
    """Flag a deterministic, stratified fraction of the rows as ``held_out``."""
    return assign_hold_out(train_df, ID, share, stratify=TARGET, output=HELD_OUT)


def split_evaluation_sets(marked: DataFrame) -> dict[str, DataFrame]:
    """Split on ``held_out`` and return the training and hold-out sets, keyed by dataset name."""
    held_out = F.col(HELD_OUT)
    conditions = {EVALUATION_TRAINING: ~held_out, EVALUATION_TESTING: held_out}
    return {
        name: marked.filter(condition).drop(HELD_OUT)
        for name, condition in conditions.items()
    }


def load_evaluation_sets(project: Project) -> DataFrame:
    """Load and union the saved training and hold-out splits, adding a ``held_out`` flag."""
    train_df = project.load(EVALUATION_TRAINING).withColumn(HELD_OUT, F.lit(False))
    return train_df.unionByName(
        project.load(EVALUATION_TESTING).withColumn(HELD_OUT, F.lit(True))
    )


def as_examples(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Assemble the feature columns into ``features`` and return the result with the ordered feature names."""
    feature_cols = feature_names(df, [ID, TARGET, HELD_OUT])
    return assemble_features(df, feature_cols, FEATURES), feature_cols


def train(learner: Learner, df: DataFrame) -> TrainedModel:
    """Fit a learner on all rows of a dataset."""
    examples_df, feature_cols = as_examples(df)
    return TrainedModel(learner, learner.fit(examples_df), feature_cols)


def validate_on_hold_out(
    project: Project, name: str, learner: Learner, marked: DataFrame
) -> DataFrame:
    """Fit on the rows that are not ``held_out``, save the model with its hold-out metrics, and score all rows."""
    trained = train(learner, marked.filter(~F.col(HELD_OUT)))
    predictions = _save_with_predictions(
        project, name, trained, trained.score_table(marked)
    )
    _save_hold_out_results(
        project, name, compute_binary_metrics(predictions.filter(HELD_OUT))
    )
    return predictions


def validate_on_folds_and_hold_out(
    project: Project, name: str, learner: Learner, marked: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Like :func:`validate_on_hold_out`, but also cross-validate on the training rows and report per-fold metrics.

    All predictions are out-of-sample. ``fold`` is null for the held-out rows.
    """
    examples_df, feature_cols = as_examples(marked)
    folds_df = assign_folds(
        examples_df.filter(~F.col(HELD_OUT)), ID, n_folds, stratify=TARGET
    )
    with Examples(folds_df, learner.reads_rows) as examples:
        excluded_folds = [None, *examples.folds]
        models = dict(
            zip(
                excluded_folds,
                fit_all(examples, [(learner, fold) for fold in excluded_folds]),
                strict=True,
            )
        )
    combined_df = folds_df.unionByName(
        examples_df.filter(HELD_OUT), allowMissingColumns=True
    )
    predictions = score_own_folds(combined_df, {"p": models}).drop(FEATURES)
    predictions = _save_with_predictions(
        project, name, TrainedModel(learner, models[None], feature_cols), predictions
    )
    metrics = checkpoint_to_shared_dir(compute_binary_metrics(predictions, [FOLD]))
    _save_hold_out_results(
        project, name, metrics.filter(F.col(FOLD).isNull()).drop(FOLD)
    )
    _report_folds(project, name, metrics.filter(F.col(FOLD).isNotNull()))
    return predictions


def tune(
    project: Project,
    name: str,
    learner: Learner,
    candidates: Sequence[Candidate],
    df: DataFrame,
) -> DataFrame:
    """Run a hyperparameter search over the candidates and save the best model, refitted on all rows.

    Returns one row per candidate: its hyperparameters, ``mean_log_loss``, ``chosen``, and ``at_edge``, which is true if
    it was chosen with a value on the boundary of the search range. Candidates that use early stopping also have
    ``n_rounds`` and ``stopped_early``, which is false if they reached the round limit.
    """
    examples_df, feature_cols = as_examples(df)
    result = search(examples_df, learner, candidates)
    model_dir = project.model_path(name)
    store.save_model(
        project.spark,
        model_dir,
        TrainedModel(result.best.learner, result.model, feature_cols),
    )
    store.save_results(
        project.spark, model_dir, {"mean_log_loss": result.best.mean_log_loss}
    )
    trial_rows = [
        trial.figures()
        | {
            "chosen": trial is result.best,
            "at_edge": trial is result.best and bool(result.edges),
        }
        for trial in result.trials
    ]
    project.report(
        f"{name}_search", {"trials": trial_rows, "parameters_at_edge": result.edges}
    )
    return project.spark.createDataFrame(pa.Table.from_pylist(trial_rows))


def retrain_and_submit(project: Project, name: str) -> DataFrame:
    """Retrain a model on the training set with its saved hyperparameters and write its test set predictions."""
    return retrain_and_submit_each(project, [name])[0]


def retrain_and_submit_each(project: Project, names: Sequence[str]) -> list[DataFrame]:
    """Like :func:`retrain_and_submit` for several models, running any fits they have in common only once."""
    learners = [_load_learner(project, name) for name in names]
    examples_df, feature_cols = as_examples(project.load(TRAINING))
    trained = [
        TrainedModel(*fitted, feature_cols)
        for fitted in zip(learners, fit_each(examples_df, learners), strict=True)
    ]
    return run_concurrently(
        project.spark,
        [
            partial(_write_submission, project, *args)
            for args in zip(names, trained, strict=True)
        ],
    )


def _load_learner(project: Project, name: str) -> Learner:
    model_dir = project.model_path(name)
    learner = store.load_settings(project.spark, model_dir)
    project.report(
        f"{name}_loaded",
        {"kind": learner.kind, "results": store.load_results(project.spark, model_dir)},
    )
    return learner


def _write_submission(project: Project, name: str, trained: TrainedModel) -> DataFrame:
    scored = trained.score_table(project.load(TESTING), "predicted_prob")
    predictions = project.store(
        f"{name}_test_predictions", scored.select(ID, "predicted_prob")
    )
    project.write_submission(name, predictions.toDF(*SUBMISSION_HEADER))
    return predictions


def _save_with_predictions(
    project: Project, name: str, trained: TrainedModel, predictions: DataFrame
) -> DataFrame:
    """Save a model and its validation predictions concurrently, and return the predictions reloaded from storage."""
    writes = [
        partial(project.store, f"{name}_validation", predictions),
        partial(store.save_model, project.spark, project.model_path(name), trained),
    ]
    return run_concurrently(project.spark, writes)[0]


def _save_hold_out_results(project: Project, name: str, metrics: DataFrame) -> None:
    results = metrics.first().asDict()
    store.save_results(project.spark, project.model_path(name), results)
    project.report(f"{name}_hold_out", results)


def _report_folds(project: Project, name: str, fold_metrics: DataFrame) -> None:
    folds = [row.asDict() for row in sorted(fold_metrics.collect())]
    project.report(
        f"{name}_folds",
        {
            "folds": folds,
            "summary": summarise_fold_metrics(fold_metrics).first().asDict(),
        },
    )
