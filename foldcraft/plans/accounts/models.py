"""Jobs that validate, tune, explain and apply the accounts models. Each first builds and saves the datasets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from foldcraft.models import BoostedTrees, Learner, store
from foldcraft.models.search import Grid, all_combinations
from foldcraft.plans import modelling
from foldcraft.plans.accounts.data_set import HOLD_OUT_FRACTION, build_sets
from foldcraft.plans.accounts.settings import IMPORTANCE_TREES, MODELS
from foldcraft.plans.grids import GRIDS
from foldcraft.runtime import create_small_df
from foldcraft.sources import files
from foldcraft.sources.project import Project


def accounts_logistic_validation(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = MODELS["logistic"],
) -> DataFrame:
    """Evaluate the logistic model with 3-fold CV and a hold-out set, save it, and return out-of-sample predictions."""
    return _validate(spark, data_dir, project_dir, "logistic", learner)


def accounts_boosted_validation(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = MODELS["boosted"],
) -> DataFrame:
    """Evaluate the boosted model with 3-fold CV and a hold-out set, save it, and return out-of-sample predictions."""
    return _validate(spark, data_dir, project_dir, "boosted", learner)


def accounts_submission(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    model: str = "logistic",
) -> DataFrame:
    """Retrain the named model on all labelled accounts with its saved hyperparameters and write the submission file.

    If the project has no saved hyperparameters for the model, the defaults are saved first.
    """
    project = Project.at(spark, project_dir)
    store.save_settings_if_absent(spark, project.model_path(model), MODELS[model])
    build_sets(project, data_dir)
    return modelling.retrain_and_submit(project, model)


def logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    model: str = "logistic",
    grid: Grid = GRIDS["logistic"],
) -> DataFrame:
    """Run a grid search for the named model, scored by 3-fold CV log loss, then refit and save the best model."""
    project = Project.at(spark, project_dir)
    train_df, _ = build_sets(project, data_dir)
    trials = modelling.tune(
        project, model, MODELS[model], all_combinations(grid), train_df
    )
    param_names = [name for name in MODELS[model].parameters() if name in grid]
    return trials.select(*param_names, "mean_log_loss", "chosen", "at_edge")


def logistic_coefficients(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic model, reload it with validation, and return its coefficients and odds ratios.

    The features are standardised, so both are per standard deviation.
    """
    project = Project.at(spark, project_dir)
    model_dir = project.model_path("logistic")
    trained = modelling.train(MODELS["logistic"], build_sets(project, data_dir)[0])
    store.save_model(spark, model_dir, trained)
    loaded = store.load_model(spark, model_dir, trained.feature_names)
    coefficients = loaded.model.named_coefficients(loaded.feature_names)
    rows = [(name, value, math.exp(value)) for name, value in coefficients.items()]
    return create_small_df(
        spark, rows, "feature string, coef double, odds_ratio double"
    )


def feature_importance_ranking(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: BoostedTrees = IMPORTANCE_TREES,
    top: int = 50,
) -> DataFrame:
    """Return the ``top`` features by boosted tree split count, breaking ties by name. The trees are saved as text."""
    project = Project.at(spark, project_dir)
    trained = modelling.train(learner, build_sets(project, data_dir)[0])
    files.write_text(
        spark,
        project.path("reports", "counted_trees.txt"),
        trained.model.describe(trained.feature_names),
    )
    counts = trained.model.split_counts(trained.feature_names)
    ranking = sorted(counts, key=lambda name: (-counts[name], name))[:top]
    rows = [(rank, name, counts[name]) for rank, name in enumerate(ranking, start=1)]
    return create_small_df(spark, rows, "place int, feature string, n_splits bigint")


def _validate(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None,
    name: str,
    learner: Learner,
) -> DataFrame:
    project = Project.at(spark, project_dir)
    split_df = modelling.with_hold_out(
        build_sets(project, data_dir)[0], HOLD_OUT_FRACTION
    )
    return modelling.validate_on_folds_and_hold_out(
        project, name, learner, split_df
    ).select("id", "target", "fold", "p")
