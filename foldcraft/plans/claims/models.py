"""Jobs that train, validate, tune and apply claims models.

Each job first builds and saves the claims datasets. A validation job then fits on two thirds of the training claims,
saves the model with its metrics on the held-out third, and returns the probability ``p`` for every training claim.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.measures import predicted_class
from foldcraft.models import Learner, store
from foldcraft.models.base import score_out_of_fold
from foldcraft.models.examples import Examples
from foldcraft.models.level_logistic import LevelModel, fit_level_model
from foldcraft.models.search import Grid, all_combinations
from foldcraft.operators.categories import indicator_levels
from foldcraft.operators.splits import assign_folds
from foldcraft.plans import modelling
from foldcraft.plans.claims.data_set import HOLD_OUT_FRACTION, build_sets
from foldcraft.plans.claims.raw import HIGH_CARDINALITY_COLUMN, read_all_claims
from foldcraft.plans.claims.settings import (
    QUICK_MODELS,
    QUICK_BOOSTED_GRID,
    BOOSTED_SEARCH_BASE,
    KERNEL_SEARCH_BASE,
)
from foldcraft.plans.grids import GRIDS
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table

# Conventional short kernel names, used when reporting results.
_KERNEL_LABELS = {"cubic": "poly", "radial": "rbf"}


def claims_logistic_model(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["logistic"],
) -> DataFrame:
    """Validate an L1-regularised logistic regression, which shrinks uninformative features' coefficients to zero."""
    return _with_predicted_class(
        _validate(spark, data_dir, project_dir, "logistic", learner)
    )


def claims_elastic_net_model(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["elastic_net"],
) -> DataFrame:
    """Validate a logistic regression with an elastic-net penalty."""
    return _with_predicted_class(
        _validate(spark, data_dir, project_dir, "elastic_net", learner)
    )


def claims_kernel_model(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["kernel"],
) -> DataFrame:
    """Validate a support vector classifier with calibrated probabilities, using an RBF kernel by default."""
    return _with_predicted_class(
        _validate(spark, data_dir, project_dir, "kernel", learner)
    )


def claims_boosted_model(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["boosted"],
) -> DataFrame:
    """Validate gradient-boosted trees. The saved model includes the fold losses used to select the number of trees."""
    return _with_predicted_class(
        _validate(spark, data_dir, project_dir, "boosted", learner)
    )


def claims_extra_trees_model(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["extra_trees"],
) -> DataFrame:
    """Validate extremely randomised trees."""
    return _with_predicted_class(
        _validate(spark, data_dir, project_dir, "extra_trees", learner)
    )


def claims_forest_model(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["forest"],
) -> DataFrame:
    """Validate a random forest."""
    return _with_predicted_class(
        _validate(spark, data_dir, project_dir, "forest", learner)
    )


def claims_average_ensemble(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["average"],
) -> DataFrame:
    """Validate an averaging ensemble of the four base models, also returning each base model's probabilities."""
    return _validate(spark, data_dir, project_dir, "average", learner)


def claims_logistic_stack(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["logistic_stack"],
) -> DataFrame:
    """Validate a stacking ensemble of the four base models with an L1 logistic regression meta-learner."""
    return _validate(spark, data_dir, project_dir, "logistic_stack", learner)


def claims_extra_trees_stack(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["extra_trees_stack"],
) -> DataFrame:
    """Validate a stacking ensemble of the four base models with an extra-trees meta-learner."""
    return _validate(spark, data_dir, project_dir, "extra_trees_stack", learner)


def claims_boosted_stack(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = QUICK_MODELS["boosted_stack"],
) -> DataFrame:
    """Validate a stacking ensemble of the four base models with a boosted-tree meta-learner."""
    return _validate(spark, data_dir, project_dir, "boosted_stack", learner)


def claims_submission(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    model: str = "elastic_net",
    catalogue: Mapping[str, Learner] = QUICK_MODELS,
) -> DataFrame:
    """Retrain the named model on all labelled claims with its saved hyperparameters and write the submission file.

    If the project has no saved hyperparameters for the model, those from ``catalogue`` are saved first.
    """
    project = Project.at(spark, project_dir)
    store.save_settings_if_absent(spark, project.model_path(model), catalogue[model])
    build_sets(project, data_dir)
    return modelling.retrain_and_submit(project, model)


def claims_stack_submission(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    combiner: str = "logistic",
    catalogue: Mapping[str, Learner] = QUICK_MODELS,
) -> DataFrame:
    """Write a stack's submission file. ``combiner`` is the meta-learner: ``logistic``, ``extra_trees`` or ``boosted``."""
    return claims_submission(
        spark, data_dir, project_dir, f"{combiner}_stack", catalogue
    )


def claims_tree_stack_submissions(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    catalogue: Mapping[str, Learner] = QUICK_MODELS,
) -> DataFrame:
    """Retrain the extra-trees and boosted stacks with their saved hyperparameters, and write a submission for each."""
    project = Project.at(spark, project_dir)
    stack_names = {"extra": "extra_trees_stack", "boosted": "boosted_stack"}
    for name in stack_names.values():
        store.save_settings_if_absent(spark, project.model_path(name), catalogue[name])
    build_sets(project, data_dir)
    submissions = modelling.retrain_and_submit_each(project, list(stack_names.values()))
    extra_trees_df, boosted_df = (
        df.select(F.lit(label).alias("combiner"), "*")
        for label, df in zip(stack_names, submissions)
    )
    return extra_trees_df.unionByName(boosted_df)


def claims_wide_code_model(
    spark: SparkSession, data_dir: str, project_dir: str | None = None, c: float = 0.1
) -> DataFrame:
    """Score the test claims on the high-cardinality column alone, with one L2-regularised coefficient per category."""
    project = Project.at(spark, project_dir)
    model_dir = project.model_path("wide_code")
    categories_df = indicator_levels(
        read_all_claims(spark, data_dir), [HIGH_CARDINALITY_COLUMN]
    ).select("category")
    fit_level_model(
        read_table(spark, data_dir, "claims_train"),
        HIGH_CARDINALITY_COLUMN,
        categories_df,
        c,
    ).save(model_dir)
    test_df = read_table(spark, data_dir, "claims_test").select(
        "id", HIGH_CARDINALITY_COLUMN
    )
    scored_df = (
        LevelModel.load(spark, model_dir)
        .score(test_df, "predicted_prob")
        .drop(HIGH_CARDINALITY_COLUMN)
    )
    predictions_df = project.store("wide_code_test_predictions", scored_df)
    project.write_submission(
        "wide_code", predictions_df.toDF(*modelling.SUBMISSION_HEADER)
    )
    return predictions_df


def out_of_fold_predictions(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    members: Mapping[str, Learner] = QUICK_MODELS["average"].parts(),
    n_folds: int = 3,
) -> DataFrame:
    """Return each base model's out-of-fold probability for every training claim, as input for a meta-learner."""
    project = Project.at(spark, project_dir)
    train_df, _ = modelling.as_examples(build_sets(project, data_dir)[0])
    folds_df = assign_folds(train_df, "id", n_folds, stratify="target")
    with Examples(
        folds_df, cache_rows=any(learner.reads_rows for learner in members.values())
    ) as examples:
        scores_df = project.store(
            "out_of_fold_predictions",
            score_out_of_fold(examples, members).drop("features"),
        )
    unpivoted_df = scores_df.unpivot(
        ["id", "target", "fold"], list(members), "model", "p"
    )
    return unpivoted_df.select("id", "model", "target", "fold", "p")


def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = BOOSTED_SEARCH_BASE,
    grid: Grid = QUICK_BOOSTED_GRID,
) -> DataFrame:
    """Grid-search the boosted trees over ``grid``, ranking by early-stopped loss, and save the best model.

    The default grid varies learning rate, depth, minimum leaf weight, split penalty and row and column subsampling.
    """
    project = Project.at(spark, project_dir)
    return modelling.tune(
        project,
        "boosted",
        learner,
        all_combinations(grid),
        build_sets(project, data_dir)[0],
    )


def kernel_grid_search(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    learner: Learner = KERNEL_SEARCH_BASE,
    grid: Grid = GRIDS["kernel"],
) -> DataFrame:
    """Grid-search the SVM's kernel, cost and kernel width by three-fold log loss, and save the best model."""
    project = Project.at(spark, project_dir)
    trials_df = modelling.tune(
        project,
        "kernel",
        learner,
        all_combinations(grid),
        build_sets(project, data_dir)[0],
    )
    param_names = [name for name in learner.parameters() if name in grid]
    return trials_df.select(*param_names, "mean_log_loss", "chosen").replace(
        _KERNEL_LABELS
    )


def elastic_net_grid_search(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Grid-search the elastic net's penalty strength and L1 ratio by three-fold log loss, and save the best model."""
    project = Project.at(spark, project_dir)
    candidates = all_combinations(GRIDS["elastic_net"])
    return modelling.tune(
        project,
        "elastic_net",
        QUICK_MODELS["elastic_net"],
        candidates,
        build_sets(project, data_dir)[0],
    )


def _validate(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None,
    name: str,
    learner: Learner,
) -> DataFrame:
    project = Project.at(spark, project_dir)
    train_df, _ = build_sets(project, data_dir)
    return modelling.validate_on_hold_out(
        project, name, learner, modelling.with_hold_out(train_df, HOLD_OUT_FRACTION)
    )


def _with_predicted_class(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.withColumn("predicted", predicted_class(F.col("p")))
