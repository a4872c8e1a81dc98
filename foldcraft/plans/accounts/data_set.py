"""Build the training and test datasets for the accounts models from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.operators.frames import (
    IS_TRAIN,
    assemble_features,
    feature_names,
    union_train_test,
)
from foldcraft.operators.scaling import ZScoreScaler
from foldcraft.operators.splits import assign_folds, with_balanced_weights
from foldcraft.plans import modelling
from foldcraft.sources.project import Project
from foldcraft.sources.tables import ACCOUNT_FEATURES, read_table

HOLD_OUT_FRACTION = 0.3


def read_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the training and test accounts, with an ``is_train`` flag."""
    return union_train_test(
        read_table(spark, data_dir, "accounts_train"),
        read_table(spark, data_dir, "accounts_test"),
    )


def build_sets(project: Project, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Standardise the features over both tables, drop constant ones, and save and return the training and test sets.

    The ``columns`` report lists the kept and dropped features.
    """
    accounts = read_all_accounts(project.spark, data_dir)
    scaler = ZScoreScaler.fit(accounts, ACCOUNT_FEATURES)
    datasets = modelling.save_datasets(
        project, scaler.transform(accounts).drop(*scaler.constant)
    )
    project.report("columns", {"kept": scaler.varying, "dropped": scaler.constant})
    return datasets


def accounts_data_set(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Build and save the datasets, and return each account's z-scores as an array ordered by feature name."""
    accounts = union_train_test(*build_sets(Project.at(spark, project_dir), data_dir))
    return assemble_features(
        accounts, feature_names(accounts, [IS_TRAIN, "id", "target"])
    )


def stratified_folds(spark: SparkSession, data_dir: str, n_folds: int = 3) -> DataFrame:
    """Assign the labelled accounts to random folds, stratified by target."""
    return assign_folds(
        _read_targets(spark, data_dir), "id", n_folds, stratify="target"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample weight for each labelled account that balances the minority and majority classes."""
    return with_balanced_weights(_read_targets(spark, data_dir), "target")


def _read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts_train").select("id", "target")
