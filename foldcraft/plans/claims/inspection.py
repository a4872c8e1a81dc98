"""Profiling and data quality jobs that run on the raw claims before feature engineering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.operators.frames import IS_TRAIN
from foldcraft.operators.missing import MissingValuesError, count_missing_values
from foldcraft.operators.profile import (
    compute_column_ranges,
    estimate_cardinalities,
    find_constant_columns,
)
from foldcraft.plans.claims.raw import read_all_claims
from foldcraft.runtime import checkpoint_to_shared_dir, create_small_df
from foldcraft.sources.project import Project
from foldcraft.sources.tables import CLAIM_FEATURES, CLAIM_STRING_COLUMNS

log = logging.getLogger(__name__)


def missing_value_gate(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Count missing values per column, and save the claims only if no feature has any.

    If the check fails, the offending columns are logged and nothing is written to the project. The counts are returned
    either way.
    """
    claims_df = read_all_claims(spark, data_dir)
    is_blocking = (F.col("n_missing") > 0) & ~F.col("column_name").isin("id", "target")
    counts_df = checkpoint_to_shared_dir(
        count_missing_values(claims_df.drop(IS_TRAIN)).withColumn("blocks", is_blocking)
    )
    blocking_cols = {row.column_name for row in counts_df.filter("blocks").collect()}
    if blocking_cols:
        log.warning(
            "The claims were not stored. %s",
            MissingValuesError(sorted(blocking_cols, key=claims_df.columns.index)),
        )
    else:
        Project.at(spark, project_dir).store("complete_claims", claims_df)
    return counts_df


def constant_columns(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Flag constant features, counting missing as a distinct value, and save the claims without them."""
    claims_df = read_all_claims(spark, data_dir)
    constant_cols = find_constant_columns(claims_df, CLAIM_FEATURES)
    Project.at(spark, project_dir).store(
        "varying_claims", claims_df.drop(*constant_cols)
    )
    flags = [(name, name in constant_cols) for name in CLAIM_FEATURES]
    return create_small_df(spark, flags, "column_name string, dropped boolean")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's type and range, to help choose an out-of-range fill value."""
    return compute_column_ranges(read_all_claims(spark, data_dir), CLAIM_FEATURES)


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string feature's cardinality, to identify those with too many categories to one-hot encode."""
    return estimate_cardinalities(
        read_all_claims(spark, data_dir), CLAIM_STRING_COLUMNS
    )
