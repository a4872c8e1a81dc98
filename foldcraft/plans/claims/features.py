"""Feature engineering jobs for the claims data, each producing one feature family."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.sql_text import column_array
from foldcraft.functions.text import to_code_points
from foldcraft.operators.categories import (
    IndicatorEncoder,
    first_appearance_codes,
    indicator_levels,
)
from foldcraft.operators.frames import (
    IS_TRAIN,
    assemble_features,
    feature_names,
    with_expressions,
)
from foldcraft.operators.least_squares import fit_least_squares, grow_linear_groups
from foldcraft.operators.missing import fill_missing_numeric, fill_missing_strings
from foldcraft.operators.row_features import (
    with_interactions,
    with_zero_and_missing_counts,
)
from foldcraft.operators.scaling import ZScoreScaler
from foldcraft.operators.target_coding import (
    with_leave_one_out_encoding,
    with_smoothed_target_encoding,
)
from foldcraft.plans.claims.raw import (
    ACTIVE_NUMERIC_COLUMNS,
    ACTIVE_STRING_COLUMNS,
    HIGH_CARDINALITY_COLUMN,
    STRING_FILL_VALUE,
    read_all_claims,
    raw_feature_arrays,
)
from foldcraft.plans.tabular import NUMERIC_FILL_VALUE
from foldcraft.runtime import create_small_df
from foldcraft.sources.project import Project
from foldcraft.sources.tables import (
    CLAIM_FEATURES,
    CLAIM_NUMERIC_COLUMNS,
    CLAIM_STRING_COLUMNS,
    read_table,
)

# Number of linear feature groups to build, and the maximum number of columns per group.
N_GROUPS = 15
MAX_GROUP_SIZE = 5

CHARACTER_COLUMNS = tuple(
    f"{HIGH_CARDINALITY_COLUMN}_char{position}" for position in range(1, 5)
)


def claims_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the training claims: -999 for numeric columns and a hyphen for string columns."""
    claims_df = fill_missing_numeric(
        read_table(spark, data_dir, "claims_train"),
        CLAIM_NUMERIC_COLUMNS,
        NUMERIC_FILL_VALUE,
    )
    return fill_missing_strings(
        claims_df, CLAIM_STRING_COLUMNS, STRING_FILL_VALUE
    ).select("id", "target", *raw_feature_arrays())


def claims_zscore_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the test claims' numeric features using the training means and standard deviations."""
    scaler = ZScoreScaler.fit(
        read_table(spark, data_dir, "claims_train"), CLAIM_NUMERIC_COLUMNS
    )
    scaled_df = scaler.transform(read_table(spark, data_dir, "claims_test"))
    return scaled_df.select("id", column_array(CLAIM_NUMERIC_COLUMNS).alias("zscores"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training claim's label and imputed numeric features, with features ordered by column name."""
    claims_df = _read_imputed_training_numerics(spark, data_dir, CLAIM_NUMERIC_COLUMNS)
    assembled_df = assemble_features(
        claims_df, feature_names(claims_df, ["id", "target"])
    )
    return assembled_df.select(
        "id", F.col("target").cast("double").alias("label"), "features"
    )


def category_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of each string feature, ordinal-encoded by first appearance, with their row counts.

    Nulls are not encoded. The mapping stays distributed because one feature's cardinality grows with the table.
    """
    return first_appearance_codes(
        read_all_claims(spark, data_dir), CLAIM_STRING_COLUMNS
    )


def dummy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indicator columns that one-hot encoding would produce, with the number of ones in each.

    One category per feature is dropped so that its indicators do not sum to a constant.
    """
    return indicator_levels(
        read_all_claims(spark, data_dir),
        [name for name in CLAIM_STRING_COLUMNS if name != HIGH_CARDINALITY_COLUMN],
    )


def claims_one_hot_features(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """One-hot encode the active string features as a -1/+1 array, labelled by the ``indicator_names`` report."""
    claims_df = read_all_claims(spark, data_dir)
    encoder = IndicatorEncoder.fit(
        claims_df,
        [name for name in ACTIVE_STRING_COLUMNS if name != HIGH_CARDINALITY_COLUMN],
    )
    Project.at(spark, project_dir).report("indicator_names", encoder.names)
    return claims_df.select(
        IS_TRAIN, "id", encoder.vector(signed=True).alias("dummies")
    )


def with_character_codes(claims_df: DataFrame) -> DataFrame:
    """Add the high-cardinality column's four code points as columns, so similar strings get similar values."""
    code_points = to_code_points(
        F.col(HIGH_CARDINALITY_COLUMN), width=len(CHARACTER_COLUMNS)
    )
    return claims_df.withColumns(dict(zip(CHARACTER_COLUMNS, code_points, strict=True)))


def claims_character_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four code points of the high-cardinality column for each claim."""
    return with_character_codes(read_all_claims(spark, data_dir)).select(
        IS_TRAIN, "id", *CHARACTER_COLUMNS
    )


def feature_interactions(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("v10", "v14", "v21", "v40", "v50"),
) -> DataFrame:
    """Return all two-way and three-way interaction products of ``columns`` for each training claim."""
    claims_df = read_table(spark, data_dir, "claims_train").select("id", *columns)
    return with_interactions(claims_df, columns).drop(*columns)


def row_zero_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zero and missing feature values in each claim.

    Many claims are missing a whole block of columns, which a tree would otherwise need one split per column to detect.
    """
    counts_df = with_zero_and_missing_counts(
        read_all_claims(spark, data_dir), CLAIM_FEATURES
    )
    return counts_df.select(IS_TRAIN, "id", "n_zeros", "n_missing")


def smoothed_target_codes(
    spark: SparkSession, data_dir: str, prior_rows: float = 20
) -> DataFrame:
    """Target-encode two categorical columns and one column pair, smoothing towards the global mean."""
    encoding_specs = {
        "v22_code": ["v22"],
        "v56_code": ["v56"],
        "v24_v113_code": ["v24", "v113"],
    }
    encoded_df = with_smoothed_target_encoding(
        read_all_claims(spark, data_dir), encoding_specs, "target", "id", prior_rows
    )
    return encoded_df.select(IS_TRAIN, "id", *encoding_specs)


def leave_one_out_target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply leave-one-out target encoding to the high-cardinality column, so a claim's own label is excluded."""
    encoded_df = with_leave_one_out_encoding(
        read_all_claims(spark, data_dir), [HIGH_CARDINALITY_COLUMN], "target", "id"
    )
    return encoded_df.select(IS_TRAIN, "id", "n_others", "target_mean")


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares coefficients of the target on all active numeric features, without an intercept."""
    claims_df = _read_imputed_training_numerics(spark, data_dir, ACTIVE_NUMERIC_COLUMNS)
    coefficients = fit_least_squares(claims_df, ACTIVE_NUMERIC_COLUMNS, "target")
    return create_small_df(spark, coefficients.items(), "feature string, coef double")


def claims_linear_groups(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    columns: Sequence[str] = ACTIVE_NUMERIC_COLUMNS,
) -> DataFrame:
    """Build linear feature groups from ``columns`` in the given order, and return each group with its loss.

    Writes the coefficients to the ``linear_groups`` report and each claim's fitted values to ``linear_group_fits``.
    """
    project = Project.at(spark, project_dir)
    claims_df = _read_imputed_training_numerics(spark, data_dir, columns)
    groups = grow_linear_groups(
        claims_df, columns, "target", "id", N_GROUPS, MAX_GROUP_SIZE
    )
    project.report("linear_groups", [asdict(group) for group in groups])
    fitted_exprs = {group.name: group.fitted_value() for group in groups}
    project.store(
        "linear_group_fits",
        with_expressions(claims_df, fitted_exprs).select("id", *fitted_exprs),
    )
    summary_rows = [
        (group_no, group.name, group.loss)
        for group_no, group in enumerate(groups, start=1)
    ]
    return create_small_df(
        spark, summary_rows, "group_no int, feature_name string, loss double"
    )


def _read_imputed_training_numerics(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    claims_df = read_table(spark, data_dir, "claims_train").select(
        "id", "target", *columns
    )
    return fill_missing_numeric(claims_df, columns, NUMERIC_FILL_VALUE)
