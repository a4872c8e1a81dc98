"""Build the training and test datasets for the claims models from the raw claims."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from foldcraft.functions.sql_text import column_array
from foldcraft.operators.frames import (
    IS_TRAIN,
    select_existing,
    union_train_test,
    with_expressions,
)
from foldcraft.operators.least_squares import grow_linear_groups, shuffle_columns
from foldcraft.plans import modelling
from foldcraft.plans.claims.features import (
    CHARACTER_COLUMNS,
    MAX_GROUP_SIZE,
    N_GROUPS,
    with_character_codes,
)
from foldcraft.plans.claims.raw import (
    ACTIVE_NUMERIC_COLUMNS,
    ACTIVE_STRING_COLUMNS,
    EXCLUDED_COLUMNS,
    read_all_claims,
)
from foldcraft.plans.tabular import encode_by_type
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table

HOLD_OUT_FRACTION = 0.33

# Random seed for shuffling the candidate columns of the linear feature groups.
GROUP_SEED = 12

_FIT_PREFIX = "fit_"


def build_sets(
    project: Project, data_dir: str, indicators_of: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Build, save and return the training and test datasets, with one column per feature.

    Ordinal encodings and z-scores are fitted on both tables, since they use no labels. The linear feature groups are
    fitted on the training claims only. The categorical features in ``indicators_of`` are also one-hot encoded.
    """
    claims_df = with_character_codes(
        read_all_claims(project.spark, data_dir).drop(*EXCLUDED_COLUMNS)
    )
    encoding = encode_by_type(
        project, claims_df, as_they_are=CHARACTER_COLUMNS, indicators_of=indicators_of
    )
    feature_cols = [*encoding.codes, *encoding.numbers, *CHARACTER_COLUMNS]
    encoded_df = select_existing(
        encoding.rows, [IS_TRAIN, "id", "target", *feature_cols, *encoding.indicators]
    )

    shuffled_cols = shuffle_columns(feature_cols, GROUP_SEED)
    groups = grow_linear_groups(
        encoded_df.filter(IS_TRAIN),
        shuffled_cols,
        "target",
        "id",
        N_GROUPS,
        MAX_GROUP_SIZE,
    )
    project.report("linear_groups", [asdict(group) for group in groups])
    fitted_exprs = {_FIT_PREFIX + group.name: group.fitted_value() for group in groups}
    return modelling.save_datasets(project, with_expressions(encoded_df, fitted_exprs))


def claims_data_set(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Build and save the datasets, and return each claim's features as one array column per feature family.

    ``codes`` holds categories ordinal-encoded by first appearance, with -1 for null. ``numbers`` holds z-scores, with
    -999 for missing values. ``v22_chars`` holds the code points of the high-cardinality column, and ``group_fits``
    holds the fitted values of the linear feature groups.
    """
    claims_df = union_train_test(*build_sets(Project.at(spark, project_dir), data_dir))
    feature_families = {
        "codes": ACTIVE_STRING_COLUMNS,
        "numbers": ACTIVE_NUMERIC_COLUMNS,
        "v22_chars": CHARACTER_COLUMNS,
        "group_fits": [
            name for name in claims_df.columns if name.startswith(_FIT_PREFIX)
        ],
    }
    return claims_df.select(
        IS_TRAIN,
        "id",
        "target",
        *(
            column_array(cols).alias(family)
            for family, cols in feature_families.items()
        ),
    )


def claims_holdout_split(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Hold out a third of the raw training claims, stratified by class, and save both splits with all columns."""
    project = Project.at(spark, project_dir)
    flagged_df = modelling.with_hold_out(
        read_table(spark, data_dir, "claims_train"), HOLD_OUT_FRACTION
    )
    splits = {
        f"raw_{name}": split_df
        for name, split_df in modelling.split_evaluation_sets(flagged_df).items()
    }
    project.report_shapes(
        "hold_out_split", **dict(zip(splits, project.store_all(splits), strict=True))
    )
    return flagged_df.select("id", "target", modelling.HELD_OUT)
