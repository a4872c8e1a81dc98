"""A schema-driven binary classification pipeline for arbitrary tables.

Categorical and numeric features are identified by column type. The claims task uses the same encoding.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldcraft.functions.sql_text import column_array
from foldcraft.models import Learner, Logistic, store
from foldcraft.models.examples import FEATURES, ID, TARGET
from foldcraft.operators.categories import (
    IndicatorEncoder,
    apply_codebook,
    first_appearance_codes,
)
from foldcraft.operators.frames import (
    IS_TRAIN,
    select_existing,
    get_numeric_columns,
    split_string_columns,
    union_train_test,
    get_string_columns,
)
from foldcraft.operators.scaling import ZScoreScaler
from foldcraft.plans import modelling
from foldcraft.runtime import run_concurrently
from foldcraft.sources.csv import LineOptions
from foldcraft.sources.loading import load_tables
from foldcraft.sources.project import Project

# Sentinel value for missing z-scores.
NUMERIC_FILL_VALUE = -999.0

DEFAULT_LEARNER = Logistic(penalty="l2", c=0.1, balanced=True)

_RESERVED_COLUMNS = (IS_TRAIN, ID, TARGET, FEATURES, modelling.HELD_OUT)


@dataclass(frozen=True)
class TableSpec:
    """An input table's training DDL schema, unique id column, and 0/1 label column (absent from the test data).

    String columns in ``no_indicators`` are only label-encoded, which suits high-cardinality columns.
    """

    schema: str
    id: str
    label: str
    drop: Collection[str] = ()
    no_indicators: Collection[str] = ()


@dataclass(frozen=True)
class EncodedFeatures:
    """An encoded DataFrame and its feature names, grouped by encoding and listed in column order."""

    rows: DataFrame
    codes: list[str]
    numbers: list[str]
    indicators: list[str]


def encode_by_type(
    project: Project,
    combined_df: DataFrame,
    as_they_are: Collection[str] = (),
    indicators_of: Collection[str] = (),
) -> EncodedFeatures:
    """Label-encode string features and standardise numeric features, filling missing z-scores with a sentinel.

    String features in ``indicators_of`` also get -1/+1 indicator columns. The encoders and scaler use no labels, so
    they are fitted on the combined training and test rows.
    """
    non_string_df, string_df = split_string_columns(
        combined_df.drop(TARGET, *as_they_are), IS_TRAIN, ID
    )
    numeric_cols = get_numeric_columns(non_string_df, ignore=[ID])
    string_cols = get_string_columns(string_df, ignore=[ID])
    expanded_df = combined_df
    if cols_to_expand := [name for name in string_cols if name in indicators_of]:
        expanded_df = combined_df.select(
            "*",
            *IndicatorEncoder.fit(string_df, cols_to_expand).columns(
                signed=True, taken=combined_df.columns
            ),
        )
    scaler, encoded_df = run_concurrently(
        project.spark,
        [
            lambda: ZScoreScaler.fit(non_string_df, numeric_cols),
            lambda: (
                apply_codebook(
                    expanded_df,
                    first_appearance_codes(string_df, string_cols),
                    string_cols,
                    ID,
                )
                if string_cols
                else expanded_df
            ),
        ],
    )
    scaled_min, scaled_max = scaler.scaled_range()
    project.report(
        "range_before_filling",
        {"lowest": scaled_min, "highest": scaled_max, "fill": NUMERIC_FILL_VALUE},
    )
    return EncodedFeatures(
        scaler.transform(encoded_df, fill=NUMERIC_FILL_VALUE),
        string_cols,
        numeric_cols,
        expanded_df.columns[len(combined_df.columns) :],
    )


def build_sets(
    project: Project, spec: TableSpec, train_df: DataFrame, test_df: DataFrame
) -> EncodedFeatures:
    """Encode and save the training and test sets, and return their union. The ``features`` report lists the columns."""
    if missing_cols := sorted(
        {spec.id, spec.label, *spec.drop, *spec.no_indicators} - set(train_df.columns)
    ):
        raise ValueError(f"The schema has no column {', '.join(missing_cols)}.")
    feature_cols = sorted(set(train_df.columns) - {spec.id, spec.label, *spec.drop})
    supported_cols = {*get_numeric_columns(train_df), *get_string_columns(train_df)}
    if invalid_cols := [
        name
        for name in feature_cols
        if name not in supported_cols or name.lower() in _RESERVED_COLUMNS
    ]:
        raise ValueError(
            f"Drop {', '.join(invalid_cols)}: features are numbers or text, and not named any of {_RESERVED_COLUMNS}."
        )
    splits = (
        select_existing(df, [spec.id, spec.label, *feature_cols])
        for df in (train_df, test_df)
    )
    combined_df = union_train_test(
        *(df.withColumnsRenamed({spec.id: ID, spec.label: TARGET}) for df in splits)
    )
    encoded = encode_by_type(
        project, combined_df, indicators_of=set(feature_cols) - set(spec.no_indicators)
    )
    feature_groups = {
        "codes": encoded.codes,
        "numbers": encoded.numbers,
        "indicators": encoded.indicators,
    }
    saved_datasets = modelling.save_datasets(project, encoded.rows)
    project.report("features", feature_groups)
    return EncodedFeatures(union_train_test(*saved_datasets), **feature_groups)


def run_tabular_pipeline(
    project: Project,
    spec: TableSpec,
    train_csv: str,
    test_csv: str,
    line_options: LineOptions = LineOptions(),
    learner: Learner = DEFAULT_LEARNER,
) -> DataFrame:
    """Load two CSV files or directories, build the datasets, fit and save a model, and write its submission file.

    The model uses only numeric and indicator features, since category codes are not ordinal. Returns every row with
    its ``codes``, ``numbers`` and ``dummies`` arrays, ordered by column name, and its probability ``p``.
    """
    train_schema = StructType.fromDDL(spec.schema)
    schemas = {
        "train": spec.schema,
        "test": StructType([f for f in train_schema if f.name != spec.label]).toDDL(),
    }
    encoded = build_sets(
        project,
        spec,
        *load_tables(
            project, {"train": train_csv, "test": test_csv}, line_options, schemas
        ),
    )

    trained = modelling.train(
        learner, project.load(modelling.TRAINING).drop(*encoded.codes)
    )
    store.save_model(project.spark, project.model_path(learner.kind), trained)
    features_df = encoded.rows.select(
        IS_TRAIN,
        ID,
        F.col(TARGET).alias("label"),
        column_array(encoded.codes).cast("array<int>").alias("codes"),
        column_array(encoded.numbers).cast("array<double>").alias("numbers"),
        column_array(encoded.indicators).cast("array<int>").alias("dummies"),
        column_array(trained.feature_names).cast("array<double>").alias(FEATURES),
    )
    scored = project.store(
        f"{learner.kind}_predictions", trained.model.score(features_df).drop(FEATURES)
    )
    submission = scored.filter(~F.col(IS_TRAIN)).select(ID, "p")
    project.write_submission(
        learner.kind, submission.toDF(*modelling.SUBMISSION_HEADER)
    )
    return scored
