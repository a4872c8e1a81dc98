"""Column definitions and CSV ingestion for the raw claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from foldcraft.functions.sql_text import column_array
from foldcraft.operators.frames import IS_TRAIN, union_train_test
from foldcraft.sources import files
from foldcraft.sources.csv import LineOptions
from foldcraft.sources.loading import load_tables
from foldcraft.sources.project import Project
from foldcraft.sources.tables import (
    CLAIM_NUMERIC_COLUMNS,
    CLAIM_STRING_COLUMNS,
    read_table,
)

# Columns that the models do not use.
EXCLUDED_COLUMNS = tuple(
    "v8 v23 v25 v31 v36 v37 v46 v51 v53 v54 v63 v73 v75 v79 v81 v82 v89 v92 v95 "
    "v105 v107 v108 v109 v110 v116 v117 v118 v119 v123 v124 v128".split()
)
ACTIVE_NUMERIC_COLUMNS = tuple(
    name for name in CLAIM_NUMERIC_COLUMNS if name not in EXCLUDED_COLUMNS
)
ACTIVE_STRING_COLUMNS = tuple(
    name for name in CLAIM_STRING_COLUMNS if name not in EXCLUDED_COLUMNS
)

# The only string column whose cardinality grows with the table.
HIGH_CARDINALITY_COLUMN = "v22"

# Placeholder for missing string values.
STRING_FILL_VALUE = "-"


def read_all_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the training and test claims, with an ``is_train`` flag."""
    return union_train_test(
        read_table(spark, data_dir, "claims_train"),
        read_table(spark, data_dir, "claims_test"),
    )


def raw_feature_arrays() -> list[Column]:
    """Return all raw features as the array columns ``numbers`` and ``texts``, ordered by column number."""
    return [
        column_array(CLAIM_NUMERIC_COLUMNS).alias("numbers"),
        column_array(CLAIM_STRING_COLUMNS).alias("texts"),
    ]


def load_claims_csv(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    line_options: LineOptions = LineOptions(),
) -> DataFrame:
    """Load the CSV directories ``claims_train`` and ``claims_test`` with their declared schemas and save them.

    Malformed records are quarantined with their source file name; a header mismatch fails the job. The project's
    ``tables`` directory can then be used as ``data_dir`` for the other claims jobs.
    """
    project = Project.at(spark, project_dir)
    load_tables(
        project,
        {name: files.join(data_dir, name) for name in ("claims_train", "claims_test")},
        line_options,
    )
    return read_all_claims(spark, project.tables_dir).select(
        IS_TRAIN, "id", "target", *raw_feature_arrays()
    )
