"""Staged pipeline for the accounts task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.operators.frames import feature_names
from foldcraft.plans import modelling
from foldcraft.plans.accounts.data_set import HOLD_OUT_FRACTION, build_sets
from foldcraft.plans.accounts.settings import MODELS
from foldcraft.plans.grids import GRIDS
from foldcraft.plans.stages import TabularTask
from foldcraft.sources.csv import read_csv
from foldcraft.sources.project import Project

TASK = TabularTask(
    build_sets=build_sets,
    hold_out_share=HOLD_OUT_FRACTION,
    validate=modelling.validate_on_folds_and_hold_out,
    models=MODELS,
    grids=GRIDS,
)


def accounts_staged_run(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Run the data stage, then the model stage without the raw tables. Return row and feature counts per output."""
    project = Project.at(spark, project_dir)
    TASK.run(spark, ["data"], project.root, data_dir)
    TASK.run(spark, ["model"], project.root, model="logistic")

    names = (
        modelling.TRAINING,
        modelling.TESTING,
        modelling.EVALUATION_TRAINING,
        modelling.EVALUATION_TESTING,
    )
    outputs = {name: project.load(name) for name in names}
    outputs["submission"] = read_csv(
        spark, project.submission_path("logistic"), "ID bigint, PredictedProb double"
    )
    summaries = [
        output.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("n_rows"),
            F.lit(
                len(
                    feature_names(
                        output, ["id", "target", *modelling.SUBMISSION_HEADER]
                    )
                )
            ).alias("n_features"),
        )
        for name, output in outputs.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
