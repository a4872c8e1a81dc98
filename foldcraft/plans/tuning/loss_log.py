"""Jobs that analyse the losses logged by hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.operators.loss_curves import (
    select_boosting_rounds,
    apply_early_stopping_per_fold,
    check_search_boundaries,
)
from foldcraft.sources.tables import read_table


def boosting_round_choice(
    spark: SparkSession, data_dir: str, early_stopping_rounds: int = 10
) -> DataFrame:
    """Select the number of boosting rounds for each run by early stopping on the mean loss across folds.

    Stops after ``early_stopping_rounds`` consecutive rounds without improvement and ignores later losses.
    """
    return select_boosting_rounds(
        read_table(spark, data_dir, "loss_log"), early_stopping_rounds
    )


def patience_stop_points(
    spark: SparkSession, data_dir: str, patience: int = 3
) -> DataFrame:
    """Return each fold's stopping epoch, the epoch whose weights are kept, and a fixed epoch count for its run.

    Training stops after more than ``patience`` consecutive epochs without improvement. The fixed count is for
    retraining on all rows, when there is no validation fold for early stopping.
    """
    return apply_early_stopping_per_fold(
        read_table(spark, data_dir, "loss_log"), patience
    )


def grid_edge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's best run, flagging a boundary learning rate or depth as a sign the grid should be wider."""
    return check_search_boundaries(
        read_table(spark, data_dir, "loss_log"), ["learning_rate", "max_depth"]
    )
