"""Early stopping and hyperparameter search analysis over logged validation losses.

A log has the columns ``run_id``, ``fold``, ``round_no`` and ``loss``. Rows that match on the first three are
duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcraft.operators.lookup import Lookup, join_lookups
from foldcraft.operators.ordering import sum_of_preceding

# Mean losses are compared at this precision, so that floating-point summation order cannot break a tie.
LOSS_DECIMALS = 9

# Curves are split into segments of 2^16 round numbers. Round numbers are 32-bit, so no window exceeds 2^16 rows.
STRETCH_BITS = 16


def apply_early_stopping(
    curves_df: DataFrame, by: Sequence[str], stale_limit: int, is_short: bool = False
) -> DataFrame:
    """Apply early stopping to curves that have one row per ``round_no``.

    A finite loss strictly below all earlier ones is the new best. A curve stops after ``stale_limit`` consecutive
    rows without improvement. Returns ``best_round``, ``best_loss``, ``stop_round`` (null if it never stops) and
    ``last_round`` per curve. Set ``is_short`` when every curve fits in one segment, which saves two shuffles.
    """
    points_df = curves_df.select(*by, "round_no", _finite_loss())
    steps_df = (
        _with_running_best(points_df, by)
        if is_short
        else _with_segmented_running_best(points_df, by)
    )
    stop_round = F.when(
        F.col("step") - F.coalesce("best.step", F.lit(0)) >= stale_limit,
        F.col("round_no"),
    )

    def get_final_value(field: str) -> Column:
        return F.when(
            F.min(stop_round).isNull(), F.max_by(field, "round_no")
        ).otherwise(F.min_by(field, stop_round))

    return steps_df.groupBy(*by).agg(
        get_final_value("best.round_no").alias("best_round"),
        get_final_value("best.loss").alias("best_loss"),
        F.min(stop_round).alias("stop_round"),
        F.max("round_no").alias("last_round"),
    )


def apply_early_stopping_per_fold(log_df: DataFrame, patience: int) -> DataFrame:
    """Stop each fold independently after more than ``patience`` consecutive epochs without improvement.

    ``kept_round`` identifies the final weights: the best round if training stopped early, otherwise the last.
    ``run_epochs`` is a fixed epoch count for the run: the mean of its folds' best epoch counts, rounded down.
    """
    curves_df = log_df.select("run_id", "fold", "round_no", "loss").dropDuplicates(
        ["run_id", "fold", "round_no"]
    )
    stopped_df = apply_early_stopping(
        curves_df, ["run_id", "fold"], patience + 1, _has_only_short_curves(log_df)
    )
    kept_round = F.when(F.col("stop_round").isNull(), F.col("last_round")).otherwise(
        F.col("best_round")
    )
    epochs = F.floor(F.avg("best_round").over(Window.partitionBy("run_id"))) + 1
    return stopped_df.withColumns(
        {"kept_round": kept_round, "run_epochs": epochs.cast("int")}
    ).drop("last_round")


def select_boosting_rounds(log_df: DataFrame, stale_limit: int) -> DataFrame:
    """Apply early stopping to each run's mean loss across folds and return ``n_rounds``, the boosting rounds to train.

    A boosting round counts only if every fold of the run has a finite loss for it.
    """
    losses_df = log_df.select("run_id", "fold", "round_no", _finite_loss()).filter(
        F.col("loss").isNotNull()
    )
    means_df = (
        losses_df.dropDuplicates(["run_id", "fold", "round_no"])
        .groupBy("run_id", "round_no")
        .agg(
            F.count("*").alias("n_losses"),
            F.round(F.avg("loss"), LOSS_DECIMALS).alias("loss"),
        )
    )
    fold_counts = Lookup.measure(
        log_df.groupBy("run_id").agg(F.count_distinct("fold").alias("n_folds")),
        ["run_id"],
    )
    complete_df = join_lookups(means_df, [fold_counts], "round_no").filter(
        F.col("n_losses") >= F.col("n_folds")
    )
    n_rounds = (F.col("best_round") + 1).alias("n_rounds")
    stopped_df = apply_early_stopping(
        complete_df, ["run_id"], stale_limit, _has_only_short_curves(log_df)
    )
    return stopped_df.select(
        "run_id", "best_round", "best_loss", n_rounds, "stop_round"
    )


def check_search_boundaries(log_df: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Check whether the best run of each search lies on the boundary of the searched range.

    Returns the best run, its parameter value, the searched range and ``at_edge`` per ``search_id`` and parameter.
    A run's score is the mean of its folds' lowest finite losses; ties go to the lowest ``run_id``.
    """
    folds_df = log_df.groupBy("search_id", "run_id", *parameters, "fold").agg(
        F.min(_finite_loss()).alias("loss")
    )
    runs_df = folds_df.groupBy("search_id", "run_id", *parameters).agg(
        F.round(F.avg("loss"), LOSS_DECIMALS).alias("score")
    )
    best_run = F.min(
        F.when(F.col("score").isNotNull(), F.struct("score", "run_id", *parameters))
    )
    param_summaries = [
        F.struct(
            F.lit(name).alias("param"),
            best_run["run_id"].alias("run_id"),
            best_run[name].cast("double").alias("chosen"),
            F.min(name).cast("double").alias("lowest"),
            F.max(name).cast("double").alias("highest"),
        )
        for name in parameters
    ]
    return (
        runs_df.groupBy("search_id")
        .agg(F.array(*param_summaries).alias("choices"))
        .select("search_id", F.inline("choices"))
        .filter(F.col("run_id").isNotNull())
        .withColumn("at_edge", F.col("chosen").isin(F.col("lowest"), F.col("highest")))
    )


def _finite_loss() -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs("loss") < float("inf"), F.col("loss")).alias("loss")


def _curve_point(loss: Column, step: Column, round_no: Column) -> Column:
    """Build a struct that sorts by loss, then step, so the minimum is the earliest best point. Null if loss is null."""
    return F.when(
        loss.isNotNull(),
        F.struct(loss.alias("loss"), step.alias("step"), round_no.alias("round_no")),
    )


def _segment_id() -> Column:
    return F.shiftright("round_no", STRETCH_BITS)


def _has_only_short_curves(log_df: DataFrame) -> bool:
    return not log_df.select(F.bool_or(_segment_id() != 0)).first()[0]


def _with_running_best(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``step``, the 1-based row number, and ``best``, the best point up to and including the row."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy("round_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = points_df.withColumn(
        "step", F.row_number().over(running_window).cast("bigint")
    )
    return numbered_df.withColumn(
        "best",
        F.min(_curve_point(F.col("loss"), F.col("step"), F.col("round_no"))).over(
            running_window
        ),
    )


def _with_segmented_running_best(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``step`` and ``best`` for curves of any length by windowing each segment and merging in earlier segments."""
    segment_keys = [*by, "stretch"]
    local_df = _with_running_best(
        points_df.withColumn("stretch", _segment_id()), segment_keys
    )
    shifted_best = _curve_point(
        F.col("best.loss"), F.col("best.step") + F.col("offset"), F.col("best.round_no")
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        local_df.groupBy(*segment_keys)
        .agg(F.count("*").alias("length"), F.min("best").alias("best"))
        .withColumn("offset", sum_of_preceding("length", by, ["stretch"]))
        .select(
            *segment_keys,
            "offset",
            F.min(shifted_best).over(preceding_window).alias("earlier_best"),
        )
    )
    global_columns = {
        "step": F.col("step") + F.col("offset"),
        "best": F.least(shifted_best, "earlier_best"),
    }
    return local_df.join(offsets_df, segment_keys).withColumns(global_columns)
