"""Validation metrics for predicted class probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.functions.arrays import arg_max
from foldcraft.functions.measures import (
    log_loss,
    predicted_class,
    negative_log_likelihood,
)
from foldcraft.operators.lookup import Lookup, join_lookups
from foldcraft.operators.ordering import RANGE_ID, partition_by_range, sum_of_preceding
from foldcraft.runtime import checkpoint_to_shared_dir

MULTICLASS_EPSILON = 1e-7

# Log odds of clipped probabilities lie within +-35, so a group has fewer than 18,000 bins.
_BINS_PER_LOG_ODDS = 256


def streamable_metric_aggregates(label: str = "target", p: str = "p") -> list[Column]:
    """Return the aggregates ``n``, ``acc``, ``ll`` and ``avg_p``. They need no sort, so they also work in streaming."""
    return [
        F.count("*").alias("n"),
        F.avg((predicted_class(F.col(p)) == F.col(label)).cast("int")).alias("acc"),
        F.avg(log_loss(F.col(label), F.col(p))).alias("ll"),
        F.avg(p).alias("avg_p"),
    ]


def compute_binary_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), label: str = "target", p: str = "p"
) -> DataFrame:
    """Compute ``n``, accuracy, log loss, exact ROC AUC, mean probability and per-class accuracy for each group.

    Rows are aggregated to one per distinct probability and then range-partitioned, so neither a large group nor
    a heavily tied score ends up in one task. Metrics that depend on an absent class are null.
    """
    positives = F.col("ones")
    negatives = F.col("zeros")
    score = F.col(p)
    counts_df = scored_df.groupBy(*by, p).agg(*_class_counts(label))
    sum_exprs = {
        "right_ones": F.when(predicted_class(score) == 1, positives).otherwise(0),
        "right_zeros": F.when(predicted_class(score) == 0, negatives).otherwise(0),
        "loss": positives * negative_log_likelihood(score)
        + negatives * negative_log_likelihood(1 - score),
        "p_sum": (positives + negatives) * score,
    }
    per_score_df = partition_by_range(counts_df, [*by, p]).withColumns(
        sum_exprs | {"wins": _tied_pair_credit()}
    )
    per_range_df = _merge_auc_summaries(
        per_score_df, [*by, RANGE_ID], p, list(sum_exprs)
    )
    totals_df = _merge_auc_summaries(per_range_df, by, RANGE_ID, list(sum_exprs))
    n = positives + negatives
    return totals_df.select(
        *by,
        F.coalesce(n, F.lit(0)).alias("n"),
        F.try_divide(F.col("right_ones") + F.col("right_zeros"), n).alias("acc"),
        F.try_divide("loss", n).alias("ll"),
        _fraction_of_pairs("wins").alias("roc_auc"),
        F.try_divide("p_sum", n).alias("avg_p"),
        F.try_divide("right_ones", positives).alias("acc_1s"),
        F.try_divide("right_zeros", negatives).alias("acc_0s"),
    )


def estimate_roc_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    tolerance: float,
    label: str = "target",
    p: str = "p",
) -> DataFrame:
    """Return ``n``, ``n_ones`` and a ``roc_auc`` guaranteed to be within ``tolerance`` of the exact value, per group.

    Scores are counted in fixed-width log-odds bins. Only pairs within the same bin can be misranked, which bounds
    the error. Groups whose error bound exceeds ``tolerance`` fall back to the exact computation.
    """
    score = F.col(p)
    bin_id = F.floor(
        (negative_log_likelihood(1 - score) - negative_log_likelihood(score))
        * _BINS_PER_LOG_ODDS
    ).alias("bin")
    bins_df = scored_df.groupBy(*by, bin_id).agg(
        *_class_counts(label), (F.min(p) < F.max(p)).alias("mixed")
    )
    bins_df = bins_df.withColumns(
        {
            "wins": _tied_pair_credit(),
            "doubt": _tied_pair_credit() * F.col("mixed").cast("int"),
        }
    )
    totals_df = checkpoint_to_shared_dir(
        _merge_auc_summaries(bins_df, by, "bin", ["doubt"])
    )
    group_key = F.struct(*by).alias("_group")
    estimates_df = totals_df.select(
        "*", group_key, _fraction_of_pairs("wins").alias("roc_auc")
    )
    # A hash collision is harmless: both groups are computed exactly.
    group_hash = F.xxhash64(F.struct(*by)).alias("_hash")
    fallback_groups_df = totals_df.filter(
        _fraction_of_pairs("doubt") > tolerance
    ).select(group_hash, F.lit(True).alias("_crowded"))
    if not fallback_groups_df.isEmpty():
        lookup = Lookup.measure(fallback_groups_df.distinct(), ["_hash"])
        fallback_rows_df = join_lookups(
            scored_df.select("*", group_hash), [lookup], p
        ).filter("_crowded")
        exact_df = compute_binary_metrics(fallback_rows_df, by, label, p).select(
            group_key, F.col("roc_auc").alias("exact")
        )
        estimates_df = estimates_df.join(exact_df, "_group", "left").withColumn(
            "roc_auc", F.coalesce("exact", "roc_auc")
        )
    return estimates_df.select(
        *by,
        (F.col("ones") + F.col("zeros")).alias("n"),
        F.col("ones").alias("n_ones"),
        "roc_auc",
    )


def summarise_fold_metrics(
    per_fold_df: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str] = ("acc", "ll", "roc_auc"),
) -> DataFrame:
    """Aggregate one row per fold into ``n_folds`` and each metric's mean and spread (twice the population stddev)."""
    agg_exprs = [F.count("*").cast("int").alias("n_folds")]
    for name in measures:
        agg_exprs += [
            F.avg(name).alias(f"{name}_mean"),
            (2 * F.stddev_pop(name)).alias(f"{name}_spread"),
        ]
    return per_fold_df.groupBy(*by).agg(*agg_exprs)


def compute_multiclass_metrics(
    scored_df: DataFrame, fold: str = "fold", label: str = "label", probs: str = "probs"
) -> DataFrame:
    """Compute ``n``, ``loss`` and ``acc`` per fold, plus the unweighted means ``mean_loss`` and ``mean_acc``."""
    per_fold_df = checkpoint_to_shared_dir(
        scored_df.groupBy(fold).agg(
            F.count("*").alias("n"),
            F.avg(
                negative_log_likelihood(F.col(probs)[F.col(label)], MULTICLASS_EPSILON)
            ).alias("loss"),
            F.avg((arg_max(F.col(probs)) == F.col(label)).cast("int")).alias("acc"),
        )
    )
    means = per_fold_df.agg(
        F.avg("loss").alias("mean_loss"), F.avg("acc").alias("mean_acc")
    ).first()
    return per_fold_df.withColumns(
        {name: F.lit(value).cast("double") for name, value in means.asDict().items()}
    )


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("ones"),
        F.count_if(F.col(label) == 0).alias("zeros"),
    ]


def _tied_pair_credit() -> Column:
    """Count each positive-negative pair with tied scores as half a concordant pair."""
    return F.col("ones") * (F.col("zeros") / 2)


def _fraction_of_pairs(count_col: str) -> Column:
    return F.try_divide(count_col, F.col("ones").cast("double") * F.col("zeros"))


def _merge_auc_summaries(
    summaries_df: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge summaries of consecutive score ranges. ``wins`` counts pairs in which a positive outranks a negative."""
    cross_range_wins = F.col("ones").cast("double") * sum_of_preceding(
        "zeros", by, [order_col]
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("ones", "zeros", "wins", *sum_cols)
    ]
    return (
        summaries_df.withColumn("wins", F.col("wins") + cross_range_wins)
        .groupBy(*by)
        .agg(*agg_exprs)
    )
