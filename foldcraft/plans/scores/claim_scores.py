"""Jobs that evaluate and ensemble claim probabilities from external models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.measures import format_metrics_line
from foldcraft.models import Logistic
from foldcraft.operators.blending import (
    blend_scores,
    score_column,
    pivot_model_scores,
    weighted_mean,
)
from foldcraft.operators.metrics import (
    compute_binary_metrics,
    estimate_roc_auc,
    summarise_fold_metrics,
)
from foldcraft.plans import modelling
from foldcraft.runtime import checkpoint_to_shared_dir
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table

# The models that score nearly every claim.
BASE_MODELS = ("linear", "boosted", "extra", "forest")

# Unlisted models default to a weight of 1.
BLEND_WEIGHTS = MappingProxyType({"boosted": 2.0})

META_LEARNER = Logistic(penalty="l1", c=0.1)

# Round blended scores before ranking so that floating-point error does not break ties between equal means.
_BLEND_DECIMALS = 10


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``id`` and ``target`` for the labelled claims."""
    return read_table(spark, data_dir, "claims_train").select("id", "target")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six validation metrics per model and fold.

    The metrics are accuracy, log loss, ROC AUC, mean probability, and accuracy on positives and on negatives; the last
    two expose a model that always predicts the majority class. Scores with no probability, fold or label are excluded.
    """
    return compute_binary_metrics(
        _read_labelled_scores(spark, data_dir).filter(F.col("fold").isNotNull()),
        ["model", "fold"],
    )


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each model's accuracy, log loss and ROC AUC across folds.

    The spread is twice the population standard deviation and helps tell real differences between models from noise.
    """
    return summarise_fold_metrics(binary_metrics(spark, data_dir), ["model"])


def metric_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each model's six metrics, computed over all its labelled claims, as one line of text."""
    return compute_binary_metrics(
        _read_labelled_scores(spark, data_dir), ["model"]
    ).select("model", format_metrics_line().alias("line"))


def approx_roc_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each model's ROC AUC to within ``tolerance``, using a score histogram to avoid a sort."""
    return estimate_roc_auc(
        _read_labelled_scores(spark, data_dir), ["model"], tolerance
    )


def weighted_blend(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = BLEND_WEIGHTS
) -> DataFrame:
    """Return the weighted mean probability and predicted class for each id, over the models that scored it.

    Models missing from ``weights`` default to a weight of 1. A mean of exactly 0.5 maps to class 0.
    """
    return blend_scores(_read_valid_scores(spark, data_dir), weights)


def combiner_features(
    spark: SparkSession, data_dir: str, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Pivot the base models' probabilities to one row per scored id and left-join the target."""
    scores = pivot_model_scores(read_table(spark, data_dir, "claim_scores"), models)
    return scores.join(read_targets(spark, data_dir), "id", "left").select(
        "id", "target", *map(score_column, models)
    )


def blend_evaluation(
    spark: SparkSession, data_dir: str, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Evaluate the base models and their unweighted mean, ``blend``, on the labelled claims scored by all of them."""
    score_cols = {model: F.col(score_column(model)) for model in models}
    score_cols["blend"] = F.round(
        weighted_mean({score_column(model): 1.0 for model in models}), _BLEND_DECIMALS
    )
    aliased_cols = [p.alias(model) for model, p in score_cols.items()]
    scores = (
        combiner_features(spark, data_dir, models)
        .dropna()
        .unpivot("target", aliased_cols, "model", "p")
    )
    return compute_binary_metrics(scores, ["model"]).select(
        "model", "n", "acc", "ll", "roc_auc"
    )


def outside_scores_stack(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    models: Sequence[str] = BASE_MODELS,
) -> DataFrame:
    """Fit a logistic meta-learner on labelled claims and score the unlabelled ids, skipping any that lack a base score."""
    features_df = checkpoint_to_shared_dir(
        combiner_features(spark, data_dir, models).dropna(
            subset=list(map(score_column, models))
        )
    )
    trained = modelling.train(
        META_LEARNER, features_df.filter(F.col("target").isNotNull())
    )
    coefficients = trained.model.named_coefficients(trained.feature_names)
    Project.at(spark, project_dir).report("combiner_coefficients", coefficients)
    return trained.score_table(features_df.filter(F.col("target").isNull())).select(
        "id", "p"
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "claim_scores")
        .filter(F.col("p").isNotNull())
        .drop("scored_at")
        .distinct()
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_valid_scores(spark, data_dir).join(read_targets(spark, data_dir), "id")
