"""Blending the probabilities predicted by several models for the same rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.functions.measures import ROUNDING_TOLERANCE, predicted_class


def score_column(model: str) -> str:
    """Return the name of a model's probability column in a wide table of scores."""
    return f"p_{model}"


def weighted_mean(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the named columns."""
    return sum(F.col(name) * weight for name, weight in weights.items()) / sum(
        weights.values()
    )


def blend_scores(
    scores: DataFrame, weights: Mapping[str, float], default_weight: float = 1.0
) -> DataFrame:
    """Aggregate one row per ``id`` and ``model`` into ``id``, ``n_models``, weighted mean ``p`` and predicted class."""
    weight_cases = [
        F.when(F.col("model") == model, float(weight))
        for model, weight in weights.items()
    ]
    weight = F.coalesce(*weight_cases, F.lit(float(default_weight)))
    stats_df = scores.groupBy("id").agg(
        F.count("*").cast("int").alias("n_models"),
        F.try_divide(F.sum(weight * F.col("p")), F.sum(weight)).alias("mean"),
        F.min("p").alias("lowest"),
        F.max("p").alias("highest"),
    )
    # Clamp the mean: floating-point error can push it just outside the range of the scores when they are equal.
    p = F.when(
        F.col("mean").isNotNull(), F.least(F.greatest("mean", "lowest"), "highest")
    )
    return stats_df.select(
        "id",
        "n_models",
        p.alias("p"),
        predicted_class(p, ROUNDING_TOLERANCE).alias("predicted"),
    )


def pivot_model_scores(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot to one row per ``id`` with a column for each named model's ``p``. Duplicate rows have no effect."""
    columns = [
        F.max(F.when(F.col("model") == model, F.col("p"))).alias(score_column(model))
        for model in models
    ]
    return scores.groupBy("id").agg(*columns)


def mean_class_probabilities(
    scores: DataFrame, key: str, classes: Sequence[str], probs: str = "probs"
) -> DataFrame:
    """Average the ``probs`` arrays element-wise per key, returning ``n_models`` and one column per class."""
    means = [
        F.avg(F.col(probs)[position]).alias(name)
        for position, name in enumerate(classes)
    ]
    return scores.groupBy(key).agg(F.count("*").cast("int").alias("n_models"), *means)
