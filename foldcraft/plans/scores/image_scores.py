"""Jobs that evaluate and average image class probabilities from external per-fold models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.arrays import has_no_null
from foldcraft.operators.blending import mean_class_probabilities
from foldcraft.operators.metrics import compute_multiclass_metrics
from foldcraft.plans.images.lists import CLASSES, class_index, in_folder, read_images
from foldcraft.runtime import checkpoint_to_shared_dir
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table


def fold_mean_probabilities(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    model: str = "outside_folds",
) -> DataFrame:
    """Average each test image's class probabilities over the folds that scored it, and write a submission file."""
    test_images = read_images(spark, data_dir).filter(in_folder("test"))
    mean_probs = mean_class_probabilities(
        _read_complete_scores(spark, data_dir), "img", CLASSES
    )
    mean_probs = checkpoint_to_shared_dir(
        mean_probs.join(test_images, "img", "left_semi")
    )
    Project.at(spark, project_dir).write_submission(
        model, mean_probs.select(*CLASSES, "img"), time_stamped=True
    )
    return mean_probs


def multiclass_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold model's log loss and accuracy on the training images it scored, plus the means across folds.

    Scores missing any of the ten probabilities and images without a known class are excluded.
    """
    labels = (
        read_images(spark, data_dir)
        .filter(in_folder("train"))
        .select("img", class_index().alias("label"))
        .dropna()
    )
    return compute_multiclass_metrics(
        _read_complete_scores(spark, data_dir).join(labels, "img")
    )


def _read_complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the scores that have a probability for every class."""
    probs = F.col("probs")
    scores = read_table(spark, data_dir, "image_scores").filter(
        (F.size(probs) == len(CLASSES)) & has_no_null(probs)
    )
    # Deduplication is faster on scalar double columns than on arrays.
    flattened_df = scores.select(
        "img", "fold", *(probs[index].alias(name) for index, name in enumerate(CLASSES))
    )
    return flattened_df.distinct().select(
        "img", "fold", F.array(*CLASSES).alias("probs")
    )
