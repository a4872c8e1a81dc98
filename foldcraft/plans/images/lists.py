"""Jobs on the image metadata: subjects, class labels and train/validation splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.arrays import one_hot_encode
from foldcraft.functions.text import file_name, join_path, index_of
from foldcraft.operators.ordering import with_row_index
from foldcraft.operators.splits import assign_group_folds, assign_group_hold_out
from foldcraft.runtime import checkpoint_to_shared_dir
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table

# Posture class names, ordered by class index.
CLASSES = tuple(f"c{class_idx}" for class_idx in range(10))

N_FOLDS = 26
HOLD_OUT_FRACTION = 0.3


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image list and drop duplicate rows."""
    return read_table(spark, data_dir, "image_list").distinct()


def in_folder(name: str) -> Column:
    """Return a predicate matching the images in the given folder, ``train`` or ``test``."""
    return F.col("folder") == name


def class_index() -> Column:
    """Return the index of ``classname`` in ``CLASSES``, or null if there is no exact match."""
    return index_of(F.col("classname"), CLASSES)


def subject_image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training images per subject.

    Splits are grouped by subject, so these counts show how unbalanced the split sizes can be.
    """
    return _count_by_subject(_read_subject_images(spark, data_dir))


def subject_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign folds by subject (group k-fold), so a model is always validated on unseen subjects."""
    return assign_group_folds(
        _read_subject_images(spark, data_dir).drop("classname"), "subject", n_folds
    )


def image_subject_split(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Hold out 30% of the subjects with all their images, and write both image lists and the per-subject counts."""
    images_df = checkpoint_to_shared_dir(_read_subject_images(spark, data_dir))
    flagged_df = assign_group_hold_out(images_df, "subject", HOLD_OUT_FRACTION)
    Project.at(spark, project_dir).write_lists(
        {
            "subject_image_counts": _count_by_subject(images_df).orderBy("subject"),
            "evaluation_training_images": flagged_df.filter(~F.col("held_out")).drop(
                "held_out"
            ),
            "evaluation_testing_images": flagged_df.filter("held_out").drop("held_out"),
        }
    )
    return flagged_df


def image_labels_in_order(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Write a sorted index of the labelled training images, then read it back and join the labels on file name."""
    project = Project.at(spark, project_dir)
    images_df = read_images(spark, data_dir).filter(
        in_folder("train") & F.col("classname").isNotNull()
    )
    entries_df = images_df.select(
        join_path(F.col("classname"), F.col("img")).alias("entry")
    )
    project.write_lists(
        {"training_entries": with_row_index(entries_df, ["entry"]).select("i", "entry")}
    )
    index_df = project.read_list("training_entries", "i bigint, entry string")
    labelled_df = index_df.withColumn("img", file_name(F.col("entry"))).join(
        images_df, "img", "left"
    )
    encoded_df = labelled_df.select(
        "i", "entry", "img", "subject", class_index().alias("label")
    )
    return encoded_df.withColumn(
        "one_hot", one_hot_encode(F.col("label"), len(CLASSES))
    )


def _read_subject_images(spark: SparkSession, data_dir: str) -> DataFrame:
    images_df = read_images(spark, data_dir).filter(
        in_folder("train") & F.col("subject").isNotNull()
    )
    return images_df.select("img", "subject", "classname")


def _count_by_subject(images_df: DataFrame) -> DataFrame:
    return images_df.groupBy("subject").agg(F.count("*").alias("n_images"))
