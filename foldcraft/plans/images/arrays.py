"""Jobs that validate image files and save the valid ones as pixel arrays."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.text import join_path
from foldcraft.operators import pictures
from foldcraft.operators.lookup import Lookup
from foldcraft.operators.ordering import with_row_index
from foldcraft.plans.images.lists import in_folder, read_images
from foldcraft.runtime import (
    SMALL_BATCH_SETTINGS,
    checkpoint_to_shared_dir,
    run_concurrently,
    with_defaults,
)
from foldcraft.sources.project import Project
from foldcraft.sources.tables import read_table, read_table_rebalanced

TRAINING_IMAGES = "training_images"
TESTING_IMAGES = "testing_images"

# Height and width of the saved arrays, and the maximum random rotation in degrees.
IMAGE_SIZE = (64, 64)
MAX_ROTATION_DEGREES = 10.0


def image_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed image's path and status: ``no_class``, ``no_file``, ``bad_shape``, ``bad_values`` or ``ok``."""
    return _audit_image_files(spark, data_dir).select("img", "path", "status")


def image_array_store(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Save each valid file's shape and pixels normalised to [0, 1], and quarantine the invalid files."""
    project = Project.at(spark, project_dir)
    files_df = read_table_rebalanced(spark, data_dir, "image_files")
    datasets = {
        "scaled_pictures": pictures.with_normalised_pixels(
            pictures.filter_valid_images(files_df), "scaled"
        )
    }
    invalid_df = files_df.withColumn("status", pictures.file_status()).filter(
        F.col("status") != "ok"
    )
    writes = [
        partial(project.store_complete, datasets),
        partial(project.quarantine, "files", invalid_df),
    ]
    with with_defaults(spark, SMALL_BATCH_SETTINGS):
        return run_concurrently(spark, writes)[0][0]


def image_centring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid file's normalised pixels, centred separately on the global mean and on the per-image mean."""
    centred_df = pictures.with_centred_pixels(
        pictures.filter_valid_images(
            read_table_rebalanced(spark, data_dir, "image_files")
        )
    )
    return centred_df.select(
        "path", "image_mean", "global_mean", "by_global", "by_image"
    )


def build_sets(project: Project, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build, save and return the training and test pixel arrays with their subjects and classes.

    Images without a valid file are quarantined, and neither dataset is overwritten if any array contains NaN. Row
    indices are computed from the paths alone. The index is broadcast if small enough, to avoid shuffling the pixels.
    """
    spark = project.spark
    audited_df = checkpoint_to_shared_dir(_audit_image_files(spark, data_dir))
    valid_df = audited_df.filter(F.col("status") == "ok").drop("status")
    index = Lookup.measure(with_row_index(valid_df, ["path"], by=["folder"]), ["path"])
    files_df = read_table_rebalanced(spark, data_dir, "image_files")
    build_arrays = partial(indexed_arrays, files_df, index)
    datasets = {
        TRAINING_IMAGES: build_arrays("train"),
        TESTING_IMAGES: build_arrays("test"),
    }

    sorted_index_df = index.table.orderBy("i")
    index_lists = {
        f"{folder}_index": sorted_index_df.filter(in_folder(folder)).select("i", "path")
        for folder in ("train", "test")
    }
    writes = [
        partial(project.store_complete, datasets, ignore=index.table.columns),
        partial(project.write_lists, index_lists),
        partial(
            project.quarantine, "images", audited_df.filter(F.col("status") != "ok")
        ),
    ]
    with with_defaults(spark, SMALL_BATCH_SETTINGS):
        (train_df, test_df), *_ = run_concurrently(spark, writes)
    return train_df, test_df


def indexed_arrays(files: DataFrame, index: Lookup, folder: str) -> DataFrame:
    """Join the files in ``folder`` to the index, then randomly rotate and resize the matching images."""
    index_df = (
        index.hinted()
        .filter(in_folder(folder))
        .withColumn("angle", pictures.random_angle(F.col("path"), MAX_ROTATION_DEGREES))
    )
    return pictures.rotate_and_resize(
        files.filter(F.col("path").startswith(f"{folder}/")).join(index_df, "path"),
        IMAGE_SIZE,
    )


def image_data_set(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Return each valid listed image, rotated by a small random angle, resized to 64x64 and normalised to [0, 1]."""
    train_df, test_df = build_sets(Project.at(spark, project_dir), data_dir)
    return train_df.unionByName(test_df).select(
        "img", "folder", "path", "i", "angle", "pixels"
    )


def _audit_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    img = F.col("img")
    train_path = F.when(
        in_folder("train"), join_path(F.lit("train"), F.col("classname"), img)
    )
    images_df = read_images(spark, data_dir).withColumn(
        "path", train_path.otherwise(join_path(F.lit("test"), img))
    )
    files_df = read_table(spark, data_dir, "image_files")
    files_df = files_df.select(
        F.col("path").alias("file"), pictures.file_status().alias("status")
    )
    # Use the image name as the join key when the path is null; null keys would all land in one partition (skew).
    joined_df = images_df.join(
        files_df, F.coalesce("path", img) == F.col("file"), "left"
    )
    status = F.when(F.col("path").isNull(), "no_class").otherwise(
        F.coalesce("status", F.lit("no_file"))
    )
    return joined_df.withColumn("status", status).drop("file")
