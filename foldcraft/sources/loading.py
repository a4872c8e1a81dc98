"""Ingest source files into raw tables: CSV with declared schemas, and directories of JPEG, PNG or BMP images."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.arrays import to_list_array
from foldcraft.runtime import (
    SMALL_BATCH_SETTINGS,
    cached,
    run_concurrently,
    with_defaults,
)
from foldcraft.sources import csv, files
from foldcraft.sources.project import Project
from foldcraft.sources.tables import SCHEMAS, table_path

IMAGE_TABLE = "image_files"

# Luma weights for the blue, green and red channels (ITU-R BT.601).
_BGR_LUMA_WEIGHTS = (0.114, 0.587, 0.299)

# Spark's default open cost of 4 MB per file would produce one task, and one Parquet file, for every 32 images.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}


def load_tables(
    project: Project,
    sources: Mapping[str, str],
    line_options: csv.LineOptions = csv.LineOptions(),
    schemas: Mapping[str, str] = SCHEMAS,
) -> list[DataFrame]:
    """Load each source into the project's ``tables_dir``, overwriting existing data, and return the saved tables.

    The source for ``image_files`` is an image directory. All other sources are CSV files or directories with headers
    and a DDL schema in ``schemas``. Corrupt records are quarantined with their file name, and the ``<table>_load``
    report holds the loaded and quarantined counts. A header mismatch is an error.
    """
    if unknown_tables := [name for name in sources if name not in schemas]:
        raise ValueError(
            f"Declare a schema, or choose tables from {', '.join(schemas)}, not {', '.join(unknown_tables)}."
        )

    def load_table(name: str, source: str) -> DataFrame:
        if name == IMAGE_TABLE:
            return load_images(project, source).filter("decoded").drop("decoded")
        with cached(
            csv.parse_csv(project.spark, source, schemas[name], line_options)
        ) as parsed_df:
            project.report(f"{name}_load", csv.count_records(parsed_df))
            project.quarantine(name, csv.get_corrupt_records(parsed_df))
            return _save_table(project, name, csv.get_valid_rows(parsed_df))

    return run_concurrently(
        project.spark,
        [partial(load_table, name, source) for name, source in sources.items()],
    )


def load_images(
    project: Project,
    image_dir: str,
    transform_path: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Load the images under ``image_dir`` into ``image_files``, and quarantine the paths of undecodable files.

    The format is detected from file content. ``path`` is relative to ``image_dir``, with ``transform_path`` applied
    if given. Returns one row per file, with null dimensions and pixels where ``decoded`` is false.
    """
    images_df = read_image_files(project.spark, image_dir)
    images_df = (
        images_df.withColumn("path", transform_path(F.col("path")))
        if transform_path
        else images_df
    )
    with with_defaults(
        project.spark, _SMALL_FILE_SETTINGS | SMALL_BATCH_SETTINGS
    ), cached(images_df) as cached_df:
        quarantined_df = project.quarantine(
            IMAGE_TABLE, cached_df.filter(F.col("height") < 0).select("path")
        )
        decoded_df = _save_table(
            project, IMAGE_TABLE, cached_df.filter(F.col("height") >= 0)
        )
    all_files_df = decoded_df.unionByName(quarantined_df, allowMissingColumns=True)
    return all_files_df.select(
        "path",
        F.col("height").isNotNull().alias("decoded"),
        "height",
        "width",
        "pixels",
    )


def read_image_files(spark: SparkSession, image_dir: str) -> DataFrame:
    """Read each file under ``image_dir`` as a relative ``path``, ``height``, ``width`` and greyscale ``pixels``.

    Decoding uses Spark's image data source. Undecodable files are returned with dimensions of -1 and no pixels.
    """
    images_df = (
        spark.read.format("image")
        .option("recursiveFileLookup", True)
        .load(image_dir)
        .select("image.*")
    )
    path = _relative_path(F.col("origin"), files.absolute_path(spark, image_dir))
    pixels = F.arrow_udf(_to_greyscale, "array<smallint>")("data", "nChannels")
    return images_df.select(
        path.alias("path"), "height", "width", pixels.alias("pixels")
    )


def _save_table(project: Project, name: str, df: DataFrame) -> DataFrame:
    path = table_path(project.tables_dir, name)
    df.write.mode("overwrite").parquet(path)
    return project.spark.read.schema(df.schema).parquet(path)


def _relative_path(uri: Column, base_dir: str) -> Column:
    encoded_path = F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
    # Escape plus signs, which url_decode would otherwise convert to spaces.
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(base_dir.rstrip("/")) + 2))


def _to_greyscale(data, n_channels):
    """Convert single-channel, BGR or BGRA images (one byte per channel) to greyscale pixel arrays."""
    grey_images = []
    for image_bytes, channel_count in zip(
        data.to_pylist(), n_channels.to_pylist(), strict=True
    ):
        values = np.frombuffer(image_bytes, np.uint8)
        grey_images.append(
            np.rint(
                values.reshape(-1, channel_count)[:, :3] @ _BGR_LUMA_WEIGHTS
            ).astype(np.uint8)
            if channel_count > 1
            else values
        )
    return to_list_array(
        np.concatenate(grey_images).astype(np.int16),
        np.array([len(image) for image in grey_images]),
    )
