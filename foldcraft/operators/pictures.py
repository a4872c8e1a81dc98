"""Validate, normalise, rotate and resize greyscale images.

An image is a row with ``height``, ``width`` and ``pixels``, its intensities in row-major order from the top left.
Most pixel arithmetic runs on Arrow batches, because Spark interprets higher-order function lambdas without codegen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegralType, StructType

from foldcraft.functions.arrays import (
    to_list_array,
    arrow_to_matrix,
    matrix_to_arrow,
    has_no_null,
    map_vectors,
)

MAX_PIXEL_VALUE = 255

# Images are warped in batches of about this many pixels, which keeps the working arrays in the CPU cache.
_PIXELS_PER_BATCH = 1 << 18


def file_status() -> Column:
    """Return ``bad_shape`` for invalid dimensions or pixel count, ``bad_values`` for non-8-bit pixels, else ``ok``."""
    height = F.col("height").cast("bigint")
    width = F.col("width")
    pixels = F.col("pixels")
    has_valid_shape = (height > 0) & (width > 0) & (F.size(pixels) == height * width)
    is_8_bit = (
        (F.array_min(pixels) >= 0)
        & (F.array_max(pixels) <= MAX_PIXEL_VALUE)
        & has_no_null(pixels)
    )
    return F.when(
        has_valid_shape, F.when(is_8_bit, "ok").otherwise("bad_values")
    ).otherwise("bad_shape")


def filter_valid_images(files_df: DataFrame) -> DataFrame:
    """Return the rows that contain a complete 8-bit image."""
    return files_df.filter(file_status() == "ok")


def with_normalised_pixels(images_df: DataFrame, output: str) -> DataFrame:
    """Replace ``pixels`` of valid images with floats in [0, 1]. Raise ``TypeError`` for non-integer pixel types."""
    pixels_type = images_df.schema["pixels"].dataType
    if not (
        isinstance(pixels_type, ArrayType)
        and isinstance(pixels_type.elementType, IntegralType)
    ):
        raise TypeError(
            f"Pixels must be arrays of whole numbers, not {pixels_type.simpleString()}."
        )

    def scale(pixels):
        values, lengths = _flatten_pixels(pixels)
        return to_list_array(
            np.divide(values, MAX_PIXEL_VALUE, dtype=np.float32), lengths
        )

    passthrough_cols = [name for name in images_df.columns if name != "pixels"]
    return images_df.select(
        *passthrough_cols, F.arrow_udf(scale, "array<float>")("pixels").alias(output)
    )


def with_centred_pixels(images_df: DataFrame) -> DataFrame:
    """Add ``image_mean`` and ``global_mean`` on a [0, 1] scale to valid images, plus the pixels centred on each.

    The global mean is over all pixels, so larger images carry more weight. Both means use exact integer sums. The
    output is eight times the size of the pixels, so this uses built-in Spark functions, which hold one image at a time.
    """
    pixels = F.col("pixels")
    n_pixels = F.size("pixels")
    pixel_sum = F.aggregate(
        pixels, F.lit(0).cast("bigint"), lambda acc, value: acc + value
    )
    global_mean = F.lit(
        images_df.agg(F.sum(pixel_sum) / F.sum(n_pixels) / MAX_PIXEL_VALUE).first()[0]
    ).cast("double")
    mean_exprs = {
        "image_mean": pixel_sum / n_pixels / MAX_PIXEL_VALUE,
        "global_mean": global_mean,
    }
    # Referencing the image mean inside the lambda could cause Spark to recompute it for every pixel.
    repeated_mean = F.array_repeat("image_mean", n_pixels)
    centred_exprs = {
        "by_global": F.transform(
            pixels, lambda value: value / MAX_PIXEL_VALUE - global_mean
        ),
        "by_image": F.zip_with(
            pixels, repeated_mean, lambda value, mean: value / MAX_PIXEL_VALUE - mean
        ),
    }
    return images_df.withColumns(mean_exprs).withColumns(centred_exprs)


def random_angle(key: Column, max_degrees: float, seed: int = 1) -> Column:
    """Return an angle uniformly distributed within +-``max_degrees`` that depends only on the key and the seed."""
    return F.xxhash64(F.lit(f"angle {seed}"), key) / float(1 << 63) * max_degrees


def rotate_and_resize(images_df: DataFrame, size: tuple[int, int]) -> DataFrame:
    """Rotate valid images counter-clockwise by their ``angle`` and resize them to ``size``, given as (height, width).

    Both steps use bilinear interpolation, and uncovered corners are filled with black. ``pixels`` is returned as
    rounded intensities divided by 255; ``height`` and ``width`` are dropped.
    """
    passthrough_fields = [
        field
        for field in images_df.schema
        if field.name not in ("height", "width", "pixels")
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def warp(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shape, sub_batch in _batch_by_shape(batch, math.prod(size)):
                images = arrow_to_matrix(sub_batch["pixels"]).reshape(-1, *shape)
                warped = _resize(_rotate(images, sub_batch["angle"].to_numpy()), size)
                pixels = (
                    (np.rint(warped) / MAX_PIXEL_VALUE)
                    .astype(np.float32)
                    .reshape(len(images), -1)
                )
                yield sub_batch.select(passthrough_cols).append_column(
                    "pixels", matrix_to_arrow(pixels)
                )

    return images_df.mapInArrow(
        warp, StructType(passthrough_fields).add("pixels", ArrayType(FloatType()))
    )


def pooled_features(pixels: Column, size: tuple[int, int], pool_size: int) -> Column:
    """Average-pool same-sized images over ``pool_size`` by ``pool_size`` squares and z-score each image's result.

    The z-score removes lighting and contrast, which are specific to the subject and the camera.
    """
    height, width = size
    if height % pool_size or width % pool_size:
        raise ValueError(
            f"Squares of {pool_size} pixels do not tile a picture of {height} by {width}."
        )

    def pool(matrix: np.ndarray) -> np.ndarray:
        patches = matrix.reshape(
            len(matrix), height // pool_size, pool_size, width // pool_size, pool_size
        )
        means = (
            patches.mean(axis=2, dtype=np.float64).mean(axis=3).reshape(len(matrix), -1)
        )
        std = np.maximum(means.std(axis=1, keepdims=True), 1 / MAX_PIXEL_VALUE)
        return (means - means.mean(axis=1, keepdims=True)) / std

    return map_vectors(pixels, pool, "array<double>")


def _flatten_pixels(pixels: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated pixel values of all images and the pixel count of each."""
    return pixels.flatten().to_numpy(), pixels.value_lengths().to_numpy()


def _sum_per_image(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths.cumsum() - lengths, dtype=np.int64)


def _batch_by_shape(
    batch: pa.RecordBatch, output_pixels: int
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    shapes = np.column_stack([batch["height"].to_numpy(), batch["width"].to_numpy()])
    unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
    for shape_id, shape in enumerate(unique_shapes.tolist()):
        row_indices = np.flatnonzero(shape_ids == shape_id)
        batch_size = max(_PIXELS_PER_BATCH // max(math.prod(shape), output_pixels), 1)
        for start in range(0, len(row_indices), batch_size):
            yield shape, batch.take(row_indices[start : start + batch_size])


def _rotate(images: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Rotate by inverse mapping, sampling each output pixel bilinearly from the zero-padded source image."""
    n, height, width = images.shape
    radians = np.radians(degrees)[:, None, None]
    dy = np.arange(height)[:, None] - (height - 1) / 2
    dx = np.arange(width) - (width - 1) / 2
    x = np.clip(
        dx * np.cos(radians) - dy * np.sin(radians) + (width + 1) / 2, 0, width + 1
    )
    y = np.clip(
        dx * np.sin(radians) + dy * np.cos(radians) + (height + 1) / 2, 0, height + 1
    )
    column, row = x.astype(np.intp), y.astype(np.intp)
    padded = np.pad(images, ((0, 0), (1, 2), (1, 2)))
    stride = padded.shape[2]
    top_left = (np.arange(n)[:, None, None] * padded.shape[1] + row) * stride + column
    upper = _between(padded.take(top_left), padded.take(top_left + 1), x - column)
    lower = _between(
        padded.take(top_left + stride), padded.take(top_left + stride + 1), x - column
    )
    return _between(upper, lower, y - row)


def _between(start: np.ndarray, end: np.ndarray, share: np.ndarray) -> np.ndarray:
    return start + (end - start) * share


def _resize(images: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    return (
        _interpolation_matrix(images.shape[1], size[0])
        @ images
        @ _interpolation_matrix(images.shape[2], size[1]).T
    )


def _interpolation_matrix(input_size: int, output_size: int) -> np.ndarray:
    """Build the matrix that interpolates linearly between pixel centres along one axis."""
    centres = np.clip(
        (np.arange(output_size) + 0.5) * input_size / output_size - 0.5,
        0,
        input_size - 1,
    )
    return np.maximum(1 - np.abs(centres[:, None] - np.arange(input_size)), 0)
