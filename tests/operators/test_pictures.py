import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcraft.operators import pictures
from tests.support import (
    to_sorted_pandas,
    get_physical_plan,
    reference_rotate_and_resize,
)

SCHEMA = "id int, height int, width int, pixels array<smallint>, angle double"


def warp(spark, images_and_angles, size):
    records = [
        (k, *image.shape, image.ravel().tolist(), float(angle))
        for k, (image, angle) in enumerate(images_and_angles)
    ]
    warped_pdf = to_sorted_pandas(
        pictures.rotate_and_resize(
            spark.createDataFrame(records, SCHEMA).coalesce(2), size
        ),
        "id",
    )
    return [pixels.reshape(size) for pixels in warped_pdf.pixels]


def test_positive_angle_rotates_counter_clockwise(spark):
    image = np.arange(25).reshape(5, 5) * 10
    unchanged, rotated_90 = warp(spark, [(image, 0), (image, 90)], (5, 5))
    np.testing.assert_allclose(unchanged * 255, image, atol=1e-4)
    np.testing.assert_allclose(rotated_90 * 255, np.rot90(image), atol=1e-4)


def test_rotate_and_resize_matches_per_pixel_reference_for_mixed_shapes(spark):
    rng = np.random.default_rng(0)
    shapes = [(1, 1), (1, 7), (24, 32), (9, 2), (24, 32), (50, 41), (9, 2)]
    cases = [(rng.integers(256, size=shape), rng.uniform(-40, 40)) for shape in shapes]
    for actual, case in zip(warp(spark, cases, (12, 20)), cases, strict=True):
        np.testing.assert_allclose(
            actual, reference_rotate_and_resize(*case, (12, 20)), atol=0.51 / 255
        )
        np.testing.assert_allclose(actual * 255, np.rint(actual * 255), atol=1e-4)


def test_random_angles_are_uniformly_distributed(spark):
    angles = to_sorted_pandas(
        spark.range(20_000).select(
            pictures.random_angle(F.col("id").cast("string"), 10).alias("a")
        )
    ).a
    assert angles.abs().max() <= 10
    np.testing.assert_allclose(
        angles.quantile([0, 0.25, 0.5, 0.75, 1]), [-10, -5, 0, 5, 10], atol=0.2
    )


def test_normalisation_rejects_float_pixels(spark):
    with pytest.raises(TypeError, match="array<float>"):
        pictures.with_normalised_pixels(
            spark.createDataFrame([([0.5],)], "pixels array<float>"), "scaled"
        )


def test_pooled_features_are_invariant_to_brightness_and_contrast(spark):
    image = np.kron([[0.1, 0.3], [0.3, 0.1]], np.ones((2, 2))).ravel()
    records = [(image.tolist(),), ((2 * image + 0.2).tolist(),), ([0.4] * 16,)]
    df = spark.createDataFrame(records, "pixels array<float>")
    actual = [
        row[0]
        for row in df.select(
            pictures.pooled_features(F.col("pixels"), (4, 4), 2)
        ).collect()
    ]
    np.testing.assert_allclose(
        actual, [[-1, 1, 1, -1], [-1, 1, 1, -1], [0, 0, 0, 0]], atol=1e-6
    )


def test_pixel_centring_uses_no_python_udfs(spark):
    df = spark.createDataFrame(
        [(0, [0, 51, 255]), (1, [102])], "id int, pixels array<smallint>"
    )
    centred_df = pictures.with_centred_pixels(df)
    assert "EvalPython" not in get_physical_plan(
        centred_df
    ) and "InArrow" not in get_physical_plan(centred_df)
    centred_pdf = to_sorted_pandas(centred_df, "id")
    np.testing.assert_allclose(centred_pdf[["image_mean", "global_mean"]], 0.4)
    for name in ("by_global", "by_image"):
        np.testing.assert_allclose(
            np.concatenate(centred_pdf[name]), [-0.4, -0.2, 0.6, 0], atol=1e-15
        )
