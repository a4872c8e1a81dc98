"""Tests for row block aggregation and the least squares, correlation and feature selection built on it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from foldcraft.operators import blocks, correlation, least_squares
from tests.support import to_sorted_pandas, reference_linear_groups


@pytest.fixture(scope="module")
def table():
    rng, n = np.random.default_rng(3), 600
    features_pdf = pd.DataFrame(
        rng.normal(1, 1, (n, 20)), columns=[f"x{k:02d}" for k in range(20)]
    )
    label = (
        features_pdf.x01 + features_pdf.x04 + features_pdf.x17 + rng.normal(size=n)
        > 2.5
    ).astype(int)
    return features_pdf.assign(id=np.arange(n), label=label)


def features(pdf):
    return [name for name in pdf if name.startswith("x")]


def test_multi_level_aggregation_preserves_partition_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    ids_df = spark.range(0, 100, numPartitions=20).where("id < 30 OR id >= 55")
    with blocks.RowBlocks(ids_df, F.array(F.col("id").cast("double")), 1) as row_blocks:
        merged_ids = row_blocks.summarise(
            lambda block: block[:, 0].tolist(), lambda left, right: left + right
        )
    assert merged_ids == [*range(30), *range(55, 100)]


def test_row_blocks_reject_missing_values_and_empty_input(spark):
    with blocks.RowBlocks(
        spark.range(3), F.expr("array(nullif(double(id), 1))"), 1
    ) as row_blocks:
        with pytest.raises(PythonException, match="must be finite"):
            row_blocks.summarise(lambda block: (len(block),))
    with pytest.raises(blocks.NoRowsError):
        least_squares.fit_least_squares(
            spark.range(0).selectExpr("id AS x", "id AS y"), ["x"], "y"
        )


def test_least_squares_returns_minimum_norm_solution_for_collinear_columns(
    spark, table
):
    collinear_pdf = table.assign(x20=table.x01, x21=table.x02 + table.x03, x22=0.0)
    df = spark.createDataFrame(collinear_pdf).repartition(7)
    coefficients = least_squares.fit_least_squares(df, features(collinear_pdf), "label")
    expected = (
        np.linalg.pinv(collinear_pdf[features(collinear_pdf)].to_numpy(), rcond=1e-10)
        @ collinear_pdf.label
    )
    np.testing.assert_allclose(list(coefficients.values()), expected, atol=1e-12)


@pytest.mark.parametrize(
    ("n_groups", "max_size", "per_pass"),
    [(3, 4, 1), (3, 4, 512), (2, 20, 14), (12, 5, 512), (30, 5, 512), (4, 1, 512)],
)
def test_linear_groups_do_not_depend_on_candidates_per_pass(
    spark, table, monkeypatch, n_groups, max_size, per_pass
):
    monkeypatch.setattr(least_squares, "CANDIDATES_PER_PASS", per_pass)
    df = spark.createDataFrame(table)
    groups = least_squares.grow_linear_groups(
        df, features(table), "label", "id", n_groups, max_size
    )
    expected = reference_linear_groups(
        table[features(table)], table.label, n_groups, max_size
    )
    assert [group.members for group in groups] == [members for members, _ in expected]
    assert [group.loss for group in groups] == pytest.approx(
        [loss for _, loss in expected]
    )


def test_each_group_keeps_its_own_coefficients(spark, table):
    df = spark.createDataFrame(table)
    for group in least_squares.grow_linear_groups(
        df, features(table)[::-1], "label", "id", 3, 3
    ):
        x = table[group.members].to_numpy()
        fitted = to_sorted_pandas(
            df.selectExpr("id", f"{group.fitted_value()} AS fit"), "id"
        ).fit
        np.testing.assert_allclose(
            fitted, x @ np.linalg.lstsq(x, table.label)[0], atol=1e-12
        )
        assert group.name.split("_") == sorted(group.members)


def test_correlations_are_numerically_stable_with_large_offset(spark, table):
    shifted_pdf = table.assign(x00=table.x00 + 1e9, x01=0.1)
    actual = correlation.compute_correlations(
        spark.createDataFrame(shifted_pdf).repartition(5), features(table)
    )
    assert "x01" not in actual.columns
    np.testing.assert_allclose(actual.matrix, table[actual.columns].corr(), atol=1e-6)


def test_feature_selection_with_constant_label_ranks_by_redundancy_and_name(
    spark, table
):
    df = spark.createDataFrame(table.assign(label=1, x02=table.x00))
    selections = correlation.select_relevant_features(
        df, ["x02", "x01", "x00"], "label", 15
    )
    assert [(selection.feature, selection.relevance) for selection in selections] == [
        ("x00", 0),
        ("x01", 0),
        ("x02", 0),
    ]
