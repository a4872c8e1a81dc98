"""Assertion helpers and single-machine reference implementations for testing the library."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldcraft.sources.tables import SCHEMAS


def read_raw_table(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table}.parquet"))


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert ``df`` to pandas, sorted by ``sort_columns`` if given."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_csv_folder(folder: str | Path) -> pd.DataFrame:
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(folder).glob("part-*"))],
        ignore_index=True,
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    order = [(name, "ascending") for name in sort_columns]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(order), expected.sort_by(order), strict=True
    ):
        _assert_same_column(name, actual_col, expected_col)


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_nested(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), name
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-11, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name


def roc_auc(targets, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[targets == 1, None] - scores[targets == 0]).mean() + 1) / 2
    )


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(p):
    return np.log(p / (1 - p))


def balanced_weights(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.bincount(y)[y])


def z_scores(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> pd.DataFrame:
    """Standardize ``pdf`` with the statistics of ``train_pdf``, keeping only columns that vary in ``train_pdf``."""
    non_constant_pdf = train_pdf.loc[:, train_pdf.nunique() > 1]
    return (
        pdf[non_constant_pdf.columns] - non_constant_pdf.mean()
    ) / non_constant_pdf.std()


def fit_l2_logistic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, c: float
) -> np.ndarray:
    """Fit L2 logistic regression with damped Newton steps and return the coefficients, with the intercept last."""
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.append(np.ones(x.shape[1]), 0) / c
    params = np.zeros(design.shape[1])
    for _ in range(100):
        p = sigmoid(design @ params)
        hessian = design.T @ (design * (weights * p * (1 - p))[:, None]) + np.diag(
            ridge
        )
        params -= 0.3 * np.linalg.solve(
            hessian, design.T @ (weights * (p - y)) + ridge * params
        )
    return params


def assert_logistic_optimum(
    model, x, y, weights, l1: float, l2: float, tolerance: float = 1e-4
) -> None:
    """Assert the KKT optimality conditions for elastic-net logistic regression.

    The smooth gradient must cancel the L1 term for nonzero coefficients and be at most ``l1`` in magnitude otherwise.
    """
    residuals = weights * (sigmoid(x @ model.coefficients + model.intercept) - y)
    gradient = x.T @ residuals + l2 * model.coefficients
    is_nonzero = model.coefficients != 0
    assert abs(residuals.sum()) < tolerance
    np.testing.assert_allclose(
        gradient[is_nonzero],
        -l1 * np.sign(model.coefficients[is_nonzero]),
        atol=tolerance,
    )
    assert np.all(np.abs(gradient[~is_nonzero]) <= l1 + tolerance)


def affine_fit(x, y) -> tuple[np.ndarray, float]:
    """Return the least-squares coefficients of ``y`` on ``x`` (intercept last) and the maximum absolute residual."""
    design = np.column_stack([x, np.ones(len(x))])
    coefficients = np.linalg.lstsq(design, y, rcond=None)[0]
    return coefficients, float(np.abs(design @ coefficients - y).max())


def reference_linear_groups(
    x: pd.DataFrame, y: pd.Series, n_groups: int, max_size: int
) -> list[tuple[list[str], float]]:
    """Return greedy linear feature groups and their log losses, refitting for every (group, candidate column) pair."""

    def log_loss(members: list[str]) -> float:
        predictions = x[members].to_numpy() @ np.linalg.lstsq(x[members], y)[0]
        return -np.log(
            np.where(y == 1, predictions, 1 - predictions).clip(1e-15, 1)
        ).mean()

    def gain(members: list[str], column: str) -> float:
        current_loss = log_loss(members) if len(members) > 1 else 1e15
        return (
            current_loss - log_loss([*members, column])
            if len(members) < max_size
            else 0
        )

    groups = [[column] for column in x.columns[:n_groups]]
    for column in x.columns[n_groups:]:
        best_group = max(groups, key=lambda members: gain(members, column))
        if gain(best_group, column) > 0:
            best_group.append(column)
    return [(members, log_loss(members)) for members in groups]


def reference_rotate_and_resize(
    image: np.ndarray, degrees: float, size: tuple[int, int]
) -> np.ndarray:
    """Rotate an image counter-clockwise with black padding, resize it and scale its pixels to [0, 1]."""

    def sample_bilinear(source: np.ndarray, y: float, x: float) -> float:
        neighbors = [
            (int(np.floor(y)) + dy, int(np.floor(x)) + dx)
            for dy in (0, 1)
            for dx in (0, 1)
        ]
        in_bounds = [(r, c) for r, c in neighbors if 0 <= r < height and 0 <= c < width]
        return sum(
            source[r, c] * (1 - abs(r - y)) * (1 - abs(c - x)) for r, c in in_bounds
        )

    height, width = image.shape
    center = complex(width - 1, height - 1) / 2
    rotation = np.exp(1j * np.radians(degrees))
    rotated = np.zeros((height, width))
    resized = np.zeros(size)
    for r, c in np.ndindex(height, width):
        source_point = center + (complex(c, r) - center) * rotation
        rotated[r, c] = sample_bilinear(image, source_point.imag, source_point.real)
    for r, c in np.ndindex(size):
        y, x = (r + 0.5) * height / size[0] - 0.5, (c + 0.5) * width / size[1] - 0.5
        resized[r, c] = sample_bilinear(
            rotated, min(max(y, 0), height - 1), min(max(x, 0), width - 1)
        )
    return resized / 255


def create_examples_df(
    spark, x: np.ndarray, y: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Build a learner input DataFrame from a feature matrix, labels and any extra columns."""
    return spark.createDataFrame(
        pa.table(
            {"id": np.arange(len(x)), "target": y, "features": x.tolist()} | columns
        )
    )


def predict_probabilities(model, df: DataFrame) -> np.ndarray:
    """Return the model's predicted probabilities, ordered by id."""
    return to_sorted_pandas(model.score(df).select("id", "p"), "id").p.to_numpy()


def read_train_and_test(data_dir: str, task: str) -> pd.DataFrame:
    """Return a task's training rows followed by its test rows, each sorted by ascending id."""
    train, test = (
        read_raw_table(data_dir, f"{task}_{split}").sort_values("id")
        for split in ("train", "test")
    )
    return pd.concat(
        [train.assign(is_train=True), test.assign(is_train=False)], ignore_index=True
    )
