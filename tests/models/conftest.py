"""Synthetic classification datasets with known decision boundaries."""

from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.support import create_examples_df, sigmoid


class Sample(NamedTuple):
    x: np.ndarray
    y: np.ndarray
    df: DataFrame


def draw(spark, seed: int, log_odds_fn) -> Sample:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(900, 5))
    y = (rng.random(len(x)) < sigmoid(log_odds_fn(x))).astype(int)
    return Sample(x, y, create_examples_df(spark, x, y))


@pytest.fixture(scope="package")
def slope(spark) -> tuple[Sample, Sample]:
    """Return train and test samples whose log odds are linear in the first two features."""
    return tuple(
        draw(spark, seed, lambda x: 2 * x[:, 0] - x[:, 1] - 1) for seed in (1, 2)
    )


@pytest.fixture(scope="package")
def ring(spark) -> tuple[Sample, Sample]:
    """Return train and test samples with the positive class outside a circular boundary no linear model can fit."""
    return tuple(
        draw(spark, seed, lambda x: 3 * (x[:, 0] ** 2 + x[:, 1] ** 2) - 5)
        for seed in (3, 4)
    )
