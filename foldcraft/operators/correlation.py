"""Principal component analysis and feature selection based on a single-pass covariance matrix."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldcraft.functions import sql_text
from foldcraft.operators.blocks import summarise_vectors
from foldcraft.operators.frames import with_expressions

# Values within this tolerance are treated as equal, so that duplicate columns tie despite floating-point error.
_TIE_TOLERANCE = 1e-9


class Correlations(NamedTuple):
    """Means, sample standard deviations and Pearson correlations of the non-constant columns."""

    columns: list[str]
    means: np.ndarray
    deviations: np.ndarray
    matrix: np.ndarray


class SelectionStep(NamedTuple):
    """The feature chosen at one step of feature selection, with its scores."""

    step: int
    feature: str
    relevance: float
    redundancy: float


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute correlations of numeric columns without missing values in one pass, excluding constant columns."""
    n, means, scatter, mins, maxs = summarise_vectors(
        df, sql_text.double_array(columns), _compute_moments, _merge_moments
    )
    varying = np.flatnonzero(mins < maxs)
    norms = np.sqrt(np.diag(scatter)[varying])
    matrix = scatter[np.ix_(varying, varying)] / np.outer(norms, norms)
    return Correlations(
        [columns[i] for i in varying],
        means[varying],
        norms / np.sqrt(max(n - 1, 1)),
        matrix,
    )


def with_principal_components(
    df: DataFrame, columns: Sequence[str], n_components: int
) -> DataFrame:
    """Add ``pc1``, ``pc2``, ...: the leading principal components of the standardised non-constant columns.

    Each component's sign is chosen so that its largest absolute loading is positive, with ties going to the first
    column. Components beyond the number of non-constant columns are 0.
    """
    stats = compute_correlations(df, columns)
    eigenvectors = np.linalg.eigh(stats.matrix).eigenvectors.T[::-1][:n_components]
    centred = [
        f"({sql_text.quoted(name)} - {sql_text.number(mean)})"
        for name, mean in zip(stats.columns, stats.means, strict=True)
    ]
    components = {f"pc{k + 1}": sql_text.number(0) for k in range(n_components)}
    for k, loadings in enumerate(eigenvectors):
        sign = np.sign(loadings[_argmax_with_tolerance(np.abs(loadings))])
        components[f"pc{k + 1}"] = sql_text.weighted_sum(
            centred, sign * loadings / stats.deviations
        )
    return with_expressions(df, components)


def select_relevant_features(
    df: DataFrame, columns: Sequence[str], label: str, n_features: int
) -> list[SelectionStep]:
    """Greedily select features that maximise relevance minus redundancy (mRMR), breaking ties by name.

    Relevance is the absolute correlation with the label, and redundancy is the mean absolute correlation with the
    features already selected. Constant columns are excluded.
    """
    stats = compute_correlations(df, [*sorted(columns), label])
    names = [name for name in stats.columns if name != label]
    abs_corr = np.abs(stats.matrix[: len(names)])
    relevance = abs_corr[:, -1] if label in stats.columns else np.zeros(len(names))
    steps, selected = [], []
    for step in range(1, min(n_features, len(names)) + 1):
        redundancy = abs_corr[:, selected].sum(axis=1) / max(len(selected), 1)
        scores = relevance - redundancy
        scores[selected] = -np.inf
        best = _argmax_with_tolerance(scores)
        selected.append(best)
        steps.append(
            SelectionStep(
                step, names[best], float(relevance[best]), float(redundancy[best])
            )
        )
    return steps


def _argmax_with_tolerance(values: np.ndarray) -> int:
    return int(np.argmax(values >= values.max() - _TIE_TOLERANCE))


def _compute_moments(matrix: np.ndarray) -> tuple:
    """Compute a batch's moments, centring on the batch mean so that a large offset does not lose precision."""
    means = matrix.mean(axis=0)
    centred = matrix - means
    return (
        len(matrix),
        means,
        centred.T @ centred,
        matrix.min(axis=0),
        matrix.max(axis=0),
    )


def _merge_moments(left: tuple, right: tuple) -> tuple:
    n_a, means_a, scatter_a, mins_a, maxs_a = left
    n_b, means_b, scatter_b, mins_b, maxs_b = right
    n, delta = n_a + n_b, means_b - means_a
    scatter = scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n)
    return (
        n,
        means_a + delta * (n_b / n),
        scatter,
        np.minimum(mins_a, mins_b),
        np.maximum(maxs_a, maxs_b),
    )
