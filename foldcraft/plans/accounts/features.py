"""Clipping, binning, PCA and feature selection jobs for the sparse, heavy-tailed accounts features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.operators.correlation import (
    select_relevant_features,
    with_principal_components,
)
from foldcraft.operators.frames import assemble_features
from foldcraft.operators.quantiles import (
    Percentile,
    bin_by_edges,
    clip_and_round,
    exact_percentiles,
)
from foldcraft.plans.accounts.data_set import read_all_accounts
from foldcraft.runtime import create_small_df
from foldcraft.sources.project import Project
from foldcraft.sources.tables import ACCOUNT_FEATURES, read_table


def accounts_clip_and_round(
    spark: SparkSession,
    data_dir: str,
    lower: float = 0.01,
    upper: float = 0.99,
    decimals: int = 0,
) -> DataFrame:
    """Clip each feature to its exact ``lower`` and ``upper`` percentiles, then round it."""
    accounts = read_all_accounts(spark, data_dir).drop("target")
    bounds = _values(exact_percentiles(accounts, ACCOUNT_FEATURES, [lower, upper]))
    return assemble_features(
        clip_and_round(accounts, bounds, decimals), ACCOUNT_FEATURES
    )


def accounts_quantile_bins(
    spark: SparkSession, data_dir: str, project_dir: str | None = None, n_bins: int = 10
) -> DataFrame:
    """Return each feature's quantile bin edges, with the exact cumulative row count at each edge.

    The binned accounts are saved as the ``account_bins`` dataset. Duplicate edges caused by ties result in fewer bins.
    """
    accounts = read_all_accounts(spark, data_dir).drop("target")
    edges = exact_percentiles(
        accounts, ACCOUNT_FEATURES, [k / n_bins for k in range(1, n_bins)]
    )
    Project.at(spark, project_dir).store(
        "account_bins", bin_by_edges(accounts, _values(edges))
    )
    rows = [
        (name, k, *edge)
        for name, feature_edges in edges.items()
        for k, edge in enumerate(feature_edges, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, k int, edge double, n_up_to bigint"
    )


def accounts_principal_components(
    spark: SparkSession, data_dir: str, n_components: int = 5
) -> DataFrame:
    """Project each account onto the leading principal components of the standardised features."""
    projected = with_principal_components(
        read_all_accounts(spark, data_dir), ACCOUNT_FEATURES, n_components
    )
    return projected.drop("target", *ACCOUNT_FEATURES)


def mrmr_feature_selection(
    spark: SparkSession, data_dir: str, n_features: int = 15
) -> DataFrame:
    """Select features by minimum redundancy, maximum relevance (mRMR) and return them in selection order."""
    accounts = read_table(spark, data_dir, "accounts_train")
    selected = select_relevant_features(
        accounts, ACCOUNT_FEATURES, "target", n_features
    )
    return create_small_df(
        spark, selected, "step int, feature string, relevance double, redundancy double"
    )


def _values(by_column: dict[str, list[Percentile]]) -> dict[str, list[float]]:
    return {
        name: [percentile.value for percentile in percentiles]
        for name, percentiles in by_column.items()
    }
