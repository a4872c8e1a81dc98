"""Jobs for the bank accounts dataset: a wide, sparse numeric table with a rare positive class."""

from foldcraft.plans.accounts.data_set import (
    accounts_data_set,
    balanced_class_weights,
    stratified_folds,
)
from foldcraft.plans.accounts.features import (
    accounts_clip_and_round,
    accounts_principal_components,
    accounts_quantile_bins,
    mrmr_feature_selection,
)
from foldcraft.plans.accounts.models import (
    accounts_boosted_validation,
    accounts_logistic_validation,
    accounts_submission,
    feature_importance_ranking,
    logistic_coefficients,
    logistic_grid_search,
)
from foldcraft.plans.accounts.task import accounts_staged_run

__all__ = [
    "accounts_boosted_validation",
    "accounts_clip_and_round",
    "accounts_data_set",
    "accounts_logistic_validation",
    "accounts_principal_components",
    "accounts_quantile_bins",
    "accounts_staged_run",
    "accounts_submission",
    "balanced_class_weights",
    "feature_importance_ranking",
    "logistic_coefficients",
    "logistic_grid_search",
    "mrmr_feature_selection",
    "stratified_folds",
]
