"""Jobs for the insurance claims dataset.

The table is wide, with numeric and categorical features, many missing values and a binary target.
"""

from foldcraft.plans.claims.data_set import claims_data_set, claims_holdout_split
from foldcraft.plans.claims.features import (
    category_codebook,
    claims_character_codes,
    claims_fill_missing,
    claims_linear_groups,
    claims_one_hot_features,
    claims_zscore_fit_apply,
    dummy_columns,
    feature_interactions,
    feature_matrix,
    least_squares_fit,
    leave_one_out_target_means,
    row_zero_missing_counts,
    smoothed_target_codes,
)
from foldcraft.plans.claims.inspection import (
    approx_level_counts,
    column_profile,
    constant_columns,
    missing_value_gate,
)
from foldcraft.plans.claims.models import (
    boosted_grid_search,
    claims_average_ensemble,
    claims_boosted_model,
    claims_boosted_stack,
    claims_elastic_net_model,
    claims_extra_trees_model,
    claims_extra_trees_stack,
    claims_forest_model,
    claims_kernel_model,
    claims_logistic_model,
    claims_logistic_stack,
    claims_stack_submission,
    claims_submission,
    claims_tree_stack_submissions,
    claims_wide_code_model,
    elastic_net_grid_search,
    kernel_grid_search,
    out_of_fold_predictions,
)
from foldcraft.plans.claims.raw import load_claims_csv

__all__ = [
    "approx_level_counts",
    "boosted_grid_search",
    "category_codebook",
    "claims_average_ensemble",
    "claims_boosted_model",
    "claims_boosted_stack",
    "claims_character_codes",
    "claims_data_set",
    "claims_elastic_net_model",
    "claims_extra_trees_model",
    "claims_extra_trees_stack",
    "claims_fill_missing",
    "claims_forest_model",
    "claims_holdout_split",
    "claims_kernel_model",
    "claims_linear_groups",
    "claims_logistic_model",
    "claims_logistic_stack",
    "claims_one_hot_features",
    "claims_stack_submission",
    "claims_submission",
    "claims_tree_stack_submissions",
    "claims_wide_code_model",
    "claims_zscore_fit_apply",
    "column_profile",
    "constant_columns",
    "dummy_columns",
    "elastic_net_grid_search",
    "feature_interactions",
    "feature_matrix",
    "kernel_grid_search",
    "least_squares_fit",
    "leave_one_out_target_means",
    "load_claims_csv",
    "missing_value_gate",
    "out_of_fold_predictions",
    "row_zero_missing_counts",
    "smoothed_target_codes",
]
