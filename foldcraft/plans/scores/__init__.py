"""Evaluation, blending and stacking of predictions from external models."""

from foldcraft.plans.scores.claim_scores import (
    approx_roc_auc,
    binary_metrics,
    blend_evaluation,
    combiner_features,
    fold_metric_summary,
    metric_report_lines,
    outside_scores_stack,
    weighted_blend,
)
from foldcraft.plans.scores.image_scores import (
    fold_mean_probabilities,
    multiclass_fold_metrics,
)

__all__ = [
    "approx_roc_auc",
    "binary_metrics",
    "blend_evaluation",
    "combiner_features",
    "fold_mean_probabilities",
    "fold_metric_summary",
    "metric_report_lines",
    "multiclass_fold_metrics",
    "outside_scores_stack",
    "weighted_blend",
]
