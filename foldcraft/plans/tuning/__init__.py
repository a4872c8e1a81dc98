"""Analysis of logs from previous hyperparameter searches."""

from foldcraft.plans.tuning.loss_log import (
    boosting_round_choice,
    grid_edge_check,
    patience_stop_points,
)

__all__ = [
    "boosting_round_choice",
    "grid_edge_check",
    "patience_stop_points",
]
