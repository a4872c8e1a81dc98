"""Claims model configurations, keyed by name, in two presets.

``FULL_MODELS`` is for final runs. ``QUICK_MODELS``, the default for jobs, uses base models with fewer, shallower trees
and a higher learning rate. Both presets use the same meta-learners.
"""

from __future__ import annotations

from dataclasses import replace

from foldcraft.models import (
    Average,
    BoostedTrees,
    ElasticNet,
    ExtraTrees,
    Learner,
    Logistic,
    RandomForest,
    Stack,
    SupportVectors,
)
from foldcraft.plans.tabular import NUMERIC_FILL_VALUE

# The tree meta-learners have only four input probabilities, so more training rows add model size for little gain.
META_LEARNER_ROWS = 20_000


def _build_model_catalogue(
    boosted: BoostedTrees, extra_trees: ExtraTrees, forest: RandomForest
) -> dict[str, Learner]:
    boosted_meta_learner = BoostedTrees(
        max_rounds=1500, rate=0.01, max_depth=9, max_fit_rows=META_LEARNER_ROWS
    )
    extra_trees_meta_learner = ExtraTrees(
        n_trees=1000,
        max_depth=35,
        n_candidates=4,
        max_fit_rows=META_LEARNER_ROWS,
        seed=1,
    )
    logistic = Logistic(penalty="l1", c=0.1)
    base_learners = {
        "linear": logistic,
        "boosted": boosted,
        "extra": extra_trees,
        "forest": forest,
    }
    return {
        "logistic": logistic,
        "elastic_net": ElasticNet(strength=0.001, l1_share=0.1),
        "kernel": SupportVectors(
            kernel="radial", cost=0.0001, missing_marker=NUMERIC_FILL_VALUE
        ),
        "boosted": boosted,
        "extra_trees": extra_trees,
        "forest": forest,
        "average": Average(base_learners),
        "logistic_stack": Stack(base_learners, logistic),
        "extra_trees_stack": Stack(base_learners, extra_trees_meta_learner),
        "boosted_stack": Stack(base_learners, boosted_meta_learner),
    }


FULL_MODELS = _build_model_catalogue(
    boosted=BoostedTrees(max_rounds=2000, rate=0.01, max_depth=9),
    extra_trees=ExtraTrees(
        n_trees=1000, max_depth=35, n_candidates=50, missing_marker=NUMERIC_FILL_VALUE
    ),
    forest=RandomForest(n_trees=3000, max_depth=80, n_candidates=50),
)

QUICK_MODELS = _build_model_catalogue(
    boosted=BoostedTrees(max_rounds=200, rate=0.4, max_depth=3),
    extra_trees=ExtraTrees(
        n_trees=24, max_depth=8, n_candidates=50, missing_marker=NUMERIC_FILL_VALUE
    ),
    forest=RandomForest(n_trees=24, max_depth=6, n_candidates=50),
)

# Base configurations for grid search. With many candidates to fit, they use fewer rows or a coarser approximation.
BOOSTED_SEARCH_BASE = replace(QUICK_MODELS["boosted"], max_fit_rows=20_000)
KERNEL_SEARCH_BASE = replace(QUICK_MODELS["kernel"], n_landmarks=64, rounding=1 / 64)

# Hyperparameter grid around the quick boosted-tree configuration.
QUICK_BOOSTED_GRID = {
    "rate": [0.3, 0.5],
    "max_depth": [2, 3],
    "min_leaf_weight": [5.0, 20.0],
    "split_penalty": [0.0, 2.0],
    "row_share": [0.7, 0.96],
    "column_share": [0.3, 0.45],
}
