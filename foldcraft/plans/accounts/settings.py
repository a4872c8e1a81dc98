"""Accounts model configurations. Dissatisfied account holders are rare, so every model uses balanced class weights."""

from foldcraft.models import BoostedTrees, Logistic

MODELS = {
    "logistic": Logistic(penalty="l2", c=0.1, balanced=True),
    "boosted": BoostedTrees(
        max_rounds=200, rate=0.4, max_depth=3, min_leaf_weight=25.0, balanced=True
    ),
    "full_boosted": BoostedTrees(
        max_rounds=1500, rate=0.01, max_depth=11, min_leaf_weight=100.0, balanced=True
    ),
}

# Split-count importance uses a fixed number of trees, because early stopping would leave too few splits to count.
IMPORTANCE_TREES = BoostedTrees(
    max_rounds=20,
    rate=0.1,
    max_depth=4,
    min_leaf_weight=12.5,
    balanced=True,
    patience=None,
)
