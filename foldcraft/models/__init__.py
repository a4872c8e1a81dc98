"""Classifiers and ensembles, with model validation and persistence.

A *learner* holds hyperparameters, and fitting it produces a *model*. Both operate on DataFrames with the columns
``id``, ``target`` and ``features`` (an array of doubles).
"""

from foldcraft.models.base import Learner, Model
from foldcraft.models.boosting import BoostedTrees
from foldcraft.models.ensembles import Average, Stack
from foldcraft.models.extra_trees import ExtraTrees
from foldcraft.models.forest import RandomForest
from foldcraft.models.kernel import SupportVectors
from foldcraft.models.logistic import ElasticNet, Logistic

__all__ = [
    "Average",
    "BoostedTrees",
    "ElasticNet",
    "ExtraTrees",
    "Learner",
    "Logistic",
    "Model",
    "RandomForest",
    "Stack",
    "SupportVectors",
]
