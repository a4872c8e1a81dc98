"""Pipeline stage configuration for the claims task."""

from foldcraft.plans import modelling
from foldcraft.plans.claims.data_set import HOLD_OUT_FRACTION, build_sets
from foldcraft.plans.claims.settings import FULL_MODELS, QUICK_MODELS
from foldcraft.plans.grids import GRIDS
from foldcraft.plans.stages import TabularTask

TASK = TabularTask(
    build_sets=build_sets,
    hold_out_share=HOLD_OUT_FRACTION,
    validate=modelling.validate_on_hold_out,
    models=QUICK_MODELS
    | {
        f"full_{name}": learner
        for name, learner in FULL_MODELS.items()
        if learner != QUICK_MODELS[name]
    },
    grids=GRIDS,
)
