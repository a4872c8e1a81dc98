"""Driver image classification: ten posture classes, evaluated on subjects not seen during training."""

from foldcraft.plans.images.arrays import (
    image_array_store,
    image_centring,
    image_data_set,
    image_file_audit,
)
from foldcraft.plans.images.lists import (
    image_labels_in_order,
    image_subject_split,
    subject_folds,
    subject_image_counts,
)
from foldcraft.plans.images.task import (
    image_average_submission,
    image_single_model_submission,
    image_subject_cv,
    image_warm_start_submission,
)

__all__ = [
    "image_array_store",
    "image_average_submission",
    "image_centring",
    "image_data_set",
    "image_file_audit",
    "image_labels_in_order",
    "image_single_model_submission",
    "image_subject_cv",
    "image_subject_split",
    "image_warm_start_submission",
    "subject_folds",
    "subject_image_counts",
]
