"""Row-level expressions for computing and formatting validation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_FLOOR = 1e-15

# Smaller differences are treated as floating-point error caused by summation order.
ROUNDING_TOLERANCE = 1e-12

# The six metrics in report order, as (column name, display name, decimal places).
REPORT_FIELDS = (
    ("acc", "Accuracy", 3),
    ("ll", "LL", 5),
    ("roc_auc", "ROC AUC", 3),
    ("avg_p", "Avg P", 3),
    ("acc_1s", "Acc 1s", 3),
    ("acc_0s", "Acc 0s", 3),
)


def predicted_class(p: Column, tolerance: float = 0.0) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5 by more than ``tolerance``, otherwise 0."""
    return (p - 0.5 > tolerance).cast("int")


def negative_log_likelihood(p_true: Column, floor: float = PROBABILITY_FLOOR) -> Column:
    """Return the negative log of the true-class probability, which is clipped at ``floor`` to keep the result finite."""
    return 0.0 - F.log(F.greatest(p_true, F.lit(floor)))


def log_loss(label: Column, p: Column) -> Column:
    """Compute the per-row log loss from a 0/1 label and the positive-class probability."""
    return negative_log_likelihood(F.when(label == 1, p).otherwise(1 - p))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a non-negative number to ``decimals`` places, rounding half up. Null becomes ``nan``."""
    rounded = (value + ROUNDING_TOLERANCE).cast(f"decimal(20, {decimals})")
    return F.coalesce(rounded.cast("string"), F.lit("nan"))


def format_metrics_line() -> Column:
    """Format a row's six metric columns as a single report line."""
    parts = [
        F.concat(F.lit(f"{caption}: "), format_fixed_point(F.col(name), decimals))
        for name, caption, decimals in REPORT_FIELDS
    ]
    return F.concat_ws(", ", *parts)
