"""Logistic regression on a single one-hot encoded string column of any cardinality.

Each row has at most one active indicator, so the row count and positive count per level are sufficient statistics. For
a given intercept, each coefficient is the root of an independent equation, solved by a Spark expression. The intercept
solver collects two sums per iteration, and the coefficients remain a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.measures import sigmoid
from foldcraft.functions.sql_text import quoted
from foldcraft.models.examples import ID, TARGET
from foldcraft.operators.blocks import NoRowsError
from foldcraft.operators.lookup import Lookup, join_lookups
from foldcraft.runtime import checkpoint_to_shared_dir
from foldcraft.sources import files

# Beyond these log odds, the probability is 0 or 1 to within floating-point precision.
_MAX_INTERCEPT = 40.0
_TOLERANCE = 1e-11
_BISECTION_STEPS = 100


@dataclass(frozen=True)
class LevelModel:
    """A fitted intercept and a ``coefficients`` DataFrame with one (level, coefficient) row per indicator."""

    column: str
    c: float
    intercept: float
    coefficients: DataFrame

    def score(self, df: DataFrame, output: str = "p") -> DataFrame:
        """Add the positive-class probability. Nulls and levels without a coefficient use only the intercept."""
        lookup = Lookup.measure(
            self.coefficients.toDF(self.column, "_coefficient"), [self.column]
        )
        return join_lookups(
            df,
            [
                lookup.giving(
                    {output: sigmoid(self.intercept + F.zeroifnull("_coefficient"))}
                )
            ],
            ID,
        )

    def save(self, folder: str) -> None:
        """Write the coefficients as Parquet, then the remaining fields as JSON."""
        self.coefficients.write.mode("overwrite").parquet(
            files.join(folder, "coefficients")
        )
        metadata = {"column": self.column, "c": self.c, "intercept": self.intercept}
        files.write_json(
            self.coefficients.sparkSession, files.join(folder, "model.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LevelModel:
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, files.join(folder, "model.json"))
        return cls(
            **metadata,
            coefficients=spark.read.parquet(files.join(folder, "coefficients")),
        )


def fit_level_model(
    df: DataFrame, column: str, levels: DataFrame, c: float
) -> LevelModel:
    """Minimise half the summed squared coefficients plus ``c`` times the summed log loss.

    The intercept is not penalised. ``levels`` is a single-column DataFrame of the distinct levels to one-hot encode.
    """
    stats_df = df.groupBy(F.col(quoted(column)).alias("level")).agg(
        F.count("*").alias("n"), F.sum(TARGET).alias("ones")
    )
    flags_df = levels.toDF("level").withColumn("has_indicator", F.lit(True))
    stats_df = checkpoint_to_shared_dir(
        flags_df.join(stats_df, "level", "full").fillna(
            {"has_indicator": False, "n": 0, "ones": 0}
        )
    )
    # Levels with equal counts have equal coefficients, and most levels are rare, so grouping leaves few rows.
    grouped_df = checkpoint_to_shared_dir(
        stats_df.filter("n > 0").groupBy("has_indicator", "n", "ones").count()
    )
    intercept = _solve_intercept(grouped_df, c)
    coefficients = stats_df.filter("has_indicator").select(
        "level", _solve_coefficient(intercept, c).alias("coefficient")
    )
    return LevelModel(column, c, intercept, coefficients)


def _solve_coefficient(intercept: float, c: float) -> Column:
    """Return an expression that solves ``b = c * (ones - n * sigmoid(intercept + b))`` by bisection."""
    n, positives = F.col("n"), F.col("ones")

    def bisect(low: Column, step: Column) -> Column:
        midpoint = low + c * n * F.pow(F.lit(0.5), step)
        return F.when(
            midpoint <= c * (positives - n * sigmoid(intercept + midpoint)), midpoint
        ).otherwise(low)

    root = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        float(c) * (positives - n),
        bisect,
    )
    return F.when(F.col("has_indicator"), root).otherwise(0.0)


def _solve_intercept(grouped_df: DataFrame, c: float) -> float:
    """Find the intercept by bracketed Newton iteration on the summed residual, which increases with the intercept."""
    low = -_MAX_INTERCEPT
    high = _MAX_INTERCEPT
    intercept = 0.0
    while True:
        p = F.col("p")
        n = F.col("n")
        count = F.col("count")
        variance = n * p * (1 - p)
        aggs = F.sum(count * (n * p - F.col("ones"))), F.sum(
            count * variance / (1 + c * variance)
        )
        residual, slope = (
            grouped_df.withColumn(
                "p", sigmoid(intercept + _solve_coefficient(intercept, c))
            )
            .agg(*aggs)
            .first()
        )
        if residual is None:
            raise NoRowsError("There are no labelled rows to fit on.")
        if abs(residual) <= _TOLERANCE * slope or high - low <= _TOLERANCE:
            return intercept
        low, high = (low, intercept) if residual > 0 else (intercept, high)
        intercept -= residual / (slope or _TOLERANCE)
        if not low < intercept < high:
            intercept = (low + high) / 2
