"""Z-score standardisation that is fitted on one DataFrame and can be applied to others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from foldcraft.functions import sql_text
from foldcraft.operators.frames import with_expressions
from foldcraft.operators.profile import NumericSummary, summarise_numeric_columns


@dataclass(frozen=True)
class ZScoreScaler:
    """Standardise columns by their mean and sample standard deviation.

    The transform is a projection, so it also works on streaming DataFrames.
    """

    summaries: dict[str, NumericSummary]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ZScoreScaler:
        """Fit the scaler, ignoring nulls and NaNs."""
        return cls(summarise_numeric_columns(df, columns))

    @property
    def varying(self) -> list[str]:
        """The columns with at least two distinct values."""
        return [name for name, summary in self.summaries.items() if summary.varies]

    @property
    def constant(self) -> list[str]:
        """The constant columns, for which the z-score is undefined."""
        return [name for name, summary in self.summaries.items() if not summary.varies]

    def scaled_range(self) -> tuple[float | None, float | None]:
        """Return the minimum and maximum z-score in the fitted data. A fill value should lie outside this range."""
        varying = [self.summaries[name] for name in self.varying]
        extremes = [
            (value - s.mean) / s.deviation
            for s in varying
            for value in (s.lowest, s.highest)
        ]
        return min(extremes, default=None), max(extremes, default=None)

    def transform(self, df: DataFrame, fill: float | None = None) -> DataFrame:
        """Replace the columns with z-scores. Missing values and constant columns become ``fill`` (null by default)."""
        return with_expressions(
            df, {name: self._z_score(name, fill) for name in self.summaries}
        )

    def _z_score(self, name: str, fill: float | None) -> str:
        summary = self.summaries[name]
        score = "double(NULL)"
        if summary.varies:
            centred = f"({sql_text.present(name)} - {sql_text.number(summary.mean)})"
            score = f"{centred} / {sql_text.number(summary.deviation)}"
        return score if fill is None else f"coalesce({score}, {sql_text.number(fill)})"

    def to_dict(self) -> dict:
        """Return the fitted statistics as a JSON-serialisable dict."""
        return {name: asdict(summary) for name, summary in self.summaries.items()}

    @classmethod
    def from_dict(cls, data: dict) -> ZScoreScaler:
        """Restore a scaler from the output of :meth:`to_dict`."""
        return cls({name: NumericSummary(**stats) for name, stats in data.items()})
