"""Regression on ln(1 + concentration), the scale on which PM2.5 errors are roughly symmetric."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expm1, expr, greatest, least, lit

# A small ridge penalty keeps the normal equations solvable when features are collinear.
RIDGE = 1e-4


@dataclass(frozen=True)
class LogLinearModel:
    """A log-scale baseline prediction (``anchor``) plus a learned linear correction. Terms are SQL expressions."""

    anchor: str
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: str,
        anchor: str,
        features: Sequence[str],
        max_residual: float = 2.0,
    ) -> "LogLinearModel":
        """Fit by least squares in one pass. Null features count as 0, and empty input gives a baseline-only model.

        Log-scale residuals from the baseline are clipped to +/- ``max_residual``, by default a factor of 7.4, to limit
        the influence of faulty feed values. Pass infinity to disable clipping.
        """
        if train_df.isEmpty():
            return cls(anchor)
        label = f"greatest(least(log1p({target}) - ({anchor}), double('{max_residual}')), double('{-max_residual}'))"
        names = [f"feature_{i}" for i in range(len(features))]
        labeled_df = train_df.selectExpr(
            f"{label} AS label",
            *(f"{_fill_null_with_zero(f)} AS {n}" for f, n in zip(features, names)),
        )
        assembled_df = VectorAssembler(inputCols=names, outputCol="features").transform(
            labeled_df
        )
        fitted = LinearRegression(solver="normal", regParam=RIDGE).fit(assembled_df)
        return cls(
            anchor,
            fitted.intercept,
            dict(zip(features, fitted.coefficients.toArray().tolist())),
        )

    def log_estimate(self) -> Column:
        terms = (
            f"{weight!r}D * {_fill_null_with_zero(feature)}"
            for feature, weight in self.weights.items()
        )
        return expr(" + ".join([f"({self.anchor})", f"{self.intercept!r}D", *terms]))

    def estimate(self, bounds: tuple[float, float]) -> Column:
        """Return the prediction in the original unit, clipped to ``bounds``."""
        return least(
            greatest(expm1(self.log_estimate()), lit(bounds[0])), lit(bounds[1])
        )


def daily_harmonics(hour: str, count: int = 3) -> list[str]:
    """Return SQL Fourier terms for daily seasonality: a sine and a cosine for each of the first ``count`` harmonics."""
    return [
        f"{func}({hour} * {k} * pi() / 12)"
        for k in range(1, count + 1)
        for func in ("sin", "cos")
    ]


def _fill_null_with_zero(feature: str) -> str:
    return f"coalesce(cast({feature} AS double), 0D)"
