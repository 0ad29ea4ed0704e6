"""Multivariate anomaly detection for hourly readings whose individual measures are in range."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_count,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
)

from airledger.functions.numeric import within
from airledger.operators.staging import get_plausible_ranges
from airledger.schemas import MEASURES, READING_KEY
from airledger.session import create_small_dataframe
from airledger.settings import Settings
from airledger.sources.scratch import materialize

# These measures are already roughly symmetric. The others are skewed and are compared on a log-like scale.
LINEAR_MEASURES = ("temperature_c", "humidity_pct")

# Added to every variance, so that a constant measure does not make the covariance singular.
MIN_VARIANCE = 1e-4

# Rows with a value this large are scored but excluded from the fit, which their squares would dominate.
MAX_PLAUSIBLE_VALUE = 1e6

# The fit has converged once no correlation changes by more than this.
TOLERANCE = 1e-4

_NUM_MEASURES = len(MEASURES)


def scaled_measure_sql(measure: str) -> str:
    """Return SQL for the measure, applying a variance-stabilizing transform if it is skewed."""
    return measure if measure in LINEAR_MEASURES else f"asinh({measure})"


def anomaly_scores(
    facts: DataFrame, settings: Settings, threshold: float = 7.0
) -> DataFrame:
    """Score each hourly reading that passes the range checks by its Mahalanobis distance from the fitted mean.

    ``suspect_measure`` is the measure that the others predict worst, and ``suspect_sigmas`` is its signed
    standardized residual. Each row is scored on its non-null measures. The model is refitted without the rows
    flagged by the first fit, to prevent outlier masking.
    """
    in_range = facts
    for name, bounds in get_plausible_ranges(settings).items():
        in_range = in_range.filter(coalesce(within(name, bounds), lit(True)))
    scaled = (f"{scaled_measure_sql(name)} AS x{i}" for i, name in enumerate(MEASURES))
    pattern = " + ".join(
        f"nvl2({name}, {1 << i}, 0)" for i, name in enumerate(MEASURES)
    )
    points = materialize(
        in_range.selectExpr(*READING_KEY, f"{pattern} AS pattern", *scaled).filter(
            "pattern > 0"
        )
    )
    patterns = [row.pattern for row in points.select("pattern").distinct().collect()]

    inliers = _with_scores(points, patterns, *_estimate_moments(points)).filter(
        col("score") <= threshold
    )
    max_sigma = expr(
        "if(array_max(sigmas) >= -array_min(sigmas), array_max(sigmas), array_min(sigmas))"
    )
    return _with_scores(points, patterns, *_estimate_moments(inliers)).select(
        *READING_KEY,
        bit_count("pattern").cast("long").alias("measures_present"),
        "score",
        get(
            lit(list(MEASURES)), array_position("sigmas", max_sigma).cast("int") - 1
        ).alias("suspect_measure"),
        max_sigma.alias("suspect_sigmas"),
        (col("score") > threshold).alias("flagged"),
    )


def _estimate_moments(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and covariance, allowing for missing measures. Collects one row per missingness pattern."""
    terms = [*(f"x{i}" for i in range(_NUM_MEASURES)), "1D"]
    upper = np.triu_indices(len(terms))
    products = expr(
        f"array({', '.join(f'coalesce(sum({terms[i]} * {terms[j]}), 0D)' for i, j in zip(*upper))})"
    )
    plausible = points.filter(
        f"greatest({', '.join(f'abs({term})' for term in terms)}) < {MAX_PLAUSIBLE_VALUE}"
    )
    groups = plausible.groupBy("pattern").agg(products.alias("products")).collect()
    if not groups:
        return np.zeros(_NUM_MEASURES), np.eye(_NUM_MEASURES)
    sums = np.zeros((len(groups), len(terms), len(terms)))
    sums[:, *upper] = sums[:, *upper[::-1]] = [group.products for group in groups]
    present = (
        np.array([group.pattern for group in groups])[:, None]
        >> np.arange(_NUM_MEASURES)
        & 1
    )
    return _fit_gaussian_em(sums, present)


def _fit_gaussian_em(
    sums: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Gaussian by expectation-maximization from per-pattern cross-products of the measures and a constant 1."""
    counts, totals = sums[:, -1, -1], sums.sum(axis=0)
    num_observed = np.maximum(counts @ present, 1)
    mean = totals[-1, :-1] / num_observed
    variances = (
        np.maximum(totals.diagonal()[:-1] / num_observed - mean**2, 0) + MIN_VARIANCE
    )
    covariance = np.diag(variances)
    observed = present[:, :, None] * present[:, None, :]
    for _ in range(round(10 / TOLERANCE)):
        # E-step: each pattern's linear map from the observed measures to the conditional means of all measures.
        slopes = covariance @ (
            np.linalg.inv(np.where(observed, covariance, np.eye(_NUM_MEASURES)))
            * observed
        )
        imputer = np.concatenate([slopes, (mean - slopes @ mean)[:, :, None]], axis=2)
        residual_scatter = counts[:, None, None] * (covariance - slopes @ covariance)
        mean = (imputer @ sums)[:, :, -1].sum(axis=0) / counts.sum()
        scatter = (imputer @ sums @ imputer.mT + residual_scatter).sum(
            axis=0
        ) - counts.sum() * np.outer(mean, mean)
        # One pseudo-observation with uncorrelated measures keeps the covariance invertible.
        previous = covariance
        covariance = (scatter + np.diag(variances)) / (counts.sum() + 1)
        if (
            np.abs(
                (covariance - previous) / np.sqrt(np.outer(variances, variances))
            ).max()
            <= TOLERANCE
        ):
            return mean, covariance + MIN_VARIANCE * np.eye(_NUM_MEASURES)
    raise ArithmeticError("the covariance of the measures did not converge")


def _with_scores(
    points: DataFrame, patterns: list[int], mean: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Add ``score`` (Mahalanobis distance) and ``sigmas`` (each measure's standardized residual given the others)."""

    def build_params(pattern: int) -> tuple[int, list[list[float]], list[float]]:
        present = [i for i in range(_NUM_MEASURES) if pattern >> i & 1]
        precision = np.zeros((_NUM_MEASURES, _NUM_MEASURES))
        precision[np.ix_(present, present)] = np.linalg.pinv(
            covariance[np.ix_(present, present)]
        )
        scales = np.sqrt(precision.diagonal().clip(min=0))
        return (
            pattern,
            (precision / np.where(scales > 0, scales, 1)[:, None]).tolist(),
            scales.tolist(),
        )

    # Ten measures allow at most 1,023 missingness patterns, which bounds the broadcast size.
    schema = "pattern int, weights array<array<double>>, scales array<double>"
    models = broadcast(
        create_small_dataframe(points.sparkSession, map(build_params, patterns), schema)
    )
    deviations = (
        f"coalesce(x{i} - {mu!r}D, 0D) AS d{i}"
        for i, mu in enumerate(np.nan_to_num(mean).tolist())
    )
    weighted_sum = " + ".join(f"w[{i}] * d{i}" for i in range(_NUM_MEASURES))
    squared_score = " + ".join(
        f"sigmas[{i}] * scales[{i}] * d{i}" for i in range(_NUM_MEASURES)
    )
    return (
        points.join(models, "pattern")
        .selectExpr("*", *deviations)
        .selectExpr(
            "*", f"explode(array(transform(weights, w -> {weighted_sum}))) AS sigmas"
        )
        .selectExpr("*", f"sqrt(greatest({squared_score}, 0D)) AS score")
    )
