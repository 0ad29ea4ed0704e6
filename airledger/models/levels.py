"""Two-way fixed effects model for comparing cities whose histories cover different dates."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.operators.staging import nullify_out_of_range
from airledger.scaling.components import with_connected_component
from airledger.settings import Settings
from airledger.sources.scratch import materialize

# The fit has converged once no date's mean residual exceeds this.
TOLERANCE = 1e-11


def adjusted_levels(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return each city's typical PM2.5, both unadjusted and adjusted for the effects of the dates it covers.

    ln(1 + daily mean) is fitted as city level plus date effect by least squares. City levels follow from the
    date effects, which leaves one unknown per date. These are solved by the conjugate gradient method: each
    iteration runs one aggregation over the cities and collects only one value per date.
    """
    histories = materialize(
        nullify_out_of_range(facts, settings)
        .filter("pm2_5 IS NOT NULL")
        .groupBy("city_id", expr("unix_date(date_key) AS day"))
        .agg(expr("log1p(avg(pm2_5)) AS y"))
        .groupBy("city_id")
        .agg(expr("collect_list(struct(day, y)) AS days"), expr("avg(y) AS plain"))
    )
    city_days = histories.selectExpr(
        "plain", "array_min(days.day) AS first_day", "inline(days)"
    )
    per_date = city_days.groupBy("day").agg(
        expr("count(*) AS cities"), expr("sum(y - plain) AS excess")
    )
    dates = with_connected_component(
        per_date, "day", city_days.select("day", "first_day")
    ).collect()

    known_days = f"from_json('{[date.day for date in dates]}', 'array<int>')"
    date_indices = expr(
        f"transform(days, d -> int(array_position({known_days}, d.day)) - 1)"
    )
    histories = materialize(histories.withColumn("slots", date_indices))
    city_counts = np.array([date.cities for date in dates], dtype=float)

    def with_mean_effect(effects: np.ndarray) -> DataFrame:
        total = f"aggregate(slots, 0D, (total, slot) -> total + from_json('{effects.tolist()}', 'array<double>')[slot])"
        return histories.selectExpr("*", f"{total} / size(days) AS mean_effect")

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        exploded = with_mean_effect(effects).selectExpr(
            "mean_effect", "explode(days.day) AS day"
        )
        mean_effect_sums = dict(exploded.groupBy("day").sum("mean_effect").collect())
        return city_counts * effects - np.array(
            [mean_effect_sums[date.day] for date in dates]
        )

    effects = _conjugate_gradients(
        apply_normal_matrix, np.array([date.excess for date in dates]), city_counts
    )
    # Effects are only identified up to a constant within each connected component of dates, so center them.
    _, component = np.unique([date.component for date in dates], return_inverse=True)
    effects -= (np.bincount(component, effects) / np.bincount(component))[component]

    return with_mean_effect(effects).selectExpr(
        "city_id",
        "cast(size(days) AS bigint) AS days_observed",
        "expm1(plain) AS plain_pm2_5",
        "expm1(plain - mean_effect) AS adjusted_pm2_5",
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive semi-definite operator, preconditioned by its approximate diagonal."""
    solution = np.zeros(len(rhs))
    residual = rhs.astype(float)
    direction = residual / diagonal
    for _ in range(10 * len(rhs) + 1):
        if np.abs(residual / diagonal).max(initial=0) <= TOLERANCE:
            return solution
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal + (residual @ (residual / diagonal)) / rho * direction
        )
    raise ArithmeticError("the date effects did not converge")
