"""Correlation and regression of pollution on weather, each computed per city in one pass from mergeable moments."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, lit, posexplode

from airledger.operators.staging import nullify_out_of_range
from airledger.schemas import AIR_MEASURES, WAREHOUSE_NAME, WEATHER_MEASURES
from airledger.settings import Settings

MIN_PAIRS = 3

# Weather measures are treated as collinear when the determinant of their correlation matrix is below this.
MIN_DETERMINANT = 1e-6


def compute_correlations(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compute Pearson correlation per city, pollutant and weather measure, over hours where both are non-null."""
    is_defined_sql = f"count(x) >= {MIN_PAIRS} AND min(x) < max(x) AND min(y) < max(y)"
    return (
        nullify_out_of_range(facts, settings)
        .select("*", posexplode(array(*AIR_MEASURES)).alias("air_no", "air"))
        .select(
            "*",
            posexplode(array(*map(WAREHOUSE_NAME.get, WEATHER_MEASURES))).alias(
                "weather_no", "weather"
            ),
        )
        .selectExpr(
            "*", "nvl2(weather, air, null) AS x", "nvl2(air, weather, null) AS y"
        )
        .groupBy("city_id", "air_no", "weather_no")
        .agg(
            expr("count(x) AS pairs"),
            expr(
                f"if({is_defined_sql}, {_pearson_sql('x', 'y')}, null) AS correlation"
            ),
        )
        .select(
            "city_id",
            get(lit(list(AIR_MEASURES)), "air_no").alias("air_measure"),
            get(lit(list(WEATHER_MEASURES)), "weather_no").alias("weather_measure"),
            "pairs",
            "correlation",
        )
    )


def fit_regressions(
    facts: DataFrame, settings: Settings, min_hours: int = 48
) -> DataFrame:
    """Fit a least-squares regression of PM2.5 (p) on temperature (t), humidity (h) and wind (w) per city.

    The three normal equations are solved in standardised form by Cramer's rule, as column expressions, so
    a city's hourly rows never need to be collected in one place.
    """
    complete_cases = (
        nullify_out_of_range(facts, settings)
        .selectExpr(
            "city_id",
            "pm2_5 AS p",
            "temperature_c AS t",
            "humidity_pct AS h",
            "wind_speed_kmh AS w",
        )
        .dropna()
    )
    has_variance_sql = " AND ".join(f"min({v}) < max({v})" for v in "pthw")
    moments = complete_cases.groupBy("city_id").agg(
        expr("count(*) AS sample_size"),
        *(expr(f"avg({v}) AS mean_{v}") for v in "pthw"),
        *(
            expr(f"if({has_variance_sql}, stddev_pop({v}), null) AS sd_{v}")
            for v in "pthw"
        ),
        *(
            expr(f"if({has_variance_sql}, {_pearson_sql(a, b)}, null) AS {a}{b}")
            for a, b in combinations("pthw", 2)
        ),
    )
    determinant_sql = "1 + 2 * th * tw * hw - th * th - tw * tw - hw * hw"
    return (
        moments.filter(col("sample_size") >= min_hours)
        .selectExpr(
            "*",
            f"if({determinant_sql} >= {MIN_DETERMINANT}, {determinant_sql}, null) AS det",
        )
        .selectExpr(
            "*",
            "(pt * (1 - hw * hw) + ph * (tw * hw - th) + pw * (th * hw - tw)) / det AS beta_t",
            "(pt * (tw * hw - th) + ph * (1 - tw * tw) + pw * (th * tw - hw)) / det AS beta_h",
            "(pt * (th * hw - tw) + ph * (th * tw - hw) + pw * (1 - th * th)) / det AS beta_w",
        )
        .selectExpr(
            "*",
            "beta_t * sd_p / sd_t AS per_degree",
            "beta_h * sd_p / sd_h AS per_humidity",
            "beta_w * sd_p / sd_w AS per_wind",
        )
        .selectExpr(
            "city_id",
            "sample_size",
            "mean_p - per_degree * mean_t - per_humidity * mean_h - per_wind * mean_w AS intercept",
            "per_degree",
            "per_humidity",
            "per_wind",
            "beta_t * pt + beta_h * ph + beta_w * pw AS r_squared",
        )
    )


def _pearson_sql(a: str, b: str) -> str:
    """Return SQL for the correlation of two columns that are null on the same rows; null if either is constant.

    ``corr`` divides by zero in that case, and an aggregate is evaluated even where a condition discards its value.
    """
    return f"try_divide(covar_pop({a}, {b}), sqrt(var_pop({a}) * var_pop({b})))"
