"""Detect anomalies in individual feeds that network-wide checks miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airledger.functions.temporal import timestamp_literal
from airledger.scaling.series import find_hourly_runs
from airledger.scaling.skew import with_group_aggregates
from airledger.settings import Settings
from airledger.sources.scratch import materialize

# Scales the median absolute deviation (MAD) to match the standard deviation for normally distributed data.
MAD_SCALE = 1.4826


def compute_city_health(
    facts: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Compute freshness, coverage and null-rate checks for every registered city, including those with no facts."""
    city_stats_df = facts.groupBy("city_id").agg(
        expr("count(*) AS fact_rows"),
        expr("max(ingested_at) AS last_ingest_at"),
        expr("max(observed_at) AS last_hour"),
        expr("count_if(pm2_5 IS NULL) / count(*) AS null_share"),
    )
    return (
        cities.select("city_id")
        .join(city_stats_df, "city_id", "left")
        .select(
            "city_id",
            "fact_rows",
            "last_ingest_at",
            "last_hour",
            (
                col("last_ingest_at")
                > timestamp_literal(settings.hours_ago(settings.fresh_hours))
            ).alias("fresh"),
            (
                col("last_hour")
                > timestamp_literal(settings.hours_ago(settings.reporting_hours))
            ).alias("reporting"),
            "null_share",
            (col("null_share") < settings.max_null_share).alias("populated"),
        )
        .fillna(
            {"fact_rows": 0, "fresh": False, "reporting": False, "populated": False}
        )
    )


def detect_flatlines(
    facts: DataFrame, measure: str = "pm2_5", min_hours: int = 6
) -> DataFrame:
    """Return runs of at least ``min_hours`` consecutive hours in which a city reported a constant value."""
    runs_df = find_hourly_runs(facts, col(measure), measure, min_hours)
    return runs_df.selectExpr(
        "city_id", "first_hour", "last_hour", "run_hours", f"peak AS {measure}"
    )


def detect_spikes(
    facts: DataFrame, measure: str = "pm2_5", min_score: float = 6.0
) -> DataFrame:
    """Return hours whose absolute robust z-score exceeds ``min_score``, using each city's exact median and MAD."""
    values_df = materialize(
        facts.filter(col(measure).isNotNull()).select("city_id", "observed_at", measure)
    )
    with_median_df = _with_median(values_df, measure, "city_median")
    return (
        _with_median(with_median_df, f"abs({measure} - city_median)", "city_mad")
        .withColumn(
            "score",
            expr(f"try_divide({measure} - city_median, {MAD_SCALE}D * city_mad)"),
        )
        .filter(F.abs("score") > min_score)
    )


def _with_median(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
    """Add the exact per-city median of ``value_expr`` without sorting all of a city's values in one task.

    Approximate percentiles with at most 0.01% rank error give bounds on the median. Clamping values to those bounds
    preserves the median, so only the few distinct values within them need sorting.
    """
    median_bounds = expr(
        f"percentile_approx({value_expr}, array(0.4997, 0.5003), 10000) AS bracket"
    )
    clamped_value = expr(
        f"least(greatest({value_expr}, bracket[0]), bracket[1]) AS value"
    )
    histogram_df = (
        with_group_aggregates(df, ["city_id"], median_bounds)
        .groupBy("city_id", clamped_value)
        .count()
    )

    running_window = Window.partitionBy("city_id").orderBy("value")
    city_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = histogram_df.withColumn(
        "excess",
        2 * F.sum("count").over(running_window) - F.sum("count").over(city_window),
    )
    lower, upper = (expr(f"min(if(excess {op} 0, value, null))") for op in (">=", ">"))
    return df.join(
        materialize(
            ranked_df.groupBy("city_id").agg(((lower + upper) / 2).alias(output_col))
        ),
        "city_id",
    )
