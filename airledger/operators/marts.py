"""The four serving tables. All except the health mart exclude forecast hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from airledger.functions.categories import aqi_category
from airledger.functions.numeric import exact_mean, round_scaled
from airledger.functions.temporal import timestamp_literal
from airledger.operators.staging import (
    get_measure_columns,
    latest_version_order,
    filter_observed,
)
from airledger.operators.star import join_city_dimension
from airledger.scaling.ranking import first_row_per_key
from airledger.settings import Settings

# Metric name -> (aggregate function, measure, decimal places).
METRICS = {
    "avg_pm2_5": (exact_mean, "pm2_5", 2),
    "max_pm2_5": (F.max, "pm2_5", 2),
    "avg_pm10": (exact_mean, "pm10", 2),
    "avg_us_aqi": (exact_mean, "us_aqi", 1),
    "max_us_aqi": (F.max, "us_aqi", 1),
    "avg_temp_c": (exact_mean, "temperature_c", 1),
    "avg_wind_kmh": (exact_mean, "wind_speed_kmh", 1),
}
CITY_ATTRIBUTES = ("city_name", "governorate", "aqi_grid")


def build_daily_city(
    facts: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate facts to one row per city and UTC date. Today is a partial day, as shown by ``hours_observed``."""
    daily_metrics = (
        filter_observed(facts, settings.as_of)
        .groupBy("city_id", "date_key")
        .agg(
            expr("count(*) AS hours_observed"),
            *_metric_columns(facts, *METRICS),
            expr("count_if(exceeds_who_pm25) AS hours_above_who"),
        )
    )
    return join_city_dimension(daily_metrics, cities, *CITY_ATTRIBUTES).select(
        "city_id", *CITY_ATTRIBUTES, *daily_metrics.columns[1:]
    )


def get_latest_observed(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest non-forecast reading for each city, even if its measures are null.

    Versions are ranked in the same step, so the log does not need to be staged first.
    """
    return first_row_per_key(
        filter_observed(readings, settings.as_of),
        ["city_id"],
        [desc("observed_at"), *latest_version_order(readings)],
    )


def build_latest_city(
    readings: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Return the current reading for each registered city, from facts or directly from a typed log."""
    city_columns = (*CITY_ATTRIBUTES, "latitude", "longitude")
    return join_city_dimension(
        get_latest_observed(readings, settings), cities, *city_columns
    ).select(
        "city_id",
        *city_columns,
        "observed_at",
        "pm2_5",
        "pm10",
        "us_aqi",
        aqi_category().alias("aqi_category"),
        "temperature_c",
        "humidity_pct",
        "wind_speed_kmh",
    )


def build_hourly_profile(
    facts: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Compute hour-of-day means per city name and cell. Hours are local because traffic and cooking follow local time."""
    return (
        join_city_dimension(
            filter_observed(facts, settings.as_of), cities, "city_name", "aqi_grid"
        )
        .groupBy("city_name", "aqi_grid", "hour_of_day_local")
        .agg(
            *_metric_columns(facts, "avg_pm2_5", "avg_us_aqi"),
            expr("count(*) AS sample_size"),
        )
    )


def health(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with the size, time range and freshness of the fact table, even if it is empty."""
    return facts.selectExpr(
        "count(*) AS fact_rows",
        "count(DISTINCT city_id) AS cities",
        "min(observed_at) AS earliest_observation",
        "max(observed_at) AS latest_observation",
        "max(ingested_at) AS last_ingest_at",
    ).withColumn("built_at", timestamp_literal(settings.as_of))


def _metric_columns(facts: DataFrame, *metric_names: str) -> list[Column]:
    """Return aggregate columns for the requested metrics, skipping those whose measure is missing from ``facts``."""
    available_measures = get_measure_columns(facts)
    return [
        round_scaled(agg_fn(measure), decimals).alias(name)
        for name, (agg_fn, measure, decimals) in METRICS.items()
        if name in metric_names and measure in available_measures
    ]
