"""Detect data quality issues in the raw log, most of which staging removes before the warehouse checks run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from airledger.functions.numeric import finite_or_null, within
from airledger.functions.temporal import slot_start
from airledger.operators.staging import latest_versions, get_plausible_ranges
from airledger.operators.star import join_city_dimension
from airledger.scaling.skew import with_membership
from airledger.schemas import READING_KEY, VERSION_KEY
from airledger.settings import Settings
from airledger.sources.scratch import materialize


def count_key_violations(raw_readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Count total rows, null-key rows, duplicate keys and rows from unregistered cities per observation date."""
    return (
        raw_readings.groupBy(*READING_KEY)
        .count()
        .join(cities.selectExpr("city_id", "true AS registered"), "city_id", "left")
        .withColumn("keyed", expr("city_id IS NOT NULL AND observed_at IS NOT NULL"))
        .groupBy(expr("cast(observed_at AS date) AS obs_date"))
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(keyed, 0, count)) AS null_keys"),
            expr("count_if(keyed AND count > 1) AS repeated_keys"),
            expr("sum(if(registered, 0, count)) AS orphan_rows"),
        )
    )


def find_range_violations(
    readings: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Return out-of-range values for registered cities across all versions.

    ``in_fact`` flags values still present in the latest version. Only the affected city-hours are deduplicated.
    """
    ranges = get_plausible_ranges(settings)
    invalid_values = (
        when(~within(name, bounds), col(name)).alias(name)
        for name, bounds in ranges.items()
    )
    out_of_range_df = (
        readings.select(*READING_KEY, *invalid_values)
        .dropna(how="all", subset=list(ranges))
        .unpivot(list(READING_KEY), list(ranges), "measure_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy(*READING_KEY, "measure_name", "bad_value")
        .agg(expr("count(*) AS copies"))
    )
    violations_df = materialize(join_city_dimension(out_of_range_df, cities))
    latest_df = latest_versions(
        readings.join(violations_df, list(READING_KEY), "left_semi")
    )
    current_values_df = latest_df.unpivot(
        list(READING_KEY), list(ranges), "measure_name", "current_value"
    )
    return violations_df.join(
        current_values_df, [*READING_KEY, "measure_name"]
    ).selectExpr(*violations_df.columns, "bad_value <=> current_value AS in_fact")


def compute_slot_quality(
    raw_readings: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Compute row counts and quality metrics per scheduled ingestion slot. Supports batch and streaming input."""
    age_days = expr("datediff(cast(ingested_at AS date), cast(observed_at AS date))")
    df = raw_readings.select(*VERSION_KEY, finite_or_null("pm2_5").alias("pm2_5"))
    return (
        with_membership(df, cities, "city_id", "registered")
        .groupBy(slot_start("ingested_at", settings.refresh_hours).alias("slot_start"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(city_id IS NULL OR observed_at IS NULL) AS null_keys"),
            expr("count_if(city_id IS NOT NULL AND NOT registered) AS unknown_city"),
            expr("count_if(observed_at > ingested_at) AS forecast_rows"),
            count_if(age_days > settings.refetch_days).alias("late_rows"),
            expr("count_if(pm2_5 IS NULL) AS pm2_5_missing"),
            count_if(~within("pm2_5", settings.pm2_5_range)).alias("pm2_5_implausible"),
        )
    )
